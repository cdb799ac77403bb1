"""Deduplication operators that keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``. Null keys compare as equal.

    Columns given by name sort ascending with nulls last. Spark also applies the rank limit before
    the shuffle, so each input partition emits at most one row per key, even for skewed keys.
    """
    sort_cols = [
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order
    ]
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def arrival_order(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the sort columns: ``ingestion_date``, then the other non-key columns in schema order.

    This is a total order, so deduplication is deterministic regardless of input partitioning.
    """
    tiebreakers = [name for name in df.columns if name not in (*key, "ingestion_date")]
    return ["ingestion_date", *tiebreakers]


def keep_first_arrival(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the earliest ingested row."""
    return keep_first(df, key, arrival_order(df, key))
