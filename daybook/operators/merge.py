"""Operators for merging an incremental batch into a much larger target table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.dedup import arrival_order, keep_first

# Maximum number of range predicates used to cover a batch's values, regardless of batch size.
_MAX_RANGES = 32


def prune_to_batch_ranges(
    target_df: DataFrame, batch_df: DataFrame, column: str, block_id: Column
) -> DataFrame:
    """Filter ``target_df`` to ranges that cover the batch's values of ``column``.

    The predicates are pushed down to the scan, enabling data skipping on tables sorted by the
    column. ``block_id`` groups adjacent values into numbered blocks and must have bounded
    cardinality. The batch's blocks are merged into ranges, split only at the widest gaps.
    """
    value = F.col(column)
    data_type = target_df.schema[column].dataType
    block_stats = (
        batch_df.groupBy(block_id.alias("block"))
        .agg(F.min(value), F.max(value))
        .collect()
    )
    blocks = sorted(row for row in block_stats if row.block is not None)
    splits_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1].block - blocks[i].block
    )
    predicate = value.isNull() & (len(blocks) < len(block_stats))
    for start, end in pairwise(
        sorted({0, *splits_by_gap[: _MAX_RANGES - 1], len(blocks)})
    ):
        _, lows, highs = zip(*blocks[start:end], strict=True)
        # Cast the bounds from strings: PySpark can't create a date literal before the year 1000.
        low, high = (
            F.lit(str(bound)).cast(data_type) for bound in (min(lows), max(highs))
        )
        predicate |= value.between(low, high)
    return target_df.filter(predicate)


def prune_to_batch_dates(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Apply ``prune_to_batch_ranges`` to ``date``, whose cardinality is bounded by the calendar."""
    return prune_to_batch_ranges(target_df, batch_df, "date", F.unix_date("date"))


def find_new_records(
    batch_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the earliest ingested row for each key not in ``target_df``, with null-safe matching.

    Existing keys are included in the deduplication and always rank first. This takes one shuffle,
    whereas deduplication followed by an anti-join would take two.
    """
    existing_keys_df = target_df.select(*key, F.lit(True).alias("_known"))
    candidates_df = batch_df.unionByName(existing_keys_df, allowMissingColumns=True)
    deduped_df = keep_first(
        candidates_df, key, ["_known", *arrival_order(batch_df, key)]
    )
    return deduped_df.filter("_known IS NULL").drop("_known")


def add_stored_totals(
    deltas_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add existing totals to the deltas' non-key columns, keeping the old totals in ``stored``.

    Both inputs must have one row per key, and the join is null-safe. The ``stored`` struct is
    null for new keys.
    """
    total_cols = [name for name in deltas_df.columns if name not in key]
    lookup_df = target_df.select(
        F.struct(*key).alias("_key"), F.struct(*total_cols).alias("stored")
    )
    return (
        deltas_df.join(lookup_df, F.struct(*key) == F.col("_key"), "left")
        .drop("_key")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"stored.{name}") for name in total_cols}
        )
    )
