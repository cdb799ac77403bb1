"""Reshape cleaned rows into fact tables, and fact tables into the long-format metric table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.feeds import EVENT_METRIC_PREFIX, SITE_DAY_KEY, Feed


def union_all(dfs: Iterable[DataFrame], fill_absent_columns: bool = False) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_absent_columns), dfs)


def union_by_source(feed_dfs: Mapping[Feed, DataFrame], *columns: str) -> DataFrame:
    """Union the given shared columns across feeds, tagging each row with its ``source``."""
    return union_all(
        df.select(F.lit(feed.source).alias("source"), *columns)
        for feed, df in feed_dfs.items()
    )


def to_fact_rows(clean_df: DataFrame, feed: Feed) -> DataFrame:
    """Select a daily feed's key and measures, or sum event counts by site, date and type."""
    if feed.is_daily:
        return clean_df.select(
            *SITE_DAY_KEY, *(measure.name for measure in feed.measures)
        )
    return clean_df.groupBy(*SITE_DAY_KEY, "event_type").agg(
        F.sum("event_count").alias("event_count")
    )


def unpivot_fact(fact_df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot a fact table to ``site_id, date, metric_name, value``, keeping null dates and values."""
    if feed.is_daily:
        # Unlike unpivot, stack preserves the partitioning of its input.
        pairs = ", ".join(
            f"'{m.metric}', CAST({m.name} AS double)" for m in feed.measures
        )
        stack_expr = f"stack({len(feed.measures)}, {pairs}) AS (metric_name, value)"
        return fact_df.selectExpr(*SITE_DAY_KEY, stack_expr)
    return fact_df.select(
        *SITE_DAY_KEY,
        F.concat(F.lit(EVENT_METRIC_PREFIX), "event_type").alias("metric_name"),
        F.col("event_count").cast("double").alias("value"),
    )


def to_long_table(fact_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Unpivot and union all fact tables, with one scan per table and no shuffle."""
    return union_all(unpivot_fact(fact_df, feed) for feed, fact_df in fact_dfs.items())


def pivot_metrics(
    metrics_df: DataFrame, metric_names: Iterable[str], *aggregates: Column
) -> DataFrame:
    """Pivot the named metrics to columns, with one row for every site and date in the input."""
    metric_cols = [
        F.expr(f"max(if(metric_name = '{name}', value, NULL)) AS {name}")
        for name in metric_names
    ]
    return metrics_df.groupBy(*SITE_DAY_KEY).agg(*metric_cols, *aggregates)
