"""One job per table. Each reads from the upstream layer and overwrites its target table.

Each job is a single Spark action: row counts are collected during the write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from daybook.feeds import FEEDS, Feed
from daybook.operators.calendar import (
    REPORTING_YEAR,
    Period,
    build_covering_calendar,
    date_dimension,
)
from daybook.operators.cleaning import clean_feed, cast_to_schema
from daybook.operators.reshape import union_by_source, to_fact_rows, to_long_table
from daybook.sources.lake import Lake
from daybook.sources.tables import MONTH, JobReport, RowCounter


def land_feed(lake: Lake, feed: Feed, text: DataFrame, run_date: dt.date) -> JobReport:
    """Write the received rows unchanged to the run's raw directory as CSV with a header."""
    return lake.raw(feed, run_date).publish(text)


def build_bronze(lake: Lake, feed: Feed, run_date: dt.date) -> JobReport:
    """Cast a run's raw rows and overwrite bronze, since each run holds the feed's full history."""
    input_counter = RowCounter()
    raw_df = input_counter.watch(lake.raw(feed, run_date).read())
    return lake.bronze(feed).publish(cast_to_schema(raw_df, feed), input_counter)


def build_silver(lake: Lake, feed: Feed) -> JobReport:
    """Clean bronze across all ingestion dates, so late records reach their event date partition."""
    input_counter = RowCounter()
    bronze_df = input_counter.watch(lake.bronze(feed).read())
    return lake.silver(feed).publish(clean_feed(bronze_df, feed), input_counter)


def build_fact(lake: Lake, feed: Feed) -> JobReport:
    """Publish a feed's fact table from its silver table."""
    return lake.fact(feed).publish(to_fact_rows(lake.silver(feed).read(), feed))


def build_calendar(lake: Lake, period: Period = REPORTING_YEAR) -> JobReport:
    """Publish the calendar dimension."""
    return lake.calendar.publish(date_dimension(lake.spark, period))


def build_observed_calendar(
    lake: Lake, typed_dfs: Mapping[Feed, DataFrame]
) -> JobReport:
    """Publish a calendar covering all observed dates, so joining to it drops no dated rows."""
    date_cols = ["date", "ingestion_date"]
    return lake.calendar.publish(
        build_covering_calendar(union_by_source(typed_dfs, *date_cols), date_cols)
    )


def build_metrics(lake: Lake, feeds: Iterable[Feed] = FEEDS) -> JobReport:
    """Publish the long-format metric table from the fact tables."""
    return lake.metrics.publish(
        to_long_table({feed: lake.fact(feed).read() for feed in feeds})
    )


def backfill_metrics(lake: Lake, period: Period, feeds: Iterable[Feed] = FEEDS) -> int:
    """Rebuild the monthly metric partitions overlapping ``period`` and return the written row count.

    Other months are neither read nor written. Falls back to a full rebuild if the table isn't
    partitioned by month yet, or if a refresh has added revisions, since only a full rebuild
    supersedes them.
    """
    table = lake.metrics
    months = period.whole_months()
    is_month_partitioned = (
        table.partition_by and table.is_complete() and table.has_declared_layout()
    )
    if not is_month_partitioned or table.revisions().last_load():
        return build_metrics(lake, feeds).rows_written
    fact_dfs = {
        feed: lake.fact(feed).read().filter(months.contains()) for feed in feeds
    }
    return table.replace_where(to_long_table(fact_dfs), months.contains(MONTH))
