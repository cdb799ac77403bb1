"""Queries that run the incremental jobs on received tables, split into loads by ingestion date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.feeds import DAILY_FEEDS, OPS_EVENTS, SALES
from daybook.incremental import events, sales, snapshots
from daybook.incremental.metrics import IncrementalMetrics
from daybook.operators.calendar import Period
from daybook.operators.cleaning import clean_feed
from daybook.operators.readings import stack_feeds
from daybook.operators.reshape import to_fact_rows
from daybook.sources.lake import Lake
from daybook.sources.stages import Received

MID_YEAR = dt.date(2025, 6, 30)
OUTAGE_DAY = dt.date(2025, 7, 20)
YEAR_END_FREEZE = dt.date(2025, 12, 24)
RELOADED_DAYS = 5
OUTAGE_MONTH = Period(dt.date(2025, 7, 1), dt.date(2025, 7, 31))


def _arrived_by(cutoff: dt.date) -> Column:
    """Match rows ingested on or before the cutoff. A null ingestion date gives false, not null."""
    return F.coalesce(F.col("ingestion_date") <= cutoff, F.lit(False))


def _arrived_after(cutoff: dt.date) -> Column:
    """Match rows ingested after the cutoff. A null ingestion date gives false, not null."""
    return F.coalesce(F.col("ingestion_date") > cutoff, F.lit(False))


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: dt.date = YEAR_END_FREEZE
) -> DataFrame:
    """Load bronze events in two overlapping batches and return statistics per ingestion date."""
    lake = Lake.scratch(spark)
    typed_df = Received(spark, data_dir).typed(OPS_EVENTS)
    lookback_cutoff = cutoff - dt.timedelta(days=RELOADED_DAYS)
    events.overwrite_ingestion_dates(
        lake, OPS_EVENTS, typed_df.filter(~_arrived_after(cutoff)), 1
    )
    events.overwrite_ingestion_dates(
        lake, OPS_EVENTS, typed_df.filter(_arrived_after(lookback_cutoff)), 2
    )
    bronze_df = events.with_load_no(lake.bronze(OPS_EVENTS)).read()
    return bronze_df.groupBy("ingestion_date").agg(
        F.max("load_no").alias("load_no"),
        F.count("*").alias("row_count"),
        F.sum("event_count").alias("event_total"),
    )


def merge_late_events(
    spark: SparkSession, data_dir: str, cutoff: dt.date = OUTAGE_DAY
) -> DataFrame:
    """Build silver from events ingested by the cutoff, then merge in the late-arriving events."""
    lake = Lake.scratch(spark)
    typed_df = Received(spark, data_dir).typed(OPS_EVENTS)
    events.merge_into_silver(lake, typed_df.filter(_arrived_by(cutoff)), 1)
    events.merge_into_silver(lake, typed_df.filter(~_arrived_by(cutoff)), 2)
    return events.with_load_no(lake.silver(OPS_EVENTS)).read()


def backfill_ops_fact(
    spark: SparkSession, data_dir: str, period: Period = OUTAGE_MONTH
) -> DataFrame:
    """Publish the event fact table from on-time rows, then backfill a period with late rows."""
    lake = Lake.scratch(spark, by_date=["gold"])
    stages = Received(spark, data_dir)
    on_time_df = stages.typed(OPS_EVENTS).filter("ingestion_date <= date")
    lake.fact(OPS_EVENTS).replace(
        to_fact_rows(clean_feed(on_time_df, OPS_EVENTS), OPS_EVENTS)
    )
    events.backfill_event_fact(lake, stages.clean(OPS_EVENTS), period)
    return lake.fact(OPS_EVENTS).read().withColumn("backfilled", period.contains())


def upsert_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales feed in three loads, keeping the latest correction per site and date."""
    lake = Lake.scratch(spark)
    typed_df = Received(spark, data_dir).typed(SALES)
    after_mid_year = _arrived_after(MID_YEAR)
    after_freeze = _arrived_after(YEAR_END_FREEZE)
    for load_filter in (~after_mid_year, after_mid_year & ~after_freeze, after_freeze):
        sales.upsert_corrections(lake, typed_df.filter(load_filter))
    return sales.current_sales_table(lake).read()


def sales_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history of daily sales, with validity dates per version."""
    lake = Lake.scratch(spark)
    sales.build_sales_history(lake, Received(spark, data_dir).typed(SALES))
    return sales.sales_history(lake).read()


def refresh_metrics_incremental(
    spark: SparkSession, data_dir: str, cutoff: dt.date = YEAR_END_FREEZE
) -> DataFrame:
    """Publish metrics as of the cutoff, refresh them with later rows, and return the changes."""
    stages = Received(spark, data_dir)
    metrics = IncrementalMetrics(Lake.scratch(spark))
    daily_df = stack_feeds(stages.all_typed(*DAILY_FEEDS))
    events_df = stages.typed(OPS_EVENTS)
    in_initial_load = _arrived_by(cutoff)
    metrics.refresh(daily_df.filter(in_initial_load), events_df.filter(in_initial_load))
    return metrics.refresh(
        daily_df.filter(~in_initial_load), events_df.filter(~in_initial_load)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added, removed or changed between each sender's consecutive snapshots."""
    deliveries_df = Received(spark, data_dir).deliveries()
    return snapshots.diff_file_lines(snapshots.get_latest_deliveries(deliveries_df))
