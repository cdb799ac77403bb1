"""Queries that run each job on a directory of input tables and return its output.

A query creates a scratch lake in the cluster's shared working directory, writes the job's input
layer, runs the job and reads the output table back. Tables use the same layout as in the daily run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.feeds import (
    APP_PERFORMANCE,
    CUSTOMERS,
    DAILY_FEEDS,
    FEEDS,
    MARKETING,
    OPS_EVENTS,
    SALES,
    WEB_TRAFFIC,
    Feed,
)
from daybook.operators.reshape import union_all
from daybook.plans import landing, layers
from daybook.plans.daily_run import DailyRun
from daybook.plans.drill import stop_and_resume
from daybook.plans.export import export_metrics
from daybook.quality.layer_checks import compute_control_totals, with_control_totals
from daybook.session import map_concurrently
from daybook.sources.lake import Lake
from daybook.sources.stages import Received

RUN_DATE = dt.date(2026, 1, 5)


def _build_landed_lake(spark: SparkSession, data_dir: str, *feeds: Feed) -> Lake:
    lake = Lake.scratch(spark)
    deliveries = Received(spark, data_dir).deliveries()
    feed_files = deliveries.filter(
        F.col("file_name").isin([feed.file_name for feed in feeds])
    )
    landing.land_files(lake, feed_files, landing.list_run_dates(feed_files))
    return lake


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every run's delivered files, and list the stored files with their size and checksum."""
    raw_files = _build_landed_lake(spark, data_dir, *FEEDS).raw_files.read()
    return raw_files.select(
        "source",
        "run_date",
        "site_id",
        "file_id",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def read_sales_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all runs' landed sales files as typed rows, with separate run and ingestion dates."""
    return landing.read_landings(_build_landed_lake(spark, data_dir, SALES), SALES)


def _build_bronze_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    layers.land_feed(lake, feed, Received(spark, data_dir).text(feed), RUN_DATE)
    layers.build_bronze(lake, feed, RUN_DATE)
    return lake.bronze(feed).read()


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sales feed as CSV and load it into its bronze table."""
    return _build_bronze_table(spark, data_dir, SALES)


def bronze_web_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the web traffic feed as CSV and load it into its bronze table."""
    return _build_bronze_table(spark, data_dir, WEB_TRAFFIC)


def bronze_app_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the performance feed as CSV and load it into its bronze table."""
    return _build_bronze_table(spark, data_dir, APP_PERFORMANCE)


def bronze_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the marketing feed as CSV and load it into its bronze table."""
    return _build_bronze_table(spark, data_dir, MARKETING)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer feed as CSV and load it into its bronze table."""
    return _build_bronze_table(spark, data_dir, CUSTOMERS)


def bronze_ops_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the operations log as CSV and load it into its bronze table."""
    return _build_bronze_table(spark, data_dir, OPS_EVENTS)


def _build_silver_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    lake.bronze(feed).replace(Received(spark, data_dir).typed(feed))
    layers.build_silver(lake, feed)
    return lake.silver(feed).read()


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales by site and day; impute orders with 0 and revenue with the site mean."""
    return _build_silver_table(spark, data_dir, SALES)


def silver_web_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate web traffic by site and day; flag null counts and fill them with 0."""
    return _build_silver_table(spark, data_dir, WEB_TRAFFIC)


def silver_app_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate performance rows by site and day; flag null rates and impute the site mean."""
    return _build_silver_table(spark, data_dir, APP_PERFORMANCE)


def silver_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate marketing rows by site and day; flag null spend and impute the site mean."""
    return _build_silver_table(spark, data_dir, MARKETING)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customer rows by site and day; flag null counts and fill them with 0."""
    return _build_silver_table(spark, data_dir, CUSTOMERS)


def silver_ops_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event id only, keeping similar events; default missing types to unknown."""
    return _build_silver_table(spark, data_dir, OPS_EVENTS)


def _build_fact_table(lake: Lake, stages: Received, feed: Feed) -> DataFrame:
    lake.silver(feed).replace(stages.clean(feed))
    layers.build_fact(lake, feed)
    return lake.fact(feed).read()


def gold_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five daily fact tables, and return their union with a ``fact_name`` column."""
    lake = Lake.scratch(spark)
    stages = Received(spark, data_dir)

    def build_fact(feed: Feed) -> DataFrame:
        return _build_fact_table(lake, stages, feed).select(
            F.lit(feed.fact).alias("fact_name"), "*"
        )

    return union_all(
        map_concurrently(spark, build_fact, DAILY_FEEDS), fill_absent_columns=True
    )


def gold_fact_ops_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the total event count per site, day and event type."""
    return _build_fact_table(Lake.scratch(spark), Received(spark, data_dir), OPS_EVENTS)


def gold_dim_date_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a date dimension covering every year with a record date or ingestion date."""
    lake = Lake.scratch(spark)
    layers.build_observed_calendar(lake, Received(spark, data_dir).all_typed())
    return lake.calendar.read()


def gold_fact_metric_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six facts as one long-format table with a row per site, day and metric."""
    lake = Lake.scratch(spark)
    stages = Received(spark, data_dir)
    map_concurrently(
        spark, lambda feed: lake.fact(feed).replace(stages.fact(feed)), FEEDS
    )
    layers.build_metrics(lake)
    return lake.metrics.read()


def daily_run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all feeds from raw CSV to gold, and return control totals for all twenty tables."""
    lake = Lake.scratch(spark)
    stages = Received(spark, data_dir)
    report = DailyRun(with_control_totals(lake), RUN_DATE).from_rows(stages.all_text())
    return compute_control_totals(lake, report.ran)


def daily_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics table from the latest run's delivered files."""
    lake = Lake.scratch(spark)
    deliveries = Received(spark, data_dir).deliveries()
    latest_run_date = max(landing.list_run_dates(deliveries), default=RUN_DATE)
    DailyRun(lake, latest_run_date).from_files(deliveries)
    return lake.metrics.read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the event feed's run during silver, resume it, and return the metrics table."""
    lake = Lake.scratch(spark)
    stop_and_resume(lake, RUN_DATE, Received(spark, data_dir).all_text(OPS_EVENTS))
    return lake.metrics.read()


def export_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metrics table as CSV at the source feeds' precision, and read the export back."""
    return export_metrics(
        Lake.scratch(spark), Received(spark, data_dir).metrics()
    ).read()
