"""Data quality checks and reports over a directory of received tables. Reports also run on a lake.

Layer checks validate stored files, so they first write the layer to a scratch lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.feeds import DAILY_FEEDS, FEEDS, OPS_EVENTS, SALES, Feed
from daybook.operators.calendar import REPORTING_YEAR, Period
from daybook.operators.readings import stack_feeds
from daybook.plans import layers
from daybook.quality import (
    feed_reports,
    file_checks,
    layer_checks,
    outage_check,
    quarantine,
    value_checks,
)
from daybook.session import map_concurrently
from daybook.sources.lake import Lake
from daybook.sources.stages import Received, open_stages


def check_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every site delivered all six files for every run."""
    return file_checks.check_landing(Received(spark, data_dir).deliveries())


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against its feed and describe any mismatch."""
    return file_checks.check_headers(Received(spark, data_dir).deliveries())


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift."""
    return file_checks.infer_column_types(Received(spark, data_dir).deliveries())


def check_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that bronze tables are non-empty and have their declared types, and count nulls."""
    lake = Lake.scratch(spark)
    received = Received(spark, data_dir)
    map_concurrently(
        spark, lambda feed: lake.bronze(feed).replace(received.typed(feed)), FEEDS
    )
    return layer_checks.check_bronze(lake)


def check_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that silver tables are non-empty, with unique keys, no ingestion date and no nulls."""
    lake = Lake.scratch(spark)
    received = Received(spark, data_dir)
    map_concurrently(
        spark, lambda feed: lake.silver(feed).replace(received.clean(feed)), FEEDS
    )
    return layer_checks.check_silver(lake)


def check_events_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every bronze event appears exactly once in silver."""
    lake = Lake.scratch(spark)
    lake.bronze(OPS_EVENTS).replace(Received(spark, data_dir).typed(OPS_EVENTS))
    layers.build_silver(lake, OPS_EVENTS)
    return layer_checks.check_events_kept(lake)


def check_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that gold has a complete calendar, six non-empty facts and a valid metric table."""
    lake = Lake.scratch(spark)
    received = Received(spark, data_dir)
    map_concurrently(
        spark, lambda feed: lake.fact(feed).replace(received.fact(feed)), FEEDS
    )
    layers.build_calendar(lake)
    layers.build_metrics(lake)
    return layer_checks.check_gold(lake)


def check_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each metric's total in the long-format metric table against silver."""
    lake = Lake.scratch(spark)
    received = Received(spark, data_dir)

    def write_silver_and_fact(feed: Feed) -> None:
        lake.silver(feed).replace(received.clean(feed))
        layers.build_fact(lake, feed)

    map_concurrently(spark, write_silver_and_fact, FEEDS)
    layers.build_metrics(lake)
    return layer_checks.check_metric_totals(lake)


def check_revenue_dip_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the known outage is still visible in each site's published revenue."""
    return outage_check.check_published_dip(open_stages(spark, data_dir))


def check_revenue_dip_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the known outage is visible in each site's sales feed before imputation."""
    return outage_check.check_raw_revenue_dip(open_stages(spark, data_dir).typed(SALES))


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with unparseable cells, and count those cells by site and raw value."""
    lake = Lake.scratch(spark)
    received = Received(spark, data_dir)
    quarantine.quarantine_bad_cells(lake, received.all_text())
    return quarantine.count_bad_cells(lake)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with the wrong number of fields, and return the quarantine table."""
    lake = Lake.scratch(spark)
    quarantine.quarantine_malformed_lines(lake, Received(spark, data_dir).deliveries())
    return quarantine.malformed_lines_table(lake).read()


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per feed, to determine how long a date must accept late data."""
    return feed_reports.report_lateness(open_stages(spark, data_dir).all_typed())


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys and whether their records conflict."""
    stages = open_stages(spark, data_dir)
    daily_df = stack_feeds(stages.all_typed(*DAILY_FEEDS))
    return feed_reports.report_duplicates(daily_df, stages.typed(OPS_EVENTS))


def feed_freshness(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report stale daily feeds per site, as of the period's end or a date inferred from data."""
    typed_dfs = open_stages(spark, data_dir).all_typed(*DAILY_FEEDS)
    as_of = period.last if period else feed_reports.infer_as_of_date(typed_dfs)
    return feed_reports.report_freshness(typed_dfs, as_of)


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that report implausible values, such as more visitors than visits."""
    return value_checks.find_rule_violations(open_stages(spark, data_dir).readings())


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each site's published metric values were imputed."""
    return feed_reports.report_imputation(open_stages(spark, data_dir).daily_metrics())


def missing_day_gaps(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Find ranges of consecutive missing days per site and daily feed."""
    typed_dfs = open_stages(spark, data_dir).all_typed(*DAILY_FEEDS)
    return feed_reports.missing_days(typed_dfs, period)


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing events from gaps in the event ID sequence."""
    return feed_reports.find_event_id_gaps(
        open_stages(spark, data_dir).typed(OPS_EVENTS)
    )


def daily_completeness(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count active sites that reported on time, late or never, per day and daily feed."""
    typed_dfs = open_stages(spark, data_dir).all_typed(*DAILY_FEEDS)
    return feed_reports.report_completeness(typed_dfs, period)


def dates_outside_calendar(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count metric rows dated outside the calendar, which calendar-based reports would drop."""
    return feed_reports.count_outside_calendar(
        open_stages(spark, data_dir).metrics(), period
    )
