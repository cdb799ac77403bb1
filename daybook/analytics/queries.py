"""Metric report queries that run against a lake or a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.analytics import drops, incidents, summaries
from daybook.feeds import CUSTOMERS, DAILY_FEEDS, OPS_EVENTS, SALES, SITE_DAY_KEY
from daybook.operators.baseline import find_drops
from daybook.operators.calendar import REPORTING_YEAR, Period, date_dimension
from daybook.operators.readings import unstack
from daybook.sources.stages import open_stages


def revenue_series(
    spark: SparkSession, data_dir: str, metric: str = "revenue"
) -> DataFrame:
    """Return a published metric (revenue by default) for all sites, numbered in date order."""
    return summaries.ordered_series(open_stages(spark, data_dir).metric(metric), metric)


def metric_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the coverage and value range of each published metric."""
    return summaries.summarize_metrics(open_stages(spark, data_dir).metrics())


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily metrics and add conversion rate, order value and acquisition cost."""
    return summaries.build_scorecard(open_stages(spark, data_dir).daily_metrics())


def company_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one company-wide value per day and metric."""
    return summaries.company_totals(open_stages(spark, data_dir).metrics())


def calendar_rollup(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Roll up each site's metrics by month, quarter and year."""
    metrics = open_stages(spark, data_dir).metrics()
    return summaries.calendar_rollup(metrics, date_dimension(spark, period))


def weekday_profile(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute day-of-week seasonality per series to distinguish weekend dips from real drops."""
    readings = open_stages(spark, data_dir).readings()
    return summaries.weekday_profile(readings, date_dimension(spark, period))


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the week-over-week ratio for each daily metric."""
    return summaries.rolling(open_stages(spark, data_dir).daily_metrics())


def customer_base_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's cumulative net customer growth and drawdown from its peak."""
    return summaries.cumulative_customer_growth(
        open_stages(spark, data_dir).fact(CUSTOMERS)
    )


def metric_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a site's metric falls well below its trailing baseline."""
    stages = open_stages(spark, data_dir)
    # Process daily metrics separately from event metrics to preserve their partitioning by site.
    daily_drops = find_drops(stages.daily_metrics().drop("was_missing"))
    return daily_drops.unionByName(find_drops(stages.event_metrics()))


def drop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily metric drops on consecutive days into episodes."""
    return drops.merge_drop_episodes(
        find_drops(open_stages(spark, data_dir).daily_metrics())
    )


def drop_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days until revenue returns to its pre-drop baseline for each drop episode."""
    return drops.find_recoveries(open_stages(spark, data_dir).clean(SALES))


def revenue_drop_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three other metrics that deviate most from baseline on each revenue drop date."""
    return drops.find_top_movers(open_stages(spark, data_dir).daily_metrics())


def top_revenue_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest revenue shortfalls per month across all sites."""
    return drops.top_losses_per_month(
        find_drops(open_stages(spark, data_dir).metric("revenue"))
    )


def drop_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each revenue drop to the site's most recent deploy or configuration change."""
    stages = open_stages(spark, data_dir)
    detected_drops = find_drops(stages.metric("revenue"))
    revenue_drops = detected_drops.select(
        *SITE_DAY_KEY, F.col("value").alias("revenue")
    )
    return incidents.with_last_change(revenue_drops, stages.clean(OPS_EVENTS))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily metric before and during each logged incident."""
    stages = open_stages(spark, data_dir)
    return incidents.compute_incident_impact(
        stages.daily_metrics(), stages.clean(OPS_EVENTS)
    )


def change_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each site's deploys and config changes followed by an incident."""
    return incidents.change_failure_rate(open_stages(spark, data_dir).clean(OPS_EVENTS))


def ops_counts_dense(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return zero-filled daily event counts with one column per event type."""
    events = open_stages(spark, data_dir).clean(OPS_EVENTS)
    return incidents.dense_event_counts(events, period)
