"""Entry points that fit the models to a data lake or a directory of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook.feeds import OPS_EVENTS, SALES, WEB_TRAFFIC
from daybook.models import (
    classifier,
    clusters,
    effects,
    revenue,
    root_cause,
    series,
    unusual,
)
from daybook.operators.baseline import find_drops
from daybook.operators.calendar import REPORTING_YEAR, Period
from daybook.sources.stages import open_stages

# October to December.
LAST_QUARTER_DAYS = 92


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and standard deviation, excluding outliers like incident days."""
    return series.clipped_baseline(open_stages(spark, data_dir).readings())


def seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected daily revenue from each site's level and weekly seasonality."""
    return series.smoothed_revenue(open_stages(spark, data_dir).readings(SALES))


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each site's revenue at change points to separate level shifts from short dips."""
    return series.segment_revenue_levels(open_stages(spark, data_dir).readings(SALES))


def trend_weekend_model(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Fit a linear trend and weekend effect to each site's daily metrics."""
    return series.fit_trend_and_weekend(open_stages(spark, data_dir).readings(), period)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each site's metrics with its revenue on the same day and the next few days."""
    return series.lagged_correlations(open_stages(spark, data_dir).readings())


def site_and_day_effects(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compare daily revenue with the value predicted by site and company-wide day effects."""
    readings = open_stages(spark, data_dir).readings(SALES)
    return effects.site_and_day_effects(readings, period)


def revenue_forecast(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Forecast revenue for the period's last two weeks and return it with the actuals."""
    return revenue.forecast_revenue(
        open_stages(spark, data_dir).readings(SALES), period
    )


def learned_revenue_fill(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Impute missing and held-out revenue from orders, traffic and the calendar."""
    readings = open_stages(spark, data_dir).readings(SALES, WEB_TRAFFIC)
    return revenue.estimate_missing_revenue(readings, period)


def site_week_clusters(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Group sites into four clusters by weekly revenue profile."""
    return clusters.cluster_sites(open_stages(spark, data_dir).readings(SALES), period)


def unusual_days(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute an anomaly score per site and date across all daily metrics."""
    return unusual.unusual_days(open_stages(spark, data_dir).readings(), period)


def incident_day_classifier(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    test_days: int = LAST_QUARTER_DAYS,
) -> DataFrame:
    """Predict incident probability for the last ``test_days`` days, training on earlier days."""
    stages = open_stages(spark, data_dir)
    test_start = period.last - dt.timedelta(days=test_days - 1)
    return classifier.score_incident_days(
        stages.readings(), stages.clean(OPS_EVENTS), period, test_start
    )


def incident_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely causal chain for each revenue drop episode."""
    stages = open_stages(spark, data_dir)
    return root_cause.explain_revenue_drops(
        find_drops(stages.metric("revenue")),
        stages.readings(),
        stages.clean(OPS_EVENTS),
    )
