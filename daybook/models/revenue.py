"""Forecast future revenue and impute missing revenue.

Each site has its own model, based on medians for robustness to incident days and extreme outliers.
All steps are per-site windows and aggregations in date order, so the results are exactly
reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import SITE_DAY_KEY
from daybook.functions.arithmetic import sum_columns, finite_or_null, positive_or_null
from daybook.models.series import reported_revenue
from daybook.operators.calendar import Period, date_range_window, unbounded_date_window
from daybook.operators.reshape import pivot_metrics

NAIVE_VALUES = 28
LEVEL_VALUES = 21
# Floor on an estimator's relative error, which caps its weight and keeps it finite.
MIN_RELATIVE_ERROR = 0.001


def _with_weekday_factor(df: DataFrame) -> DataFrame:
    """Add ``factor``, the weekday's median ratio of ``known`` revenue to its centred 7-day mean."""
    weekly_mean = F.avg("known").over(date_range_window(["site_id"], -3, 3))
    weekday_window = Window.partitionBy("site_id", F.dayofweek("date"))
    factor = positive_or_null(F.median("to_week").over(weekday_window))
    return df.withColumn(
        "to_week", F.col("known") / positive_or_null(weekly_mean)
    ).withColumn("factor", F.coalesce(factor, F.lit(1.0)))


def forecast_revenue(
    readings: DataFrame,
    period: Period,
    horizon_days: int = 14,
    min_training_days: int = 56,
) -> DataFrame:
    """Forecast the last ``horizon_days`` of the period from the preceding days.

    The forecast is the site's recent level times its weekday factor. The output also includes the
    recent mean as a naive baseline, and the ``actual`` revenue where available.
    """
    horizon = Period(period.last - dt.timedelta(days=horizon_days - 1), period.last)
    in_horizon = horizon.contains()
    daily = reported_revenue(readings).filter(period.contains())
    daily = _with_weekday_factor(
        daily.withColumn("known", F.when(~in_horizon, F.col("value")))
    )
    recency_rank = F.count("known").over(
        Window.partitionBy("site_id").orderBy(F.desc("date"))
    )
    factors = [
        F.max(F.when(F.weekday("date") == day, F.col("factor"))) for day in range(7)
    ]
    site_models = (
        daily.withColumn("age", recency_rank)
        .groupBy("site_id")
        .agg(
            F.count("known").alias("training_days"),
            F.expr(f"avg(if(age <= {NAIVE_VALUES}, known, NULL)) AS naive_forecast"),
            F.expr(f"median(if(age <= {LEVEL_VALUES}, known / factor, NULL)) AS level"),
            F.array(*factors).alias("factors"),
            F.collect_list(F.when(in_horizon, F.struct("date", "value"))).alias(
                "actuals"
            ),
        )
        .filter(F.col("training_days") >= min_training_days)
    )
    forecast = F.expr("level * coalesce(factors[weekday(date)], 1)")
    dates = F.explode(F.sequence(F.lit(horizon.first), F.lit(horizon.last)))
    return site_models.withColumn("date", dates).select(
        *SITE_DAY_KEY,
        F.coalesce(finite_or_null(forecast), F.lit(0.0)).alias("forecast"),
        "naive_forecast",
        F.expr("map_from_entries(actuals)[date] AS actual"),
    )


def estimate_missing_revenue(
    readings: DataFrame, period: Period, held_out_day: int = 15
) -> DataFrame:
    """Impute revenue where it is missing, and on one day per month held out for evaluation.

    Orders, visits and the surrounding weeks each give an estimate. The available estimates are
    averaged, weighted by their accuracy on the site's observed days. ``mean_fill`` is the result
    of per-site mean imputation, for comparison.
    """
    daily = pivot_metrics(
        readings.filter(period.contains()),
        ["revenue", "orders", "traffic_visits"],
        F.bool_or(F.col("metric_name") == "revenue").alias("in_sales"),
    )
    daily = daily.filter("in_sales").withColumn(
        "known", F.when(F.dayofmonth("date") != held_out_day, F.col("revenue"))
    )
    site_window = Window.partitionBy("site_id")
    known = F.col("known")

    def estimate_from_ratio(metric: str) -> Column:
        return positive_or_null(F.col(metric)) * F.median(
            known / positive_or_null(F.col(metric))
        ).over(site_window)

    # Exclude the current day from its level; target leakage would overstate this estimate's accuracy.
    level = known / F.col("factor")
    rolling_window = date_range_window(["site_id"], -14, 14)
    leave_one_out_level = F.try_divide(
        F.sum(level).over(rolling_window) - F.zeroifnull(level),
        F.count(level).over(rolling_window) - level.isNotNull().cast("int"),
    )
    estimates = {
        "by_orders": estimate_from_ratio("orders"),
        "by_visits": estimate_from_ratio("traffic_visits"),
        "by_calendar": leave_one_out_level * F.col("factor"),
    }

    def compute_weight(name: str) -> Column:
        error = F.median(F.abs(F.col(name) / positive_or_null(known) - 1)).over(
            site_window
        )
        weight = F.pow(
            F.greatest(F.coalesce(error, F.lit(1.0)), F.lit(MIN_RELATIVE_ERROR)), -2
        )
        return F.when(F.isnotnull(name), weight).otherwise(0.0)

    weights = {f"{name}_weight": compute_weight(name) for name in estimates}
    weighted_mean = F.try_divide(
        sum_columns(F.zeroifnull(name) * F.col(f"{name}_weight") for name in estimates),
        sum_columns(map(F.col, weights)),
    )
    return (
        _with_weekday_factor(daily)
        .withColumns(
            {
                **estimates,
                "mean_fill": F.avg(known).over(unbounded_date_window("site_id")),
            }
        )
        .withColumns(weights)
        .filter("known IS NULL AND mean_fill IS NOT NULL")
        .select(
            *SITE_DAY_KEY,
            F.col("revenue").alias("actual"),
            "mean_fill",
            F.coalesce(
                finite_or_null(weighted_mean),
                finite_or_null(F.col("mean_fill")),
                F.lit(0.0),
            ).alias("estimate"),
        )
    )
