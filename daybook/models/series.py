"""Models that are fitted to each series on its own."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.feeds import DAILY_METRICS, SERIES_KEY
from daybook.functions.arithmetic import TOLERANCE
from daybook.models import kernels
from daybook.operators.calendar import Period, date_range_window, is_weekend
from daybook.operators.readings import filter_dated_values
from daybook.operators.reshape import pivot_metrics


def reported_revenue(readings: DataFrame) -> DataFrame:
    return filter_dated_values(readings).where("metric_name = 'revenue'")


def _apply_per_series(
    points: DataFrame, key: Sequence[str], kernel: kernels.SeriesKernel, columns: str
) -> DataFrame:
    """Apply a kernel to each series, which has at most one point a day.

    Series travel to Python as one row each, thousands to a batch; a call per group would cost
    more than the kernel itself.
    """
    series = points.groupBy(*key).agg(
        F.collect_list(F.struct("date", "value")).alias("points")
    )
    schema = StructType([*series.select(*key).schema, *StructType.fromDDL(columns)])
    return series.mapInArrow(
        kernels.make_batch_function(kernel, to_arrow_schema(schema)), schema
    )


def clipped_baseline(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Each series' normal level and spread, found by removing outliers until none are left."""
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation can remove every value"
        )
    return _apply_per_series(
        filter_dated_values(readings),
        SERIES_KEY,
        partial(kernels.clip_outliers, sigmas=sigmas, tolerance=TOLERANCE),
        "round_count int, kept_count bigint, removed_count bigint, "
        "normal_mean double, normal_stddev double",
    )


def smoothed_revenue(
    readings: DataFrame, level_gain: float = 0.2, weekday_gain: float = 0.15
) -> DataFrame:
    """Each day's expected revenue, following the site's level and weekly rhythm up to then."""
    smoothed = _apply_per_series(
        reported_revenue(readings),
        ["site_id"],
        partial(
            kernels.smooth_by_weekday, level_gain=level_gain, weekday_gain=weekday_gain
        ),
        "date date, value double, expected double, smoothed_level double",
    )
    return smoothed.withColumnsRenamed(
        {"value": "revenue", "expected": "expected_revenue"}
    )


def segment_revenue_levels(
    readings: DataFrame, min_days: int = 28, max_cost_share: float = 0.8
) -> DataFrame:
    """Each site's revenue cut into stretches of steady level, none shorter than ``min_days``.

    A cut is made if it leaves less than ``max_cost_share`` of its stretch's squared error.
    """
    segments = _apply_per_series(
        reported_revenue(readings),
        ["site_id"],
        partial(kernels.split_levels, min_rows=min_days, max_cost_share=max_cost_share),
        "start_date date, end_date date, day_count int, mean double",
    )
    return segments.withColumnRenamed("mean", "mean_revenue")


def fit_trend_and_weekend(
    readings: DataFrame, period: Period, min_days: int = 28
) -> DataFrame:
    """The least-squares fit of ``intercept + daily_trend * day + weekend_effect`` per series.

    Weekends and weekdays are two parallel lines, each through its own means, so the common slope
    is that of the values centred within their kind of day. The error is summed from the residuals
    themselves, which stays accurate for a series that fits almost perfectly.
    """
    points = filter_dated_values(readings).where(period.contains())
    kind = Window.partitionBy(*SERIES_KEY, "weekend")
    series = Window.partitionBy(*SERIES_KEY)
    x, y = F.col("x"), F.col("y")
    fitted = (
        points.withColumns({"day": period.day_number(), "weekend": is_weekend()})
        .withColumns(
            {
                "x": F.col("day") - F.avg("day").over(kind),
                "y": F.col("value") - F.avg("value").over(kind),
            }
        )
        .withColumn(
            "slope", F.try_divide(F.sum(x * y).over(series), F.sum(x * x).over(series))
        )
    )
    weekday_line = F.expr("avg(value - slope * day) FILTER (WHERE NOT weekend)")
    weekend_line = F.expr("avg(value - slope * day) FILTER (WHERE weekend)")
    return (
        fitted.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("day_count"),
            weekday_line.alias("intercept"),
            F.max("slope").alias("daily_trend"),
            (weekend_line - weekday_line).alias("weekend_effect"),
            F.expr("sqrt(avg((y - slope * x) * (y - slope * x))) AS rmse"),
        )
        .where((F.col("day_count") >= min_days) & F.isnotnull("weekend_effect"))
    )


def lagged_correlations(
    readings: DataFrame,
    target: str = "revenue",
    max_lag_days: int = 3,
    min_pairs: int = 30,
) -> DataFrame:
    """Per site: how each other metric correlates with ``target`` 0 to ``max_lag_days`` later.

    The correlation is null if either side never changes.
    """
    others = [name for name in DAILY_METRICS if name != target]
    lags = range(max_lag_days + 1)
    later = [
        F.max(target).over(date_range_window(["site_id"], lag, lag)) for lag in lags
    ]
    named_values = ", ".join(f"'{name}', {name}" for name in others)
    pairs = (
        pivot_metrics(filter_dated_values(readings), DAILY_METRICS)
        .withColumn("later", F.array(*later))
        .selectExpr(
            "site_id",
            "later",
            f"stack({len(others)}, {named_values}) AS (metric_name, x)",
        )
        .selectExpr(*SERIES_KEY, "x", "posexplode(later) AS (lag_days, y)")
        .where("x IS NOT NULL AND y IS NOT NULL")
    )
    both_vary = F.expr("min(x) < max(x) AND min(y) < max(y)")
    pearson = F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    return (
        pairs.groupBy(*SERIES_KEY, "lag_days")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .where(F.col("pair_count") >= min_pairs)
    )
