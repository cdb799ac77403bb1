"""Classify incident days from business metrics alone, using logged incidents as labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.analytics.incidents import incident_days
from daybook.feeds import SITE_DAY_KEY
from daybook.functions.arithmetic import sum_columns, clamp
from daybook.operators.calendar import Period, date_range_window
from daybook.operators.reshape import pivot_metrics
from daybook.sources.workspace import materialize

HISTORY_DAYS = 28
STRAIN_METRICS = ("avg_response_time_ms", "error_rate_pct")
DEMAND_METRICS = ("orders", "revenue", "traffic_visits", "traffic_unique_visitors")


class FeatureGrid(NamedTuple):
    """Binning range and bin width for a feature, and the default used for nulls."""

    low: float
    high: float
    step: float
    unknown: float


# All features are natural logs, of either a ratio to the site's recent history or its daily visits.
FEATURES = {
    "strain": FeatureGrid(-0.2, 1.0, 0.04, unknown=0.0),
    "demand": FeatureGrid(-0.5, 0.2, 0.025, unknown=0.0),
    "size": FeatureGrid(4.0, 14.0, 0.5, unknown=9.0),
}


def _mean_ignoring_nulls(values: Sequence[Column]) -> Column:
    non_null_count = sum_columns(value.isNotNull().cast("int") for value in values)
    return F.try_divide(sum_columns(map(F.zeroifnull, values)), non_null_count)


def build_day_features(readings: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` as integer bins per site and date, without using future data."""
    metrics = (*STRAIN_METRICS, *DEMAND_METRICS)
    log_metrics = pivot_metrics(readings, metrics).withColumns(
        {"weekday": F.weekday("date"), **{name: F.ln(name) for name in metrics}}
    )
    trailing_window = date_range_window(["site_id"], -HISTORY_DAYS, -1)
    weekday_window = date_range_window(["site_id", "weekday"], -HISTORY_DAYS, -1)
    features = log_metrics.withColumns(
        {
            "size": F.avg("traffic_visits").over(trailing_window),
            **{
                name: F.col(name) - F.avg(name).over(trailing_window)
                for name in STRAIN_METRICS
            },
            **{
                name: F.col(name) - F.avg(name).over(weekday_window)
                for name in DEMAND_METRICS
            },
        }
    ).withColumns(
        {
            "strain": _mean_ignoring_nulls([F.col(name) for name in STRAIN_METRICS]),
            "demand": _mean_ignoring_nulls([F.col(name) for name in DEMAND_METRICS]),
        }
    )

    def to_bin(name: str, grid: FeatureGrid) -> Column:
        value = F.coalesce(clamp(F.col(name), grid.low, grid.high), F.lit(grid.unknown))
        return F.rint(value / grid.step).cast("int").alias(name)

    return features.select(
        *SITE_DAY_KEY, *(to_bin(name, grid) for name, grid in FEATURES.items())
    )


def score_incident_days(
    readings: DataFrame, events: DataFrame, period: Period, test_start: dt.date
) -> DataFrame:
    """Learn from the period's days before ``test_from``, and score the rest between 0 and 1."""
    labels = incident_days(events).withColumn("is_incident", F.lit(True))
    features = build_day_features(readings.filter(period.contains()))
    labelled = features.join(labels, list(SITE_DAY_KEY), "left").fillna(
        {"is_incident": False}
    )
    examples = materialize(labelled, "incident-examples")
    score = _fit_logistic_regression(examples.filter(F.col("date") < test_start))
    return examples.filter(F.col("date") >= test_start).select(
        *SITE_DAY_KEY, "is_incident", score.alias("score")
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Examples are counted per combination of feature bins and label in one pass, and the counts are
    used as sample weights, giving under 40,000 rows for any input size. The rows hold integers in
    a fixed order, so the fit doesn't depend on how the input is partitioned.
    """
    group_cols = [*FEATURES, "is_incident"]
    counts = (
        train_df.groupBy(*group_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*group_cols)
    )
    counts = counts.withColumn("label", F.col("is_incident").cast("double")).persist()
    try:
        classes = [label for (label,) in counts.select("label").distinct().collect()]
        if len(classes) < 2:
            return F.lit(classes[0] if classes else 0.0)
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(counts)
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
            vectors
        )
    finally:
        counts.unpersist()
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    margin = model.intercept + sum_columns(
        F.col(name) * weight for name, weight in weights
    )
    return 1 / (1 + F.exp(-margin))
