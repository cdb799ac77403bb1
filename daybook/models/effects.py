"""Decompose revenue into company-wide day effects, site effects and site-specific residuals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.models.series import reported_revenue
from daybook.operators.calendar import Period
from daybook.sources.workspace import materialize

# The fit has converged when every day's mean log-revenue residual is within this tolerance.
_TOLERANCE = 1e-11


def site_and_day_effects(readings: DataFrame, period: Period) -> DataFrame:
    """Fit site and date fixed effects to log revenue by least squares.

    ``local_ratio`` is the residual ratio of actual to expected revenue. A site's effect is its mean
    residual after the day effects, so it can be eliminated by substitution. That leaves one
    equation per day for any number of sites; each pass over the sites exchanges one per-day vector.
    """
    point = F.struct(
        "date", period.day_number().alias("day"), F.col("value").alias("revenue")
    )
    site_series = materialize(
        reported_revenue(readings)
        .filter(period.contains() & (F.col("value") > 0))
        .groupBy("site_id")
        .agg(F.collect_list(point).alias("points")),
        "site-revenue",
    )
    effects = _to_sql_array(_solve_day_effects(site_series, period))
    residual_sum = (
        f"aggregate(points, 0D, (sum, p) -> sum + ln(p.revenue) - {effects}[p.day])"
    )
    return (
        site_series.selectExpr(
            "site_id", "points", f"{residual_sum} / size(points) AS site_effect"
        )
        .select("site_id", "site_effect", F.inline("points"))
        .selectExpr(
            "site_id",
            "date",
            "revenue",
            f"exp(site_effect + {effects}[day]) AS expected_revenue",
        )
        .withColumn("local_ratio", F.try_divide("revenue", "expected_revenue"))
    )


def _solve_day_effects(site_series: DataFrame, period: Period) -> np.ndarray:
    """Solve for the day effects by conjugate gradients, preconditioned by each day's site count.

    Site and day effects are only identified up to a constant; all solutions give the same fit.
    """
    residual, site_counts = _centred_sums(site_series, "ln(p.revenue)", period)
    preconditioner = 1 / np.maximum(site_counts, 1)
    effects = np.zeros(period.day_count)
    direction = residual * preconditioner
    error = residual @ direction
    while np.abs(residual * preconditioner).max() > _TOLERANCE:
        matvec, _ = _centred_sums(
            site_series, f"{_to_sql_array(direction)}[p.day]", period
        )
        step = error / (direction @ matvec)
        effects += step * direction
        residual = residual - step * matvec
        previous_error = error
        error = residual @ (residual * preconditioner)
        direction = residual * preconditioner + error / previous_error * direction
    return effects


def _centred_sums(site_series: DataFrame, expr: str, period: Period) -> np.ndarray:
    """Return daily sums of ``expr`` (SQL on point ``p``) minus its site mean, and point counts."""
    daily_totals = (
        site_series.selectExpr(
            f"transform(points, p -> (p.day AS day, {expr} AS value)) AS points"
        )
        .selectExpr(
            "points", "aggregate(points, 0D, (sum, p) -> sum + p.value) AS total"
        )
        .selectExpr("points", "total / size(points) AS mean")
        .select("mean", F.inline("points"))
        .groupBy("day")
        .agg(F.expr("sum(value - mean)"), F.count("*"))
    )
    sums = np.zeros((2, period.day_count))
    for day, *totals in daily_totals.collect():
        sums[:, day] = totals
    return sums


def _to_sql_array(vector: np.ndarray) -> str:
    return f"array({', '.join(f'{number!r}D' for number in vector.tolist())})"
