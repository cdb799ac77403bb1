"""Unsupervised anomaly scoring of each day against its site's baseline."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import DAILY_METRICS, SITE_DAY_KEY
from daybook.operators.calendar import Period
from daybook.operators.reshape import pivot_metrics

LEVEL_RADIUS_DAYS = 14
# Log-scale residuals are clipped to this magnitude to limit one day's influence on the local level.
MAX_PULL = 0.5
# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745
# Floor on the scale estimate, allowing about 1% noise even in a near-constant series.
MIN_SPREAD = 0.01


def deviations(
    readings: DataFrame, metrics: Sequence[str] = DAILY_METRICS
) -> DataFrame:
    """Return one row per site and date with a robust z-score for each metric.

    The baseline is the site's weekday median plus the level of the surrounding four weeks, and the
    scale comes from the median absolute residual. Values are compared on a signed log scale, which
    stays finite for zero, negative and very large values. Unreported metrics are null.
    """
    rolling_window = (
        "PARTITION BY site_id ORDER BY date "
        f"RANGE BETWEEN {LEVEL_RADIUS_DAYS} PRECEDING AND {LEVEL_RADIUS_DAYS} FOLLOWING"
    )
    steps: list[Callable[[str], str]] = [
        lambda m: f"sign({m}) * log1p(abs({m}))",
        lambda m: f"{m} - median({m}) OVER (PARTITION BY site_id, weekday)",
        lambda m: f"{m} - avg(sign({m}) * least(abs({m}), {MAX_PULL})) OVER ({rolling_window})",
        lambda m: (
            f"{m} / greatest("
            f"median(abs({m})) OVER (PARTITION BY site_id) / {NORMAL_MAD}, {MIN_SPREAD})"
        ),
    ]
    daily = pivot_metrics(readings.filter("date IS NOT NULL"), metrics)
    daily = daily.withColumn("weekday", F.weekday("date"))
    for step in steps:
        daily = daily.selectExpr(
            *SITE_DAY_KEY, "weekday", *(f"{step(m)} AS {m}" for m in metrics)
        )
    return daily.drop("weekday")


def unusual_days(readings: DataFrame, period: Period) -> DataFrame:
    """Compute a daily anomaly score that is comparable across sites, or 0 if nothing was reported.

    The score is the mean negative log-likelihood (up to constants) of the reported metrics under a
    heavy-tailed distribution, so several metrics deviating together outweigh one extreme outlier.
    """
    reported_count = " + ".join(f"int({name} IS NOT NULL)" for name in DAILY_METRICS)
    total_nll = " + ".join(
        f"zeroifnull(log1p({name} * {name} / 4))" for name in DAILY_METRICS
    )
    return deviations(readings.filter(period.contains())).selectExpr(
        *SITE_DAY_KEY,
        f"{reported_count} AS reported_metrics",
        f"({total_nll}) / greatest({reported_count}, 1) AS score",
    )
