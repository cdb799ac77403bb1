"""Metric drop analysis: duration, revenue loss and coinciding changes in other metrics.

``drops`` always refers to the output of ``daybook.operators.baseline.find_drops``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import SALES, SERIES_KEY, SITE_DAY_KEY
from daybook.functions.arithmetic import TOLERANCE, positive_or_null
from daybook.operators.baseline import (
    DEFAULT_DROP_RULE,
    DropDetectionRule,
    find_drops,
    with_baseline,
)
from daybook.operators.calendar import month_start
from daybook.operators.reshape import unpivot_fact


def merge_drop_episodes(drops: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge drops on consecutive calendar days, so that one outage raises one alert per metric."""
    # Gaps and islands: date minus row number is constant across consecutive days.
    island_key = F.date_sub(
        "date", F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    )
    return (
        drops.withColumn("run", island_key)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min("value").alias("lowest_value"),
            F.expr("sum(baseline - value) AS shortfall"),
            *extra_aggs,
        )
        .drop("run")
    )


def find_recoveries(clean_sales: DataFrame) -> DataFrame:
    """Find the first day after each drop episode when revenue reaches its starting baseline.

    Imputed values do not count as a recovery. Each site has one row per day, so its reported days
    are small enough to collect into an array.
    """
    revenue_drops = find_drops(
        unpivot_fact(clean_sales, SALES).filter("metric_name = 'revenue'")
    )
    reported_days = F.expr(
        "collect_list(if(revenue_was_missing, NULL, (date, revenue))) AS days"
    )
    is_recovered = (
        f"day -> day.date > end_date AND day.revenue >= baseline - {TOLERANCE}"
    )
    return (
        merge_drop_episodes(
            revenue_drops, F.min_by("baseline", "date").alias("baseline")
        )
        .join(clean_sales.groupBy("site_id").agg(reported_days), "site_id")
        .withColumn("recovery", F.expr(f"array_min(filter(days, {is_recovered}))"))
        .selectExpr(
            "site_id",
            "start_date",
            "end_date",
            "baseline",
            "recovery.date AS recovery_date",
            "recovery.revenue AS recovery_revenue",
            "datediff(recovery.date, start_date) AS days_to_recover",
        )
    )


def top_losses_per_month(revenue_drops: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` drops per month across all sites, ranked by shortfall from baseline.

    Each task emits only its local top N per month, which avoids sorting an entire month.
    """
    losses = revenue_drops.select(
        month_start().alias("month_start"),
        *SITE_DAY_KEY,
        F.col("value").alias("revenue"),
        "baseline",
        F.expr("baseline - value AS shortfall"),
    )
    sort_cols = [F.round("shortfall", 4).desc(), "date", "site_id"]
    rank = F.row_number().over(Window.partitionBy("month_start").orderBy(*sort_cols))
    ranked = losses.select("month_start", rank.alias("loss_rank"), *losses.columns[1:])
    return ranked.filter(F.col("loss_rank") <= count)


def find_top_movers(
    daily_metrics: DataFrame,
    target: str = "revenue",
    count: int = 3,
    rule: DropDetectionRule = DEFAULT_DROP_RULE,
) -> DataFrame:
    """For each drop in ``target``, return the other metrics that deviate most from baseline that day.

    ``daily_metrics`` must include ``was_missing``. Imputed values contribute to later baselines but
    are excluded from the ranking.
    """
    value = F.col("value")
    baseline = F.col("baseline")
    is_target = F.col("metric_name") == target
    site_day_window = Window.partitionBy(*SITE_DAY_KEY)
    candidates = (
        with_baseline(daily_metrics, rule)
        .withColumn(
            "dropped",
            F.bool_or(is_target & rule.is_drop(value, baseline)).over(site_day_window),
        )
        .withColumn("ratio", value / positive_or_null(baseline))
        .filter(
            ~is_target & F.expr("dropped AND NOT was_missing AND ratio IS NOT NULL")
        )
    )
    deviation = F.round(F.abs(F.col("ratio") - 1), 9)
    rank = F.row_number().over(site_day_window.orderBy(deviation.desc(), "metric_name"))
    return candidates.select(
        *SITE_DAY_KEY,
        rank.alias("driver_rank"),
        "metric_name",
        "value",
        "baseline",
        "ratio",
    ).filter(F.col("driver_rank") <= count)
