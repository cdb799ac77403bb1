"""Standard metric summaries: daily, by calendar period, by weekday and company-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import (
    DAILY_MEASURES,
    DAILY_METRICS,
    METRIC_KEY,
    SERIES_KEY,
    SITE_DAY_KEY,
)
from daybook.functions.arithmetic import positive_or_null
from daybook.operators.calendar import date_range_window
from daybook.operators.numbering import number_rows
from daybook.operators.readings import filter_dated_values
from daybook.operators.reshape import pivot_metrics

# Metrics that are averaged across sites; all others are summed.
RATE_METRICS = ("avg_response_time_ms", "error_rate_pct")


def ordered_series(metrics: DataFrame, metric_name: str) -> DataFrame:
    """Return one metric for all sites, numbered from 0 by date (nulls last) and then site."""
    series = metrics.filter(F.col("metric_name") == metric_name).select(
        "date", "site_id", "value"
    )
    return number_rows(series, ["date", "site_id"])


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Summarize the coverage and value range of each metric.

    Two distinct counts would expand the table threefold. Instead, each series is pre-aggregated
    and its totals are kept only on the first exploded date. A series has at most one row per day.
    """
    totals_sql = "count(*) n, count(value) known, min(value) low, max(value) high, sum(value) total"
    series_stats = metrics.groupBy(*SERIES_KEY).agg(
        F.expr(f"struct({totals_sql}) AS totals"), F.collect_list("date").alias("dates")
    )
    exploded = series_stats.selectExpr(
        "metric_name", "totals", "posexplode_outer(dates) AS (place, date)"
    )
    return (
        exploded.withColumn("totals", F.expr("if(place > 0, NULL, totals)"))
        .groupBy("metric_name")
        .agg(
            F.sum("totals.n").alias("row_count"),
            F.expr("sum(totals.n - totals.known) AS null_values"),
            F.count("totals").alias("site_count"),
            F.count_distinct("date").alias("date_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("totals.low").alias("min_value"),
            F.max("totals.high").alias("max_value"),
            F.try_divide(F.sum("totals.total"), F.sum("totals.known")).alias(
                "mean_value"
            ),
        )
    )


def build_scorecard(daily_metrics: DataFrame) -> DataFrame:
    """Pivot the daily measures to one row per site and day, and add three derived ratios."""
    measure_exprs = [
        f"CAST({m.metric} AS {m.sql_type}) AS {m.name}" for m in DAILY_MEASURES
    ]
    return (
        pivot_metrics(daily_metrics.filter("date IS NOT NULL"), DAILY_METRICS)
        .selectExpr(*SITE_DAY_KEY, *measure_exprs)
        .withColumns(
            {
                "conversion_rate": F.try_divide("orders", "visits"),
                "order_value": F.try_divide("revenue", "orders"),
                "cost_per_new_customer": F.try_divide("spend", "new_customers"),
            }
        )
    )


def company_totals(metrics: DataFrame) -> DataFrame:
    """Aggregate across sites per day and metric, averaging rates and summing all other metrics."""
    is_rate = F.col("metric_name").isin(*RATE_METRICS)
    return (
        filter_dated_values(metrics)
        .groupBy("date", "metric_name")
        .agg(
            F.when(is_rate, F.avg("value")).otherwise(F.sum("value")).alias("value"),
            F.count("*").alias("site_count"),
        )
    )


def calendar_rollup(metrics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up each series by month, quarter and year using the calendar dimension.

    Quarters and years are derived from monthly totals, so each daily row is aggregated only once.
    """
    date_to_month = calendar.selectExpr(
        "date", "make_date(year, month, 1) AS month_start"
    )
    monthly_stats = (
        filter_dated_values(metrics)
        .join(date_to_month, "date")
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            F.count("*").alias("days"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    return (
        monthly_stats.withColumn(
            "period_type", F.explode(F.lit(["month", "quarter", "year"]))
        )
        .groupBy(
            *SERIES_KEY,
            "period_type",
            F.expr("trunc(month_start, period_type) AS period_start"),
        )
        .agg(
            F.sum("days").alias("day_count"),
            F.sum("total").alias("total_value"),
            (F.sum("total") / F.sum("days")).alias("mean_value"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
        )
    )


def weekday_profile(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each series' mean per weekday and its ratio to the series' overall mean."""
    weekday_cols = ["day_of_week", "day_name", "is_weekend"]
    weekday_stats = (
        filter_dated_values(readings)
        .join(calendar.select("date", *weekday_cols), "date")
        .groupBy(*SERIES_KEY, *weekday_cols)
        .agg(
            F.count("*").alias("day_count"),
            F.avg("value").alias("mean_value"),
            F.sum("value").alias("total"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    overall_mean = F.sum("total").over(series_window) / F.sum("day_count").over(
        series_window
    )
    weekday_index = F.col("mean_value") / positive_or_null(overall_mean)
    return weekday_stats.withColumn("weekday_index", weekday_index).drop("total")


def rolling(metrics: DataFrame) -> DataFrame:
    """Compute moving averages over 7 and 28 calendar days, and the week-over-week ratio."""
    week_ago_value = F.max("value").over(date_range_window(SERIES_KEY, -7, -7))
    return (
        filter_dated_values(metrics)
        .select(
            *METRIC_KEY,
            "value",
            F.avg("value").over(date_range_window(SERIES_KEY, -6, 0)).alias("mean_7d"),
            F.avg("value")
            .over(date_range_window(SERIES_KEY, -27, 0))
            .alias("mean_28d"),
            week_ago_value.alias("week_ago_value"),
        )
        .withColumn("week_ratio", F.try_divide("value", "week_ago_value"))
    )


def cumulative_customer_growth(customers: DataFrame) -> DataFrame:
    """Compute each site's cumulative net customer growth and drawdown from its running peak."""
    cumulative_window = (
        Window.partitionBy("site_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        customers.filter("date IS NOT NULL")
        .selectExpr(
            *SITE_DAY_KEY,
            "CAST(new_customers AS bigint) - churned_customers AS net_change",
        )
        .withColumn("running_net", F.sum("net_change").over(cumulative_window))
        .withColumn(
            "below_peak",
            F.max("running_net").over(cumulative_window) - F.col("running_net"),
        )
    )
