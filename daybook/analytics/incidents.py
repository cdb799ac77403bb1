"""Relating the operations log to the business metrics.

One site or one day can hold a large part of the log. Every function here first reduces ``events``,
the clean event rows, to one row per site and day by partial aggregation, and only then joins it or
puts a window over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import (
    CHANGE_TYPES,
    DAILY_METRICS,
    INCIDENT_TYPE,
    METRIC_KEY,
    SERIES_KEY,
    SITE_DAY_KEY,
    UNKNOWN_TYPE,
)
from daybook.functions.arithmetic import positive_or_null
from daybook.operators.calendar import Period, date_range_window, month_start
from daybook.operators.readings import filter_dated_values

# Days counted from an incident: its normal period, and the time it is given to play out.
DAYS_BEFORE = range(-10, -1)
DAYS_DURING = range(0, 3)

# The event types that get a column of their own in the dense table.
LISTED_TYPES = (
    "deploy",
    "incident",
    "config_change",
    "scheduled_maintenance",
    UNKNOWN_TYPE,
)


def _filter_dated_events(events: DataFrame, *types: str) -> DataFrame:
    return events.filter(F.col("event_type").isin(*types) & F.isnotnull("date"))


def incident_days(events: DataFrame) -> DataFrame:
    """The sites and dates with at least one logged incident."""
    return _filter_dated_events(events, INCIDENT_TYPE).select(*SITE_DAY_KEY).distinct()


def with_last_change(site_days: DataFrame, events: DataFrame) -> DataFrame:
    """Add the site's latest deploy or configuration change on or before each row's date.

    This is an as-of join: changes and rows are merged into one timeline per site, along which the
    latest change is carried forward. Of several changes on one day the greatest id counts.
    """
    change = F.expr(
        "struct(event_id AS change_id, event_type AS change_type, date AS change_date)"
    )
    changes = (
        _filter_dated_events(events, *CHANGE_TYPES)
        .groupBy(*SITE_DAY_KEY)
        .agg(F.max(change).alias("_change"))
    )
    so_far = (
        Window.partitionBy("site_id")
        .orderBy("date", F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        site_days.unionByName(changes, allowMissingColumns=True)
        .withColumn("_latest", F.last("_change", ignorenulls=True).over(so_far))
        .filter("_change IS NULL")
        .select(*site_days.columns, "_latest.*")
        .withColumn("days_since", F.datediff("date", "change_date"))
    )


def compute_incident_impact(daily_metrics: DataFrame, events: DataFrame) -> DataFrame:
    """Each metric's mean during each incident, against its mean in the days before.

    Incident days are put on each series' timeline, where range windows look around them.
    """
    metric = F.explode(F.lit(list(DAILY_METRICS))).alias("metric_name")
    marks = incident_days(events).select(*SITE_DAY_KEY, metric)
    values = filter_dated_values(daily_metrics).select(*METRIC_KEY, "value")
    measures = []
    for name, days in (("before", DAYS_BEFORE), ("during", DAYS_DURING)):
        window = date_range_window(list(SERIES_KEY), days[0], days[-1])
        measures.append(F.count("value").over(window).cast("int").alias(f"{name}_days"))
        measures.append(F.avg("value").over(window).alias(f"{name}_mean"))
    return (
        values.unionByName(marks, allowMissingColumns=True)
        .select(
            "site_id",
            F.col("date").alias("incident_date"),
            "metric_name",
            "value",
            *measures,
        )
        .filter("value IS NULL")
        .drop("value")
        .filter("before_days > 0 AND during_days > 0")
        .withColumn(
            "ratio", F.col("during_mean") / positive_or_null(F.col("before_mean"))
        )
    )


def change_failure_rate(events: DataFrame) -> DataFrame:
    """Per site, month and kind of change: the share with an incident that day or the next."""
    types = (*CHANGE_TYPES, INCIDENT_TYPE)
    days = (
        _filter_dated_events(events, *types)
        .groupBy(*SITE_DAY_KEY)
        .agg(*[F.count_if(F.col("event_type") == name).alias(name) for name in types])
        .withColumn(
            "failed",
            F.sum(INCIDENT_TYPE).over(date_range_window(["site_id"], 0, 1)) > 0,
        )
    )
    return (
        days.unpivot(
            [*SITE_DAY_KEY, "failed"], list(CHANGE_TYPES), "event_type", "changes"
        )
        .filter("changes > 0")
        .groupBy("site_id", month_start().alias("month_start"), "event_type")
        .agg(
            F.sum("changes").alias("change_count"),
            F.expr("sum(if(failed, changes, 0)) AS failed_count"),
        )
        .withColumn("failure_rate", F.expr("failed_count / change_count"))
    )


def dense_event_counts(events: DataFrame, period: Period) -> DataFrame:
    """A row for every day of the period and site with events in it, a column per event type.

    Each day with events brings along the empty days up to the next one, so no grid of sites and
    days has to be built and joined.
    """
    event_type = F.col("event_type")
    count = F.col("event_count")
    belongs = {f"{name}_count": event_type == name for name in LISTED_TYPES}
    belongs["other_count"] = ~event_type.isin(*LISTED_TYPES)
    totals = [
        F.sum(F.when(condition, count)).alias(name)
        for name, condition in belongs.items()
    ]
    sparse = events.filter(period.contains()).groupBy(*SITE_DAY_KEY).agg(*totals)

    site = Window.partitionBy("site_id").orderBy("date")
    first = F.when(F.lag("date").over(site).isNull(), period.first).otherwise(
        F.col("date")
    )
    last = F.coalesce(F.date_sub(F.lead("date").over(site), 1), F.lit(period.last))
    days = sparse.withColumns({"first": first, "last": last}).withColumn(
        "day", F.explode(F.sequence("first", "last"))
    )
    return days.selectExpr(
        "site_id",
        "day AS date",
        *(f"coalesce(if(day = date, {name}, NULL), 0) AS {name}" for name in belongs),
    )
