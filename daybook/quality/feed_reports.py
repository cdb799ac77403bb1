"""Feed quality reports on late, duplicate, incomplete and missing data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import ALLOWED_DELAY_DAYS, OPS_EVENTS, SERIES_KEY, SITE_DAY_KEY, Feed
from daybook.operators.calendar import Period
from daybook.operators.gaps import find_gaps, find_contiguous_ranges
from daybook.operators.numbering import EVENT_ID_DIGITS, EVENT_ID_PREFIX
from daybook.operators.readings import STACK_KEY
from daybook.operators.reshape import union_by_source, union_all

_MAX_ID_DIGITS = 18
_EVENT_ID_PATTERN = rf"\A{EVENT_ID_PREFIX}\d{{{EVENT_ID_DIGITS},{_MAX_ID_DIGITS}}}\z"


def report_lateness(typed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row count and cumulative share of rows by source and ingestion delay in days."""
    delays = (
        union_by_source(typed_dfs, "date", "ingestion_date")
        .groupBy("source", F.datediff("ingestion_date", "date").alias("delay_days"))
        .agg(F.count("*").alias("row_count"))
    )
    window = Window.partitionBy("source")
    dated_count = F.sum(F.when(F.isnotnull("delay_days"), F.col("row_count")))
    share = dated_count.over(
        window.orderBy(F.asc_nulls_first("delay_days"))
    ) / dated_count.over(window)
    return delays.withColumn("cumulative_share", share)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once. ``variants`` above 1 indicates conflicting duplicates.

    Rows are pre-aggregated per variant to spread a skewed key across tasks. Only ingestion dates
    are collected into sets, so set size is bounded by the number of calendar days.
    """
    variants = df.groupBy(*df.drop("ingestion_date").columns).agg(
        F.count("*").alias("copies"), F.collect_set("ingestion_date").alias("arrivals")
    )
    arrivals = variants.select(
        *key, "copies", F.posexplode_outer("arrivals").alias("n", "arrival")
    )
    is_first_in_variant = F.zeroifnull("n") == 0
    return (
        arrivals.groupBy(*key)
        .agg(
            F.sum(F.when(is_first_in_variant, F.col("copies"))).alias("row_count"),
            F.size(F.collect_set("arrival")).cast("bigint").alias("arrival_dates"),
            F.count_if(is_first_in_variant).alias("variants"),
        )
        .filter("row_count > 1")
    )


def report_duplicates(daily_df: DataFrame, events: DataFrame) -> DataFrame:
    """Combine the ``find_duplicate_keys`` results for the unioned daily feeds and typed events.

    Columns that are not in a feed's key are null.
    """
    daily_duplicates = find_duplicate_keys(daily_df, STACK_KEY)
    event_duplicates = find_duplicate_keys(events, OPS_EVENTS.key).withColumn(
        "source", F.lit(OPS_EVENTS.source)
    )
    return daily_duplicates.unionByName(
        event_duplicates, allowMissingColumns=True
    ).select(
        "source",
        *SITE_DAY_KEY,
        *OPS_EVENTS.key,
        "row_count",
        "arrival_dates",
        "variants",
    )


def infer_as_of_date(typed_dfs: Mapping[Feed, DataFrame]) -> dt.date:
    """Infer the as-of date as the 75th percentile of the latest date per site and source.

    This is robust to future-dated outliers in a few feeds and to up to 75% of feeds being stale.
    """
    site_feeds = (
        union_by_source(typed_dfs, *SITE_DAY_KEY)
        .filter("date IS NOT NULL")
        .groupBy("site_id", "source")
    )
    latest_date_counts = sorted(
        site_feeds.agg(F.max("date").alias("date")).groupBy("date").count().collect()
    )
    remaining = 0.75 * sum(count for _, count in latest_date_counts)
    for day, count in latest_date_counts:
        if (remaining := remaining - count) <= 0:
            return day
    return dt.date.max


def report_freshness(
    typed_dfs: Mapping[Feed, DataFrame],
    as_of: dt.date,
    allowed_delay_days: int = ALLOWED_DELAY_DAYS,
) -> DataFrame:
    """Return the latest date up to ``as_of`` and a staleness flag for each site and source.

    A site in any feed is expected in all of them. A feed it never sent is stale, with a null date.
    """
    as_of_date = F.lit(as_of.isoformat()).cast("date")

    def get_last_date(feed: Feed) -> Column:
        in_scope = (F.col("source") == feed.source) & (F.col("date") <= as_of_date)
        return F.max(F.when(in_scope, F.col("date"))).alias(feed.source)

    return (
        union_by_source(typed_dfs, *SITE_DAY_KEY)
        .groupBy("site_id")
        .agg(*map(get_last_date, typed_dfs))
        .unpivot("site_id", [feed.source for feed in typed_dfs], "source", "last_date")
        .withColumn("days_behind", F.datediff(as_of_date, "last_date"))
        .withColumn(
            "is_stale",
            F.isnull("last_date") | (F.col("days_behind") > allowed_delay_days),
        )
    )


def report_imputation(daily_metrics: DataFrame) -> DataFrame:
    """Count imputed values and sum reported and imputed values for each site and metric."""
    was_missing = F.col("was_missing")
    value = F.col("value")
    return daily_metrics.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(was_missing).alias("missing_count"),
        (F.count_if(was_missing) / F.count("*")).alias("missing_share"),
        F.zeroifnull(F.sum(F.when(~was_missing, value))).alias("reported_total"),
        F.zeroifnull(F.sum(F.when(was_missing, value))).alias("filled_total"),
    )


def missing_days(typed_dfs: Mapping[Feed, DataFrame], period: Period) -> DataFrame:
    """Return contiguous ranges of missing dates between reported dates, per site and source."""
    reported_days = union_by_source(typed_dfs, *SITE_DAY_KEY).filter(period.contains())
    gaps = find_gaps(
        reported_days,
        period.day_number(),
        period.day_count,
        within=["site_id", "source"],
    )
    return gaps.select(
        "source",
        "site_id",
        F.date_add(F.lit(period.first), "first_missing").alias("gap_start"),
        F.date_add(F.lit(period.first), "last_missing").alias("gap_end"),
        F.col("missing_count").alias("missing_days"),
    )


def find_event_id_gaps(events: DataFrame) -> DataFrame:
    """Return contiguous ranges of missing sequence numbers between received event ids.

    All sites share one sequence. Ids that don't match the expected format are ignored.
    """
    sequence_number = F.substr("event_id", F.lit(len(EVENT_ID_PREFIX) + 1)).try_cast(
        "bigint"
    )
    valid_events = events.filter(F.col("event_id").rlike(_EVENT_ID_PATTERN))
    return find_gaps(valid_events, sequence_number, greatest=10**_MAX_ID_DIGITS - 1)


def report_completeness(
    typed_dfs: Mapping[Feed, DataFrame], period: Period
) -> DataFrame:
    """Count the active sites that reported on time, late or not at all, per source and day.

    A site is active from its first to its last date in any feed. Site states are represented as
    date ranges, and sites with the same range are aggregated before it is exploded into days.
    """
    df = union_by_source(typed_dfs, *SITE_DAY_KEY, "ingestion_date").filter(
        period.contains()
    )
    states = F.expr(
        "if(ingestion_date <= date, array('reporting', 'on_time'), array('reporting'))"
    )
    state_ranges = find_contiguous_ranges(
        df.withColumn("state", F.explode(states)),
        period.day_number(),
        within=["site_id", "source", "state"],
    )
    active_ranges = state_ranges.groupBy("site_id").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.lit("active").alias("state"),
    )
    # A full-period range with a null state ensures that every day appears in the output.
    all_days = df.sparkSession.range(1).selectExpr(
        "0 AS low", f"{period.day_count - 1} AS high"
    )
    expected_ranges = union_all(
        [active_ranges, all_days], fill_absent_columns=True
    ).withColumn("source", F.explode(F.lit([feed.source for feed in typed_dfs])))

    def count_sites(state: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("state") == state, F.col("count"))))

    return (
        state_ranges.unionByName(expected_ranges)
        .groupBy("source", "state", "low", "high")
        .count()
        .withColumn("day", F.explode(F.sequence("low", "high")))
        .groupBy("source", F.date_add(F.lit(period.first), "day").alias("date"))
        .agg(
            count_sites("active").alias("active_sites"),
            count_sites("on_time").alias("on_time_sites"),
            (count_sites("reporting") - count_sites("on_time")).alias("late_sites"),
            (count_sites("active") - count_sites("reporting")).alias("absent_sites"),
        )
    )


def count_outside_calendar(metrics: DataFrame, calendar: Period) -> DataFrame:
    """Count the rows that a join with the date dimension would drop, per metric and date.

    Unlike an anti-join, the filter is pushed down to the scans of daily feeds and stored tables.
    """
    return (
        metrics.filter(F.isnull("date") | ~calendar.contains())
        .groupBy("metric_name", "date")
        .agg(F.count("*").alias("row_count"), F.min("site_id").alias("first_site_id"))
    )
