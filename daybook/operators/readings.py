"""Clean all daily feeds together and convert them directly to long format.

A *reading* is a metric row before imputation: its value is null if the site reported none.
Cleaning the five feeds as one stacked DataFrame takes two shuffles in total: one by business key
for deduplication, and one by site.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.feeds import (
    DAILY_FEEDS,
    DAILY_MEASURES,
    MEAN_FILLED_METRICS,
    SERIES_KEY,
    SITE_DAY_KEY,
    Feed,
)
from daybook.operators.calendar import unbounded_date_window
from daybook.operators.reshape import union_all

_MEASURE_COLUMNS = [
    f"measure_{i}" for i in range(max(len(feed.measures) for feed in DAILY_FEEDS))
]

STACK_KEY = (*SITE_DAY_KEY, "source")
STACK_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "source": "string",
    "ingestion_date": "date",
    **dict.fromkeys(_MEASURE_COLUMNS, "double"),
}


def stack_feeds(
    typed_dfs: Mapping[Feed, DataFrame], carried: Sequence[str] = ("ingestion_date",)
) -> DataFrame:
    """Union typed daily feeds, mapping their measures by position to ``measure_<n>`` columns."""

    def align_schema(feed: Feed, df: DataFrame) -> DataFrame:
        measure_names = [measure.name for measure in feed.measures]
        column_pairs = zip_longest(measure_names, _MEASURE_COLUMNS, fillvalue="NULL")
        return df.selectExpr(
            *SITE_DAY_KEY,
            f"'{feed.source}' AS source",
            *carried,
            *(f"CAST({name} AS double) AS {alias}" for name, alias in column_pairs),
        )

    return union_all(align_schema(feed, df) for feed, df in typed_dfs.items())


def _metric_name_expr(position: int) -> str:
    feeds = [feed for feed in DAILY_FEEDS if position < len(feed.measures)]
    cases = (
        f"WHEN '{feed.source}' THEN '{feed.measures[position].metric}'"
        for feed in feeds
    )
    return f"CASE source {' '.join(cases)} END"


def unstack(stacked_df: DataFrame) -> DataFrame:
    """Unpivot each stacked row into one reading per measure."""
    pairs = ", ".join(
        f"{_metric_name_expr(i)}, {col}" for i, col in enumerate(_MEASURE_COLUMNS)
    )
    # Unlike unpivot, stack preserves the partitioning of its input.
    stack_expr = f"stack({len(_MEASURE_COLUMNS)}, {pairs}) AS (metric_name, value)"
    return stacked_df.selectExpr(*SITE_DAY_KEY, stack_expr).filter(
        "metric_name IS NOT NULL"
    )


def has_gap() -> Column:
    """Return whether a stacked row is missing a mean-imputed measure; null if its feed has none."""
    cases = []
    for feed in DAILY_FEEDS:
        column_measures = zip(_MEASURE_COLUMNS, feed.measures, strict=False)
        if null_checks := [
            f"{col} IS NULL"
            for col, m in column_measures
            if m.metric in MEAN_FILLED_METRICS
        ]:
            cases.append(f"WHEN '{feed.source}' THEN {' OR '.join(null_checks)}")
    return F.expr(f"CASE source {' '.join(cases)} END")


def imputed_value(series_mean: Column) -> Column:
    """Return the fill value for the row's metric: ``series_mean`` or its configured constant."""
    fill_expr = F.when(F.col("metric_name").isin(*MEAN_FILLED_METRICS), series_mean)
    constants = {
        m.metric: m.fill for m in DAILY_MEASURES if m.metric not in MEAN_FILLED_METRICS
    }
    for constant in sorted(set(constants.values())):
        metric_names = [
            metric for metric, fill in constants.items() if fill == constant
        ]
        fill_expr = fill_expr.when(
            F.col("metric_name").isin(*metric_names), float(constant)
        )
    return fill_expr


def impute_readings(readings_df: DataFrame) -> DataFrame:
    """Impute missing readings for publishing and flag them in ``was_missing``."""
    # Ordering by date is cheap here and lets downstream windows reuse the sort.
    filled_value = F.coalesce(
        "value", imputed_value(F.avg("value").over(unbounded_date_window(*SERIES_KEY)))
    )
    return readings_df.withColumns(
        {"was_missing": F.isnull("value"), "value": filled_value}
    )


def filter_dated_values(metrics_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and value. For readings, these are the reported values."""
    return metrics_df.filter("date IS NOT NULL AND value IS NOT NULL")
