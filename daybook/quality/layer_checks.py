"""Data quality checks for the stored bronze, silver and gold tables. Each table is scanned once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from daybook.feeds import FEEDS, OPS_EVENTS, Feed
from daybook.functions.arithmetic import sum_columns
from daybook.operators.calendar import REPORTING_YEAR, Period
from daybook.operators.reshape import to_long_table, union_all
from daybook.session import map_concurrently
from daybook.sources.lake import METRIC_SCHEMA, Lake
from daybook.sources.tables import JobReport, ParquetTable, Schema

# The nine daily metrics plus at least one event type.
MIN_METRIC_COUNT = 10
# Floating-point tolerance for comparing sums, relative to the sum of absolute values.
SUM_TOLERANCE = 1e-9

_MEASURES = {"value"} | {measure.name for feed in FEEDS for measure in feed.measures}


def _struct(**fields: object) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _check_equals(name: str, observed: Column | int, expected: int) -> Column:
    observed = F.zeroifnull(F.lit(observed)).cast("bigint")
    return _struct(check_name=name, observed=observed, passed=observed == expected)


def _check_at_least(name: str, observed: Column, minimum: int) -> Column:
    observed = F.zeroifnull(observed)
    return _struct(check_name=name, observed=observed, passed=observed >= minimum)


def _run_checks(df: DataFrame, checks: Sequence[Column], **labels: str) -> DataFrame:
    """Return one labelled row per check. Checks are structs of aggregates and run in one pass."""
    results = df.agg(
        _struct(**labels).alias("labels"), F.array(*checks).alias("results")
    )
    return results.select("labels.*", F.inline("results"))


def _column_or_null(df: DataFrame, name: str) -> Column:
    """Return the column, or null if it is missing, so that the check fails instead of the job."""
    return F.col(name) if name in df.columns else F.lit(None)


def check_bronze(lake: Lake) -> DataFrame:
    """Check that each bronze table is non-empty and each value column has its declared type."""

    def check_column(df: DataFrame, name: str, sql_type: str) -> Column:
        expected = DataType.fromDDL(sql_type).typeName()
        actual = df.schema[name].dataType.typeName() if name in df.columns else "absent"
        return _struct(
            column_name=name,
            expected_type=expected,
            actual_type=actual,
            row_count=F.count("*"),
            null_count=F.count_if(_column_or_null(df, name).isNull()),
            passed=(F.count("*") > 0) & (actual == expected),
        )

    def check_table(feed: Feed) -> DataFrame:
        df = lake.bronze(feed).read_as_stored()
        checks = [
            check_column(df, name, feed.typed_schema[name]) for name in feed.fills
        ]
        return _run_checks(df, checks, source=feed.source)

    return union_all(map_concurrently(lake.spark, check_table, FEEDS))


def check_silver(lake: Lake) -> DataFrame:
    """Check each source has rows, unique keys, no ingestion date and no nulls after imputation."""

    def check_table(feed: Feed) -> DataFrame:
        df = lake.silver(feed).read_as_stored()
        null_counts = [
            F.count_if(_column_or_null(df, n).isNull()).alias(n) for n in feed.fills
        ]
        counts_by_key = df.groupBy(*feed.key).agg(
            F.count("*").alias("rows"), *null_counts
        )
        checks = [
            _check_at_least("non_empty", F.sum("rows"), 1),
            _check_equals("no_ingestion_date", df.columns.count("ingestion_date"), 0),
            _check_equals("unique_key", F.sum("rows") - F.count("*"), 0),
            *(_check_equals(f"no_null_{name}", F.sum(name), 0) for name in feed.fills),
        ]
        return _run_checks(counts_by_key, checks, source=feed.source)

    return union_all(map_concurrently(lake.spark, check_table, FEEDS))


def check_gold(lake: Lake, calendar: Period = REPORTING_YEAR) -> DataFrame:
    """Check dimension and fact row counts, and the metrics table's columns and metric count."""
    metrics = lake.metrics.read_as_stored()
    metric_count = F.count_distinct(_column_or_null(metrics, "metric_name"))
    calendar_checks = [_check_equals("row_count", F.count("*"), calendar.day_count)]
    fact_checks = [_check_at_least("non_empty", F.count("*"), 1)]
    metric_checks = [
        _check_equals("columns", len(set(metrics.columns) ^ set(METRIC_SCHEMA)), 0),
        _check_at_least("metric_count", metric_count, MIN_METRIC_COUNT),
    ]
    return union_all(
        [
            _run_checks(lake.calendar.read(), calendar_checks, table_name="dim_date"),
            *(
                _run_checks(lake.fact(f).read(), fact_checks, table_name=f.fact)
                for f in FEEDS
            ),
            _run_checks(metrics, metric_checks, table_name="fact_metric_daily"),
        ]
    )


def check_events_kept(lake: Lake) -> DataFrame:
    """Return one row reporting whether every bronze event id appears in silver exactly once.

    Both tables are unioned and counted per id in one aggregation. This avoids a skewed join, which
    would send every row of a heavily duplicated id to one task.
    """
    bronze = (
        lake.bronze(OPS_EVENTS)
        .read()
        .selectExpr("event_id", "1 AS bronze", "0 AS silver")
    )
    silver = (
        lake.silver(OPS_EVENTS)
        .read()
        .selectExpr("event_id", "0 AS bronze", "1 AS silver")
    )
    counts_by_id = (
        bronze.unionByName(silver)
        .groupBy("event_id")
        .agg(F.sum("bronze").alias("bronze"), F.sum("silver").alias("silver"))
    )
    return counts_by_id.selectExpr(
        "coalesce(sum(bronze), 0) AS bronze_rows",
        "count_if(bronze > 0) AS bronze_ids",
        "coalesce(sum(silver), 0) AS silver_rows",
        "count_if(silver > 0) AS silver_ids",
        "count_if(silver = 0) AS lost_ids",
    ).selectExpr(
        "*",
        "silver_rows = silver_ids AS ids_unique",
        "lost_ids = 0 AND silver_rows = bronze_ids AS none_lost",
        "silver_rows < bronze_rows AS repeats_removed",
    )


def check_metric_totals(lake: Lake) -> DataFrame:
    """Reconcile each metric's total in the metrics table against silver.

    The totals differ if silver has ingested late events and gold has not been rebuilt since.
    """
    silver = to_long_table({feed: lake.silver(feed).read() for feed in FEEDS})
    layer_dfs = [
        silver.select("metric_name", F.col("value").alias("silver")),
        lake.metrics.read().select("metric_name", F.col("value").alias("published")),
    ]
    totals = (
        union_all(layer_dfs, fill_absent_columns=True)
        .groupBy("metric_name")
        .agg(
            F.sum("silver").alias("silver_total"),
            F.sum("published").alias("published_total"),
            (F.sum(F.abs("silver")) * SUM_TOLERANCE).alias("noise"),
        )
    )
    within_tolerance = F.abs(F.col("silver_total") - F.col("published_total")) <= F.col(
        "noise"
    )
    both_null = F.isnull("silver_total") & F.isnull("published_total")
    return totals.withColumn("passed", F.coalesce(within_tolerance, both_null)).drop(
        "noise"
    )


def with_control_totals(lake: Lake) -> Lake:
    """Return a copy of the lake whose jobs report control totals for the tables they write."""

    def build_aggregates(schema: Schema) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            # Observed metrics don't support distinct counts. The set holds one entry per day.
            F.size(F.collect_set("date")).alias("date_count"),
            F.sum(_row_total(schema)).alias("measure_total"),
        ]

    return replace(lake, totals=build_aggregates)


def compute_control_totals(
    lake: Lake, job_reports: Mapping[str, JobReport] | None = None
) -> DataFrame:
    """Return each table's row count, distinct date count and measure total, for comparing runs.

    ``job_reports`` holds the reports of the run that just finished, keyed by table name. Only
    tables without reported totals are scanned.
    """
    tables = [lake.calendar, lake.metrics]
    for feed in FEEDS:
        tables += [lake.bronze(feed), lake.silver(feed), lake.fact(feed)]
    reported_totals = {
        name: job.totals for name, job in (job_reports or {}).items() if job.totals
    }
    totals_dfs = []
    if reported_totals:
        rows = F.array(
            *(_struct(name=name, **totals) for name, totals in reported_totals.items())
        )
        totals_dfs.append(lake.spark.range(1, numPartitions=1).select(F.inline(rows)))
    if tables_to_scan := [
        table for table in tables if lake.name_of(table) not in reported_totals
    ]:
        totals_dfs.append(_compute_stored_totals(lake, tables_to_scan))
    return union_all(totals_dfs).selectExpr(
        "split_part(name, '/', 1) AS layer",
        "split_part(name, '/', 2) AS table_name",
        "CAST(row_count AS bigint) AS row_count",
        "CAST(date_count AS bigint) AS date_count",
        "CAST(measure_total AS double) AS measure_total",
    )


def _row_total(schema: Schema) -> Column:
    """Return the sum of a row's non-null measures, or null if there are none."""
    values = [F.col(column).cast("double") for column in schema if column in _MEASURES]
    values = values or [F.lit(None).cast("double")]
    return F.when(
        F.coalesce(*values).isNotNull(), sum_columns(map(F.zeroifnull, values))
    )


def _compute_stored_totals(lake: Lake, tables: Sequence[ParquetTable]) -> DataFrame:
    def read_row_totals(table: ParquetTable) -> DataFrame:
        name = F.lit(lake.name_of(table)).alias("name")
        total = _row_total(table.schema)
        return table.read().select(
            name, "date", total.alias("total"), F.lit(True).alias("stored")
        )

    # A placeholder row per table keeps empty tables in the report without affecting the totals.
    table_names = F.lit([lake.name_of(table) for table in tables])
    placeholders = lake.spark.range(1).select(F.explode(table_names).alias("name"))
    return (
        union_all(map_concurrently(lake.spark, read_row_totals, tables))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.count("stored").alias("row_count"),
            F.count_distinct("date").alias("date_count"),
            F.sum("total").alias("measure_total"),
        )
    )
