"""Read-only audit of an entire lake, from the raw layer to the metrics table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import FEEDS
from daybook.operators.calendar import REPORTING_YEAR, Period
from daybook.operators.reshape import union_all
from daybook.quality import file_checks, layer_checks
from daybook.quality.outage_check import check_published_dip
from daybook.session import map_concurrently
from daybook.sources.folders import Folder
from daybook.sources.lake import Lake
from daybook.sources.stages import Published
from daybook.sources.tables import IncompleteTableError

_EVENT_CHECKS = ["ids_unique", "none_lost", "repeats_removed"]


def audit_lake(
    lake: Lake, run_date: dt.date, calendar: Period = REPORTING_YEAR
) -> DataFrame:
    """Return one row per check with its ``suite``, JSON ``details`` and ``passed`` flag.

    A suite that depends on a missing or incomplete table returns one failed check naming the table.
    """
    suites: dict[str, Callable[[], DataFrame]] = {
        "raw": lambda: check_raw_run(lake, run_date),
        "bronze": lambda: layer_checks.check_bronze(lake),
        "silver": lambda: layer_checks.check_silver(lake),
        "gold": lambda: layer_checks.check_gold(lake, calendar),
        "events": lambda: layer_checks.check_events_kept(lake).unpivot(
            [], _EVENT_CHECKS, "check_name", "passed"
        ),
        "outage": lambda: check_published_dip(Published(lake)),
    }

    def run_suite(suite: str) -> DataFrame:
        try:
            checks = suites[suite]()
        except IncompleteTableError as error:
            failure_columns = F.lit(str(error)).alias("error"), F.lit(False).alias(
                "passed"
            )
            checks = lake.spark.range(1).select(*failure_columns)
        details = F.to_json(F.struct(*checks.drop("passed").columns))
        return checks.select(
            F.lit(suite).alias("suite"), details.alias("details"), "passed"
        )

    return union_all(map_concurrently(lake.spark, run_suite, suites))


def summarize(checks: DataFrame) -> DataFrame:
    """Return the check count, failure count and overall result for each audit suite."""
    return checks.groupBy("suite").agg(
        F.count("passed").alias("check_count"),
        F.expr("count_if(NOT passed) AS failed_count"),
        F.expr("count_if(NOT passed) = 0 AS passed"),
    )


def check_raw_run(lake: Lake, run_date: dt.date) -> DataFrame:
    """Check that each source has raw CSV for the run, as landed rows or original site files."""
    result_rows = []
    for feed in FEEDS:
        raw_table = lake.raw(feed, run_date)
        partition_path = (
            f"{lake.raw_files.path}/source={feed.source}/run_date={run_date}"
        )
        has_rows = raw_table.is_complete() and raw_table.folder.first_visible_name()
        has_data = bool(
            has_rows or Folder(lake.spark, partition_path).first_visible_name()
        )
        result_rows.append(f"('{feed.source}', {has_data})")
    return lake.spark.sql(
        f"SELECT * FROM VALUES {', '.join(result_rows)} AS raw(source, passed)"
    )


def check_raw_area(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Classify the expected file for each run, site and source as stored, lost or not delivered."""
    join_keys = ["run_date", "site_id", "source"]
    size = F.octet_length("content").cast("bigint").alias("size_bytes")
    stored_df = lake.raw_files.read_or_empty().select(
        *join_keys, size, F.lit("stored").alias("status")
    )
    missing_status = F.when(F.col("deliveries") > 0, "lost").otherwise("not_delivered")
    status = F.coalesce("status", missing_status).alias("status")
    expected_df = file_checks.check_landing(deliveries).join(
        stored_df, join_keys, "left"
    )
    return expected_df.select(
        *join_keys, status, "size_bytes", F.isnotnull("status").alias("passed")
    )
