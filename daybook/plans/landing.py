"""Ingestion jobs for feeds delivered as one full CSV snapshot per site, source and run."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import Feed
from daybook.operators.deliveries import (
    has_expected_header,
    get_latest_deliveries,
    filter_loadable_files,
    records,
    with_header_status,
)
from daybook.sources.lake import Lake
from daybook.sources.tables import JobReport, ParquetTable, to_ddl
from daybook.sources.workspace import materialize

log = logging.getLogger(__name__)

REJECTED_FILE_SCHEMA = {
    "file_id": "bigint",
    "site_id": "bigint",
    "run_date": "date",
    "file_name": "string",
    "status": "string",
    "missing_columns": "string",
}


def list_run_dates(deliveries: DataFrame) -> list[dt.date]:
    """Return the distinct run dates in ascending order. There is at most one run per day."""
    return sorted(
        run_date for (run_date,) in deliveries.select("run_date").distinct().collect()
    )


def land_files(lake: Lake, deliveries: DataFrame, run_dates: Sequence[dt.date]) -> int:
    """Store the files for ``run_dates`` unchanged, keeping the latest delivery of each.

    Landing a run again overwrites its files without affecting other runs.
    """
    run_filter = F.col("run_date").isin(list(run_dates))
    return lake.raw_files.replace_where(get_latest_deliveries(deliveries), run_filter)


def upsert_files(lake: Lake, deliveries: DataFrame) -> int:
    """Upsert the files unchanged into the raw layer, keyed by site, source and run date.

    Returns the number of files in the affected partitions; no other partition is read.
    """
    incoming_df = materialize(get_latest_deliveries(deliveries), "arrived")
    # Safe to collect: there is one partition per source and day, and only six sources.
    partitions = incoming_df.groupBy("source").agg(F.collect_set("run_date")).collect()
    partition_filter = F.lit(False)
    for source, run_dates in partitions:
        partition_filter |= (F.col("source") == source) & F.col("run_date").isin(
            run_dates
        )

    def merge(target_df: DataFrame) -> DataFrame:
        unchanged_df = target_df.filter(partition_filter).join(
            incoming_df, ["source", "run_date", "site_id"], "left_anti"
        )
        return unchanged_df.unionByName(incoming_df)

    return lake.raw_files.rewrite(merge, whole=False)


def read_landings(lake: Lake, feed: Feed, run_date: dt.date | None = None) -> DataFrame:
    """Read typed records from a feed's landed files, optionally for a single run.

    ``run_date`` comes from the file and ``ingestion_date`` from the record. Files with an invalid
    header are skipped. Partitions for other sources and runs are pruned.
    """
    files_df = lake.raw_files.read().select("source", "run_date", "site_id", "content")
    if run_date:
        files_df = files_df.filter(F.col("run_date") == run_date)
    return records(files_df, feed).select(
        "run_date", "site_id", "line_no", *feed.header
    )


def rejected_files(lake: Lake) -> ParquetTable:
    return lake.table("quarantine/rejected_files", REJECTED_FILE_SCHEMA, "run_date")


def record_rejected_files(lake: Lake, run_date: dt.date) -> int:
    """Record a run's files with invalid headers in the quarantine table, along with the reason."""
    rejected_df = with_header_status(
        lake.raw_files.read().filter(~has_expected_header())
    )
    return rejected_files(lake).replace_where(
        rejected_df, F.col("run_date") == run_date
    )


def land_run(
    lake: Lake, deliveries: DataFrame, run_date: dt.date, whole: bool = True
) -> JobReport:
    """Land a run's files (overwrite if ``whole``, otherwise upsert) and record rejected files."""
    run_files_df = deliveries.filter(F.col("run_date") == run_date)
    file_count = (
        land_files(lake, run_files_df, [run_date])
        if whole
        else upsert_files(lake, run_files_df)
    )
    log.info(
        "rejected %d of %d landed files",
        record_rejected_files(lake, run_date),
        file_count,
    )
    return JobReport(lake.raw_files.path, to_ddl(lake.raw_files.schema), file_count)


def build_bronze_from_files(lake: Lake, feed: Feed, run_date: dt.date) -> JobReport:
    """Overwrite a bronze table from one run's files, each containing a site's full history."""
    return lake.bronze(feed).publish(
        read_landings(lake, feed, run_date).select(*feed.columns)
    )


def update_bronze_from_files(lake: Lake, feed: Feed, run_date: dt.date) -> JobReport:
    """Load one run's files into a bronze table, preserving the rows of all other sites."""
    files_df = lake.raw_files.read().filter(F.col("run_date") == run_date)
    return replace_sites(lake, feed, files_df)


def replace_sites(lake: Lake, feed: Feed, files_df: DataFrame) -> JobReport:
    """For each site with a loadable file, replace its bronze rows with that file's records."""
    bronze, files_df = lake.bronze(feed), files_df.select(
        "source", "site_id", "content"
    )

    def merge(target_df: DataFrame) -> DataFrame:
        unchanged_df = target_df.join(
            filter_loadable_files(files_df, feed).select("site_id"),
            "site_id",
            "left_anti",
        )
        return unchanged_df.unionByName(records(files_df, feed).select(*feed.columns))

    return JobReport(bronze.path, to_ddl(bronze.schema), bronze.rewrite(merge))
