"""Read sites' raw CSV files, byte for byte, as delivery records."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dedup import keep_first
from daybook.session import get_bounded_session
from daybook.sources import mounted
from daybook.sources.folders import Folder
from daybook.sources.lake import DELIVERY_SCHEMA

_INBOX_PATH_PATTERN = r"/(\d{4}-\d\d-\d\d/-?\d+/(?:[^/]+/)?[^/]+)$"
_READERS_PER_CORE = 4


def read_inbox(spark: SparkSession, inbox: str, received_at: dt.datetime) -> DataFrame:
    """Read files matching ``<inbox>/<run date>/<site id>/[<delivery>/]<name>``, ignoring others.

    Deduplicate by site, run date and file name, keeping the delivery directory that sorts last.
    """
    files_df = _files(spark, inbox, _INBOX_PATH_PATTERN, recursive=True)
    path_parts = F.split("place", "/")
    run_date_and_site = path_parts[0].try_cast("date"), F.get(path_parts, 1).try_cast(
        "bigint"
    )
    return _to_deliveries(files_df, *run_date_and_site, received_at)


def read_site_files(
    spark: SparkSession,
    folder: str,
    site_id: int,
    run_date: dt.date,
    received_at: dt.datetime,
) -> DataFrame:
    """Read the files in one site's directory, non-recursively."""
    files_df = _files(spark, folder, "([^/]+)$", recursive=False)
    return _to_deliveries(
        files_df, F.lit(run_date), F.lit(site_id).cast("bigint"), received_at
    )


def _files(
    spark: SparkSession, folder: str, path_pattern: str, recursive: bool
) -> DataFrame:
    """Return each file's ``content`` and, as ``place``, the subpath ``path_pattern`` captures."""
    spark = get_bounded_session(spark)
    path = Folder(spark, folder).mount_path() if recursive else None
    df = (
        _read_files_distributed(spark, path)
        if path
        else _read_files_with_spark(spark, folder, recursive)
    )
    return df.select(
        F.regexp_extract("path", path_pattern, 1).alias("place"), "content"
    )


def _read_files_distributed(spark: SparkSession, path: str) -> DataFrame:
    """Distribute the top two directory levels across tasks, which list and read the files below.

    Spark's built-in reader would first collect the full file listing on the driver.
    """
    cores = spark.sparkContext.defaultParallelism
    paths_df = spark.range(1, numPartitions=1).select(F.lit(path).alias("path"))
    for num_tasks in (cores, cores * _READERS_PER_CORE):
        paths_df = paths_df.mapInArrow(mounted.entries, "path string").repartition(
            num_tasks, "path"
        )
    return paths_df.mapInArrow(mounted.contents, "path string, content binary")


def _read_files_with_spark(
    spark: SparkSession, folder: str, recursive: bool
) -> DataFrame:
    """Read a directory's files from any storage system that Spark supports."""
    files_df = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=recursive
    )
    # Spark lists empty files but returns no rows for them, so add a placeholder per listed file.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    return paths_df.select("path", F.lit(b"").alias("content")).union(
        files_df.select("_metadata.file_path", "content")
    )


def _to_deliveries(
    files_df: DataFrame, run_date: Column, site_id: Column, received_at: dt.datetime
) -> DataFrame:
    deliveries_df = files_df.withColumns(
        {
            "file_id": F.xxhash64(run_date, site_id, "place", F.lit(str(received_at))),
            "site_id": site_id,
            "run_date": run_date,
            "file_name": F.substring_index("place", "/", -1),
            "received_at": F.lit(str(received_at)).cast("timestamp_ntz"),
            "content": F.col("content").cast("string"),
        }
    ).filter("run_date IS NOT NULL AND site_id IS NOT NULL")
    sort_cols = [
        F.size(F.split("place", "/")),
        F.col("place"),
        F.octet_length("content"),
    ]
    latest_df = keep_first(
        deliveries_df, ["site_id", "run_date", "file_name"], [*map(F.desc, sort_cols)]
    )
    return latest_df.select(*DELIVERY_SCHEMA)
