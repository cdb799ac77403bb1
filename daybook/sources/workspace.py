"""Intermediate data that is accessible to all executors and tolerates executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from daybook.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="daybook-", ignore_cleanup_errors=True)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def has_shared_folder(spark: SparkSession) -> bool:
    return bool(_get_checkpoint_dir(spark)) or is_local_mode(spark)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that lasts for
    the lifetime of this process.
    """
    if checkpoint_dir := _get_checkpoint_dir(spark):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{_get_process_temp_dir().name}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back.

    This truncates the lineage, so downstream steps see the same rows even after executor loss.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, prefix)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def computed_once(*frames: DataFrame) -> Iterator[None]:
    """Persist the DataFrames to executor disk for the duration of the context.

    Partitions on a lost executor are recomputed. Already cached DataFrames are left untouched.
    """
    uncached_dfs = [df for df in frames if df.storageLevel == StorageLevel.NONE]
    try:
        for df in uncached_dfs:
            df.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        for df in uncached_dfs:
            df.unpersist()
