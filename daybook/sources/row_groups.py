"""Read Parquet files whose row groups are too large for one task."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import small_row_group_options, max_task_bytes
from daybook.sources.workspace import CHECKPOINT_SETTING, has_shared_folder, materialize

log = logging.getLogger(__name__)


def ensure_splittable(scan_df: DataFrame) -> DataFrame:
    """Return a Parquet scan's rows, backed by files that Spark can split into bounded tasks.

    Spark never splits a row group, and a default 128 MiB group holds about 25 million feed rows,
    which the first sort or shuffle would keep in memory. Files with oversized groups are rewritten
    once to the shared directory with small ones. The rewrite only streams rows; smaller files are
    read in place.
    """
    spark = scan_df.sparkSession
    if (threshold_bytes := _min_oversized_file_bytes(scan_df)) is None:
        return scan_df
    if not has_shared_folder(spark):
        log.warning(
            "large row groups are read whole; set %s to divide them", CHECKPOINT_SETTING
        )
        return scan_df
    is_large = F.col("_metadata.file_size") >= threshold_bytes
    rewritten_df = materialize(
        scan_df.filter(is_large),
        "divided",
        compression="zstd",
        **small_row_group_options(spark),
    )
    return scan_df.filter(~is_large).unionByName(rewritten_df)


def _min_oversized_file_bytes(scan_df: DataFrame) -> int | None:
    """Return the size of the smallest file with an oversized split. No data columns are read."""
    splits_df = scan_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
    )
    files_df = (
        splits_df.groupBy(splits_df.columns)
        .count()
        .groupBy("file_path", "file_size")
        .agg((F.max("count") / F.sum("count")).alias("largest_share"))
    )
    is_oversized = F.col("largest_share") * F.col("file_size") > max_task_bytes(
        scan_df.sparkSession
    )
    return files_df.filter(is_oversized).agg(F.min("file_size")).first()[0]
