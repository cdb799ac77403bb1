"""Compaction of the small files that appends leave in date-partitioned tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.merge import prune_to_batch_ranges
from daybook.session import max_task_bytes, with_concurrent_writers
from daybook.sources.tables import ParquetTable
from daybook.sources.workspace import materialize

TARGET_FILE_BYTES = 128 << 20


def partition_file_stats(table: ParquetTable) -> DataFrame:
    """Return each partition's ``files`` count and total ``bytes`` without reading data columns."""
    table.require_complete()
    stored_df = table.spark.read.schema(table.read().schema).parquet(table.path)
    files_df = stored_df.select(
        *table.partition_by, "_metadata.file_name", "_metadata.file_size"
    )
    aggregates = F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    return files_df.distinct().groupBy(*table.partition_by).agg(*aggregates)


def compact(table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions whose average file size is under half the target.

    Return the number of rows rewritten. Row contents are unchanged and other partitions keep
    their files. An interrupted compaction is recovered by rerunning it.
    """
    [date_col] = table.partition_by
    table.finish_rewrite()
    size_ratio = F.col("bytes") / target_bytes
    fragmented_df = partition_file_stats(table).filter(
        F.col("files") > F.ceil(2 * size_ratio)
    )
    is_large = F.col("bytes") > max_task_bytes(table.spark)
    fragmented_df = fragmented_df.select(
        date_col, F.ceil(size_ratio).alias("_files"), is_large.alias("_busy")
    )
    fragmented_df = materialize(fragmented_df, "fragmented")
    if fragmented_df.isEmpty():
        return 0
    # Merge schemas to preserve columns that only some files have, such as the load number.
    stored_df = table.spark.read.parquet(table.path, mergeSchema=True)
    extra_columns = {
        name: sql_type
        for name, sql_type in stored_df.dtypes
        if name not in table.schema
    }
    table = table.with_columns(**extra_columns)
    # A large partition's file has too many rows to sort in one task. Ranges are sorted in parallel
    # and the writer only concatenates them, so filters can still skip most of the file.
    presorted_table = replace(
        table, spark=with_concurrent_writers(table.spark), presorted=True
    )
    rows_rewritten = _merge_files(table, fragmented_df.filter("NOT _busy"))
    return rows_rewritten + _merge_files(presorted_table, fragmented_df.filter("_busy"))


def _merge_files(table: ParquetTable, partitions_df: DataFrame) -> int:
    """Rewrite each partition into ``_files`` files and return the number of rows rewritten."""
    if partitions_df.isEmpty():
        return 0
    [date_col] = table.partition_by
    # The plan has one row per date, so it is small enough to broadcast.
    plan_df = F.broadcast(partitions_df.select(F.col(date_col).alias("_day"), "_files"))
    join_condition = F.col(date_col).eqNullSafe(F.col("_day"))

    def select_partitions(df: DataFrame) -> DataFrame:
        df = prune_to_batch_ranges(
            df, partitions_df, date_col, F.unix_date(date_col)
        ).join(plan_df, join_condition, "left_semi")
        if not (table.presorted and table.sort_by):
            return df
        sort_columns = [date_col, *table.sort_by]
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)

    def repartition_for_write(df: DataFrame) -> DataFrame:
        file_index = F.pmod(F.xxhash64(*df.columns), "_files")
        return (
            df.join(plan_df, join_condition)
            .repartition(date_col, file_index)
            .select(df.columns)
        )

    return table.rewrite(select_partitions, whole=False, arrange=repartition_for_write)
