"""Compaction makes large files, not large tasks. The rows are made up for the tests."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from daybook.feeds import OPS_EVENTS
from daybook.incremental.compaction import compact
from daybook.sources.lake import Lake
from daybook.sources.tables import ParquetTable
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    fail_on_read,
    expect_injected_failure,
    get_physical_plan,
    rows_of,
)
from tests.test_row_groups import largest_share
from tests.test_task_sizes import low_parallelism_session

ROWS = 20_000


def track_sort_sizes(monkeypatch) -> list[float]:
    """Return a list that records the maximum rows per task for each Parquet write that sorts."""
    sort_sizes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, mode=None, partitionBy=None) -> None:
        df = writer._df
        max_writers = df.sparkSession.conf.get(
            "spark.sql.maxConcurrentOutputFileWriters"
        )
        last_stage = get_physical_plan(df).partition("Exchange")[0]
        if "Sort " in last_stage or (partitionBy and max_writers == "0"):
            sort_sizes.append(largest_share(df) * df.count())
        original_write(writer, path, mode, partitionBy)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return sort_sizes


@pytest.fixture
def silver(spark, tmp_path) -> ParquetTable:
    """Create a silver table with one large and one small date partition, four files each."""
    events_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "md5(string(id)) AS event_id",
        "id % 7 AS site_id",
        "DATE '2025-01-01' + int(id % 500 = 0) AS date",
        "'deploy' AS event_type",
        "1 AS event_count",
    )
    events_df.write.parquet(
        f"{tmp_path}/silver/{OPS_EVENTS.source}", partitionBy="date"
    )
    return Lake.open(low_parallelism_session(spark), str(tmp_path)).silver(OPS_EVENTS)


def test_compacted_partition_is_single_file_read_by_many_tasks(silver):
    assert compact(silver) == ROWS

    assert len(list_data_files(silver.path)) == 2
    assert largest_share(silver.read()) < 0.1


def test_large_partition_is_sorted_across_tasks_into_long_sorted_runs(
    silver, monkeypatch
):
    original_rows = rows_of(silver.read())
    sort_sizes = track_sort_sizes(monkeypatch)

    compact(silver)

    assert max(sort_sizes) < ROWS / 4
    [file] = Path(silver.path).glob("date=2025-01-01/part-*")
    ids = pq.ParquetFile(file).read()["event_id"].to_pylist()
    assert sum(first > second for first, second in pairwise(ids)) < ROWS / 200
    assert_same_rows(silver.read(), original_rows)


def test_compaction_can_be_retried_after_failure_on_large_partition(
    silver, monkeypatch
):
    original_rows = rows_of(silver.read())
    original_overwrite = ParquetTable._overwrite

    def fail_on_large_partitions(table, df, *args) -> int:
        return original_overwrite(
            table, fail_on_read(df) if table.presorted else df, *args
        )

    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(ParquetTable, "_overwrite", fail_on_large_partitions)
        compact(silver)
    compact(silver)

    assert_same_rows(silver.read(), original_rows)
    assert len(list_data_files(silver.path)) == 2
    assert compact(silver) == 0
