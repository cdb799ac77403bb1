"""Tasks stay small whatever row groups the files have. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.catalog import discover_queries
from daybook.feeds import OPS_EVENTS
from daybook.sources import row_groups
from daybook.sources.stages import Received
from tests.test_task_sizes import low_parallelism_session, write_tables

EVENT_ROWS = 11_200


def write_single_row_group_tables(spark, output_dir: Path) -> str:
    """Write each table as a single Parquet file with one row group."""
    for table_path in Path(write_tables(spark, output_dir / "fine")).iterdir():
        (output_dir / table_path.name).mkdir()
        arrow_table = pq.read_table(table_path)
        nullable_table = pa.table(arrow_table.columns, names=arrow_table.column_names)
        pq.write_table(nullable_table, output_dir / table_path.name / "all.parquet")
    return str(output_dir)


def largest_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def capture_input_tables(monkeypatch) -> list[DataFrame]:
    """Patch ``Received.table`` to record each DataFrame it opens in the returned list."""
    input_dfs, open_table = [], Received.table

    def open_and_capture(*args) -> DataFrame:
        input_dfs.append(df := open_table(*args))
        return df

    monkeypatch.setattr(Received, "table", open_and_capture)
    return input_dfs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_single_row_group_tables(spark, tmp_path_factory.mktemp("coarse"))


@pytest.fixture(scope="module")
def crowded(spark):
    return low_parallelism_session(spark)


def test_only_large_row_group_files_are_rewritten_once_with_rows_preserved(
    crowded, tables, tmp_path
):
    events = pq.read_table(f"{tables}/{OPS_EVENTS.table}.parquet")
    with_duplicates_and_nulls = events.take([*range(EVENT_ROWS), 0, 0, None, None])
    (table_dir := tmp_path / f"{OPS_EVENTS.table}.parquet").mkdir()
    pq.write_table(with_duplicates_and_nulls, table_dir / "large.parquet")
    pq.write_table(events.slice(0, 10), table_dir / "small.parquet")
    stages = Received(crowded, str(tmp_path))

    df = stages.text(OPS_EVENTS)

    source_df = crowded.read.parquet(str(table_dir)).select(df.columns)
    assert Counter(df.collect()) == Counter(source_df.collect())
    assert largest_share(df) < 0.1
    rewritten_files = [path for path in df.inputFiles() if str(table_dir) not in path]
    assert (
        crowded.read.parquet(*rewritten_files).count()
        == with_duplicates_and_nulls.num_rows
    )
    assert stages.text(OPS_EVENTS).inputFiles() == df.inputFiles()


def test_large_file_with_small_row_groups_is_read_in_place(crowded, tables, tmp_path):
    file_name = f"{OPS_EVENTS.table}.parquet"
    pq.write_table(
        pq.read_table(f"{tables}/{file_name}"), tmp_path / file_name, row_group_size=200
    )

    df = Received(crowded, str(tmp_path)).text(OPS_EVENTS)

    assert df.inputFiles() == [(tmp_path / file_name).as_uri()]


def test_large_row_groups_are_read_unsplit_without_shared_folder(
    crowded, tables, monkeypatch, caplog
):
    monkeypatch.setattr(row_groups, "has_shared_folder", lambda spark: False)

    assert Received(crowded, tables).text(OPS_EVENTS).count() == EVENT_ROWS
    assert "spark.checkpoint.dir" in caplog.text


QUERIES = [
    "rolling_metrics",
    "ops_counts_dense",
    "backfill_ops_fact",
    "check_gold",
    "check_metric_totals",
    "gold_fact_metric_daily",
    "gold_fact_ops_events_daily",
    "check_silver",
    "check_events_kept",
    "silver_ops_events",
    "daily_run_restart",
    "snapshot_changes",
]


@pytest.mark.parametrize("name", QUERIES)
def test_large_row_groups_are_split_across_tasks(crowded, tables, monkeypatch, name):
    input_dfs = capture_input_tables(monkeypatch)

    discover_queries()[name](crowded, tables)

    assert max(map(largest_share, input_dfs)) < 0.5
