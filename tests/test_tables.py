"""Test the stored table state after each write mode, including failed writes."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from daybook.sources.keyed_table import KeyedTable
from daybook.sources.tables import CsvTable, IncompleteTableError, LayoutError
from daybook.sources.workspace import materialize, get_shared_folder
from tests.awkward_data import ODD_TEXTS
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    day,
    fail_on_read,
    fail_once,
    expect_injected_failure,
    make_df,
    partitions,
)

SCHEMA = {"site_id": "bigint", "date": "date"}
THREE_DAYS = [(1, day(0)), (2, day(1)), (3, day(2))]


@pytest.fixture
def table(spark, lake):
    partitioned_table = lake.table("days", SCHEMA, "date")
    partitioned_table.replace(make_df(spark, SCHEMA, THREE_DAYS))
    return partitioned_table


def test_replace_removes_old_partitions(spark, table):
    assert table.replace(make_df(spark, SCHEMA, [(4, day(2)), (5, None)])) == 2

    assert_same_rows(table.read(), [(4, day(2)), (5, None)])


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    other_partition_files = list_data_files(table.path, "date=2025-01-0[12]")

    table.replace_partitions(make_df(spark, SCHEMA, [(4, day(2))]))

    assert_same_rows(table.read(), [*THREE_DAYS[:2], (4, day(2))])
    assert len(other_partition_files) == 2 and other_partition_files < list_data_files(
        table.path
    )


@pytest.mark.parametrize("rows", [THREE_DAYS, []])
def test_replace_partitions_creates_missing_table(spark, lake, rows):
    table = lake.table("days", SCHEMA, "date")

    table.replace_partitions(make_df(spark, SCHEMA, rows))

    assert_same_rows(table.read(), rows)


def test_replace_where_clears_matching_partitions_without_new_rows(spark, table):
    table.replace_where(
        make_df(spark, SCHEMA, [(8, day(0)), (9, day(2))]), F.col("date") >= day(1)
    )

    assert_same_rows(table.read(), [(1, day(0)), (9, day(2))])


def test_incremental_write_rejects_mismatched_partition_layout(spark, lake):
    df = make_df(spark, SCHEMA, THREE_DAYS)
    lake.table("days", SCHEMA).replace(df)
    partitioned_table = lake.table("days", SCHEMA, "date")

    for write in (partitioned_table.append, partitioned_table.replace_partitions):
        with pytest.raises(LayoutError):
            write(df)
    assert_same_rows(partitioned_table.read(), THREE_DAYS)


def test_writes_one_file_per_partition_unless_too_large_for_one_task(
    spark, lake, set_conf
):
    df = spark.range(600_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS site_id",
        "DATE'2025-01-01' + int(if(id % 3 = 0, 0, id % 25)) AS date",
    )
    table = lake.table("days", SCHEMA, "date")

    table.replace(df)
    assert len(list_data_files(table.path)) == len(partitions(table.path)) == 25

    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    table.replace(df)
    assert len(list_data_files(table.path, "date=2025-01-01")) > 1


def test_read_rejects_partially_written_table(spark, table, monkeypatch):
    fail_once(monkeypatch, "days")
    with expect_injected_failure():
        table.replace(make_df(spark, SCHEMA, THREE_DAYS))

    assert list_data_files(table.path)
    with pytest.raises(IncompleteTableError):
        table.read()


def test_read_fails_on_corrupt_file(spark, lake):
    table = lake.table("ids", {"id": "bigint"})
    table.replace(spark.range(5000, numPartitions=1).selectExpr("xxhash64(id) AS id"))
    [file] = [Path(table.path, name) for name in list_data_files(table.path)]
    # Flip one bit to simulate file corruption.
    content = bytearray(file.read_bytes())
    content[20_000] ^= 1
    file.write_bytes(content)

    with pytest.raises(Exception, match="(?i)checksum"):
        table.read().agg(F.max("id")).collect()


def test_append_does_not_commit_pending_files_from_aborted_write(spark, table):
    pending_dir = Path(
        table.path, "_temporary/0/task_202501010000_0000_m_000000/date=2025-01-04"
    )
    make_df(spark, {"site_id": "bigint"}, [(4,)]).write.parquet(str(pending_dir))

    table.append(make_df(spark, SCHEMA, [(4, day(3))]))

    assert_same_rows(table.read(), [*THREE_DAYS, (4, day(3))])


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, lake):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor loss made up for the test")

    df = spark.range(50_000, numPartitions=2)
    table = lake.table("ids", {"id": "bigint"})

    assert (
        table.replace(df.mapInArrow(fail_at_end_of_first_attempt, "id long")) == 50_000
    )
    assert table.read().count() == 50_000


def test_csv_round_trip_preserves_text(spark, lake):
    schema = {"number": "bigint", "text": "string"}
    rows = [(n, text) for n, text in enumerate(ODD_TEXTS) if text != ""]
    table = CsvTable(spark, lake.path("texts"), schema)

    table.replace(make_df(spark, schema, rows))

    assert_same_rows(table.read(), rows)


class TestKeyedTable:
    @pytest.fixture
    def keyed(self, spark, lake):
        return KeyedTable(
            spark, lake.path("latest"), SCHEMA, ("site_id",), loads_per_snapshot=2
        )

    def test_upsert_keeps_latest_record_per_key_across_snapshots(self, spark, keyed):
        assert keyed.read().isEmpty()
        for n, sites in enumerate([[1, 2, None], [2], [], [None, 3], [3]]):
            keyed.upsert(make_df(spark, SCHEMA, [(site, day(n)) for site in sites]))

        assert_same_rows(
            keyed.read(), [(1, day(0)), (2, day(1)), (None, day(3)), (3, day(4))]
        )
        assert_same_rows(
            keyed.read(as_of=1), [(1, day(0)), (2, day(0)), (None, day(0))]
        )
        partitions_read = {
            "/".join(Path(file).parts[-3:-1]) for file in keyed.read().inputFiles()
        }
        assert partitions_read == {"kind=snapshot/load_no=4", "kind=load/load_no=5"}

    def test_small_upserts_do_not_rewrite_large_table(self, spark, keyed):
        keyed.upsert(
            spark.range(50_000).selectExpr("id AS site_id", "DATE'2025-01-01' AS date")
        )
        for n in range(5):
            keyed.upsert(make_df(spark, SCHEMA, [(n, day(1))]))

        assert partitions(f"{keyed.path}/kind=snapshot") == ["load_no=2"]
        assert_same_rows(
            keyed.read().groupBy("date").count(), [(day(0), 49_995), (day(1), 5)]
        )

    def test_failed_upsert_leaves_table_unchanged(self, spark, keyed):
        keyed.upsert(make_df(spark, SCHEMA, THREE_DAYS))
        with expect_injected_failure():
            keyed.upsert(fail_on_read(make_df(spark, SCHEMA, [(1, day(9))])))

        assert keyed.last_load() == 1
        assert_same_rows(keyed.read(), THREE_DAYS)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "ids").inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "k8s://example", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_session = Mock(**{"conf.get.return_value": None})
    mock_session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session)
