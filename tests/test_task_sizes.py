"""More input means more tasks, not larger ones. All rows and files are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook.catalog import discover_queries
from daybook.feeds import DAILY_FEEDS, OPS_EVENTS, SALES
from daybook.session import TASK_BYTES_SETTING, get_bounded_session, run_concurrently
from daybook.sources.lake import Lake

REPORT_QUERIES = [
    "revenue_drop_drivers",
    "rolling_metrics",
    "ops_counts_dense",
    "snapshot_changes",
]


def write_tables(spark, output_dir) -> str:
    """Write two weeks of data for 400 sites (800 for events), with 16 files per table."""
    site_expr = "id % 400 + 400 * int(id / 5600) AS site_id"

    def write_table(table_name: str, row_count: int, *column_exprs: str) -> None:
        df = spark.range(row_count, numPartitions=16).selectExpr(
            site_expr, *column_exprs
        )
        df.write.parquet(f"{output_dir}/{table_name}.parquet")

    date_expr = "DATE '2025-01-01' + int(id / 400) % 14"
    date_cols = [
        f"string({date_expr}) AS {name}" for name in ("date", "ingestion_date")
    ]
    for feed in DAILY_FEEDS:
        measure_cols = [
            f"string(pmod(hash(id, '{m.name}'), 99999)) AS {m.name}"
            for m in feed.measures
        ]
        write_table(feed.table, 5_600, *date_cols, *measure_cols)
    event_cols = [
        "md5(string(id)) AS event_id",
        "'deploy' AS event_type",
        "'1' AS event_count",
    ]
    write_table(OPS_EVENTS.table, 11_200, *date_cols, *event_cols)
    lines_expr = "transform(sequence(1, 16), n -> md5(concat(id, '-', n)))"
    write_table(
        "feed_files",
        800,
        *[
            "id AS file_id",
            f"{date_expr} AS run_date",
            f"'{SALES.file_name}' AS file_name",
        ],
        "TIMESTAMP_NTZ '2025-01-03' AS received_at",
        f"concat_ws(chr(10), '{','.join(SALES.header)}', {lines_expr}) AS content",
    )
    return str(output_dir)


def low_parallelism_session(spark):
    """Create a session that splits work by size only, like a cluster with few cores for its data."""
    session = spark.newSession()
    settings = {
        TASK_BYTES_SETTING: "32k",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def count_tasks_per_stage(spark, job_group: str, job) -> list[int]:
    """Run ``job`` and return the task count of each executed stage in descending order."""
    sc = spark.sparkContext
    run_concurrently(spark, lambda: (sc.setJobGroup(job_group, job_group), job()))
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for info in jobs for stage_id in info.stageIds}
    )
    return sorted(
        (s.numTasks for s in stages if s and s.numCompletedTasks), reverse=True
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("many_files"))


@pytest.fixture(scope="module")
def crowded(spark):
    return low_parallelism_session(spark)


def test_bounded_session_inherits_parent_config_and_keeps_lower_limits(spark):
    session = spark.newSession()
    bounded_session = get_bounded_session(session)
    assert (
        get_bounded_session(session)
        is get_bounded_session(bounded_session)
        is bounded_session
    )

    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2KB")
    original_conf = session.conf.getAll
    bounded_session = get_bounded_session(session, input_bytes=4 << 30)

    assert bounded_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert bounded_session.conf.get("spark.sql.files.maxPartitionBytes") == "2048"
    assert (
        bounded_session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        == "1024"
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_large_report_is_distributed_across_partitions(crowded, tables, name):
    report_df = discover_queries()[name](crowded, tables)

    partition_sizes = [
        size for _, size in report_df.groupBy(F.spark_partition_id()).count().collect()
    ]

    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_partition_discovery_does_not_launch_one_task_per_partition(spark, tmp_path):
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    table = Lake.open(spark.newSession(), str(tmp_path)).table(
        "days", {"day": "int"}, "day"
    )
    for day_index in range(max_tasks + 40):
        (tmp_path / "days" / f"day={day_index}").mkdir(parents=True)
    (tmp_path / "days" / "_SUCCESS").touch()

    assert (
        count_tasks_per_stage(spark, "listing", lambda: table.read().count())[0]
        <= max_tasks
    )


EVENT_JOBS = [
    "backfill_ops_fact",
    "check_gold",
    "check_metric_totals",
    "gold_fact_metric_daily",
    "gold_fact_ops_events_daily",
    "check_silver",
    "check_events_kept",
    "silver_ops_events",
    "daily_run_restart",
]


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_large_event_log_is_read_and_cleaned_by_many_tasks(crowded, tables, name):
    task_counts = count_tasks_per_stage(
        crowded, name, lambda: discover_queries()[name](crowded, tables)
    )

    assert task_counts[1] >= 10
