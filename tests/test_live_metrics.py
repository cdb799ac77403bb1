"""What a refresh of the long table costs. All rows are made up for the tests."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import functions as F

from daybook.feeds import APP_PERFORMANCE, CUSTOMERS, MARKETING, OPS_EVENTS, SALES
from daybook.incremental.metrics import IncrementalMetrics
from daybook.operators.readings import stack_feeds
from daybook.sources.keyed_table import KeyedTable
from tests.helpers import (
    assert_same_rows,
    day,
    fail_once,
    expect_injected_failure,
    get_physical_plan,
    make_series_rows,
    make_typed_df,
)
from tests.test_lake_upkeep import rows_scanned


def spend(spark, *days_and_amounts: tuple):
    rows = [(1, day(n), amount, day(n)) for n, amount in days_and_amounts]
    return stack_feeds({MARKETING: make_typed_df(spark, MARKETING, rows)})


def test_reported_values_are_read_without_shuffle(spark, lake):
    metrics = IncrementalMetrics(lake)
    metrics.refresh(spend(spark, (0, 10), (1, None)))
    metrics.refresh(spend(spark, (0, 99), (2, 30), (3, None)))
    metrics.refresh(spend(spark, (4, 50)))

    exchanges = re.split(r"\bExchange ", get_physical_plan(metrics.read()))[1:]

    assert exchanges
    assert all(
        re.search(r"NOT .*settled", plan.partition("FileScan")[0]) for plan in exchanges
    )
    assert_same_rows(
        metrics.read(), make_series_rows([10, 30, 30, 30, 50], "marketing_spend")
    )


def test_initial_refresh_reads_each_input_row_once(spark, lake):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(_) -> bool:
        read_count.add(1)
        return True

    counting_filter = F.udf(count_read, "boolean", useArrow=False).asNondeterministic()(
        "site_id"
    )
    events_df = make_typed_df(
        spark, OPS_EVENTS, [("evt-1", 1, day(0), "deploy", 1, day(0))]
    )

    IncrementalMetrics(lake).refresh(
        spend(spark, (0, 10), (1, None)).filter(counting_filter),
        events_df.filter(counting_filter),
    )

    assert read_count.value == 3


def test_subsequent_refresh_reads_each_input_row_once(spark, lake):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(_) -> bool:
        read_count.add(1)
        return True

    counting_filter = F.udf(count_read, "boolean", useArrow=False).asNondeterministic()(
        "site_id"
    )
    initial_events, new_events = (
        make_typed_df(spark, OPS_EVENTS, [(f"evt-{n}", 1, day(n), "deploy", 1, day(n))])
        for n in range(2)
    )
    metrics = IncrementalMetrics(lake)
    metrics.refresh(spend(spark, (0, 10)), initial_events)

    metrics.refresh(
        spend(spark, (1, 20), (2, None)).filter(counting_filter),
        new_events.filter(counting_filter),
    )

    assert read_count.value == 3


def test_failed_refresh_unpersists_only_dataframes_it_cached(spark, lake, monkeypatch):
    metrics = IncrementalMetrics(lake)
    daily_df = spend(spark, (0, 10))
    metrics.refresh(daily_df)
    events_df = make_typed_df(
        spark, OPS_EVENTS, [("evt-1", 1, day(0), "deploy", 1, day(0))]
    ).cache()

    fail_once(monkeypatch, "_records")
    with expect_injected_failure():
        metrics.refresh(daily_df, events_df)

    assert daily_df.storageLevel == StorageLevel.NONE
    assert events_df.storageLevel.useMemory
    events_df.unpersist()


def test_subsequent_refresh_handles_null_keys_duplicates_and_empty_batches(spark, lake):
    def make_batch(amounts: list, event_ids: list):
        daily_df = make_typed_df(spark, MARKETING, [(1, *row, None) for row in amounts])
        event_rows = [(event_id, 1, None, None, 1, None) for event_id in event_ids]
        return stack_feeds({MARKETING: daily_df}), make_typed_df(
            spark, OPS_EVENTS, event_rows
        )

    metrics = IncrementalMetrics(lake)
    metrics.refresh(*make_batch([(None, None), (day(0), 10)], [None]))

    changes = metrics.refresh(
        *make_batch([(None, 99), (day(1), 30), (day(1), 30)], [None, "a", "a"])
    )

    assert_same_rows(
        changes,
        [
            (1, day(1), "marketing_spend", "inserted", None, 30.0),
            (1, None, "marketing_spend", "updated", 10.0, 20.0),
            (1, None, "ops_events_unknown", "updated", 1.0, 2.0),
        ],
    )
    assert metrics.refresh(*make_batch([], [])).isEmpty()


def test_means_and_gaps_scan_only_required_records(spark, lake, set_conf, monkeypatch):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "1")
    daily_df = spark.range(60_000).selectExpr(
        "id DIV 200 AS site_id",
        "DATE '2025-01-01' + int(id % 200) AS date",
        "if(id % 3 = 0, 'marketing', 'customers') AS source",
        "date AS ingestion_date",
        "if(id % 101 = 0, NULL, 1D) AS measure_0",
        "CAST(NULL AS double) AS measure_1",
    )
    original_upsert = KeyedTable.upsert
    upserts_by_table = {}

    def capture_upsert(table: KeyedTable, rows, load_no: int):
        upserts_by_table[Path(table.path).name] = rows
        return original_upsert(table, rows, load_no)

    monkeypatch.setattr(KeyedTable, "upsert", capture_upsert)

    assert IncrementalMetrics(lake).refresh(daily_df).count() == 100_000
    assert 0 < rows_scanned(upserts_by_table["_gaps"]) <= 4_200
    assert 20_000 <= rows_scanned(upserts_by_table["_totals"]) <= 24_200


def test_measures_of_partial_record_are_imputed_independently(spark, lake):
    rows = [
        (1, day(0), 2, None, None),
        (1, None, None, 8, None),
        (1, None, None, 8, None),
    ]
    feeds = (SALES, APP_PERFORMANCE, CUSTOMERS)
    metrics = IncrementalMetrics(lake)

    metrics.refresh(
        stack_feeds({feed: make_typed_df(spark, feed, rows) for feed in feeds})
    )

    expected = {
        "orders": (2, 0),
        "revenue": (8, 8),
        "avg_response_time_ms": (2, 2),
        "error_rate_pct": (8, 8),
        "new_customers": (2, 0),
        "churned_customers": (0, 8),
    }
    assert_same_rows(
        metrics.read(),
        [(1, day(0), name, float(dated)) for name, (dated, _) in expected.items()]
        + [(1, None, name, float(undated)) for name, (_, undated) in expected.items()],
    )


def test_refresh_matches_records_stored_without_has_gap_column(spark, lake):
    metrics = IncrementalMetrics(lake)
    metrics.refresh(spend(spark, (0, 10), (1, None)))
    for file in list(Path(lake.metrics.path).glob("_records/**/part-*")):
        pq.write_table(pq.ParquetFile(file).read().drop_columns("has_gap"), file)
        file.with_name(f".{file.name}.crc").unlink()

    metrics.refresh(spend(spark, (0, 99), (1, 99), (2, 30)))

    assert_same_rows(metrics.read(), make_series_rows([10, 20, 30], "marketing_spend"))
