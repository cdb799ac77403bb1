"""Jobs on an existing lake keep what they don't concern. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil
from dataclasses import replace

import pytest

from daybook.analytics.queries import revenue_series
from daybook.cli import main
from daybook.feeds import FEEDS, MARKETING, OPS_EVENTS, SALES
from daybook.incremental import events, sales
from daybook.incremental.compaction import compact
from daybook.incremental.metrics import IncrementalMetrics
from daybook.operators.cleaning import cast_to_schema
from daybook.operators.merge import prune_to_batch_dates
from daybook.operators.readings import stack_feeds
from daybook.plans import landing
from daybook.plans.daily_run import DailyRun
from daybook.plans.export import export_metrics
from daybook.quality import audit
from daybook.quality.queries import check_revenue_dip_gold
from daybook.sources.site_files import read_inbox
from daybook.sources.tables import ParquetTable
from daybook.streaming.bronze import GoldFileStream
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    day,
    make_delivery_df,
    expect_injected_failure,
    make_text_df,
    make_typed_df,
)

RUN_DATE = day(300)
HEADER = ",".join(SALES.header)


def sales_file(revenue: object) -> str:
    return f"{HEADER}\n2025-01-01,1,{revenue},2025-01-01\n"


def read_revenue(lake):
    return (
        lake.metrics.read().filter("metric_name = 'revenue'").select("site_id", "value")
    )


def event(event_id: str, event_day: int | None, ingestion_day: int = 0) -> tuple:
    return (
        event_id,
        1,
        None if event_day is None else day(event_day),
        "deploy",
        1,
        day(ingestion_day),
    )


def rows_scanned(rows) -> int:
    """Run the query and return the number of rows its Parquet scans decode. Requires AQE off."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    counts = [
        s.metrics().apply("numOutputRows") for s in scans if "parquet" in s.nodeName()
    ]
    return sum(count.value() for count in counts)


def test_rows_scanned_per_batch_stay_bounded_as_history_grows(spark, lake, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    events_batch = make_typed_df(
        spark, OPS_EVENTS, [event("evt-003000", 0), event("evt-900000", 0)]
    )
    sales_batch = make_typed_df(spark, SALES, [(1, day(15), 1, 1, day(15))])
    scanned_counts = []
    for size in (30_000, 300_000):
        sized_lake = replace(lake, root=f"{lake.root}/{size}", by_date=[])
        history = spark.range(size).selectExpr(
            "format_string('evt-%06d', id) AS event_id",
            "id % 200 AS site_id",
            "DATE '2025-01-01' + int(id / 200) AS date",
            *["date AS ingestion_date", "'deploy' AS event_type", "1 AS event_count"],
            *["1 AS orders", "1D AS revenue", "false AS was_corrected"],
        )
        seen_events = events.seen_events_table(sized_lake, "events")
        current_sales = sales.current_sales_table(sized_lake)
        sized_lake.silver(OPS_EVENTS).replace(history)
        seen_events.upsert(history.repartition(4))
        current_sales.upsert(history.repartition(4))
        lookups = [
            events.filter_new_events(
                events_batch, sized_lake.silver(OPS_EVENTS).read()
            ),
            events.filter_new_events(events_batch, seen_events.history()),
            prune_to_batch_dates(current_sales.history(), sales_batch),
        ]
        scanned_counts += map(rows_scanned, lookups)

    assert all(0 < count <= 4_200 for count in scanned_counts), scanned_counts


def test_loading_one_site_preserves_other_sites(spark, lake, tmp_path):
    for site, run_date in ((1, day(1)), (2, day(1)), (3, day(2))):
        folder = tmp_path / str(site)
        folder.mkdir()
        (folder / SALES.file_name).write_text(sales_file(site * 10))
        options = [
            "--csv",
            str(folder),
            "--site-id",
            str(site),
            "--resume",
            "--by-date",
        ]
        assert main(["run", lake.root, "--run-date", str(run_date), *options]) == 0

    assert_same_rows(read_revenue(lake), [(1, 10.0), (2, 20.0), (3, 30.0)])
    assert lake.raw_files.read().count() == 3


def test_misnamed_files_and_malformed_values_fail_run_before_writing(
    spark, lake, tmp_path
):
    files = [
        (1, day(1), "sales.csv", sales_file(1)),
        (1, day(2), SALES.file_name, sales_file("x")),
    ]
    make_delivery_df(spark, files).write.parquet(str(tmp_path / "feed_files.parquet"))
    command = [
        "run",
        lake.root,
        "--deliveries",
        str(tmp_path),
        "--bad-cells",
        "fail",
        "--run-date",
    ]

    with pytest.raises(SystemExit, match="no files came"):
        main([*command, str(day(1))])
    assert main([*command, str(day(2))]) == 2
    assert not lake.bronze(SALES).is_complete()


def test_inbox_files_land_byte_for_byte_and_audit_detects_missing_partition(
    spark, lake, tmp_path
):
    def land_inbox(name: str, files: dict[str, bytes]) -> None:
        for relative_path, content in files.items():
            path = tmp_path / name / str(RUN_DATE) / relative_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        landing.upsert_files(
            lake, read_inbox(spark, str(tmp_path / name), dt.datetime(2026, 1, 1))
        )

    malformed = b"\xef\xbb\xbfa,b\r\n1,2,surplus,\xff"
    land_inbox(
        "first inbox",
        {"1/sales_daily.csv": malformed, "2/sales_daily.csv": b"old", "2/x.csv": b"x"},
    )
    land_inbox(
        "second inbox", {"2/a/sales_daily.csv": b"newer", "2/b/sales_daily.csv": b""}
    )

    stored_df = lake.raw_files.read().selectExpr("site_id", "CAST(content AS binary)")
    assert_same_rows(stored_df, [(1, malformed), (2, b"")])
    shutil.rmtree(f"{lake.raw_files.path}/source=sales")
    deliveries = make_delivery_df(spark, [(1, RUN_DATE, SALES.file_name, "")])
    statuses = audit.check_raw_area(lake, deliveries).groupBy("status").count()
    assert_same_rows(statuses, [("lost", 1), ("not_delivered", 5)])


def test_resume_after_merge_propagates_merged_event_to_gold(spark, lake):
    raw_feeds = {OPS_EVENTS: make_text_df(spark, OPS_EVENTS, [event("a", 0)])}
    DailyRun(lake, RUN_DATE).from_rows(raw_feeds)
    events.merge_into_silver(
        lake, make_typed_df(spark, OPS_EVENTS, [event("b", 0, 5)]), 2
    )

    report = DailyRun(lake, RUN_DATE, resume=True).from_rows(raw_feeds)

    assert list(report.ran) == ["gold/fact_ops_events_daily", "gold/fact_metric_daily"]
    assert_same_rows(lake.metrics.read().select("value"), [(2.0,)])


def test_export_after_daily_run_and_refresh_matches_full_rebuild(spark, lake):
    spend = [(1, day(0), 10, day(0)), (1, day(1), None, day(1))]
    new_spend = [(1, day(0), 99, day(2)), (1, day(2), 30, day(2))]
    initial_events = [event("a", 0)]
    new_events = [event("a", 1, 2), event("b", 0, 2)]

    def make_raw_feeds(*rows: list) -> dict:
        feeds = zip((MARKETING, OPS_EVENTS), rows, strict=True)
        return {feed: make_text_df(spark, feed, feed_rows) for feed, feed_rows in feeds}

    DailyRun(lake, RUN_DATE).from_rows(make_raw_feeds(spend, initial_events))
    typed = {
        feed: cast_to_schema(df, feed)
        for feed, df in make_raw_feeds(new_spend, new_events).items()
    }
    IncrementalMetrics(lake).refresh(
        stack_feeds({MARKETING: typed[MARKETING]}), typed[OPS_EVENTS]
    )
    exported = export_metrics(lake, lake.metrics.read()).read().collect()

    DailyRun(lake, RUN_DATE).from_rows(
        make_raw_feeds(spend + new_spend, initial_events + new_events)
    )
    assert sorted(row.value for row in exported) == [2, 10, 20, 30]
    assert_same_rows(lake.metrics.read(), exported)


def test_streamed_files_update_only_their_sites_in_existing_lake(spark, lake):
    def make_files_df(*deliveries: tuple):
        rows = [
            (site, day(run_day), SALES.file_name, text)
            for site, run_day, text in deliveries
        ]
        return make_delivery_df(spark, rows)

    lake = replace(lake, by_date=[])
    DailyRun(lake, day(5)).from_files(
        make_files_df(*((site, 5, sales_file(1)) for site in range(4)))
    )

    GoldFileStream(lake).apply(
        make_files_df((1, 6, sales_file(2)), (2, 4, HEADER), (3, 6, HEADER)), 1
    )

    assert_same_rows(read_revenue(lake), [(0, 1.0), (1, 2.0), (2, 1.0)])
    assert all(lake.silver(feed).is_complete() for feed in FEEDS)


def test_checks_and_series_read_stored_metrics_table(spark, lake):
    lake = replace(lake, by_date=[])
    rows = [(1, day(n), 7, 10 if n == 200 else 100, day(n)) for n in range(201)]
    DailyRun(lake, RUN_DATE).from_rows({SALES: make_text_df(spark, SALES, rows)})
    assert_same_rows(
        check_revenue_dip_gold(spark, lake.root), [(1, 201, day(200), 10, 100, True)]
    )

    lake.metrics.rewrite(lambda df: df.filter("metric_name != 'revenue'"))

    assert_same_rows(
        check_revenue_dip_gold(spark, lake.root), [(1, 0, None, None, None, False)]
    )
    assert revenue_series(spark, lake.root).count() == 0
    assert revenue_series(spark, lake.root, metric="orders").count() == 201
    failures = audit.summarize(audit.audit_lake(lake, RUN_DATE)).select(
        "suite", "failed_count"
    )
    missing_table_failures = dict.fromkeys(["bronze", "silver", "gold", "events"], 1)
    assert dict(failures.collect()) == {"raw": 5, "outage": 1, **missing_table_failures}


def test_compaction_recovers_from_failed_file_swap_without_data_loss(
    spark, lake, monkeypatch
):
    silver = events.with_load_no(lake.silver(OPS_EVENTS))
    loads = [
        [event("a", 0), event("b", 1), event("c", None)],
        [event("d", 0), event("e", None)],
    ]
    for load_no, rows in enumerate(loads, start=1):
        events.merge_into_silver(lake, make_typed_df(spark, OPS_EVENTS, rows), load_no)
    before = silver.read().collect()
    untouched_files = list_data_files(silver.path, f"date={day(1)}")
    original_overwrite = ParquetTable._overwrite

    def fail_during_overwrite(table, *args):
        if table.path != silver.path:
            return original_overwrite(table, *args)
        shutil.rmtree(f"{silver.path}/date={day(0)}")
        raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(ParquetTable, "_overwrite", fail_during_overwrite)
        compact(lake.silver(OPS_EVENTS))
    compact(lake.silver(OPS_EVENTS))

    assert_same_rows(silver.read(), before)
    assert (
        untouched_files < list_data_files(silver.path)
        and len(list_data_files(silver.path)) == 3
    )
    assert compact(lake.silver(OPS_EVENTS)) == 0
