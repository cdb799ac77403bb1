"""Test that streams produce the same tables regardless of batch boundaries or failure points."""

from __future__ import annotations

import itertools
from pathlib import Path

import pytest

from daybook.feeds import DAILY_FEEDS, OPS_EVENTS, SALES, WEB_TRAFFIC
from daybook.sources.stages import DELIVERIES_TABLE, Received
from daybook.streaming import replay
from daybook.streaming.alerts import RevenueAlertStream
from daybook.streaming.bronze import BronzeFileStream
from daybook.streaming.conversion import ConversionStream
from daybook.streaming.events import EventCountStream, SilverEventStream
from daybook.streaming.inbox import Inbox, drain
from daybook.streaming.metrics import MetricStream
from tests.helpers import (
    assert_same_rows,
    day,
    make_delivery_df,
    fail_once,
    expect_injected_failure,
    run_definition,
    make_text_df,
)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


def append_feed_rows(inbox: Inbox, feed, rows) -> None:
    make_text_df(inbox.spark, feed, rows).write.parquet(
        inbox.path(feed.table), mode="append"
    )


def crash_in_second_batch(monkeypatch, lake, table: str | None) -> list[Path]:
    """Fail the second replay batch while writing ``table``, then again just before it commits.

    The second failure is simulated by deleting checkpoint logs; the returned list collects their paths.
    """
    batch_counter = itertools.count(1)
    deleted_logs = []

    def list_checkpoint_logs(log_type: str) -> list[Path]:
        return sorted(Path(lake.root).glob(f"state/*/checkpoint/{log_type}/[0-9]"))

    def drain_with_crashes(writer) -> None:
        if next(batch_counter) == 2:
            commit_count = len(list_checkpoint_logs("commits"))
            if table:
                fail_once(monkeypatch, table)
                with expect_injected_failure():
                    drain(writer)
            drain(writer)
            deleted_logs.extend(
                list_checkpoint_logs("commits")[commit_count:]
                + list_checkpoint_logs("offsets")[commit_count + 1 :]
            )
            for log_file in deleted_logs:
                for file in (log_file, log_file.with_name(f".{log_file.name}.crc")):
                    file.unlink()
        drain(writer)

    monkeypatch.setattr(replay, "drain", drain_with_crashes)
    return deleted_logs


@pytest.mark.parametrize(
    ("definition", "job", "feeds", "last_table"),
    [
        ("stream_silver_ops_events", SilverEventStream, [OPS_EVENTS], None),
        ("stream_ops_daily_counts", EventCountStream, [OPS_EVENTS], "gold/"),
        ("stream_metric_upsert", MetricStream, DAILY_FEEDS, "gold/"),
        ("stream_revenue_alerts", RevenueAlertStream, [SALES], "gold/"),
        ("stream_sales_traffic_match", ConversionStream, [SALES, WEB_TRAFFIC], "gold/"),
    ],
)
def test_feed_stream_recovers_from_crashes(
    spark, lake, awkward_dir, monkeypatch, definition, job, feeds, last_table
):
    stream = job(lake)
    deleted_logs = crash_in_second_batch(monkeypatch, lake, last_table)

    replay.replay_feeds(
        Received(spark, awkward_dir).all_text(*feeds), stream.writer, batch_count=6
    )

    assert deleted_logs
    assert_same_rows(stream.read(), run_definition(definition, awkward_dir))


def test_only_newer_valid_file_overwrites_site_rows(spark, lake, inbox):
    def ingest_files(*files) -> None:
        rows = [
            (site, day(run_day), "sales_daily.csv", content)
            for site, run_day, content in files
        ]
        make_delivery_df(spark, rows).write.parquet(
            inbox.path(DELIVERIES_TABLE), mode="append"
        )
        drain(stream.writer(inbox))

    stream = BronzeFileStream(lake)
    header = "date,orders,revenue,ingestion_date\n"
    ingest_files(*[(site, 5, header + "2025-01-01,1,,") for site in (1, 2, 3, 4)])
    ingest_files(
        (1, 6, header + "2025-01-01,2,,"),
        (2, 4, header),
        (3, 6, "orders\n2"),
        (4, 6, header),
    )

    assert_same_rows(
        stream.read(SALES).select("site_id", "orders"), [(1, 2), (2, 1), (3, 1)]
    )
    assert_same_rows(
        stream.rejected.read().select("site_id", "status"), [(3, "missing_columns")]
    )


def test_alert_is_emitted_immediately_and_retracted_by_late_record(lake, inbox):
    stream = RevenueAlertStream(lake)
    on_time_days = [n for n in range(13) if n != 9]
    append_feed_rows(
        inbox,
        SALES,
        [(1, day(n), 1, 80 if n == 12 else 100, day(n)) for n in on_time_days],
    )
    drain(stream.writer(inbox))
    assert_same_rows(stream.read(), [(1, day(12), 80.0, 100.0)])

    append_feed_rows(
        inbox, SALES, [(1, day(9), 1, 10, day(14)), (1, day(8), 1, 10, day(14))]
    )
    drain(stream.writer(inbox))

    assert stream.read().isEmpty()
    assert_same_rows(stream.too_late.read().select("date"), [(day(8),)])


def test_stream_join_emits_when_both_sides_arrive_and_evicts_expired_state(lake, inbox):
    def run_and_count_state_rows() -> int:
        query = stream.writer(inbox).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    stream = ConversionStream(lake)
    append_feed_rows(inbox, SALES, [(site, day(0), 5, 1, day(0)) for site in range(50)])
    append_feed_rows(inbox, WEB_TRAFFIC, [(0, day(0), 100, 1, day(0))])
    assert run_and_count_state_rows() >= 50
    assert stream.read().count() == 1

    append_feed_rows(inbox, SALES, [(0, day(20), 5, 1, day(20))])
    append_feed_rows(
        inbox, WEB_TRAFFIC, [(1, day(0), 0, 0, day(5)), (1, day(20), 9, 1, day(20))]
    )

    assert run_and_count_state_rows() < 5
    assert_same_rows(
        stream.read(),
        [(0, day(0), 5, 100, day(0), 0.05), (1, day(0), 5, 0, day(5), None)],
    )
