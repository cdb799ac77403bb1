"""Tests for layer jobs and the daily run: table output, run reports and failure recovery."""

from __future__ import annotations

import pytest

from daybook.feeds import MARKETING, OPS_EVENTS, SALES
from daybook.plans import layers
from daybook.plans.daily_run import DailyRun
from daybook.plans.drill import stop_and_resume
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    day,
    fail_on_read,
    fail_once,
    expect_injected_failure,
    partitions,
    make_text_df,
)

RUN_DATE = day(30)
EVENTS = [
    ("evt-000001", 1, day(0), "deploy", "1.0", day(0)),
    ("evt-000001", 1, day(0), "deploy", "1.0", day(3)),
    ("evt-000002", 1, day(1), None, "2.0", day(3)),
]
METRICS = [
    (1, day(0), "ops_events_deploy", 1.0),
    (1, day(1), "ops_events_unknown", 2.0),
]
EVENT_STAGES = [
    f"raw/ops_events/run_date={RUN_DATE}",
    "bronze/ops_events",
    "silver/ops_events",
    "gold/fact_ops_events_daily",
    "gold/fact_metric_daily",
]


@pytest.fixture
def texts(spark):
    return {OPS_EVENTS: make_text_df(spark, OPS_EVENTS, EVENTS)}


def test_bronze_is_partitioned_by_ingestion_date_and_silver_by_event_date(lake, texts):
    report = DailyRun(lake, RUN_DATE).from_rows(texts)

    bronze_report = report.ran["bronze/ops_events"]
    silver_report = report.ran["silver/ops_events"]
    assert partitions(bronze_report.path) == [
        "ingestion_date=2025-01-01",
        "ingestion_date=2025-01-04",
    ]
    assert partitions(silver_report.path) == ["date=2025-01-01", "date=2025-01-02"]
    assert (bronze_report.rows_read, bronze_report.rows_written) == (3, 3)
    assert (silver_report.rows_read, silver_report.rows_written) == (3, 2)
    assert "`event_count` int" in bronze_report.schema
    assert_same_rows(lake.metrics.read(), METRICS)


def test_new_run_date_overwrites_feed_tables_even_when_resuming(spark, lake, texts):
    DailyRun(lake, RUN_DATE).from_rows(texts)

    single_event_input = {OPS_EVENTS: make_text_df(spark, OPS_EVENTS, EVENTS[:1])}
    report = DailyRun(lake, day(31), resume=True).from_rows(single_event_input)

    assert report.skipped == ["gold/dim_date"]
    assert_same_rows(lake.metrics.read(), METRICS[:1])
    assert lake.raw(OPS_EVENTS, RUN_DATE).read().count() == 3


def test_bronze_fails_on_swapped_columns(spark, lake):
    text_df = make_text_df(spark, SALES, [(1, day(0), 5, 200, day(0))])
    swapped_df = text_df.select(
        "site_id", "date", "revenue", "orders", "ingestion_date"
    )
    swapped_df.write.csv(lake.raw(SALES, RUN_DATE).path, header=True)

    with pytest.raises(Exception, match="CSV header does not conform"):
        layers.build_bronze(lake, SALES, RUN_DATE)


@pytest.mark.parametrize("stage", EVENT_STAGES[1:])
def test_failed_run_resumes_from_incomplete_stage(lake, texts, monkeypatch, stage):
    fail_once(monkeypatch, stage)
    with expect_injected_failure():
        DailyRun(lake, RUN_DATE).from_rows(texts)

    report = DailyRun(lake, RUN_DATE, resume=True).from_rows(texts)

    assert list(report.ran) == EVENT_STAGES[EVENT_STAGES.index(stage) :]
    assert_same_rows(lake.metrics.read(), METRICS)


def test_third_attempt_after_stop_and_resume_is_noop(lake, texts):
    second_report = stop_and_resume(lake, RUN_DATE, texts)
    files_before = list_data_files(lake.root)

    third_report = DailyRun(lake, RUN_DATE, resume=True).from_rows(texts)

    assert set(second_report.skipped) == {*EVENT_STAGES[:2], "gold/dim_date"}
    assert not third_report.ran
    assert list_data_files(lake.root) == files_before


def test_failed_feed_blocks_only_downstream_stages(spark, lake, texts):
    marketing_df = make_text_df(spark, MARKETING, [(1, day(0), 10, day(0))])

    with expect_injected_failure():
        DailyRun(lake, RUN_DATE).from_rows(
            {MARKETING: fail_on_read(marketing_df), **texts}
        )

    assert lake.fact(OPS_EVENTS).is_complete() and lake.calendar.is_complete()
    assert not lake.bronze(MARKETING).is_complete() and not lake.metrics.is_complete()
