"""Tests that write-time control totals match the stored data. All rows are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from daybook.feeds import FEEDS, MARKETING, OPS_EVENTS, SALES
from daybook.plans.daily_run import DailyRun
from daybook.plans.queries import daily_run_all_layers
from daybook.quality.layer_checks import compute_control_totals, with_control_totals
from tests.helpers import (
    assert_same_rows,
    day,
    get_physical_plan,
    rows_of,
    make_text_df,
)

RUN_DATE = day(30)
ROWS = {
    SALES: [
        (1, day(0), 2, 10, day(0)),
        (1, day(0), 2, 10, day(0)),
        (1, day(0), 9, 90, day(4)),
        (1, day(1), None, "n/a", None),
        (1, None, 1, 30, day(1)),
    ],
    MARKETING: [(1, None, None, None)],
    OPS_EVENTS: [
        ("evt-1", 1, day(0), "deploy", 1, day(0)),
        ("evt-1", 1, day(2), "deploy", 5, day(3)),
        (None, 1, None, None, None, None),
    ],
}


@pytest.fixture
def texts(spark):
    return {feed: make_text_df(spark, feed, ROWS.get(feed, [])) for feed in FEEDS}


def test_run_reports_control_totals_without_rescanning_tables(spark, empty_dir):
    totals_df = daily_run_all_layers(spark, empty_dir)

    assert "FileScan" not in get_physical_plan(totals_df)
    assert totals_df.count() == 20


def test_write_time_totals_match_stored_totals_for_null_duplicate_and_empty_input(
    lake, texts
):
    report = DailyRun(with_control_totals(lake), RUN_DATE).from_rows(texts)

    write_totals_df = compute_control_totals(lake, report.ran)
    stored_totals_df = compute_control_totals(lake)

    assert write_totals_df.dtypes == stored_totals_df.dtypes
    assert_same_rows(write_totals_df, stored_totals_df)
    assert set(rows_of(write_totals_df)) > {
        ("bronze", "sales", 5, 2, 154.0),
        ("silver", "sales", 3, 2, 63.0),
        ("silver", "marketing", 1, 0, None),
        ("silver", "customers", 0, 0, None),
    }


def test_resumed_run_totals_scan_only_skipped_tables(lake, texts):
    lake = with_control_totals(replace(lake, by_date=["gold"]))
    DailyRun(lake, RUN_DATE).from_rows({SALES: texts[SALES]})
    report = DailyRun(lake, RUN_DATE, resume=True).from_rows(texts)

    totals_df = compute_control_totals(lake, report.ran)

    assert get_physical_plan(totals_df).count("FileScan") == 4
    assert_same_rows(totals_df, compute_control_totals(lake))


def test_retried_task_is_not_double_counted(spark, lake):
    def fail_on_first_attempt(site_id: int) -> bool:
        if site_id == 4_999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")
        return True

    flaky_udf = F.udf(fail_on_first_attempt, "boolean", useArrow=False)
    sites_df = spark.range(5_000, numPartitions=2).filter(flaky_udf("id"))
    fact_df = sites_df.selectExpr(
        "id AS site_id", "DATE '2025-01-01' AS date", "2D AS spend"
    )

    report = with_control_totals(lake).fact(MARKETING).publish(fact_df)

    assert report.totals == {
        "row_count": 5_000,
        "date_count": 1,
        "measure_total": 10_000.0,
    }
