"""A date-partitioned gold layer stores metrics by month, and backfills rewrite only affected months."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest

from daybook.feeds import OPS_EVENTS
from daybook.operators.calendar import Period
from daybook.plans.layers import backfill_metrics, build_metrics
from daybook.sources.lake import LAYERS, METRIC_SCHEMA, Lake
from tests.helpers import assert_same_rows, make_df

JAN_31, FEB_1, FEB_28, MAR_1 = (
    dt.date(2025, *d) for d in [(1, 31), (2, 1), (2, 28), (3, 1)]
)
MID_FEBRUARY = Period.parse("2025-02-10..2025-02-11")
FEEDS = [OPS_EVENTS]


@pytest.fixture
def dated(lake) -> Lake:
    return replace(lake, by_date=LAYERS)


def store_deploys(lake: Lake, counts: dict) -> None:
    fact = lake.fact(OPS_EVENTS)
    fact.replace(
        make_df(
            lake.spark, fact.schema, [(1, d, "deploy", n) for d, n in counts.items()]
        )
    )


def published(lake: Lake) -> dict:
    rows = lake.metrics.read().select("date", "value").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def list_metric_files(lake: Lake) -> set[Path]:
    return set(Path(lake.metrics.path).glob("*/*.parquet"))


def test_backfill_rewrites_only_affected_month_partitions(lake, dated):
    days = [None, JAN_31, FEB_1, FEB_28, MAR_1]
    store_deploys(dated, dict.fromkeys(days, 1))
    build_metrics(dated, FEEDS)
    before = list_metric_files(dated)
    store_deploys(dated, dict.fromkeys(days, 2))

    assert backfill_metrics(dated, MID_FEBRUARY, FEEDS) == 2

    assert published(lake) == {None: 1, JAN_31: 1, FEB_1: 2, FEB_28: 2, MAR_1: 1}
    assert {file.parent.name for file in before ^ list_metric_files(dated)} == {
        "month=2025-02-01"
    }
    assert dict(lake.metrics.read_as_stored().dtypes) == METRIC_SCHEMA


def test_backfill_clears_month_with_no_remaining_facts(dated):
    store_deploys(dated, {JAN_31: 1, FEB_1: 1})
    build_metrics(dated, FEEDS)
    store_deploys(dated, {JAN_31: 1})

    backfill_metrics(dated, MID_FEBRUARY, FEEDS)

    assert published(dated) == {JAN_31: 1}


def test_backfill_fully_rebuilds_table_without_month_partitions(lake, dated):
    store_deploys(dated, {JAN_31: 1, FEB_1: 1})
    build_metrics(lake, FEEDS)

    backfill_metrics(dated, MID_FEBRUARY, FEEDS)

    assert published(dated) == {JAN_31: 1, FEB_1: 1}
    assert len(list_metric_files(dated)) == 2


def test_backfill_supersedes_earlier_revision(spark, dated):
    store_deploys(dated, {FEB_1: 1})
    build_metrics(dated, FEEDS)
    revision = make_df(spark, METRIC_SCHEMA, [(1, FEB_1, "ops_events_deploy", 2.0)])
    dated.metrics.revisions().upsert(revision)
    store_deploys(dated, {FEB_1: 3})

    backfill_metrics(dated, MID_FEBRUARY, FEEDS)

    assert published(dated) == {FEB_1: 3}


def test_period_expands_to_month_boundaries():
    assert (
        str(Period.parse("2023-12-31..2024-02-01").whole_months())
        == "2023-12-01..2024-02-29"
    )
