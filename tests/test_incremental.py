"""Incremental jobs are idempotent, recover from failures, and preserve unrelated data."""

from __future__ import annotations

from dataclasses import replace

import pytest

from daybook.feeds import MARKETING, OPS_EVENTS, SALES
from daybook.incremental import events, sales
from daybook.incremental.metrics import IncrementalMetrics
from daybook.operators.calendar import Period
from daybook.operators.cleaning import clean_feed
from daybook.operators.readings import stack_feeds
from daybook.operators.reshape import to_fact_rows
from daybook.sources.stages import Received
from daybook.sources.tables import IncompleteTableError
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    day,
    fail_once,
    expect_injected_failure,
    run_definition,
    make_typed_df,
)


def event(
    event_id: str | None, event_day: int, ingestion_day: int, count: int = 1
) -> tuple:
    return (event_id, 1, day(event_day), "deploy", count, day(ingestion_day))


def make_events_df(spark, *rows: tuple):
    return make_typed_df(spark, OPS_EVENTS, rows)


def spend(spark, *days_and_amounts: tuple):
    rows = [(1, day(n), amount, day(n)) for n, amount in days_and_amounts]
    return stack_feeds({MARKETING: make_typed_df(spark, MARKETING, rows)})


def test_bronze_load_overwrites_only_its_ingestion_date_partitions(spark, lake):
    bronze = events.with_load_no(lake.bronze(OPS_EVENTS))
    events.overwrite_ingestion_dates(
        lake, OPS_EVENTS, make_events_df(spark, event("a", 0, 0), event("b", 0, 1)), 1
    )
    first_day_files = list_data_files(bronze.path, f"ingestion_date={day(0)}")

    for _ in range(2):
        events.overwrite_ingestion_dates(
            lake, OPS_EVENTS, make_events_df(spark, event("c", 0, 1)), 2
        )

    assert_same_rows(bronze.read().select("event_id", "load_no"), [("a", 1), ("c", 2)])
    assert first_day_files and first_day_files < list_data_files(bronze.path)


def test_retry_completes_partial_merge(spark, lake):
    events.merge_into_silver(
        lake, make_events_df(spark, event("a", 0, 0), event(None, 0, 0)), 1
    )
    late_events = [
        event("b", 0, 9),
        event("c", 1, 9),
        event("a", 5, 9, count=7),
        event(None, 5, 9),
    ]
    attempts = [late_events[:1], late_events, late_events]

    insert_counts = [
        events.merge_into_silver(lake, make_events_df(spark, *rows), 2)
        for rows in attempts
    ]

    assert insert_counts == [1, 1, 0]
    assert_same_rows(
        lake.silver(OPS_EVENTS).read().select("event_id", "date", "event_count"),
        [("a", day(0), 1), (None, day(0), 1), ("b", day(0), 1), ("c", day(1), 1)],
    )


def test_subsequent_load_rejects_incomplete_table(spark, lake, monkeypatch):
    events_df = make_events_df(spark, event("a", 0, 0))
    fail_once(monkeypatch, "silver")
    with expect_injected_failure():
        events.merge_into_silver(lake, events_df, 1)

    with pytest.raises(IncompleteTableError):
        events.merge_into_silver(lake, events_df, 2)
    with pytest.raises(IncompleteTableError):
        events.overwrite_ingestion_dates(lake, OPS_EVENTS, events_df, 2)
    assert events.merge_into_silver(lake, events_df, 1) == 1


@pytest.mark.parametrize("distance", [1, 10**4, 10**10])
def test_merge_matches_existing_ids_regardless_of_sparsity(spark, lake, distance):
    rows = [event(f"evt-{n * distance:06d}", 0, 0) for n in range(90)]
    rows += [
        event(bad_id, 0, 0)
        for bad_id in (None, " evt-1", "EVT-1", "é", f"evt-{10**30}")
    ]
    events.merge_into_silver(lake, make_events_df(spark, *rows[1:]), 1)

    assert events.merge_into_silver(lake, make_events_df(spark, *rows), 2) == 1


def test_backfill_overwrites_only_its_date_range(spark, lake):
    lake = replace(lake, by_date=["gold"])
    fact = lake.fact(OPS_EVENTS)
    fact.replace(
        to_fact_rows(
            make_events_df(spark, *(event(str(n), n, n) for n in range(3))), OPS_EVENTS
        )
    )
    corrected_df = clean_feed(
        make_events_df(spark, event("x", 0, 9, 5), event("y", 1, 9, 5)), OPS_EVENTS
    )

    for _ in range(2):
        events.backfill_event_fact(lake, corrected_df, Period(day(1), day(2)))
        assert_same_rows(
            fact.read().select("date", "event_count"), [(day(0), 1), (day(1), 5)]
        )


def test_correction_upserts_are_idempotent_and_independent_of_batching(
    spark, lake, awkward_dir
):
    typed_df = Received(spark, awkward_dir).typed(SALES)
    batches = [
        typed_df.filter(f"pmod(hash(orders, ingestion_date), 2) = {n}")
        for n in range(2)
    ]

    for batch in batches:
        sales.upsert_corrections(lake, batch)

    assert sales.upsert_corrections(lake, batches[0]).isEmpty()
    assert_same_rows(
        sales.current_sales_table(lake).read(),
        run_definition("upsert_sales_corrections", awkward_dir),
    )


def test_failed_refresh_is_atomic_and_retry_applies_exactly_once(
    spark, lake, monkeypatch
):
    metrics = IncrementalMetrics(lake)
    metrics.refresh(
        spend(spark, (0, 10), (1, None)), make_events_df(spark, event("a", 0, 0))
    )
    before = metrics.read().collect()
    batch = spend(spark, (2, 30)), make_events_df(
        spark, event("a", 0, 2), event("b", 0, 2)
    )

    fail_once(monkeypatch, "gold/fact_metric_daily/_revisions")
    with expect_injected_failure():
        metrics.refresh(*batch)
    assert_same_rows(metrics.read(), before)

    assert_same_rows(
        metrics.refresh(*batch),
        [
            (1, day(2), "marketing_spend", "inserted", None, 30.0),
            (1, day(1), "marketing_spend", "updated", 10.0, 20.0),
            (1, day(0), "ops_events_deploy", "updated", 1.0, 2.0),
        ],
    )
    assert metrics.refresh(*batch).isEmpty()
