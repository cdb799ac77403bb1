"""Streaming jobs for the operations event log.

An event may be redelivered after any delay, so no watermark can safely expire its ID. Events are
deduplicated against the stored events instead of holding their IDs in streaming state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.feeds import OPS_EVENTS
from daybook.incremental.events import (
    seen_events_table,
    merge_into_silver,
    record_new_events,
)
from daybook.operators.merge import add_stored_totals, prune_to_batch_dates
from daybook.sources.lake import Lake
from daybook.streaming.inbox import Inbox, foreach_numbered_batch

_COUNT_KEY = ("date", "event_type")
_COUNT_SCHEMA = {
    "date": "date",
    "event_type": "string",
    "distinct_events": "bigint",
    "event_count": "bigint",
}


class SilverEventStream:
    """Merges deduplicated events into the silver table, keeping the first arrival of each."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        merge_batch = partial(merge_into_silver, self._lake)
        return foreach_numbered_batch(
            inbox.typed(OPS_EVENTS), self._lake, "silver_events", merge_batch
        )

    def read(self) -> DataFrame:
        return self._lake.silver(OPS_EVENTS).read_or_empty()


class EventCountStream:
    """Maintains company-wide counts by date and event type, updating past dates for late events."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._counted = seen_events_table(lake, "state/event_counts/events")
        self._counts = lake.keyed_table(
            "gold/ops_counts_live", _COUNT_SCHEMA, *_COUNT_KEY, cluster_by="date"
        )

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        return foreach_numbered_batch(
            inbox.typed(OPS_EVENTS), self._lake, "event_counts", self.apply
        )

    def apply(self, batch_df: DataFrame, load_no: int) -> None:
        if load_no <= self._counts.last_load():
            return
        new_events_df = record_new_events(self._counted, batch_df, load_no)
        deltas_df = new_events_df.groupBy(*_COUNT_KEY).agg(
            F.count("*").alias("distinct_events"),
            F.sum("event_count").alias("event_count"),
        )
        existing_df = prune_to_batch_dates(self._counts.read(), new_events_df)
        self._counts.upsert(
            add_stored_totals(deltas_df, existing_df, _COUNT_KEY), load_no
        )

    def read(self) -> DataFrame:
        return self._counts.read()
