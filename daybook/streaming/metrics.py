"""Streaming updates to the long-format metrics table from the five daily feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daybook.feeds import DAILY_FEEDS
from daybook.incremental.metrics import IncrementalMetrics
from daybook.operators.readings import stack_feeds
from daybook.sources.lake import Lake
from daybook.streaming.inbox import Inbox, foreach_numbered_batch


class MetricStream:
    """Refreshes ``IncrementalMetrics`` on each batch, restating imputed values as means change.

    Replaying a batch is a no-op because all of its records are already stored.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._metrics = IncrementalMetrics(lake)

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        daily_df = stack_feeds({feed: inbox.typed(feed) for feed in DAILY_FEEDS})
        return foreach_numbered_batch(
            daily_df,
            self._lake,
            "live_metrics",
            lambda batch_df, _: self._metrics.refresh(batch_df),
        )

    def read(self) -> DataFrame:
        return self._metrics.read()
