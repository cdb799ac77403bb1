"""Conversion rates from the streaming sales and traffic feeds, matched by site and date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.feeds import ALLOWED_DELAY_DAYS, SALES, SITE_DAY_KEY, WEB_TRAFFIC, Feed
from daybook.operators.reshape import union_all
from daybook.sources.lake import Lake
from daybook.streaming.inbox import (
    Inbox,
    foreach_numbered_batch,
    is_within_allowed_delay,
)

_PAIR_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "orders": "int",
    "visits": "int",
    "complete_on": "date",
    "conversion_rate": "double",
}
_SECONDS_PER_DAY = 86_400


def _event_time(date_col: str) -> Column:
    """Convert a date to event time, offset so even year 1 is after the initial watermark of 0."""
    days = F.expr(f"datediff({date_col}, DATE'{dt.date.min}') + 1L")
    return F.timestamp_seconds(days * _SECONDS_PER_DAY).alias("event_time")


def _record_struct(feed: Feed) -> Column:
    """Pack a feed's measures into a struct whose minimum is the row silver deduplication keeps."""
    fields = ", ".join(
        f"{m.name} IS NULL AS no_{m.name}, {m.name}" for m in feed.measures
    )
    return F.expr(f"struct(ingestion_date, {fields}) AS {feed.source}")


class ConversionStream:
    """Upserts a site's daily conversion rate as soon as both feeds have reported that day.

    The feeds are combined in one streaming aggregation because a stream-stream join would fan out
    on duplicate records. A day's state is evicted once both feeds have advanced past its allowed
    delay.
    """

    def __init__(
        self, lake: Lake, allowed_delay_days: int = ALLOWED_DELAY_DAYS
    ) -> None:
        self._lake = lake
        self._allowed_delay_days = allowed_delay_days
        self._pairs = lake.keyed_table(
            "gold/conversion_live", _PAIR_SCHEMA, *SITE_DAY_KEY
        )

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        watermark_delay = f"{self._allowed_delay_days + 1} days"
        branch_dfs = []
        for feed in (SALES, WEB_TRAFFIC):
            typed_df = inbox.typed(feed)
            on_time_df = typed_df.filter(
                is_within_allowed_delay(self._allowed_delay_days)
            )
            branch_dfs.append(
                on_time_df.select(
                    *SITE_DAY_KEY, _event_time("date"), _record_struct(feed)
                )
            )
            # The global watermark is the minimum across branches. This one tracks ingestion dates,
            # so a future-dated record can't advance the watermark past days that are still open.
            branch_dfs.append(typed_df.select(_event_time("ingestion_date")).dropna())
        watermarked_dfs = [
            df.withWatermark("event_time", watermark_delay) for df in branch_dfs
        ]
        conversion_df = (
            union_all(watermarked_dfs, fill_absent_columns=True)
            .groupBy(*SITE_DAY_KEY, "event_time")
            .agg(F.min("sales").alias("sales"), F.min("web_traffic").alias("traffic"))
            .filter("sales IS NOT NULL AND traffic IS NOT NULL")
            .selectExpr(
                *SITE_DAY_KEY,
                "sales.orders",
                "traffic.visits",
                "greatest(sales.ingestion_date, traffic.ingestion_date) AS complete_on",
                "try_divide(sales.orders, traffic.visits) AS conversion_rate",
            )
        )
        writer = foreach_numbered_batch(
            conversion_df, self._lake, "conversion", self._store
        )
        return writer.outputMode("update")

    def _store(self, batch_df: DataFrame, _: int) -> None:
        # Don't skip replayed batches: the state store only commits when the batch is executed.
        # The upsert is idempotent.
        self._pairs.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._pairs.read()
