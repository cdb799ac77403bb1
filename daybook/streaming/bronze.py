"""Streaming ingestion of each site's latest valid file into the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.feeds import FEEDS, Feed
from daybook.operators.dedup import keep_first
from daybook.operators.deliveries import (
    has_expected_header,
    with_header_status,
    with_source,
)
from daybook.operators.reshape import union_by_source
from daybook.plans import layers
from daybook.plans.landing import REJECTED_FILE_SCHEMA, replace_sites
from daybook.session import map_concurrently
from daybook.sources.lake import Lake
from daybook.streaming.inbox import Inbox, foreach_numbered_batch

_SENDER_KEY = ("source", "site_id")


class BronzeFileStream:
    """Ingests full-history snapshot files, replacing a site's rows when a newer file arrives.

    Files are ranked by run date, then received time, then file ID, so arrival order doesn't
    matter. A file with an unknown name or an invalid header is quarantined and replaces nothing.
    The tables are shared with the daily run, and sites with no new file keep their rows.

    A snapshot spans every ingestion date, so a batch rewrites each bronze table for which it has a
    newer file. Set the trigger interval to roughly match the frequency of delivery runs.
    """

    name = "bronze_files"

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        file_schema = lake.raw_files.schema
        self._newest = lake.keyed_table(
            f"state/{self.name}/newest", file_schema, *_SENDER_KEY
        )
        self.rejected = lake.keyed_table(
            f"quarantine/{self.name}", REJECTED_FILE_SCHEMA, "file_id"
        )

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        return foreach_numbered_batch(
            inbox.deliveries(), self._lake, self.name, self.apply
        )

    def apply(self, batch_df: DataFrame, load_no: int) -> None:
        files_df = with_source(batch_df)
        null_content = {"content": F.lit(None).cast("string")}
        self.rejected.upsert_once(
            with_header_status(files_df.filter(~has_expected_header())), load_no
        )

        # Load 1 seeds the state with files landed by daily runs, so batch loads are offset by one.
        landed_df = self._lake.raw_files.read_or_empty().filter(has_expected_header())
        self._newest.upsert_once(
            _get_latest_files(landed_df.withColumns(null_content)), 1
        )
        # Rank existing files with null content, so those still the latest can be filtered out.
        existing_df = self._newest.read(as_of=load_no).withColumns(null_content)
        latest_df = _get_latest_files(
            files_df.filter(has_expected_header()).unionByName(existing_df)
        )
        new_files_df = self._newest.upsert_once(
            latest_df.filter("content IS NOT NULL"), load_no + 1
        )

        sources = new_files_df.agg(F.collect_set("source")).first()[0]
        self._publish(
            [feed for feed in FEEDS if feed.source in sources or load_no == 1],
            new_files_df,
        )

    def read(self, feed: Feed) -> DataFrame:
        """Return the feed's typed rows from bronze."""
        return self._lake.bronze(feed).read_or_empty()

    def summary(self) -> DataFrame:
        """Return the current bronze file, row count and latest date for each source and site."""
        bronze_df = union_by_source(
            {feed: self.read(feed) for feed in FEEDS}, "site_id", "date"
        )
        stats_df = bronze_df.groupBy(*_SENDER_KEY).agg(
            F.count("*").alias("n"), F.max("date").alias("last_date")
        )
        columns = [
            *_SENDER_KEY,
            "file_id",
            "run_date",
            "coalesce(n, 0) AS row_count",
            "last_date",
        ]
        return (
            self._newest.read()
            .join(stats_df, list(_SENDER_KEY), "left")
            .selectExpr(*columns)
        )

    def _publish(self, feeds: list[Feed], files_df: DataFrame) -> None:
        map_concurrently(
            self._lake.spark,
            lambda feed: replace_sites(self._lake, feed, files_df),
            feeds,
        )


class GoldFileStream(BronzeFileStream):
    """Also rebuilds each changed feed's silver and fact tables, then the long-format metrics table.

    A file may delete or restate any historical record, shift its site's means, or free an event ID
    for another site. The published tables therefore match a full rebuild from bronze after each batch.
    """

    name = "files_to_gold"

    def _publish(self, feeds: list[Feed], files_df: DataFrame) -> None:
        def rebuild_feed_tables(feed: Feed) -> None:
            replace_sites(self._lake, feed, files_df)
            layers.build_silver(self._lake, feed)
            layers.build_fact(self._lake, feed)

        if map_concurrently(self._lake.spark, rebuild_feed_tables, feeds):
            layers.build_metrics(self._lake)


def _get_latest_files(files_df: DataFrame) -> DataFrame:
    order_by = [
        *map(F.desc, ["run_date", "received_at", "file_id"]),
        F.isnotnull("content"),
    ]
    return keep_first(files_df, _SENDER_KEY, order_by)
