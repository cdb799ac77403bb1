"""Access to feeds at each pipeline stage, backed by received tables or by a lake.

Reports read their input through ``open_stages``, so they run on either source.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.feeds import DAILY_FEEDS, FEEDS, OPS_EVENTS, Feed
from daybook.operators import readings
from daybook.operators.cleaning import clean_feed, cast_to_schema
from daybook.operators.dedup import keep_first_arrival
from daybook.operators.impute import restore_nulls
from daybook.operators.reshape import to_fact_rows, unpivot_fact
from daybook.session import get_bounded_session, max_task_bytes
from daybook.sources.folders import Folder
from daybook.sources.lake import DELIVERY_SCHEMA, Lake
from daybook.sources.row_groups import ensure_splittable
from daybook.sources.tables import Schema, to_ddl

DELIVERIES_TABLE = "feed_files"


class Stages(ABC):
    """Interface for reading each pipeline stage as a lazy DataFrame."""

    @abstractmethod
    def typed(self, feed: Feed) -> DataFrame:
        """Return the feed's bronze rows."""

    @abstractmethod
    def clean(self, feed: Feed) -> DataFrame:
        """Return the feed's silver rows."""

    @abstractmethod
    def fact(self, feed: Feed) -> DataFrame:
        """Return the feed's fact rows."""

    @abstractmethod
    def metrics(self) -> DataFrame:
        """Return the rows of the long-format metric table."""

    @abstractmethod
    def daily_records(self, *feeds: Feed) -> DataFrame:
        """Union the given daily feeds into one row per site, date and feed, without imputation."""

    def all_typed(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {feed: self.typed(feed) for feed in feeds or FEEDS}

    def readings(self, *feeds: Feed) -> DataFrame:
        """Return the daily feeds' metric rows before imputation, with nulls for unreported values.

        Rows are partitioned by site, so per-site and per-series operations need no further shuffle.
        """
        return readings.unstack(
            self.daily_records(*feeds or DAILY_FEEDS).repartition("site_id")
        )

    def daily_metrics(self) -> DataFrame:
        """Return the daily feeds' imputed metric rows with ``was_missing``, partitioned by site."""
        return readings.impute_readings(self.readings())

    def metric(self, name: str) -> DataFrame:
        """Return the long-format rows for a single metric."""
        return self.metrics().filter(F.col("metric_name") == name)

    def event_metrics(self) -> DataFrame:
        """Return the metric rows for the operations event log."""
        return unpivot_fact(self.fact(OPS_EVENTS), OPS_EVENTS)


@dataclass(frozen=True)
class Received(Stages):
    """Stages computed from the receiver's all-site Parquet tables, ``<folder>/<name>.parquet``.

    No stage is materialized. A report built on these views is a single Spark plan and returns the
    same result as it would on the lake's tables after a daily run. Only files with oversized row
    groups are copied, when their table is first opened.
    """

    spark: SparkSession
    folder: str
    _opened: dict[tuple[str, str], DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @cached_property
    def _session(self) -> SparkSession:
        names = [*(feed.table for feed in FEEDS), DELIVERIES_TABLE]
        input_bytes = Folder(self.spark, self.folder).size_of(
            *(f"{n}.parquet" for n in names)
        )
        return get_bounded_session(self.spark, input_bytes)

    def table(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table by name. Tables with a declared schema (the feeds) use bounded tasks."""
        path = f"{self.folder}/{name}.parquet"
        if not schema:
            return self.spark.read.parquet(path)
        reader = self._session.read.schema(to_ddl(schema))
        if Folder(self.spark, self.folder).size_of(f"{name}.parquet") <= max_task_bytes(
            self._session
        ):
            return reader.parquet(path)
        if (cache_key := (name, to_ddl(schema))) not in self._opened:
            self._opened[cache_key] = ensure_splittable(reader.parquet(path))
        return self._opened[cache_key]

    def deliveries(self) -> DataFrame:
        """Return the delivered files, one whole file per row."""
        return self.table(DELIVERIES_TABLE, DELIVERY_SCHEMA)

    def text(self, feed: Feed) -> DataFrame:
        """Return the feed's raw rows, with values as unparsed strings."""
        return self.table(feed.table, feed.text_schema)

    def all_text(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {feed: self.text(feed) for feed in feeds or FEEDS}

    def typed(self, feed: Feed) -> DataFrame:
        return cast_to_schema(self.text(feed), feed)

    def clean(self, feed: Feed) -> DataFrame:
        return clean_feed(self.typed(feed), feed)

    def fact(self, feed: Feed) -> DataFrame:
        return to_fact_rows(self.clean(feed), feed)

    def metrics(self) -> DataFrame:
        return (
            self.daily_metrics().drop("was_missing").unionByName(self.event_metrics())
        )

    def metric(self, name: str) -> DataFrame:
        """Return the rows for a single metric, reading only its source feed."""
        source_feeds = (
            f
            for f in DAILY_FEEDS
            if any(measure.metric == name for measure in f.measures)
        )
        feed = next(source_feeds, OPS_EVENTS)
        return unpivot_fact(self.fact(feed), feed).filter(F.col("metric_name") == name)

    def daily_records(self, *feeds: Feed) -> DataFrame:
        return keep_first_arrival(
            readings.stack_feeds(self.all_typed(*feeds)), readings.STACK_KEY
        )


@dataclass(frozen=True)
class Published(Stages):
    """Stages read from the tables a daily run wrote, without casting or deduplicating again."""

    lake: Lake

    def typed(self, feed: Feed) -> DataFrame:
        return self.lake.bronze(feed).read()

    def clean(self, feed: Feed) -> DataFrame:
        return self.lake.silver(feed).read()

    def fact(self, feed: Feed) -> DataFrame:
        return self.lake.fact(feed).read()

    def metrics(self) -> DataFrame:
        return self.lake.metrics.read()

    def daily_records(self, *feeds: Feed) -> DataFrame:
        reported_dfs = {
            feed: restore_nulls(self.clean(feed), feed.fills) for feed in feeds
        }
        return readings.stack_feeds(reported_dfs, carried=())


def open_stages(spark: SparkSession, folder: str) -> Stages:
    """Open the stages in ``folder``, which is a lake root or a directory of received tables."""
    is_lake = Folder(spark, folder).has("silver")
    return Published(Lake.open(spark, folder)) if is_lake else Received(spark, folder)
