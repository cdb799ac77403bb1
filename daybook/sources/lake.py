"""Data lake layout: table paths, schemas and partitioning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from daybook.feeds import METRIC_KEY, SITE_DAY_KEY, Feed
from daybook.operators.impute import missing_flag_name
from daybook.session import get_bounded_session
from daybook.sources.folders import Folder
from daybook.sources.keyed_table import KeyedTable, RevisableTable
from daybook.sources.tables import (
    MONTH,
    Aggregates,
    CsvTable,
    ParquetTable,
    Schema,
    Table,
)
from daybook.sources.workspace import new_work_folder

METRIC_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "metric_name": "string",
    "value": "double",
}
EVENT_FACT_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "event_type": "string",
    "event_count": "bigint",
}
CALENDAR_SCHEMA = {
    "date": "date",
    "year": "int",
    "month": "int",
    "quarter": "int",
    "day_of_week": "int",
    "day_name": "string",
    "is_weekend": "boolean",
}
DELIVERY_SCHEMA = {
    "file_id": "bigint",
    "site_id": "bigint",
    "run_date": "date",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}

LAYERS = ("bronze", "silver", "gold")
LAYERS_BY_DATE = ("bronze", "silver")


@dataclass(frozen=True)
class Lake:
    """All tables under one storage root.

    ``by_date`` lists the layers whose tables are partitioned by date. This enables partition
    pruning and per-partition backfills, at the cost of many files. Tables are read the same way in
    either layout. If gold is listed, the long-format metric table is partitioned by month.

    ``totals`` are aggregates computed as a daily run publishes each bronze, silver and gold table.
    """

    spark: SparkSession
    root: str
    by_date: Collection[str] = LAYERS_BY_DATE
    totals: Aggregates | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, by_date: Collection[str] = LAYERS_BY_DATE
    ) -> Lake:
        """Open the lake at ``root`` with a session that bounds task size."""
        stored_bytes = max(map(Folder(spark, root).size_of, ["bronze", "silver"]))
        return cls(get_bounded_session(spark, stored_bytes), root, by_date)

    @classmethod
    def scratch(
        cls, spark: SparkSession, by_date: Collection[str] = LAYERS_BY_DATE
    ) -> Lake:
        """Create an empty lake in the cluster's shared working directory."""
        return cls.open(spark, new_work_folder(spark, "lake"), by_date)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def name_of(self, table: Table) -> str:
        """Return a table's path relative to the lake root, such as ``silver/sales``."""
        return table.path.removeprefix(self.path(""))

    def table(self, name: str, schema: Schema, *partition_by: str) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema, partition_by)

    def keyed_table(
        self, name: str, schema: Schema, *key: str, cluster_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(name), schema, key, cluster_by=cluster_by
        )

    def raw(self, feed: Feed, run_date: dt.date) -> CsvTable:
        """Return the raw text table for one feed and run.

        The partition column is ``run_date``: partitioning by ``ingestion_date`` would shadow the
        records' own ingestion dates when several runs are read together.
        """
        path = self.path(f"raw/{feed.source}/run_date={run_date}")
        return CsvTable(self.spark, path, feed.text_schema, compressed=True)

    @property
    def raw_files(self) -> ParquetTable:
        """Delivered files, stored unmodified, one per row, to avoid the small files problem."""
        schema = {"source": "string", **DELIVERY_SCHEMA}
        # A run writes only six partitions, too few to justify shuffling the file contents.
        return replace(
            self.table("raw/files", schema, "source", "run_date"), rebalance=False
        )

    def bronze(self, feed: Feed) -> ParquetTable:
        """Return the bronze table: typed rows with duplicates, partitioned by ingestion date."""
        return self._layer_table(
            "bronze", feed.source, feed.typed_schema, "ingestion_date"
        )

    def silver(self, feed: Feed) -> ParquetTable:
        """Return the silver table: one clean row per business key, partitioned by business date."""
        schema = {
            name: dtype
            for name, dtype in feed.typed_schema.items()
            if name != "ingestion_date"
        }
        if feed.is_daily:
            schema |= {
                missing_flag_name(measure.name): "boolean" for measure in feed.measures
            }
        table = self._layer_table("silver", feed.source, schema, "date")
        # Sort events by ID, which is the lookup key for merges.
        return table if feed.is_daily else replace(table, sort_by=feed.key)

    def fact(self, feed: Feed) -> ParquetTable:
        """Return the fact table, at site and date grain (plus event type for events)."""
        columns = [*SITE_DAY_KEY, *(measure.name for measure in feed.measures)]
        daily_schema = {name: feed.typed_schema[name] for name in columns}
        schema = daily_schema if feed.is_daily else EVENT_FACT_SCHEMA
        return self._layer_table("gold", feed.fact, schema, "date")

    @property
    def calendar(self) -> ParquetTable:
        return replace(self.table("gold/dim_date", CALENDAR_SCHEMA), totals=self.totals)

    @property
    def metrics(self) -> RevisableTable:
        """All facts in long format: one row per site, date and metric."""
        return RevisableTable(
            self.spark,
            self.path("gold/fact_metric_daily"),
            METRIC_SCHEMA,
            partition_by=(MONTH,) if "gold" in self.by_date else (),
            sort_by=("metric_name", "date"),
            month_of="date",
            totals=self.totals,
            key=METRIC_KEY,
        )

    def _layer_table(
        self, layer: str, name: str, schema: Schema, date_col: str
    ) -> ParquetTable:
        partition_by = [date_col] if layer in self.by_date else []
        return replace(
            self.table(f"{layer}/{name}", schema, *partition_by), totals=self.totals
        )
