"""The streaming file source and helpers shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.feeds import Feed
from daybook.operators.cleaning import cast_to_schema
from daybook.sources.lake import DELIVERY_SCHEMA, Lake
from daybook.sources.stages import DELIVERIES_TABLE
from daybook.sources.tables import Schema, to_ddl


@dataclass(frozen=True)
class Inbox:
    """Streaming source for Parquet files landed anywhere under ``<folder>/<table name>``.

    Deduplication keeps the first arrival of a record, so a feed's rows must land in ingestion date
    order, with all rows for a date together. Whole-file deliveries may arrive in any order.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}"

    def typed(self, feed: Feed) -> DataFrame:
        return cast_to_schema(self._stream(feed.table, feed.text_schema), feed)

    def deliveries(self) -> DataFrame:
        return self._stream(DELIVERIES_TABLE, DELIVERY_SCHEMA)

    def _stream(self, table_name: str, schema: Schema) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(schema))
        return reader.parquet(self.path(table_name), recursiveFileLookup=True)


def is_within_allowed_delay(allowed_delay_days: int) -> Column:
    """Check that a row arrived early or within the allowed delay; null if either date is null."""
    return F.datediff("ingestion_date", "date") <= allowed_delay_days


def foreach_numbered_batch(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and a 1-based load number.

    After a restart, the last batch may be replayed with the same rows and load number.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id + 1)
    )
    return writer.option(
        "checkpointLocation", lake.path(f"state/{job_name}/checkpoint")
    )


def drain(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
