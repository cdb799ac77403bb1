"""Replay historical data through a streaming job to backfill its tables or test it."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.feeds import Feed
from daybook.functions.cells import parse_date
from daybook.session import map_concurrently
from daybook.sources.folders import Folder
from daybook.sources.stages import DELIVERIES_TABLE
from daybook.sources.workspace import new_work_folder
from daybook.streaming.inbox import Inbox, drain

StreamJob = Callable[[Inbox], DataStreamWriter]

BATCH_COUNT = 3


def replay_feeds(
    texts: Mapping[Feed, DataFrame], job: StreamJob, batch_count: int = BATCH_COUNT
) -> None:
    """Replay raw text rows through a job in ingestion date order, with null dates last.

    Batch boundaries are approximate quantiles of the first feed's ingestion dates.
    """
    first_feed_df = next(iter(texts.values()))
    ingestion_day = F.unix_date(parse_date("ingestion_date"))
    probabilities = [i / batch_count for i in range(1, batch_count)]
    boundaries = first_feed_df.select(ingestion_day.alias("day")).approxQuantile(
        "day", probabilities, 0.01
    )
    batch_no = F.coalesce(
        *[F.when(F.col("day") <= boundary, i) for i, boundary in enumerate(boundaries)],
        F.lit(len(boundaries)),
    )
    tables = {
        feed.table: df.withColumn("day", ingestion_day) for feed, df in texts.items()
    }
    _replay(first_feed_df.sparkSession, tables, batch_no, job)


def replay_deliveries(
    deliveries: DataFrame, job: StreamJob, batch_count: int = BATCH_COUNT
) -> None:
    """Replay whole files through a job, batched by file ID hash rather than chronologically."""
    batch_no = F.pmod(F.xxhash64("file_id"), F.lit(batch_count))
    _replay(deliveries.sparkSession, {DELIVERIES_TABLE: deliveries}, batch_no, job)


def _replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    batch_no: Column,
    job: StreamJob,
) -> None:
    """Stage all batches in one parallel pass, then move them to the inbox one at a time.

    The stream stops after every batch, so each subsequent batch restarts from the checkpoint.
    """
    work_dir = new_work_folder(spark, "replay")
    inbox = Inbox(spark, f"{work_dir}/inbox")

    def stage_batches(table_name: str) -> Folder:
        batched_df = tables[table_name].withColumn("batch", batch_no).drop("day")
        batched_df.write.parquet(
            f"{work_dir}/pending/{table_name}", partitionBy="batch"
        )
        Folder(spark, inbox.path(table_name)).create()
        return Folder(spark, f"{work_dir}/pending/{table_name}")

    staging_dirs = dict(
        zip(tables, map_concurrently(spark, stage_batches, tables), strict=True)
    )
    entry_names = {
        name for staging_dir in staging_dirs.values() for name in staging_dir.names()
    }
    writer = job(inbox)
    for batch_id in sorted(
        int(n.removeprefix("batch=")) for n in entry_names if n.startswith("batch=")
    ):
        for table_name, staging_dir in staging_dirs.items():
            if staging_dir.has(f"batch={batch_id}"):
                staging_dir.move(
                    f"batch={batch_id}", Folder(spark, inbox.path(table_name))
                )
        drain(writer)
