"""Incremental loads of the operations event log into the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import OPS_EVENTS, Feed
from daybook.operators.calendar import Period
from daybook.operators.impute import fill_missing
from daybook.operators.merge import prune_to_batch_ranges, find_new_records
from daybook.operators.numbering import EVENT_ID_PREFIX
from daybook.operators.reshape import to_fact_rows
from daybook.sources.keyed_table import KeyedTable
from daybook.sources.lake import Lake
from daybook.sources.tables import ParquetTable

# Ids are sequential, so a batch spans few id blocks. Nonstandard ids map to distant negative
# blocks by their first character; matching is still exact, but pruning is less effective.
_IDS_PER_BLOCK = 1_000
_BLOCKS = 2**18


def with_load_no(table: ParquetTable) -> ParquetTable:
    """Return the table with a ``load_no`` column identifying the load that wrote each row."""
    return table.with_columns(load_no="int")


def _prepare_for_load(table: ParquetTable, load_no: int) -> ParquetTable:
    """Finish any pending rewrite and return the table with its ``load_no`` column.

    Only the first load may create the table; a later batch would be mistaken for the full dataset.
    """
    table.finish_rewrite()
    if load_no > 1:
        table.require_complete()
    return with_load_no(table)


def overwrite_ingestion_dates(
    lake: Lake, feed: Feed, typed: DataFrame, load_no: int
) -> int:
    """Overwrite only the bronze partitions for the ingestion dates in ``typed``."""
    bronze = _prepare_for_load(lake.bronze(feed), load_no)
    return bronze.replace_partitions(typed.withColumn("load_no", F.lit(load_no)))


def filter_new_events(typed: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return cleaned events whose id is not already stored under any date."""
    id_digits = F.regexp_extract("event_id", f"^{EVENT_ID_PREFIX}([0-9]+)", 1)
    numeric_block = F.floor(id_digits.try_cast("bigint") / _IDS_PER_BLOCK) % _BLOCKS
    fallback_block = -_BLOCKS * (1 + F.pmod(F.ascii("event_id"), F.lit(128)))
    block = F.coalesce(numeric_block, fallback_block)
    # Skip computing ranges for the first batch: it is often the largest, with nothing to prune.
    existing_df = (
        stored_df
        if stored_df.isEmpty()
        else prune_to_batch_ranges(stored_df, typed, "event_id", block)
    )
    new_events_df = find_new_records(
        typed.select(*OPS_EVENTS.columns), existing_df, OPS_EVENTS.key
    )
    return fill_missing(new_events_df.drop("ingestion_date"), OPS_EVENTS.fills)


def merge_into_silver(lake: Lake, typed: DataFrame, load_no: int) -> int:
    """Append new events to silver under their event dates and return the number inserted.

    Existing events are never rewritten. An interrupted merge is safe to rerun, because events
    it already committed are skipped.
    """
    silver = _prepare_for_load(lake.silver(OPS_EVENTS), load_no)
    new_events_df = filter_new_events(typed, silver.read_or_empty())
    return silver.append(new_events_df.withColumn("load_no", F.lit(load_no)))


def seen_events_table(lake: Lake, name: str) -> KeyedTable:
    """Return the state table that tracks which events a job has already counted."""
    return lake.keyed_table(
        name, lake.silver(OPS_EVENTS).schema, "event_id", cluster_by="event_id"
    )


def record_new_events(
    state_table: KeyedTable, typed: DataFrame, load_no: int
) -> DataFrame:
    """Store and return the cleaned events not seen in any earlier load."""
    return state_table.upsert(
        filter_new_events(typed, state_table.history(as_of=load_no - 1)), load_no
    )


def backfill_event_fact(lake: Lake, clean_events_df: DataFrame, period: Period) -> int:
    """Rebuild the event fact table for ``period``, leaving all other dates unchanged.

    The lake's fact tables must be partitioned by date. Dates that no longer have events are cleared.
    """
    fact = lake.fact(OPS_EVENTS)
    return fact.replace_where(
        to_fact_rows(clean_events_df, OPS_EVENTS), period.contains()
    )
