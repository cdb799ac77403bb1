"""Type casting, deduplication and imputation for raw feed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from daybook.feeds import Feed
from daybook.functions.cells import PARSERS
from daybook.operators.dedup import keep_first_arrival
from daybook.operators.impute import fill_missing, flag_missing


def parse_column(feed: Feed, column: str) -> Column:
    return PARSERS[feed.typed_schema[column]](column)


def cast_to_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast columns to their declared types. Unparseable values become null; no rows are dropped."""
    return raw_df.withColumns({name: parse_column(feed, name) for name in feed.header})


def deduplicate_feed(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by business key across all ingestion dates, keeping the earliest record."""
    return keep_first_arrival(typed_df.select(*feed.columns), feed.key)


def clean_feed(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate records, then flag and impute missing values.

    Deduplication must come first, or duplicates would be double-counted in the means. It also
    bounds the work per site to one row per day, however many records the site sent.
    """
    deduped_df = deduplicate_feed(typed_df, feed).drop("ingestion_date")
    if feed.is_daily:
        deduped_df = flag_missing(deduped_df, feed.fills)
    return fill_missing(deduped_df, feed.fills, within=["site_id"])
