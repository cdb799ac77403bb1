"""Queries that apply the general-purpose operators to a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.feeds import MARKETING
from daybook.operators.cleaning import deduplicate_feed
from daybook.operators.degrade import (
    inject_nulls,
    inject_late_arrivals,
    inject_duplicates,
)
from daybook.operators.impute import fill_missing, flag_missing
from daybook.operators.numbering import with_event_ids
from daybook.sources.stages import Received

ORDER_KEY = ["o_orderkey"]


def fill_table_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing spend with the global mean, which also covers sites that never report it."""
    deduped_df = deduplicate_feed(
        Received(spark, data_dir).typed(MARKETING), MARKETING
    ).drop("ingestion_date")
    return fill_missing(flag_missing(deduped_df, MARKETING.fills), MARKETING.fills)


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the ``events`` table a sequential ID in the operations log's format."""
    events_df = Received(spark, data_dir).table("events")
    projected_df = events_df.select(
        "ts", F.col("event_id").alias("source_event_id"), "event_type"
    )
    return with_event_ids(projected_df, order=projected_df.columns).select(
        "event_id", "source_event_id", F.to_date("ts").alias("date"), "event_type"
    )


def degrade_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``orders`` table with about 1% of customer keys and prices set to null."""
    columns = ["o_custkey", "o_totalprice"]
    orders_df = (
        Received(spark, data_dir)
        .table("orders")
        .select(*ORDER_KEY, "o_orderstatus", *columns)
    )
    return inject_nulls(orders_df, ORDER_KEY, columns)


def degrade_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``orders`` table with 0.5% randomly sampled duplicate rows appended."""
    columns = ["o_custkey", "o_orderstatus", "o_totalprice"]
    orders_df = Received(spark, data_dir).table("orders").select(*ORDER_KEY, *columns)
    return inject_duplicates(orders_df, ORDER_KEY).select(
        *ORDER_KEY, "copy_no", *columns
    )


def degrade_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with an ingestion date, delaying about 2% of them by one to five days."""
    orders_df = Received(spark, data_dir).table("orders")
    order_dates_df = orders_df.select(
        *ORDER_KEY, F.to_date("o_orderdate").alias("date")
    )
    return inject_late_arrivals(order_dates_df, ORDER_KEY)
