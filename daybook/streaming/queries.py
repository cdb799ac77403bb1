"""Queries that replay a directory of received tables through a streaming job into a new lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.feeds import DAILY_FEEDS, OPS_EVENTS, SALES, WEB_TRAFFIC
from daybook.sources.lake import Lake
from daybook.sources.stages import Received
from daybook.streaming.alerts import RevenueAlertStream
from daybook.streaming.bronze import BronzeFileStream, GoldFileStream
from daybook.streaming.conversion import ConversionStream
from daybook.streaming.events import EventCountStream, SilverEventStream
from daybook.streaming.metrics import MetricStream
from daybook.streaming.replay import replay_deliveries, replay_feeds


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each site's latest valid file into bronze and return a summary of the final state."""
    stream = BronzeFileStream(Lake.scratch(spark))
    replay_deliveries(Received(spark, data_dir).deliveries(), stream.writer)
    return stream.summary()


def stream_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot files through all layers and return the final long-format metrics table."""
    lake = Lake.scratch(spark)
    replay_deliveries(
        Received(spark, data_dir).deliveries(), GoldFileStream(lake).writer
    )
    return lake.metrics.read_or_empty()


def stream_silver_ops_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate operations events as they arrive."""
    stream = SilverEventStream(Lake.scratch(spark))
    replay_feeds(Received(spark, data_dir).all_text(OPS_EVENTS), stream.writer)
    return stream.read()


def stream_ops_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain company-wide daily event counts by type, including arbitrarily late events."""
    stream = EventCountStream(Lake.scratch(spark))
    replay_feeds(Received(spark, data_dir).all_text(OPS_EVENTS), stream.writer)
    return stream.read()


def stream_metric_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the five daily feeds into the long-format metrics table as they arrive."""
    stream = MetricStream(Lake.scratch(spark))
    replay_feeds(Received(spark, data_dir).all_text(*DAILY_FEEDS), stream.writer)
    return stream.read()


def stream_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise revenue drop alerts as sales arrive and return those still active at the end."""
    stream = RevenueAlertStream(Lake.scratch(spark))
    replay_feeds(Received(spark, data_dir).all_text(SALES), stream.writer)
    return stream.read()


def stream_sales_traffic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming sales and traffic by site and date and compute the daily conversion rate."""
    stream = ConversionStream(Lake.scratch(spark))
    replay_feeds(Received(spark, data_dir).all_text(SALES, WEB_TRAFFIC), stream.writer)
    return stream.read()
