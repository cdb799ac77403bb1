"""Generate test feeds by injecting realistic upstream faults into a lake's clean rows.

The ground truth for these feeds is known, so they can be used to test job changes at full scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import FEEDS, Feed
from daybook.operators.degrade import SEED, inject_faults
from daybook.session import map_concurrently
from daybook.sources.lake import Lake

# The operations log has no missing values, but a higher duplicate rate than the daily feeds.
EVENT_FAULT_RATES = {"null_rate": 0.0, "repeat_rate": 0.02}


def to_degraded_text(clean_df: DataFrame, feed: Feed, seed: int = SEED) -> DataFrame:
    """Inject nulls, duplicates and late arrivals, then cast the feed's CSV columns to strings."""
    measures = [measure.name for measure in feed.measures]
    fault_rates = {} if feed.is_daily else EVENT_FAULT_RATES
    degraded_df = inject_faults(clean_df, feed.key, measures, seed=seed, **fault_rates)
    string_columns = {name: F.col(name).cast("string") for name in feed.header}
    return degraded_df.withColumns(string_columns).select(*feed.columns)


def write_degraded_feeds(lake: Lake, output_dir: str, seed: int = SEED) -> None:
    """Write degraded copies of all silver tables to a new directory, in the input table format."""

    def write_feed(feed: Feed) -> None:
        # Use a seed per feed: feeds share keys, so one seed would make all late on the same days.
        text_df = to_degraded_text(
            lake.silver(feed).read(), feed, seed * len(FEEDS) + FEEDS.index(feed)
        )
        text_df.write.parquet(f"{output_dir}/{feed.table}.parquet")

    map_concurrently(lake.spark, write_feed, FEEDS)
