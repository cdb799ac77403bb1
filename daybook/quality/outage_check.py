"""End-to-end check that a known outage is visible in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import SALES, SITE_DAY_KEY
from daybook.operators.baseline import DEFAULT_DROP_RULE, DropDetectionRule
from daybook.operators.dedup import keep_first_arrival
from daybook.sources.stages import Published, Stages

# The company-wide outage began 200 days into the year, on 2025-07-20.
OUTAGE_POSITION = 200


def check_revenue_dip(
    sales: DataFrame,
    position: int = OUTAGE_POSITION,
    rule: DropDetectionRule = DEFAULT_DROP_RULE,
) -> DataFrame:
    """Check that each site's revenue drops at the zero-based row ``position``, in date order.

    ``sales`` must have one row per site and date. A site with too few days, or none, fails.
    """
    row_number = F.row_number().over(
        Window.partitionBy("site_id").orderBy(F.asc_nulls_last("date"))
    )
    indexed_df = sales.withColumn("place", F.when(F.isnotnull("date"), row_number - 1))
    is_dip_row = F.col("place") == position
    in_baseline = F.col("place").between(position - rule.oldest, position - rule.newest)
    site_stats = indexed_df.groupBy("site_id").agg(
        F.count("date").alias("day_count"),
        F.max(F.when(is_dip_row, F.col("date"))).alias("dip_date"),
        F.max(F.when(is_dip_row, F.col("revenue"))).alias("dip_value"),
        F.when(
            F.bool_or(is_dip_row), F.avg(F.when(in_baseline, F.col("revenue")))
        ).alias("baseline"),
    )
    is_drop = rule.is_drop(F.col("dip_value"), F.col("baseline"))
    return site_stats.withColumn("passed", F.coalesce(is_drop, F.lit(False)))


def check_published_dip(stages: Stages) -> DataFrame:
    """Check the metrics table for the dip. A site with sales but no revenue metric rows fails."""
    revenue = stages.metric("revenue").select(
        *SITE_DAY_KEY, F.col("value").alias("revenue")
    )
    if isinstance(stages, Published):
        # The stored metrics may be missing a site. Null-date placeholders don't shift positions.
        sites = stages.fact(SALES).select("site_id").distinct()
        revenue = revenue.unionByName(sites, allowMissingColumns=True)
    return check_revenue_dip(revenue)


def check_raw_revenue_dip(
    typed_sales: DataFrame,
    position: int = OUTAGE_POSITION,
    rule: DropDetectionRule = DEFAULT_DROP_RULE,
) -> DataFrame:
    """Check uncleaned sales for the dip, using the first-ingested revenue per site and day.

    Rows with null revenue get a null date instead of being filtered out. They don't affect row
    positions, but a site with only such rows still appears in the result.
    """
    usable_date = F.when(F.isnotnull("revenue"), F.col("date")).alias("date")
    sales = typed_sales.select("site_id", usable_date, "revenue", "ingestion_date")
    return check_revenue_dip(keep_first_arrival(sales, SITE_DAY_KEY), position, rule)
