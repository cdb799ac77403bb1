"""Export the long-format metric table as CSV for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import DAILY_MEASURES
from daybook.functions.arithmetic import round_half_away
from daybook.sources.lake import METRIC_SCHEMA, Lake
from daybook.sources.tables import CsvTable

NON_NEGATIVE_METRICS = ("error_rate_pct",)


def round_to_feed_precision(metrics_df: DataFrame) -> DataFrame:
    """Round values to their feed's precision, so imputed and reported values share one format.

    Negative values of ``NON_NEGATIVE_METRICS`` are clamped to zero first.
    """
    metric = F.col("metric_name")
    value = F.col("value")
    clamped = F.when(metric.isin(*NON_NEGATIVE_METRICS) & (value < 0), 0.0).otherwise(
        value
    )
    round_exprs = [
        F.when(metric == measure.metric, round_half_away(value, measure.decimals))
        for measure in DAILY_MEASURES
        if measure.decimals is not None
    ]
    return metrics_df.withColumn("value", clamped).withColumn(
        "value", F.coalesce(*round_exprs, value)
    )


def export_metrics(lake: Lake, metrics_df: DataFrame) -> CsvTable:
    """Write the metrics as UTF-8 CSV with a header, overwriting the previous export."""
    export_table = CsvTable(
        lake.spark, lake.path("export/fact_metric_daily"), METRIC_SCHEMA
    )
    export_table.publish(round_to_feed_precision(metrics_df))
    return export_table
