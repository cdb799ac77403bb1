"""Change detection between snapshot files that each contain a sender's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.deliveries import (
    explode_data_lines,
    has_expected_header,
    filter_known_sources,
)
from daybook.sources.workspace import materialize

_FILE_KEY = ["site_id", "source", "run_date"]


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest file for each site, source and run date, selected by metadata alone.

    Only the few resent files need deduplication. Their lookup table is materialized so Spark knows
    its size and can broadcast it when small, which avoids shuffling file contents. Otherwise Spark
    falls back to a shuffle join.
    """
    files_df = filter_known_sources(deliveries_df).withColumn(
        "receipt", F.struct("received_at", "file_id")
    )
    receipts_df = files_df.groupBy(_FILE_KEY).agg(
        F.max("receipt").alias("last"), F.count("*").alias("n")
    )
    resent_df = materialize(receipts_df.filter("n > 1").drop("n"), "resent")
    latest_df = files_df.join(resent_df, _FILE_KEY, "left").filter(
        "last IS NULL OR last = receipt"
    )
    return latest_df.drop("receipt", "last")


def diff_file_lines(files_df: DataFrame) -> DataFrame:
    """Return the lines whose occurrence count differs from the previous loadable file.

    An updated record appears as one removed line and one added line. Whole files, at most one per
    run, are paired first, so lines are split and counted within a partition and never shuffled.
    """
    window = Window.partitionBy("source", "site_id").orderBy("run_date")
    pairs_df = files_df.filter(has_expected_header()).select(
        "source",
        "site_id",
        "run_date",
        F.lag("run_date").over(window).alias("previous_run_date"),
        F.lag("content").over(window).alias("old"),
        F.col("content").alias("new"),
    )
    unpivoted_df = pairs_df.filter("old != new").selectExpr(
        "* EXCEPT (old, new)", "stack(2, false, old, true, new) AS (is_new, content)"
    )
    return (
        explode_data_lines(unpivoted_df)
        .groupBy("source", "site_id", "run_date", "line_text", "previous_run_date")
        .agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
        .filter("old_count != new_count")
    )
