"""Track upstream sales corrections, which silver ignores because it keeps the earliest record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import SALES, SITE_DAY_KEY
from daybook.operators.dedup import keep_first
from daybook.operators.merge import prune_to_batch_dates
from daybook.sources.keyed_table import KeyedTable
from daybook.sources.lake import Lake
from daybook.sources.tables import JobReport, ParquetTable

HISTORY_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "version_no": "int",
    "orders": "int",
    "revenue": "double",
    "valid_from": "date",
    "valid_to": "date",
}


def current_sales_table(lake: Lake) -> KeyedTable:
    schema = SALES.typed_schema | {"was_corrected": "boolean"}
    return lake.keyed_table(
        "silver/sales_current", schema, *SITE_DAY_KEY, cluster_by="date"
    )


def upsert_corrections(lake: Lake, typed_df: DataFrame) -> DataFrame:
    """Upsert the latest record for each site and date, and return the rows that changed.

    Ties on ingestion date are broken by highest orders, then revenue. The merge only takes maxima,
    so it is idempotent and independent of load order and batch boundaries.
    """
    table = current_sales_table(lake)
    batch_df = typed_df.filter("date IS NOT NULL").withColumn(
        "was_corrected", F.lit(False)
    )
    existing_df = prune_to_batch_dates(table.history(), batch_df)

    def aggregate_state(condition: Column) -> Column:
        record = F.when(condition, F.struct("ingestion_date", "orders", "revenue"))
        values = F.when(condition, F.struct("orders", "revenue"))
        was_corrected = F.bool_or("was_corrected") | (F.min(values) != F.max(values))
        return F.struct(
            F.max(record).alias("record"), was_corrected.alias("was_corrected")
        )

    changed_df = (
        batch_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            aggregate_state(F.isnotnull("load_no")).alias("old"),
            aggregate_state(F.lit(True)).alias("new"),
        )
        .filter("NOT new <=> old")
    )
    return table.upsert(
        changed_df.select(*SITE_DAY_KEY, "new.record.*", "new.was_corrected")
    )


def version_history(typed_df: DataFrame) -> DataFrame:
    """Return the SCD Type 2 sales history for each site and date.

    A version is valid from its ingestion date until the next version's, exclusive. Unchanged
    resends don't create a version. Rows are first deduplicated per ingestion date by highest
    orders, then revenue, so window partitions stay small even for heavily resent records.
    """
    dated_df = typed_df.filter("date IS NOT NULL AND ingestion_date IS NOT NULL")
    deduplicated_df = keep_first(
        dated_df,
        [*SITE_DAY_KEY, "ingestion_date"],
        [F.desc("orders"), F.desc("revenue")],
    )
    window = Window.partitionBy(*SITE_DAY_KEY).orderBy("ingestion_date")
    values = F.struct("orders", "revenue")
    versions_df = deduplicated_df.withColumn(
        "same", values.eqNullSafe(F.lag(values).over(window))
    )
    return versions_df.filter("NOT same").select(
        *SITE_DAY_KEY,
        F.row_number().over(window).alias("version_no"),
        "orders",
        "revenue",
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(window).alias("valid_to"),
    )


def sales_history(lake: Lake) -> ParquetTable:
    return lake.table("silver/sales_history", HISTORY_SCHEMA)


def build_sales_history(lake: Lake, typed_df: DataFrame) -> JobReport:
    return sales_history(lake).publish(version_history(typed_df))
