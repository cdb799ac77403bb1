"""Consecutive, globally ordered row numbers without a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.workspace import materialize

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33

EVENT_ID_PREFIX = "evt-"
EVENT_ID_DIGITS = 6


def number_rows(
    df: DataFrame, order: Sequence[str], name: str = "row_no", start: int = 0
) -> DataFrame:
    """Number the rows in ascending ``order``, nulls last. Ties are broken arbitrarily.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Only those counts are collected to the driver. Range
    boundaries come from sampling, so the sorted rows are materialized before they are counted.
    """
    sort_cols = [F.asc_nulls_last(column) for column in order]
    # Salt with the input partition ID so that a skewed sort key can span several partitions.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*sort_cols, "_origin")
    sorted_df = partitioned_df.drop("_origin").sortWithinPartitions(*sort_cols)
    materialized_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), "sorted"
    )

    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [start]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))

    partition_offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )
    row_offset = F.col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return materialized_df.select(
        (F.get(partition_offsets, partition_id) + row_offset).alias(name), *df.columns
    )


def with_event_ids(events_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add an ``event_id`` in the operations log's format: evt-000001, evt-000002 and so on."""
    numbered_df = number_rows(events_df, order, name="event_id", start=1)
    id_str = F.col("event_id").cast("string")
    padded_id = F.lpad(
        id_str, F.greatest(F.length(id_str), F.lit(EVENT_ID_DIGITS)), "0"
    )
    return numbered_df.withColumn(
        "event_id", F.concat(F.lit(EVENT_ID_PREFIX), padded_id)
    )
