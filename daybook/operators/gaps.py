"""Gap detection for integer sequences that may be too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.reshape import union_all

_WORD_SIZE = 64
_BITS_PER_LEVEL = 20


def find_gaps(
    df: DataFrame, sequence_col: Column, greatest: int, within: Sequence[str] = ()
) -> DataFrame:
    """Find each range of missing numbers between two existing values, grouped by ``within``.

    Values must be between 0 and ``greatest``; duplicates and nulls are ignored. The result has the
    columns ``first_missing``, ``last_missing`` and ``missing_count``.

    Gaps are first found within blocks of about a million numbers. Each block is then aggregated to
    its min/max range, and the step repeats to find gaps between those ranges. This limits window
    partitions to about a million rows, however sparse the sequence is.
    """
    ranges_df = find_contiguous_ranges(df, sequence_col, within)
    gap_dfs = []
    for bit_offset in range(0, max(greatest.bit_length(), 1), _BITS_PER_LEVEL):
        block_id = F.shiftright(
            "low", min(bit_offset + _BITS_PER_LEVEL, _WORD_SIZE - 1)
        )
        block_key = [*within, "block"]
        # The window and the aggregation below share a single shuffle.
        blocks_df = ranges_df.withColumn("block", block_id).repartition(*block_key)
        prev_high = F.lag("high").over(Window.partitionBy(*block_key).orderBy("low"))
        gap_dfs.append(blocks_df.select(*within, prev_high.alias("before"), "low"))
        ranges_df = blocks_df.groupBy(*block_key).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_all(gap_dfs)
        .filter("low > before + 1")
        .selectExpr(
            *within,
            "before + 1 AS first_missing",
            "low - 1 AS last_missing",
            "low - before - 1 AS missing_count",
        )
    )


def find_contiguous_ranges(
    df: DataFrame, sequence_col: Column, within: Sequence[str]
) -> DataFrame:
    """Collapse consecutive numbers into ``low`` to ``high`` ranges, each within one 64-bit word.

    Numbers are encoded as bitmaps, so adjacent values and duplicates combine before the shuffle.
    """
    bitmaps_df = (
        df.select(*within, sequence_col.alias("number"))
        .groupBy(*within, F.expr(f"number - number % {_WORD_SIZE} AS base"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(number % {_WORD_SIZE}))) AS bits"))
    )

    def find_boundary_offsets(neighbour_bits: Column) -> Column:
        boundary_bits = F.col("bits").bitwiseAND(F.bitwise_not(neighbour_bits))
        offsets = F.sequence(F.lit(0), F.lit(_WORD_SIZE - 1))
        return F.filter(offsets, lambda offset: F.getbit(boundary_bits, offset) == 1)

    starts = find_boundary_offsets(F.shiftleft("bits", 1)).alias("start")
    ends = find_boundary_offsets(F.shiftrightunsigned("bits", 1)).alias("end")
    ranges_df = bitmaps_df.select(*within, "base", F.inline(F.arrays_zip(starts, ends)))
    return ranges_df.selectExpr(*within, "base + start AS low", "base + end AS high")
