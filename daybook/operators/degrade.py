"""Inject realistic data quality faults to test a pipeline at any scale.

``key`` must uniquely identify a row. Random values depend only on the key and the seed, so the
same seed produces the same faults regardless of input order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.draws import random_int_below, uniform
from daybook.operators.numbering import number_rows

# Default fault injection settings for the feeds.
NULL_RATE = 0.01
DUPLICATE_RATE = 0.005
LATE_RATE = 0.02
MAX_DELAY_DAYS = 5
SEED = 42


def _validate_rate(rate: float) -> None:
    if not 0 <= rate <= 1:
        raise ValueError(f"a rate lies between 0 and 1, not at {rate}")


def inject_nulls(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    rate: float = NULL_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Set each value in ``columns`` to null independently with probability ``rate``."""
    _validate_rate(rate)
    return df.withColumns(
        {
            name: F.when(uniform(key, seed, f"blank {name}") >= rate, F.col(name))
            for name in columns
        }
    )


def inject_late_arrivals(
    df: DataFrame,
    key: Sequence[str],
    rate: float = LATE_RATE,
    max_delay_days: int = MAX_DELAY_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``ingestion_date``: ``date``, plus 1 to ``max_delay_days`` with probability ``rate``."""
    _validate_rate(rate)
    if max_delay_days < 1:
        raise ValueError("a late row is at least one day late")
    is_late = uniform(key, seed, "late") < rate
    delay_days = 1 + random_int_below(max_delay_days, key, seed, "delay").cast("int")
    ingestion_date = F.date_add("date", F.when(is_late, delay_days).otherwise(0))
    return df.withColumn("ingestion_date", ingestion_date)


def inject_duplicates(
    df: DataFrame, key: Sequence[str], rate: float = DUPLICATE_RATE, seed: int = SEED
) -> DataFrame:
    """Append ``floor(rate * row_count)`` duplicates (at least one), sampled with replacement.

    ``copy_no`` is 0 for an original row and numbers its duplicates from 1.

    Each duplicate samples a row position. Any random mapping of positions to rows is valid, so
    the sampled positions are mapped to the first rows of a random ordering. Only that subset is
    sorted; the full table is never shuffled.
    """
    _validate_rate(rate)
    original_df = df.withColumn("copy_no", F.lit(0))
    row_count = df.count()
    if row_count == 0:
        return original_df

    duplicate_count = max(1, math.floor(Fraction(str(rate)) * row_count))
    position = random_int_below(row_count, ["id"], seed, "position")
    position_window = Window.partitionBy(position).orderBy("id")
    positions_df = df.sparkSession.range(duplicate_count).select(
        F.first("id").over(position_window).alias("_pick"),
        F.row_number().over(position_window).alias("copy_no"),
    )
    sample_df = _take_random_rows(df, key, seed, duplicate_count, row_count)
    return original_df.unionByName(sample_df.join(positions_df, "_pick").drop("_pick"))


def _take_random_rows(
    df: DataFrame, key: Sequence[str], seed: int, min_rows: int, row_count: int
) -> DataFrame:
    """Sample at least ``min_rows`` rows, numbered from 0 in random order in ``_pick``."""
    randomized_df = df.withColumn("_draw", uniform(key, seed, "order"))
    # Oversample by six standard deviations; retry if still too small (about one in a billion).
    fraction = (min_rows + 6 * math.sqrt(min_rows) + 20) / row_count
    while True:
        sample_df = number_rows(
            randomized_df.filter(F.col("_draw") < fraction),
            ["_draw", *key],
            name="_pick",
        )
        if fraction >= 1 or sample_df.count() >= min_rows:
            return sample_df.drop("_draw")
        fraction *= 2


def inject_faults(
    df: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    null_rate: float = NULL_RATE,
    repeat_rate: float = DUPLICATE_RATE,
    late_rate: float = LATE_RATE,
    max_delay_days: int = MAX_DELAY_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Inject nulls, duplicates and late arrivals.

    Duplicates have the same values as their original row but are delayed independently.
    """
    with_nulls_df = inject_nulls(df, key, measures, null_rate, seed)
    duplicated_df = inject_duplicates(with_nulls_df, key, repeat_rate, seed)
    return inject_late_arrivals(
        duplicated_df, [*key, "copy_no"], late_rate, max_delay_days, seed
    )
