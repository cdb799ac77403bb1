"""Join helpers that handle key skew and avoid shuffling unaffected rows.

The salted helpers scan ``df`` twice, so pass a materialized table or a cheap view of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "salt"

# Caps the broadcast bitmap filter at this many rows of two longs (16 MiB), regardless of key count.
_BITMAP_WORDS = 1 << 20


def add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a salt column that distributes each key's rows across all shuffle partitions.

    The salt is a hash of the ``salt_by`` column, so task retries partition rows deterministically.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int"))


def replicate_per_salt(lookup: DataFrame, salted_df: DataFrame, key: str) -> DataFrame:
    """Replicate each ``lookup`` row once per salt value that occurs with its key."""
    return salted_df.select(key, SALT).distinct().join(lookup, key)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Perform a salted left join with a lookup table that has one row per key."""
    df = add_salt(df, salt_by)
    return df.join(replicate_per_salt(lookup, df, key), [key, SALT], "left").drop(SALT)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregate columns computed over rows with the same non-null keys.

    A window function would send an entire group to one task. Instead, groups are partially
    aggregated before the shuffle, and the results are joined back on the keys and salt.
    """
    df = add_salt(df, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = df.groupBy(*keys).agg(*agg_exprs, F.collect_set(SALT).alias(SALT))
    return df.join(groups.withColumn(SALT, F.explode(SALT)), [*keys, SALT]).drop(SALT)


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that can't.

    Membership is tested with a bounded-size bitmap, so an exact join must follow. With tens of
    millions of keys the bitmap saturates and the false positive rate rises, but there are no false
    negatives.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(value), 6), F.lit(_BITMAP_WORDS))

    def bit_mask(value: Column) -> Column:
        bit_index = F.xxhash64(value).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    value = F.col(key).cast(df.select(key).schema[0].dataType)
    words = keys_df.groupBy(word_index(value).alias("word")).agg(
        F.bit_or(bit_mask(value)).alias("bits")
    )
    bitmap = F.broadcast(words.alias("bitmap"))
    is_set = F.col("bitmap.bits").bitwiseAND(bit_mask(value)) != 0
    may_match = (F.col("bitmap.word") == word_index(value)) & is_set
    return df.join(bitmap, may_match, "left_semi"), df.join(
        bitmap, may_match, "left_anti"
    )
