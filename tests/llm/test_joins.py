from __future__ import annotations

import random

from pyspark.sql import functions as F

from daybook.llm.components import connected_components
from daybook.llm.joins import (
    salted_left_join,
    split_by_bitmap_filter,
    with_group_aggregates,
)
from tests.helpers import make_df, rows_of


def make_skewed_df(spark):
    return spark.range(4_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")


def largest_share(df) -> float:
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_aggregation_and_join_spread_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    totals_df = with_group_aggregates(
        make_skewed_df(spark), ["key"], salt_by="id", n=F.count("*")
    )
    lookup_df = make_df(
        spark, {"key": "bigint", "name": "string"}, [(0, "hot"), (3, "three")]
    )
    joined_df = salted_left_join(make_skewed_df(spark), lookup_df, "key", salt_by="id")

    assert rows_of(totals_df.groupBy("n").count()) == [(1, 2_000), (2_000, 2_000)]
    assert rows_of(joined_df.groupBy("name").count()) == [
        ("hot", 2_000),
        ("three", 1),
        (None, 1_999),
    ]
    assert largest_share(totals_df) < 0.3 and largest_share(joined_df) < 0.3


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000).selectExpr(
        "nullif(CAST(id AS int), 5) AS key", "'x' AS word"
    )
    keys_df = make_df(
        spark, {"key": "bigint"}, [(None,), *((n,) for n in range(0, 10_000, 100))]
    )

    candidates_df, unmatched_df = split_by_bitmap_filter(df, keys_df, "key")

    assert {key for (key,) in rows_of(keys_df)} <= {
        key for key, _ in rows_of(candidates_df)
    }
    assert (
        candidates_df.count() < 110
        and candidates_df.count() + unmatched_df.count() == 10_000
    )


def test_connected_components_of_shuffled_path_star_and_pair(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((299, n) for n in range(200, 299)),
        (7_000, -4),
    ]
    oriented_edges = [(max(edge), min(edge)) for edge in edges]

    roots_df = connected_components(
        make_df(spark, {"node": "bigint", "parent": "bigint"}, oriented_edges * 2)
    )

    expected = [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in range(201, 300)),
        (7_000, -4),
    ]
    assert rows_of(roots_df) == expected
