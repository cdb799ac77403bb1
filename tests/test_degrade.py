"""Faults are injected at the configured rates, are deterministic per seed, and are fixed by cleaning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.feeds import SALES, SITE_DAY_KEY
from daybook.operators import queries
from daybook.operators.cleaning import clean_feed
from daybook.operators.degrade import inject_nulls, inject_faults, inject_duplicates
from daybook.sources.stages import Received
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture
def sales(spark):
    return spark.range(5000).selectExpr(
        "id DIV 100 AS site_id",
        "date_add(DATE'2025-01-01', int(id % 100)) AS date",
        "int(id) AS orders",
        "id * 45D AS revenue",
    )


def orders_by_key(spark, data_dir, *columns) -> dict[int, list]:
    orders = Received(spark, data_dir).table("orders").select("o_orderkey", *columns)
    return {key: values for key, *values in rows_of(orders)}


def assert_count_close(count: int, expected: float) -> None:
    assert abs(count - expected) <= 1 + 5 * math.sqrt(expected)


def test_nulls_are_injected_independently_and_other_values_are_unchanged(
    spark, data_dir
):
    before = orders_by_key(
        spark, data_dir, "o_orderstatus", "o_custkey", "o_totalprice"
    )
    after = rows_of(queries.degrade_null_cells(spark, data_dir))

    def get_changes(col_idx: int) -> dict:
        return {
            key: row[col_idx]
            for key, *row in after
            if row[col_idx] != before[key][col_idx]
        }

    assert [key for key, *_ in after] == list(before)
    assert not get_changes(0)
    for n in (1, 2):
        assert set(get_changes(n).values()) <= {None}
        assert_count_close(
            len(get_changes(n)),
            0.01 * sum(row[n] is not None for row in before.values()),
        )
    assert len(get_changes(1).keys() & get_changes(2).keys()) <= 5 + 0.001 * len(before)


def test_exact_number_of_identical_duplicates_is_sampled_from_all_rows(spark, data_dir):
    before = orders_by_key(
        spark, data_dir, "o_custkey", "o_orderstatus", "o_totalprice"
    )
    after = rows_of(queries.degrade_repeat_rows(spark, data_dir))

    key_counts = Counter(key for key, *_ in after)
    assert after == [
        (key, n, *before[key]) for key in before for n in range(max(key_counts[key], 1))
    ]
    num_duplicates = len(after) - len(before)
    assert num_duplicates == (max(1, len(before) // 200) if before else 0)
    lower_half_duplicates = sum(
        key_counts[key] - 1 for key in list(before)[: len(before) // 2]
    )
    assert abs(lower_half_duplicates - num_duplicates / 2) <= 1 + 2.5 * math.sqrt(
        num_duplicates
    )


def test_duplicates_are_sampled_with_replacement(sales):
    counts = dict(
        inject_duplicates(sales, SITE_DAY_KEY, rate=1)
        .groupBy("copy_no")
        .count()
        .collect()
    )

    assert sum(counts.values()) == 10_000
    assert_count_close(counts[1], 5000 * (1 - 1 / math.e))
    assert_count_close(counts[2], 5000 * (1 - 2 / math.e))


def test_arrival_delays_are_uniformly_distributed(spark, data_dir):
    before = orders_by_key(spark, data_dir, F.to_date("o_orderdate"))
    after = rows_of(queries.degrade_late_arrival(spark, data_dir))

    assert [(key, [date]) for key, date, _ in after] == list(before.items())
    assert all(arrival is None for _, date, arrival in after if date is None)
    delays = Counter((arrival - date).days for _, date, arrival in after if date)
    assert set(delays) <= set(range(6))
    for delay in range(1, 6):
        assert_count_close(delays[delay], 0.004 * delays.total())


def test_fault_injection_depends_on_seed_not_partitioning(sales):
    def collect_with_faults(df, seed):
        return rows_of(
            inject_faults(df, SITE_DAY_KEY, ["orders", "revenue"], seed=seed)
        )

    baseline = collect_with_faults(sales, seed=1)

    assert baseline == collect_with_faults(
        sales.repartition(7).sortWithinPartitions(F.desc("date")), seed=1
    )
    assert baseline != collect_with_faults(sales, seed=2)


def test_cleaning_restores_all_rows_and_flags_injected_nulls(sales):
    clean_df = clean_feed(inject_faults(sales, SITE_DAY_KEY, ["revenue"]), SALES)
    joined_df = clean_df.join(
        sales.withColumnRenamed("revenue", "truth"), [*SITE_DAY_KEY, "orders"]
    )

    assert_same_rows(
        clean_df.select(*SITE_DAY_KEY, "orders"), sales.select(*SITE_DAY_KEY, "orders")
    )
    assert joined_df.filter("revenue_was_missing != (revenue != truth)").isEmpty()


def test_rejects_out_of_range_rate(sales):
    with pytest.raises(ValueError, match="between 0 and 1"):
        inject_nulls(sales, SITE_DAY_KEY, ["orders"], rate=5)
