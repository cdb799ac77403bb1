"""Tests for deduplication, imputation and reshaping, on inputs small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook.feeds import MARKETING, OPS_EVENTS, SALES
from daybook.operators.baseline import DropDetectionRule, find_drops
from daybook.operators.cleaning import clean_feed
from daybook.operators.impute import fill_missing
from daybook.operators.reshape import to_fact_rows, unpivot_fact
from daybook.sources.stages import Received
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    make_metric_df,
    make_series_rows,
    make_typed_df,
)


def test_imputation_mean_is_computed_after_deduplication(spark):
    input_rows = [
        (1, day(0), "512.0", 23000, day(0)),
        (1, day(1), None, 22000, day(1)),
        (1, day(2), "430.0", None, day(4)),
        (1, day(3), "425.0", 21000, day(3)),
        (1, day(3), "425.0", 21000, day(5)),
    ]

    assert_same_rows(
        clean_feed(make_typed_df(spark, SALES, input_rows), SALES),
        [
            (1, day(0), 512, 23000.0, False, False),
            (1, day(1), 0, 22000.0, True, False),
            (1, day(2), 430, 22000.0, False, True),
            (1, day(3), 425, 21000.0, False, False),
        ],
    )


def test_deduplication_keeps_earliest_record_even_if_later_one_is_more_complete(spark):
    input_rows = [
        (1, day(0), 1, 1, None),
        (1, day(0), 2, 2, day(1)),
        (1, day(0), None, 3, day(0)),
    ]

    assert_same_rows(
        clean_feed(make_typed_df(spark, SALES, input_rows), SALES),
        [(1, day(0), 0, 3.0, True, False)],
    )


def test_site_without_values_is_not_imputed_from_other_sites(spark):
    input_rows = [(1, day(0), 10, day(0)), (2, day(0), "NaN", day(0))]

    assert_same_rows(
        clean_feed(make_typed_df(spark, MARKETING, input_rows), MARKETING),
        [(1, day(0), 10.0, False), (2, day(0), None, True)],
    )


@pytest.mark.parametrize(
    ("values", "filled"), [([1.0, 5.0, None], [1.0, 5.0, 3.0]), ([None], [None])]
)
def test_imputes_nulls_with_global_column_mean(spark, values, filled):
    df = make_df(spark, {"spend": "double"}, zip(values))

    assert_same_rows(fill_missing(df, MARKETING.fills), zip(filled))


def test_events_are_deduplicated_by_id_not_content(spark):
    input_rows = [
        ("evt-000001", 1, day(0), "deploy", "1.0", day(0)),
        ("evt-000001", 1, day(9), "deploy", "1.0", day(3)),
        ("evt-000002", 1, day(0), "deploy", "1.0", day(0)),
        ("evt-000003", 1, day(1), "", "1.0", day(1)),
        ("evt-000004", 1, day(1), "incident", None, day(1)),
    ]
    fact_df = to_fact_rows(
        clean_feed(make_typed_df(spark, OPS_EVENTS, input_rows), OPS_EVENTS), OPS_EVENTS
    )

    assert_same_rows(
        unpivot_fact(fact_df, OPS_EVENTS),
        [
            (1, day(0), "ops_events_deploy", 2.0),
            (1, day(1), "ops_events_unknown", 1.0),
            (1, day(1), "ops_events_incident", 0.0),
        ],
    )


@pytest.mark.parametrize("feed", [SALES, OPS_EVENTS], ids=lambda feed: feed.source)
def test_cleaning_is_invariant_to_row_order_partitioning_and_exact_duplicates(
    spark, awkward_dir, feed
):
    typed_df = Received(spark, awkward_dir).typed(feed)
    shuffled_df = (
        typed_df.union(typed_df).repartition(5).sortWithinPartitions(F.rand(1))
    )

    assert_same_rows(clean_feed(shuffled_df, feed), clean_feed(typed_df, feed))


def test_baseline_excludes_immediately_preceding_value(spark):
    series_df = make_metric_df(spark, make_series_rows([100] * 9 + [1000, 80, 100]))

    assert_same_rows(
        find_drops(series_df).select("date", "value", "baseline"),
        [(day(10), 80.0, 100.0), (day(11), 100.0, 200.0)],
    )


def test_value_at_threshold_is_flagged_only_by_stricter_rule(spark):
    series_df = make_metric_df(spark, make_series_rows([100] * 10 + [85]))

    assert find_drops(series_df).count() == 0
    assert (
        find_drops(series_df, DropDetectionRule(share=0.9, oldest=3, newest=1)).count()
        == 1
    )
