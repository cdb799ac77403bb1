"""Tests that data quality checks detect corrupted tables. All corruption is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook.feeds import FEEDS, MARKETING, OPS_EVENTS, SALES
from daybook.operators.calendar import Period
from daybook.plans.daily_run import DailyRun
from daybook.quality import layer_checks, quarantine
from daybook.quality.outage_check import check_revenue_dip
from daybook.sources.lake import Lake
from daybook.sources.workspace import materialize
from tests.helpers import (
    assert_same_rows,
    day,
    make_metric_df,
    make_series_rows,
    make_text_df,
)


@pytest.fixture(scope="module")
def damaged_lake(spark) -> Lake:
    """Build a lake from two days of clean data per feed, then corrupt each layer."""
    lake = Lake.scratch(spark)

    def make_row(feed, n: int) -> tuple:
        cells = {"event_id": n, "site_id": 1, "date": day(n), "ingestion_date": day(n)}
        return tuple(cells.get(name, 3) for name in feed.columns)

    def corrupt_table(table, transform) -> None:
        materialize(transform(table.read()), "spoiled").write.parquet(
            table.path, mode="overwrite"
        )

    texts = {
        feed: make_text_df(spark, feed, [make_row(feed, 0), make_row(feed, 1)])
        for feed in FEEDS
    }
    DailyRun(lake, day(2), calendar=Period(day(0), day(9))).from_rows(texts)
    corrupt_table(lake.bronze(SALES), lambda df: df.withColumn("orders", F.lit("3")))
    corrupt_table(lake.bronze(MARKETING), lambda df: df.limit(0))
    corrupt_table(
        lake.silver(SALES),
        lambda df: df.union(df).withColumn("ingestion_date", df.date),
    )
    corrupt_table(
        lake.silver(MARKETING),
        lambda df: df.withColumn("spend", F.expr("double(NULL)")),
    )
    corrupt_table(
        lake.silver(OPS_EVENTS), lambda df: df.withColumn("event_id", F.lit("0"))
    )
    corrupt_table(lake.fact(SALES), lambda df: df.limit(0))
    corrupt_table(lake.metrics, lambda df: df.filter("metric_name != 'orders'"))
    corrupt_table(lake.metrics, lambda df: df.withColumn("extra", F.lit(1)))
    return lake


def test_bronze_checks_detect_type_mismatch_and_empty_table(damaged_lake):
    assert_same_rows(
        layer_checks.check_bronze(damaged_lake).filter("NOT passed").drop("passed"),
        [
            ("sales", "orders", "integer", "string", 2, 0),
            ("marketing", "spend", "double", "double", 0, 0),
        ],
    )


def test_silver_checks_detect_duplicates_nulls_and_ingestion_date_column(damaged_lake):
    assert_same_rows(
        layer_checks.check_silver(damaged_lake).filter("NOT passed").drop("passed"),
        [
            ("sales", "no_ingestion_date", 1),
            ("sales", "unique_key", 2),
            ("marketing", "no_null_spend", 2),
            ("ops_events", "unique_key", 1),
        ],
    )


def test_missing_event_is_detected_when_row_counts_match(damaged_lake):
    result_df = layer_checks.check_events_kept(damaged_lake)

    assert_same_rows(result_df, [(2, 2, 2, 1, 1, False, False, False)])


def test_gold_checks_detect_incomplete_date_dimension_empty_fact_and_invalid_metric_table(
    damaged_lake,
):
    assert_same_rows(
        layer_checks.check_gold(damaged_lake).filter("NOT passed").drop("passed"),
        [
            ("dim_date", "row_count", 10),
            ("fact_sales_daily", "non_empty", 0),
            ("fact_metric_daily", "columns", 1),
            ("fact_metric_daily", "metric_count", 9),
        ],
    )


def test_metric_totals_detect_mismatch_between_silver_and_gold(damaged_lake):
    assert_same_rows(
        layer_checks.check_metric_totals(damaged_lake)
        .filter("NOT passed")
        .drop("passed"),
        [
            ("orders", 12.0, None),
            ("revenue", 12.0, 6.0),
            ("marketing_spend", None, 6.0),
        ],
    )


def test_outage_check_requires_revenue_dip_at_expected_position(spark):
    rows = [
        *make_series_rows([100] * 199 + [0, 84], site=1),
        *make_series_rows([100] * 200 + [85], site=2),
        *make_series_rows([100] * 200, site=3),
    ]

    assert_same_rows(
        check_revenue_dip(
            make_metric_df(spark, rows).withColumnRenamed("value", "revenue")
        ),
        [
            (1, 201, day(200), 84.0, 100.0, True),
            (2, 201, day(200), 85.0, 100.0, False),
            (3, 200, None, None, None, False),
        ],
    )


def test_quarantine_counts_invalid_cells_but_not_missing_values(spark, lake):
    input_rows = [(1, day(0), "1.5", "n/a", day(0)), (1, "2025-02-30", "x", " ", None)]

    counts = quarantine.quarantine_bad_cells(
        lake, {SALES: make_text_df(spark, SALES, input_rows)}
    )

    assert counts == {"sales.date": 1, "sales.orders": 2, "sales.revenue": 1}


def test_strict_load_quarantines_original_row_before_failing(spark, lake):
    text_df = make_text_df(
        spark, MARKETING, [(1, day(0), " 12,5", None), (1, day(1), "", None)]
    )

    with pytest.raises(quarantine.BadCellsError, match="marketing.spend"):
        quarantine.quarantine_bad_cells(lake, {MARKETING: text_df}, strict=True)

    [row] = quarantine.bad_rows_table(lake).read().collect()
    assert row.cells == {"date": "2025-01-01", "spend": " 12,5", "ingestion_date": None}
