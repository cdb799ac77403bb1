"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from daybook.analytics import drops, incidents, summaries
from daybook.feeds import CUSTOMERS, MARKETING, OPS_EVENTS, SALES
from daybook.incremental.sales import version_history
from daybook.incremental.snapshots import diff_file_lines
from daybook.operators.baseline import find_drops
from daybook.operators.calendar import Period, build_covering_calendar, date_dimension
from daybook.operators.cleaning import clean_feed
from daybook.operators.deliveries import get_latest_deliveries
from daybook.operators.readings import impute_readings, stack_feeds
from daybook.quality import feed_reports, file_checks, value_checks
from tests.helpers import (
    assert_same_rows,
    day,
    make_delivery_df,
    make_metric_df,
    make_series_rows,
    make_typed_df,
)

CONSTANT_SERIES = [100] * 10
SPEND_HEADER = "date,spend,ingestion_date"


def create_events_df(spark, *events: tuple):
    """Create an events DataFrame for site 1 from (id, day offset, type, count) tuples."""
    rows = [
        (event_id, 1, None if n is None else day(n), *rest, None)
        for event_id, n, *rest in events
    ]
    return make_typed_df(spark, OPS_EVENTS, rows)


def create_spend_files(spark, *contents: str):
    """Create marketing file deliveries for site 1 on consecutive run dates."""
    files = [
        (1, day(n), MARKETING.file_name, content) for n, content in enumerate(contents)
    ]
    return make_delivery_df(spark, files)


def test_landing_check_expects_site_with_only_misnamed_file_in_every_run(spark):
    files = [
        *[(1, day(0), "sales_daily.csv", None)] * 2,
        (2, day(1), "Sales_daily.csv", "x"),
    ]

    report_df = file_checks.check_landing(make_delivery_df(spark, files))

    assert report_df.count() == 2 * 2 * 6
    assert_same_rows(report_df.filter("passed"), [(day(0), 1, "sales", 2, True)])


def test_infers_column_types_and_detects_malformed_lines(spark):
    files_df = create_spend_files(
        spark, 'a,b,c,d\r\n1,1,2025-01-31,\n\n-2,1.5\n3,2,,"x,y",z'
    )

    assert_same_rows(
        file_checks.infer_column_types(files_df).drop("file_id"),
        [
            (1, "a", 3, "bigint"),
            (2, "b", 3, "double"),
            (3, "c", 1, "date"),
            (4, "d", 1, "string"),
        ],
    )
    malformed_df = file_checks.malformed_lines(files_df).select(
        "line_no", "header_cells", "found_cells"
    )
    assert_same_rows(malformed_df, [(2, 4, 2), (3, 4, 5)])


def test_snapshot_diff_skips_rejected_file(spark):
    files_df = create_spend_files(
        spark, f"{SPEND_HEADER}\na\na\nb", "wrong\nz", f"{SPEND_HEADER}\r\nc\nb\na"
    )

    assert_same_rows(
        diff_file_lines(get_latest_deliveries(files_df)).drop("source", "site_id"),
        [(day(2), "a", day(0), 2, 1), (day(2), "c", day(0), 0, 1)],
    )


def test_new_version_starts_only_when_values_change(spark):
    updates = [(5, 1), (5, 2), (6, 3), (7, 3), (5, 4)]
    rows = [(1, day(0), orders, None, day(n)) for orders, n in updates] + [
        (1, day(0), 9, 9, None)
    ]

    assert_same_rows(
        version_history(make_typed_df(spark, SALES, rows)).drop(
            "site_id", "date", "revenue"
        ),
        [(1, 5, day(1), day(3)), (2, 7, day(3), day(4)), (3, 5, day(4), None)],
    )


def test_freshness_handles_year_rollover_and_ignores_outlier_date(spark):
    last_days = [(1, 400), (2, 400), (3, 395), (4, 394), (5, 380), (5, 9_000)]
    typed_dfs = {
        SALES: make_typed_df(
            spark, SALES, [(s, day(n), 1, 1, None) for s, n in last_days]
        )
    }

    report_df = feed_reports.report_freshness(
        typed_dfs, feed_reports.infer_as_of_date(typed_dfs)
    )

    assert_same_rows(
        report_df.select("site_id", "days_behind", "is_stale"),
        [(1, 0, False), (2, 0, False), (3, 5, False), (4, 6, True), (5, 20, True)],
    )


def test_imputation_and_inventory_count_null_dates_and_values(spark):
    readings_df = make_metric_df(
        spark, [*make_series_rows([10, None, 30, 20]), (2, None, "revenue", None)]
    )

    assert_same_rows(
        feed_reports.report_imputation(impute_readings(readings_df)),
        [(1, "revenue", 4, 1, 0.25, 60, 20), (2, "revenue", 1, 1, 1, 0, 0)],
    )
    assert_same_rows(
        summaries.summarize_metrics(readings_df),
        [("revenue", 5, 2, 2, 4, day(0), day(3), 10, 30, 20)],
    )


def test_missing_day_ends_episode_and_exactly_85_percent_is_not_a_drop(spark):
    rows = make_series_rows([*CONSTANT_SERIES, 55, 55, None, 45]) + make_series_rows(
        [*CONSTANT_SERIES, 85], site=2
    )

    assert_same_rows(
        drops.merge_drop_episodes(find_drops(make_metric_df(spark, rows))).drop(
            "metric_name"
        ),
        [(1, day(10), day(11), 2, 55, 90), (1, day(13), day(13), 1, 45, 50)],
    )


def test_recovery_requires_reported_value_to_reach_pre_drop_baseline(spark):
    revenue_by_site = {
        1: [*CONSTANT_SERIES, 50, None, 99, 100, 900],
        2: [*CONSTANT_SERIES, 50, 99],
    }
    rows = [
        (s, day(n), 1, v, day(n))
        for s, values in revenue_by_site.items()
        for n, v in enumerate(values)
    ]

    assert_same_rows(
        drops.find_recoveries(clean_feed(make_typed_df(spark, SALES, rows), SALES)),
        [
            (1, day(10), day(10), 100, day(13), 100, 3),
            (2, day(10), day(10), 100, None, None, None),
        ],
    )


def test_ranks_losses_per_month_and_breaks_ties_by_lowest_site_id(spark):
    rows = [
        row
        for site in (2, 1)
        for row in make_series_rows([*CONSTANT_SERIES * 3, 40, site], site=site)
    ]

    ranked_df = drops.top_losses_per_month(
        find_drops(make_metric_df(spark, rows)), count=1
    )

    assert_same_rows(
        ranked_df.select("month_start", "site_id", "date", "shortfall"),
        [(day(0), 1, day(30), 60), (day(31), 1, day(31), 99)],
    )


def test_top_movers_exclude_imputed_values_and_break_ties_by_metric_name(spark):
    last_values = {
        "revenue": 50,
        "orders": 70,
        "error_rate_pct": 130,
        "traffic_visits": None,
    }
    rows = [
        row
        for metric, value in last_values.items()
        for row in make_series_rows([*CONSTANT_SERIES, value], metric)
    ]

    movers_df = drops.find_top_movers(impute_readings(make_metric_df(spark, rows)))

    expected = [(1, "error_rate_pct", 1.3), (2, "orders", 0.7)]
    assert_same_rows(movers_df.select("driver_rank", "metric_name", "ratio"), expected)


def test_last_change_includes_same_day_and_breaks_ties_by_highest_id(spark):
    events_df = create_events_df(
        spark,
        ("a", 1, "deploy", 1),
        ("b", 1, "config_change", 1),
        ("c", 2, "Deploy", 1),
    )

    joined_df = incidents.with_last_change(
        make_metric_df(spark, make_series_rows([1, 1, 1])), events_df
    )

    assert_same_rows(
        joined_df.select("date", "change_id", "days_since"),
        [(day(0), None, None), (day(1), "b", 0), (day(2), "b", 1)],
    )


def test_incident_impact_excludes_previous_day_and_missing_days(spark):
    values = [999, 40, *[None] * 7, 20, 999, 12, None, 18, 999]
    events_df = create_events_df(
        spark, *((str(i), n, "incident", 0) for i, n in enumerate([11, 11, 0]))
    )

    report_df = incidents.compute_incident_impact(
        make_metric_df(spark, make_series_rows(values)), events_df
    )

    assert_same_rows(report_df, [(1, day(11), "revenue", 2, 30, 2, 15, 0.5)])


def test_change_failure_rate_counts_incident_across_month_boundary(spark):
    deploys = [(f"d{i}", n, "deploy", 5) for i, n in enumerate([29, 30, 30, 32, None])]

    report_df = incidents.change_failure_rate(
        create_events_df(spark, *deploys, ("i", 31, "incident", 1))
    )

    assert_same_rows(
        report_df, [(1, day(0), "deploy", 3, 2, 2 / 3), (1, day(31), "deploy", 1, 0, 0)]
    )


def test_dense_counts_zero_fill_period_and_group_unknown_types_as_other(spark):
    events_df = create_events_df(
        spark, ("a", 1, "deploy", 2), ("b", 1, "DEPLOY", 3), ("c", 3, "deploy", 9)
    )

    dense_df = incidents.dense_event_counts(events_df, Period(day(0), day(2)))

    expected = [(day(0), 0, 0), (day(1), 2, 3), (day(2), 0, 0)]
    assert_same_rows(dense_df.select("date", "deploy_count", "other_count"), expected)


def test_lateness_counts_early_rows_and_excludes_null_dates_from_shares(spark):
    rows = [
        (1, day(31), 1, 1, ingestion_date)
        for ingestion_date in (day(30), day(31), day(31), day(35), None)
    ]

    report_df = feed_reports.report_lateness(
        {SALES: make_typed_df(spark, SALES, rows)}
    ).drop("source")

    assert_same_rows(
        report_df, [(-1, 1, 0.25), (0, 2, 0.75), (4, 1, 1.0), (None, 1, None)]
    )


def test_duplicate_report_compares_typed_values_and_groups_null_keys(spark):
    sales_rows = [
        (1, day(0), "5", 1, day(0)),
        (1, day(0), "5.0", 1, day(1)),
        (2, day(0), 5, 1, None),
    ]
    daily_df = stack_feeds({SALES: make_typed_df(spark, SALES, sales_rows)})

    assert_same_rows(
        feed_reports.report_duplicates(
            daily_df,
            create_events_df(spark, (None, 0, "deploy", 1), (None, 1, "deploy", 1)),
        ),
        [
            ("sales", 1, day(0), None, 2, 2, 1),
            ("ops_events", None, None, None, 2, 0, 2),
        ],
    )


def test_site_counts_as_missing_only_between_its_first_and_last_dates(spark):
    rows = [
        (1, day(0), 1, 1, day(0)),
        (1, day(0), 1, 1, day(9)),
        (1, day(2), 1, 1, None),
    ]
    typed_dfs = {SALES: make_typed_df(spark, SALES, rows)}

    report_df = feed_reports.report_completeness(typed_dfs, Period(day(0), day(3)))

    expected_counts = [(1, 1, 0, 0), (1, 0, 0, 1), (1, 0, 1, 0), (0, 0, 0, 0)]
    assert_same_rows(
        report_df, [("sales", day(n), *row) for n, row in enumerate(expected_counts)]
    )


def test_calendar_handles_boundary_dates_and_leap_year(spark):
    dates = [day(-1), day(0), day(364), None]
    metrics_df = make_metric_df(spark, [(1, date, "orders", 1.0) for date in dates])

    out_of_range_df = feed_reports.count_outside_calendar(
        metrics_df, Period(day(0), day(364))
    )

    assert_same_rows(
        out_of_range_df, [("orders", day(-1), 1, 1), ("orders", None, 1, 1)]
    )
    days_per_year_df = (
        build_covering_calendar(metrics_df, ["date"]).groupBy("year").count()
    )
    assert_same_rows(days_per_year_df, [(2024, 366), (2025, 365)])


def test_revenue_without_orders_gives_null_order_value_and_rule_violation(spark):
    values = {
        "orders": 0.0,
        "revenue": 9.0,
        "traffic_visits": 4.0,
        "error_rate_pct": 100.0,
    }
    metrics_df = make_metric_df(spark, [(1, day(0), *pair) for pair in values.items()])

    ratio_cols = ["conversion_rate", "order_value", "cost_per_new_customer"]
    assert_same_rows(
        summaries.build_scorecard(metrics_df).select(ratio_cols), [(0.0, None, None)]
    )
    violations_df = value_checks.find_rule_violations(metrics_df)
    assert_same_rows(violations_df, [(1, "revenue_without_orders", 1, day(0), day(0))])


def test_company_totals_sum_amounts_and_average_rates(spark):
    site_values = [(1, 2.0), (2, 4.0), (3, None)]
    rows = [
        (site, day(0), metric, v)
        for site, v in site_values
        for metric in ("revenue", "error_rate_pct")
    ]

    totals_df = summaries.company_totals(make_metric_df(spark, rows))

    assert_same_rows(
        totals_df, [(day(0), "revenue", 6.0, 2), (day(0), "error_rate_pct", 3.0, 2)]
    )


def test_quarterly_rollup_averages_daily_values_not_monthly_means(spark):
    rows = [
        (1, day(n), "revenue", v)
        for n, v in [(-1, 99.0), (0, 1.0), (30, 2.0), (31, 9.0)]
    ]

    rollup_df = summaries.calendar_rollup(
        make_metric_df(spark, rows), date_dimension(spark)
    )

    assert_same_rows(
        rollup_df.select("period_type", "period_start", "mean_value"),
        [
            ("month", day(0), 1.5),
            ("month", day(31), 9),
            ("quarter", day(0), 4),
            ("year", day(0), 4),
        ],
    )


def test_weekday_profile_and_rolling_means_use_dates_not_row_offsets(spark):
    rows = [
        (1, day(n), "revenue", v) for n, v in [(0, 2.0), (3, 1.0), (7, 6.0), (28, 7.0)]
    ]
    metrics_df = make_metric_df(spark, rows)

    profile_df = summaries.weekday_profile(metrics_df, date_dimension(spark))

    weekday_index_df = profile_df.select("day_name", "weekday_index")
    assert_same_rows(weekday_index_df, [("Saturday", 0.25), ("Wednesday", 1.25)])
    assert_same_rows(
        summaries.rolling(metrics_df).select(
            "date", "mean_7d", "mean_28d", "week_ratio"
        ),
        [
            (day(0), 2.0, 2.0, None),
            (day(3), 1.5, 1.5, None),
            (day(7), 3.5, 3.0, 3.0),
            (day(28), 7.0, 14 / 3, None),
        ],
    )


def test_cumulative_customer_growth_can_be_negative_and_exceed_int32(spark):
    daily_counts = [(0, 3), (2**31 - 1, -4), (0, 5)]
    rows = [(1, day(n), *counts, None) for n, counts in enumerate(daily_counts)] + [
        (1, None, 9, 0, None)
    ]

    report_df = summaries.cumulative_customer_growth(
        make_typed_df(spark, CUSTOMERS, rows)
    )

    expected = [(day(0), -3, 0), (day(1), 2**31, 0), (day(2), 2**31 - 5, 5)]
    assert_same_rows(report_df.select("date", "running_net", "below_peak"), expected)
