"""Tests for models with no exact expected output: row coverage, holdout accuracy and data leakage."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybook.feeds import OPS_EVENTS, SALES, WEB_TRAFFIC
from daybook.models import (
    classifier,
    clusters,
    effects,
    queries,
    revenue,
    root_cause,
    unusual,
)
from daybook.operators.baseline import find_drops
from daybook.operators.calendar import REPORTING_YEAR, Period
from daybook.sources.stages import Received
from tests.helpers import (
    assert_same_rows,
    day,
    make_metric_df,
    reported_series,
    rows_of,
    run_definition,
    make_series_rows,
    make_typed_df,
)

LAST_TRAINING_DAY = dt.date(2025, 12, 17)
FIRST_TEST_DAY = dt.date(2025, 10, 1)


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def error_ratio(pdf: pd.DataFrame, model_col: str, baseline_col: str) -> float:
    return (pdf[model_col] - pdf.actual).abs().sum() / (
        pdf[baseline_col] - pdf.actual
    ).abs().sum()


def site_days(data_dir: str) -> list[tuple]:
    """Return the number of reported metrics for each site and date in 2025."""
    counts_sql = """
        SELECT site_id, date, count(*) FILTER (NOT was_missing)
        FROM result WHERE year(date) = 2025 GROUP BY site_id, date
    """
    return rows_of(run_definition("daily_metrics", data_dir, counts_sql))


def incident_days(data_dir: str) -> set[tuple]:
    return set(rows_of(run_definition("incident_days", data_dir)))


def with_revenue_tripled(readings, condition):
    multiplier = F.when((F.col("metric_name") == "revenue") & condition, 3).otherwise(1)
    return readings.withColumn("value", F.col("value") * multiplier)


class TestForecast:
    def test_sites_with_enough_history_get_finite_two_week_forecast(
        self, spark, data_dir
    ):
        horizon = [LAST_TRAINING_DAY + dt.timedelta(n) for n in range(1, 15)]
        expected = []
        for (site, metric), points in reported_series(data_dir, 2025).items():
            training = [
                value for date, value in points.items() if date <= LAST_TRAINING_DAY
            ]
            if metric == "revenue" and len(training) >= 56:
                naive = statistics.fmean(training[-28:])
                expected += [(site, date, naive, points.get(date)) for date in horizon]

        result = queries.revenue_forecast(spark, data_dir).toArrow()

        assert_same_rows(result.drop_columns("forecast"), expected)
        assert all(map(math.isfinite, result["forecast"].to_pylist()))

    def test_beats_naive_forecast_without_future_leakage(self, spark, sample_dir):
        readings = Received(spark, sample_dir).readings(SALES)
        perturbed_readings = with_revenue_tripled(
            readings, F.col("date") > LAST_TRAINING_DAY
        )

        result = revenue.forecast_revenue(readings, REPORTING_YEAR).toArrow()
        perturbed_result = revenue.forecast_revenue(perturbed_readings, REPORTING_YEAR)

        assert error_ratio(result.to_pandas(), "forecast", "naive_forecast") <= 0.85
        assert rows_of(perturbed_result.drop("actual")) == rows_of(
            result.drop_columns("actual")
        )


class TestLearnedFill:
    def test_missing_and_holdout_days_get_finite_estimates(self, spark, data_dir):
        expected_sql = """
            SELECT site_id, date, if(revenue_was_missing, NULL, revenue) AS actual,
                avg(if(day(date) = 15, NULL, actual)) OVER (PARTITION BY site_id) AS mean_fill
            FROM result
            WHERE year(date) = 2025
            QUALIFY mean_fill IS NOT NULL AND (revenue_was_missing OR day(date) = 15)
        """

        result = queries.learned_revenue_fill(spark, data_dir).toArrow()

        expected = run_definition("silver_sales", data_dir, expected_sql)
        assert_same_rows(result.drop_columns("estimate"), expected)
        assert all(map(math.isfinite, result["estimate"].to_pylist()))

    def test_beats_mean_imputation_without_holdout_leakage(self, spark, sample_dir):
        readings = Received(spark, sample_dir).readings(SALES, WEB_TRAFFIC)
        perturbed_readings = with_revenue_tripled(readings, F.dayofmonth("date") == 15)

        result = revenue.estimate_missing_revenue(readings, REPORTING_YEAR).toArrow()
        perturbed_result = revenue.estimate_missing_revenue(
            perturbed_readings, REPORTING_YEAR
        )

        assert error_ratio(result.to_pandas(), "estimate", "mean_fill") <= 0.6
        assert rows_of(perturbed_result.drop("actual")) == rows_of(
            result.drop_columns("actual")
        )


class TestUnusualDays:
    def test_all_days_are_scored_and_unreported_days_score_zero(self, spark, data_dir):
        scored = rows_of(queries.unusual_days(spark, data_dir))

        assert [row[:3] for row in scored] == site_days(data_dir)
        assert all(0 <= score < math.inf for *_, score in scored)
        assert all(
            score == 0 for *_, reported_count, score in scored if reported_count == 0
        )

    def test_incident_days_score_higher(self, spark, sample_dir):
        incidents = incident_days(sample_dir)

        scored = rows_of(queries.unusual_days(spark, sample_dir))

        assert (
            roc_auc([r[:2] in incidents for r in scored], [r[3] for r in scored])
            >= 0.75
        )

    def test_scores_are_independent_of_partitioning(self, spark, awkward_dir):
        readings = Received(spark, awkward_dir).readings()
        scores = [
            unusual.unusual_days(readings.repartition(n), REPORTING_YEAR)
            for n in (2, 7)
        ]

        assert rows_of(scores[0]) == rows_of(scores[1])


class TestIncidentClassifier:
    def test_every_day_in_last_quarter_gets_label_and_probability(
        self, spark, data_dir
    ):
        incidents = incident_days(data_dir)
        days = [
            (site, date)
            for site, date, _ in site_days(data_dir)
            if date >= FIRST_TEST_DAY
        ]

        scored = rows_of(queries.incident_day_classifier(spark, data_dir))

        assert [row[:3] for row in scored] == [(*key, key in incidents) for key in days]
        assert all(0 <= score <= 1 for *_, score in scored)

    def test_detects_incidents_without_label_or_future_leakage(self, spark, sample_dir):
        stages = Received(spark, sample_dir)
        cutoff = dt.date(2025, 11, 15)
        earlier_readings = stages.readings().where(F.col("date") <= cutoff)
        training_events = stages.clean(OPS_EVENTS).where(F.col("date") < FIRST_TEST_DAY)

        scored = rows_of(queries.incident_day_classifier(spark, sample_dir))
        truncated_result = classifier.score_incident_days(
            earlier_readings, training_events, REPORTING_YEAR, FIRST_TEST_DAY
        )

        assert roc_auc([row[2] for row in scored], [row[3] for row in scored]) >= 0.75
        assert rows_of(truncated_result.drop("is_incident")) == [
            (site, date, score) for site, date, _, score in scored if date <= cutoff
        ]


def test_clusters_are_compact_and_sites_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    profiles = {}
    for (site, metric), points in reported_series(data_dir, 2025).items():
        weekdays = [
            [v for d, v in points.items() if d.weekday() == n and v > 0]
            for n in range(7)
        ]
        if metric == "revenue" and min(map(len, weekdays)) >= 4:
            means = np.array([statistics.fmean(values) for values in weekdays])
            profiles[site] = means / means.mean()

    result = (
        queries.site_week_clusters(spark, data_dir).toPandas().sort_values("site_id")
    )

    assert list(result.site_id) == list(profiles)
    if profiles:
        points, labels = np.array(list(profiles.values())), result.cluster_no.to_numpy()
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in pd.unique(labels)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert list(pd.unique(labels)) == [0, 1, 2, 3][: len(centroids)]
        assert np.allclose(result.weekend_index, points[:, 5:].mean(axis=1))
        assert np.allclose(
            result.distance, distances[np.arange(len(points)), labels], atol=1e-3
        )
        assert np.allclose(result.distance, distances.min(axis=1), atol=1e-3)
        assert (result.distance**2).sum() <= 0.3 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize(
    ("weekends", "cluster_numbers"),
    [([5], [0]), ([5, 5], [0, 0]), ([20, 5, 20], [0, 1, 0])],
)
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(
    spark, weekends, cluster_numbers
):
    weeks = [[10, 10, 10, weekend, weekend, 10, 10] for weekend in weekends]
    rows = [
        row
        for site, week in enumerate(weeks)
        for row in make_series_rows(week * 4, site=site)
    ]

    result = clusters.cluster_sites(make_metric_df(spark, rows), REPORTING_YEAR)

    assert_same_rows(result.select("site_id", "cluster_no"), enumerate(cluster_numbers))


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (revenue.forecast_revenue, "forecast"),
        (revenue.estimate_missing_revenue, "estimate"),
        (unusual.unusual_days, "score"),
    ],
)
def test_results_are_finite_for_extreme_values(spark, model, column):
    readings = make_metric_df(
        spark, make_series_rows([1e308, 1.7e308, -1e308, 1e-320, 0, None] * 20)
    )

    values = model(readings, REPORTING_YEAR).toArrow()[column].to_pylist()

    assert values and all(map(math.isfinite, values))


class TestRootCause:
    def test_every_revenue_episode_gets_one_explanation(self, spark, data_dir):
        columns = ["site_id", "start_date", "end_date", "day_count", "shortfall"]
        expected_sql = (
            f"SELECT {', '.join(columns)} FROM result WHERE metric_name = 'revenue'"
        )

        result = queries.incident_root_cause(spark, data_dir).toArrow()

        assert_same_rows(
            result.select(columns),
            run_definition("drop_episodes", data_dir, expected_sql),
        )
        assert result["root_cause"].null_count == 0

    @pytest.fixture
    def planted(self, spark):
        """Build five noisy sites: four have local incidents on day 40, all have an outage on day 70."""
        slowdown = {"avg_response_time_ms": 4, "traffic_visits": 0.7, "revenue": 0.6}
        spend_cut = {"marketing_spend": 0.2, "traffic_visits": 0.7, "revenue": 0.6}
        incidents = {
            (1, 40): slowdown,
            (2, 40): slowdown,
            (3, 40): spend_cut,
            (4, 40): {"revenue": 0.5},
        }
        incidents |= {(site, 70): slowdown for site in range(1, 6)}
        rng = random.Random(5)
        rows = [
            (
                site,
                day(n),
                metric,
                rng.gauss(500, 10) * incidents.get((site, n), {}).get(metric, 1),
            )
            for site in range(1, 6)
            for n in range(100)
            for metric in root_cause.SIGNALS
        ]
        deploys = [
            (f"evt-00000{site}", site, day(39), "deploy", 1, day(39)) for site in (1, 3)
        ]
        return make_metric_df(spark, rows), make_typed_df(spark, OPS_EVENTS, deploys)

    def test_finds_injected_causes_and_rules_out_unrelated_signals(self, planted):
        readings, events = planted
        drops = find_drops(readings.where("metric_name = 'revenue'"))
        outage_chain = "company_outage -> performance -> traffic -> revenue"

        result = root_cause.explain_revenue_drops(drops, readings, events)

        assert_same_rows(
            result.select("site_id", "start_date", "cause_chain", "ruled_out"),
            [
                (1, day(40), "deploy -> performance -> traffic -> revenue", "spend"),
                (2, day(40), "performance -> traffic -> revenue", "spend"),
                (3, day(40), "spend -> traffic -> revenue", "change,performance"),
                (4, day(40), "revenue", "performance,spend,traffic"),
                *[(site, day(70), outage_chain, "spend") for site in range(1, 6)],
            ],
        )

    def test_episode_starting_with_weekend_dip_is_attributed_by_onset_date(self, spark):
        slowdown = {"avg_response_time_ms": 4, "traffic_visits": 0.7, "revenue": 0.6}
        incidents = {(1, 39): slowdown} | {(site, 74): slowdown for site in range(1, 6)}
        rng = random.Random(5)

        def generate_value(site: int, n: int, metric: str) -> float:
            seasonality = 0.6 if metric == "revenue" and day(n).weekday() >= 5 else 1
            return (
                rng.uniform(490, 510)
                * seasonality
                * incidents.get((site, n), {}).get(metric, 1)
            )

        keys = [
            (s, n, m)
            for s in range(1, 6)
            for n in range(110)
            for m in root_cause.SIGNALS
        ]
        readings = make_metric_df(
            spark, [(s, day(n), m, generate_value(s, n, m)) for s, n, m in keys]
        )
        deploys = [(f"evt-{n}", 1, day(n), "deploy", 1, day(n)) for n in (39, 73)]
        drops = find_drops(readings.where("metric_name = 'revenue'"))

        result = root_cause.explain_revenue_drops(
            drops, readings, make_typed_df(spark, OPS_EVENTS, deploys)
        )

        attributed_df = result.where("root_cause IN ('deploy', 'company_outage')")
        assert_same_rows(
            attributed_df.select("site_id", "start_date", "onset_date", "root_cause"),
            [
                (1, day(38), day(39), "deploy"),
                *[(site, day(73), day(74), "company_outage") for site in range(1, 6)],
            ],
        )


def test_weekly_profile_does_not_overflow_on_extreme_values(spark):
    rows = make_series_rows(
        [1e308, 1, 1, 1e308, 1e308, 1, 1e308] * 4
    ) + make_series_rows([5] * 28, site=2)

    result = clusters.cluster_sites(make_metric_df(spark, rows), REPORTING_YEAR)

    assert_same_rows(result.select("site_id", "weekend_index"), [(1, 1.75), (2, 1.0)])


def test_site_and_day_effects_are_fitted_over_ten_years(spark):
    spans = {1: range(0, 2_000), 2: range(1_500, 3_650), 3: range(0, 3_650, 3)}
    rows = [
        (s, day(n), "revenue", 10.0**s * (1 + n % 7))
        for s, ns in spans.items()
        for n in ns
    ]

    fit = effects.site_and_day_effects(
        make_metric_df(spark, rows), Period(day(0), day(3_649))
    )

    assert_same_rows(fit.select("local_ratio"), [(1.0,)] * len(rows))
