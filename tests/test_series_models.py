"""Test deterministic models against brute-force reference implementations in Python and NumPy."""

from __future__ import annotations

import statistics

import numpy as np

from daybook.models import queries, series
from tests.helpers import (
    assert_same_rows,
    day,
    make_metric_df,
    reported_series,
    make_series_rows,
)


def get_revenue_series(data_dir: str, year: int | None = None) -> dict[int, dict]:
    all_series = reported_series(data_dir, year)
    return {
        site: points
        for (site, metric), points in all_series.items()
        if metric == "revenue"
    }


def test_clipped_baseline(spark, data_dir):
    def sigma_clip(values: list[float]) -> tuple:
        inliers, iterations = values, 0
        while True:
            mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) - 3 * stddev <= 1e-6
            ]
            if next_inliers == inliers:
                return (
                    iterations,
                    len(inliers),
                    len(values) - len(inliers),
                    mean,
                    stddev,
                )
            inliers, iterations = next_inliers, iterations + 1

    assert_same_rows(
        queries.clipped_baseline(spark, data_dir),
        [
            (*key, *sigma_clip(list(points.values())))
            for key, points in reported_series(data_dir).items()
        ],
    )


def test_seasonal_smoothing(spark, data_dir):
    expected = []
    for site, points in get_revenue_series(data_dir).items():
        level, seasonal_terms = None, [0.0] * 7
        for date, revenue in points.items():
            if level is None:
                level, forecast = revenue, None
            else:
                forecast = level + seasonal_terms[date.weekday()]
                level += 0.2 * (revenue - forecast)
                seasonal_terms[date.weekday()] += 0.15 * (revenue - forecast)
            expected.append((site, date, revenue, forecast, level))

    assert_same_rows(queries.seasonal_smoothing(spark, data_dir), expected)


def test_revenue_level_shifts(spark, data_dir):
    def compute_sse(values: np.ndarray) -> float:
        return ((values - values.mean()) ** 2).sum()

    def find_segments(dates: list, values: np.ndarray) -> list[tuple]:
        splits = [
            (compute_sse(values[:n]) + compute_sse(values[n:]), n)
            for n in range(28, len(values) - 27)
        ]
        if (
            not splits
            or len(set(values)) == 1
            or min(splits)[0] >= 0.8 * compute_sse(values)
        ):
            return [(dates[0], dates[-1], len(dates), float(values.mean()))]
        n = min(splits)[1]
        return find_segments(dates[:n], values[:n]) + find_segments(
            dates[n:], values[n:]
        )

    assert_same_rows(
        queries.revenue_level_shifts(spark, data_dir),
        [
            (site, *segment)
            for site, points in get_revenue_series(data_dir).items()
            for segment in find_segments(list(points), np.array(list(points.values())))
        ],
    )


def test_segmentation_breaks_ties_by_earliest_split(spark):
    revenue_df = make_metric_df(
        spark, make_series_rows([0.1] * 30 + [0.2] + [0.3] * 30)
    )

    assert_same_rows(
        series.segment_revenue_levels(revenue_df).select("start_date", "day_count"),
        [(day(0), 30), (day(30), 31)],
    )


def test_trend_weekend_model(spark, data_dir):
    expected = []
    for key, points in reported_series(data_dir, 2025).items():
        design = np.array(
            [[1, (date - day(0)).days, date.weekday() >= 5] for date in points]
        )
        values = np.array(list(points.values()))
        if len(values) >= 28 and len(set(design[:, 2])) == 2:
            coefficients = np.linalg.lstsq(design, values)[0]
            rmse = np.sqrt(np.mean((values - design @ coefficients) ** 2))
            expected.append((*key, len(values), *coefficients.tolist(), float(rmse)))

    assert_same_rows(
        queries.trend_weekend_model(spark, data_dir), expected, tolerance=1e-7
    )


def test_site_and_day_effects(spark, data_dir):
    rows = [
        (site, date, revenue)
        for site, points in get_revenue_series(data_dir, 2025).items()
        for date, revenue in points.items()
        if revenue > 0
    ]
    column_index = {
        effect: n for n, effect in enumerate({key for row in rows for key in row[:2]})
    }
    design = np.zeros((len(rows), len(column_index)))
    for n, (site, date, _) in enumerate(rows):
        design[n, [column_index[site], column_index[date]]] = 1
    predictions = np.exp(
        design @ np.linalg.lstsq(design, np.log([row[2] for row in rows]))[0]
    ).tolist()

    assert_same_rows(
        queries.site_and_day_effects(spark, data_dir),
        [
            (*row, prediction, row[2] / prediction)
            for row, prediction in zip(rows, predictions, strict=True)
        ],
    )
