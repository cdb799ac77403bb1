"""Iterative per-series algorithms that can't be expressed in Spark SQL and run on executors.

A series has at most one value per day, so it stays small for any table size. This module imports
nothing from the package and is pickled by value, so executors need only numpy and Arrow.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Columns = dict[str, np.ndarray | list]
SeriesKernel = Callable[[np.ndarray, np.ndarray], Columns]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_POINTS_PER_SLICE = 1 << 16


def make_batch_function(kernel: SeriesKernel, schema: pa.Schema) -> BatchFunction:
    """Wrap a kernel for ``mapInArrow``, passing it each series' dates and values in date order.

    Each input row is one series, with its ``points`` in any order. Schema columns that the kernel
    doesn't return form the series key. NaN results are converted to null.
    """

    def run_kernel(points: pa.ListArray) -> Iterator[Columns]:
        dates, values = (
            arr.to_numpy(zero_copy_only=False) for arr in points.flatten().flatten()
        )
        offsets = np.cumsum([0, *points.value_lengths().to_numpy()])
        for start, stop in pairwise(offsets):
            order = start + np.argsort(dates[start:stop])
            yield kernel(dates[order], values[order])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            results = list(run_kernel(batch["points"]))
            lengths = [len(next(iter(result.values()))) for result in results]
            keys = batch.drop_columns("points").take(
                np.repeat(np.arange(len(batch)), lengths)
            )
            columns = {name: keys[name] for name in keys.column_names}
            for name in results[0]:
                column = np.concatenate([result[name] for result in results])
                columns[name] = pa.array(
                    column, schema.field(name).type, from_pandas=True
                )
            yield pa.RecordBatch.from_pydict(columns, schema)

    return process_batches


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded slices of whole series, since results use far more memory in Python."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(batch["points"].value_lengths().to_numpy()) // _POINTS_PER_SLICE
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def clip_outliers(
    _: np.ndarray, values: np.ndarray, sigmas: float, tolerance: float
) -> Columns:
    """Iteratively remove values beyond ``sigmas`` standard deviations until convergence."""
    inliers, iterations = values, 0
    while True:
        # Shift by the first value so a constant series has a standard deviation of exactly zero.
        shifted = inliers - inliers[0]
        mean, stddev = shifted.mean(), shifted.std()
        is_outlier = np.abs(shifted - mean) - sigmas * stddev > tolerance
        if not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return {
        "round_count": [iterations],
        "kept_count": [len(inliers)],
        "removed_count": [len(values) - len(inliers)],
        "normal_mean": [inliers[0] + mean],
        "normal_stddev": [stddev],
    }


def smooth_by_weekday(
    dates: np.ndarray, values: np.ndarray, level_gain: float, weekday_gain: float
) -> Columns:
    """Apply exponential smoothing with a level and additive day-of-week seasonality."""
    weekdays = (dates.astype(np.int64) % 7).tolist()
    level = float(values[0])
    seasonal_terms = [0.0] * 7
    expected, levels = [np.nan], [level]
    for weekday, value in zip(weekdays[1:], values[1:].tolist(), strict=True):
        expected.append(level + seasonal_terms[weekday])
        error = value - expected[-1]
        level += level_gain * error
        seasonal_terms[weekday] += weekday_gain * error
        levels.append(level)
    return {
        "date": dates,
        "value": values,
        "expected": expected,
        "smoothed_level": levels,
    }


def split_levels(
    dates: np.ndarray, values: np.ndarray, min_rows: int, max_cost_share: float
) -> Columns:
    """Run binary segmentation, taking the best split while it reduces squared error enough."""
    pending, segments = [(0, len(values))], []
    while pending:
        start, stop = pending.pop()
        split = _best_split(values[start:stop], min_rows, max_cost_share)
        if split is None:
            segments.append((start, stop))
        else:
            pending += [(start + split, stop), (start, start + split)]
    starts, stops = np.array(segments).T
    return {
        "start_date": dates[starts],
        "end_date": dates[stops - 1],
        "day_count": stops - starts,
        "mean": [values[start:stop].mean() for start, stop in segments],
    }


def _best_split(values: np.ndarray, min_rows: int, max_cost_share: float) -> int | None:
    size = len(values)
    if size < 2 * min_rows or values.min() == values.max():
        return None
    centred = values - values.mean()
    cost = centred @ centred
    splits = np.arange(min_rows, size - min_rows + 1)
    gains = np.cumsum(centred)[splits - 1] ** 2 * size / (splits * (size - splits))
    # Treat gains within floating-point error as ties and choose the earliest split.
    best_index = np.argmax(gains >= gains.max() - 1e-12 * cost)
    return (
        int(splits[best_index])
        if cost - gains[best_index] < max_cost_share * cost
        else None
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
