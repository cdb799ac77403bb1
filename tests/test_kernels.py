"""The adapter that runs a kernel on batches of series. All series are made up for the test."""

from __future__ import annotations

import pyarrow as pa

from daybook.models import kernels
from tests.helpers import day


def test_large_batch_is_fitted_in_bounded_chunks_without_splitting_series():
    lengths = [70_000, *[365] * 600, 1]
    points = [
        [{"date": day(n), "value": 1.0} for n in range(length)] for length in lengths
    ]
    batch = pa.record_batch({"site_id": range(len(points)), "points": points})
    schema = pa.schema({"site_id": pa.int64(), "total": pa.float64()})
    fit = kernels.make_batch_function(
        lambda _, values: {"total": values.cumsum()}, schema
    )

    results = list(fit(iter([batch.slice(0, 0), batch])))

    assert max(map(len, results)) < 140_000
    assert pa.Table.from_batches(results).to_pydict() == {
        "site_id": [site for site, length in enumerate(lengths) for _ in range(length)],
        "total": [n + 1.0 for length in lengths for n in range(length)],
    }
