from __future__ import annotations

import random
from itertools import pairwise

from pyspark.sql import functions as F

from daybook.operators.gaps import find_gaps
from tests.helpers import assert_same_rows, make_df


def test_gaps_match_sorted_reference_at_word_and_block_boundaries(spark):
    rng = random.Random(3)
    boundaries = [70, 2**20, 3 * 2**20, 2**40, 2**60, 2**63 - 71]
    numbers = {
        density: [
            n
            for boundary in boundaries
            for n in range(boundary - 70, boundary + 70)
            if rng.random() < density
        ]
        for density in (0.01, 0.5, 0.98, 1.0)
    }
    rows = [
        (density, n)
        for density, present in numbers.items()
        for n in [*present, *present, None]
    ]

    gaps = find_gaps(
        make_df(spark, {"share": "double", "n": "bigint"}, rows),
        F.col("n"),
        2**63 - 1,
        ["share"],
    )

    assert_same_rows(
        gaps,
        [
            (density, before + 1, after - 1, after - before - 1)
            for density, present in numbers.items()
            for before, after in pairwise(present)
            if after > before + 1
        ],
    )
