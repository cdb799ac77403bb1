from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.mixing import document_sizes, plan_mix, assign_cyclic_weights
from tests.helpers import assert_same_rows, make_df, get_physical_plan, rows_of
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)

SIZES = {"doc_id": "bigint", "source": "string", "size": "bigint"}
WEIGHTS = {"source": "string", "weight": "double"}


def test_document_sizes_counts_words_in_edge_case_and_long_texts(spark):
    texts = [*ODD_TEXTS, random_text(200_000, seed=1)]

    sizes_df = document_sizes(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )

    assert rows_of(sizes_df) == [
        (n, None, len(split_words(text))) for n, text in enumerate(texts)
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a10", "a2", "\uffff", "🙂", None]
    sizes_df = make_df(
        spark, SIZES, [(n, source, 1) for n, source in enumerate(sources[::-1] * 2)]
    )

    weights_df = assign_cyclic_weights(sizes_df, (3, 1, 2))

    assert rows_of(weights_df) == list(zip(sources, [3, 1, 2, 3, 1, 2, 3], strict=True))


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 250),
        (3, "c", 500),
        (4, None, 240),
        (5, "e", 0),
        (6, "x", 0),
    ]
    weights = [
        ("a", 4.0),
        ("b", 3.0),
        ("c", 2.0),
        (None, 1.0),
        ("e", 2.0),
        ("absent", 9.0),
    ]

    plan = plan_mix(
        make_df(spark, SIZES, rows),
        make_df(spark, WEIGHTS, weights),
        [1.5],
        max_epochs=2,
    )

    # The budget is 1,500. Capping source a at 20 pushes b over its cap of 500, and the
    # remainder is split 2:1 between c and the null source.
    targets = [
        ("a", 20),
        ("b", 500),
        ("c", 1960 / 3),
        (None, 980 / 3),
        ("e", 0),
        ("x", 0),
    ]
    assert_same_rows(plan.sources.select("source", "target"), targets)


def test_thresholds_match_sort_based_cutoff_and_mixes_are_nested(spark):
    # Put enough rows in one source to force refinement of the boundary bucket.
    sizes_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 = 0, 'rare', 'hot') AS source",
        "1 + id % 97 AS size",
    )
    shares = [0.2, 0.7, 1.5, 3.0]
    plan = plan_mix(
        sizes_df, make_df(spark, WEIGHTS, [("hot", 3.0), ("rare", 1.0)]), shares, 2
    )

    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(0)), 4)
    mixes = [
        plan.assign(sizes_df, share).orderBy("source", sort_key).toPandas()
        for share in shares
    ]
    for smaller, larger in zip(mixes, mixes[1:], strict=False):
        assert (smaller.copies <= larger.copies).all()
    for _, source in (group for mix in mixes for group in mix.groupby("source")):
        cumulative_sizes = source["size"].cumsum()
        candidate_totals = [
            0,
            *cumulative_sizes,
            *(cumulative_sizes + cumulative_sizes.iloc[-1]),
        ]
        min_error = min(
            abs(total - source.target.iloc[0]) for total in candidate_totals
        )
        sampled_size = (source["size"] * source.copies).sum()
        assert abs(sampled_size - source.target.iloc[0]) == pytest.approx(min_error)
        assert source.copies.is_monotonic_decreasing
    assert (mixes[-1].copies == 2).all()
    assert "Sort" not in get_physical_plan(plan.assign(sizes_df, 1.5))


def test_take_upsamples_edge_case_rows_unchanged(spark):
    rows = [*[(1, "a b", "en", "s")] * 2, (None, "c", None, None), (2, None, "", "s")]
    docs = with_conflicting_columns(
        documents(spark, rows), "copies", "target", "share", "threshold"
    )
    sizes_df = document_sizes(docs)

    mixed_df = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, [1]), [2], max_epochs=2
    ).take(docs, 2)

    assert mixed_df.dtypes == docs.dtypes
    assert rows_of(mixed_df) == rows_of(docs.union(docs))


def test_sample_sources_meet_targets_within_half_a_document(spark, sample_dir):
    mix = collect_by_id(queries.source_mix(spark, sample_dir))
    rows_by_source = {}
    for row in read_stored_rows(sample_dir):
        rows_by_source.setdefault(row["source"], []).append(mix[row["doc_id"]])

    for rows in rows_by_source.values():
        sizes = [row["size"] for row in rows]
        assert rows[0]["source_size"] == sum(sizes)
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(sizes) / 2
        )
        assert all(row["taken"] <= 2 * row["size"] for row in rows)
    budget = 1.5 * sum(row["size"] for row in mix.values())
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        budget
    )
