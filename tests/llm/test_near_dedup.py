from __future__ import annotations

from itertools import combinations

import pytest

from daybook.llm import queries
from daybook.llm.chosen_path import ChosenPaths
from daybook.llm.near_dedup import (
    BlockConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import rows_of
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    replace_random_words,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def reference_similarity_join(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    link_counts, clusters = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for a, b in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        overlap = (
            len(shingles[a] & shingles[b])
            if len(shingles[a]) / len(shingles[b]) >= threshold
            else 0
        )
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles
    )


def test_matches_reference_for_edge_case_and_long_texts(spark):
    long_text = random_text(120_000, seed=1)
    words = random_text(104, seed=2).split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [
        *ODD_TEXTS,
        "one ",
        "ha " * 9,
        long_text,
        replace_random_words(long_text, 500, 1),
    ]
    rows = [
        *enumerate(texts),
        (50, " ".join(words)),
        (51, at_threshold),
        (52, below_threshold),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[3], (None, long_text)]), "class_id", "digest"
    )

    actual = rows_of(find_near_duplicates(docs))

    assert actual == reference_similarity_join(rows)
    assert actual[:3] == [(0, 0, 2), (1, 0, 2), (2, 0, 2)]
    assert actual[-3:] == [(50, 50, 1), (51, 50, 1), (52, 52, 0)]


def test_handles_dense_clusters_chains_and_boilerplate_with_small_leaves_and_blocks(
    spark,
):
    base = random_text(150, 1)
    boilerplate = random_text(110, 2)
    words = random_text(600, 3).split()
    texts = [
        *(replace_random_words(base, 1 + n % 3, n) for n in range(70)),
        *[base] * 30,
        *(f"{boilerplate} {random_text(45, 100 + n // 2)} end{n}" for n in range(160)),
        *(" ".join(words[start : start + 200]) for start in range(0, 400, 16)),
    ]
    rows = [(n * 7_919 % 1_009, text) for n, text in enumerate(texts)]

    result_df = find_near_duplicates(
        documents(spark, rows), 5, ChosenPaths(leaf_size=6), BlockConfig(nodes=16)
    )

    assert rows_of(result_df) == reference_similarity_join(rows)


@pytest.mark.parametrize("recall", [0.6, 0.99])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    texts = [random_text(54, seed).split() for seed in range(600)]
    rows = enumerate(" ".join(words[:size]) for words in texts for size in (54, 44))

    result_df = find_near_duplicates(
        documents(spark, rows), paths=ChosenPaths(recall=recall)
    )

    assert (
        recall - 0.01
        <= result_df.filter("n_links = 1").count() / 1_200
        <= recall + 0.25
    )


def test_drop_near_duplicates_keeps_lowest_id_per_cluster_unchanged(spark):
    base = random_text(200, seed=1)
    rows = [
        (3, base),
        (3, base),
        (8, replace_random_words(base, 1, 1)),
        (None, base),
        (9, random_text(200, 2)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "class_id")

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert rows_of(deduplicated_df) == rows_of(docs.filter("doc_id IS DISTINCT FROM 8"))


def test_sample_near_duplicates_match_all_pairs_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_stored_rows(sample_dir)]

    assert rows_of(queries.near_copies(spark, sample_dir)) == reference_similarity_join(
        rows
    )
