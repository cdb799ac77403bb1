from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from daybook.llm.quotient_filter import CountingQuotientFilter
from tests.helpers import assert_same_rows, rows_of, run_definition
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)

LONG_TEXT = random_text(100_000, seed=1)
ROWS = [
    *enumerate(ODD_TEXTS),
    *[
        (20, "a b c"),
        (21, "abc"),
        (22, " a  b\nc"),
        (23, "a\tb c  "),
        (24, "a\u00a0bc"),
    ],
    *[
        (30, "twice"),
        (30, "twice"),
        (31, "tie"),
        (None, "tie"),
        (None, "no id"),
        (21, "other"),
    ],
    *[(40, LONG_TEXT), (41, f"{LONG_TEXT}\n"), (42, f"{LONG_TEXT}.")],
    *((n, "hot copy") for n in range(100, 400)),
]


def build_quotient_filter(fingerprints: list[int], bits: int) -> CountingQuotientFilter:
    values, counts = np.unique(np.array(fingerprints, np.int64), return_counts=True)
    serialized = CountingQuotientFilter.from_sorted(values, counts, bits).to_bytes()
    return CountingQuotientFilter.from_bytes(serialized)


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([0, 1, 4, 9, 60]))
def test_merging_filters_preserves_exact_counts(data, bits):
    fingerprints = st.lists(st.integers(0, 2**bits - 1), max_size=200)
    parts = data.draw(st.lists(fingerprints, min_size=1, max_size=4))

    merged = CountingQuotientFilter.merge(
        [build_quotient_filter(part, bits) for part in parts]
    )

    assert list(zip(*merged.entries(), strict=True)) == sorted(
        Counter(sum(parts, [])).items()
    )


def test_filter_stores_repeated_fingerprint_compactly():
    assert len(build_quotient_filter([5] * 1_000_000, bits=40).to_bytes()) < 40


@pytest.mark.parametrize("fingerprint_bits", [56, 4])
def test_duplicate_groups_match_reference_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    expected = [
        (
            rank[2],
            min(ranks)[2],
            len(ranks),
            rank == min(ranks),
            hashlib.sha256(normalized_text.encode()),
        )
        for normalized_text, ranks in groups.items()
        for rank in ranks
    ]
    docs = with_conflicting_columns(
        documents(spark, ROWS), "fingerprint", "kept", "body", "text_sha256"
    )

    result_df = find_exact_duplicates(docs, fingerprint_bits, rows_per_filter=20)

    assert_same_rows(result_df, [(*row[:4], row[4].hexdigest()) for row in expected])


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "identity", "kept", "text_sha256"
    )

    deduplicated_df = drop_exact_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [*range(2, len(ODD_TEXTS)), 21, 22, 24, 30, 31, 41, 42, 100, None]
    assert rows_of(deduplicated_df.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_duplicates_match_sql_definition(spark, sample_dir):
    expected = run_definition("exact_copies", sample_dir)

    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)
