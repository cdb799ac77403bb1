from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.passage_dedup import ShardingConfig, remove_repeated_passages
from daybook.llm.suffix_array import lcp_array, suffix_array
from tests.helpers import rows_of
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    replace_random_words,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)

# Limits low enough that every step has many shards and ordinary anchors count as common.
TINY_SHARDING = ShardingConfig(
    3_000, 700, bucket_bytes=4_000, merge_bytes=120, common_anchor_docs=4
)


def reference_passage_dedup(rows: list[tuple], width: int = 50) -> list[tuple]:
    texts = [
        (math.inf if n is None else n, n, (text or "").encode()) for n, text in rows
    ]
    first_seen_rank, results = {}, []
    for rank, doc_id, data in sorted(texts, key=lambda row: row[0]):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if first_seen_rank.setdefault(data[offset : offset + width], rank) < rank:
                duplicate_mask[offset : offset + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((doc_id, len(data), spans, retained))
    return rows_of(results)


def cut(spark, rows: list[tuple], *dedup_args) -> list[tuple]:
    docs = with_conflicting_columns(documents(spark, rows), "bundle", "kept", "data")
    results = remove_repeated_passages(docs, *dedup_args).collect()
    return rows_of(
        (doc_id, size, [*map(tuple, spans)], bytes(retained))
        for doc_id, size, spans, retained in results
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.one_of(
        st.binary(max_size=300),
        st.text("ab\0", max_size=40).map(lambda t: t.encode() * 9),
    ),
    st.sampled_from([1, 10, 20, 50, 1_000]),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)

    suffixes = suffix_array(data, depth)

    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert lcp_array(data, suffixes, depth).tolist() == expected


def test_removes_50_byte_match_from_later_document_but_keeps_49_byte_match(spark):
    passage = random_text(30, seed=1, letters="abcdefgh")[:50]
    rows = [(5, f"<{passage}>"), (2, f"[{passage}]{passage}"), (9, f"({passage[:49]})")]

    assert cut(spark, rows) == [
        (2, 102, [], rows[1][1].encode()),
        (5, 52, [(1, 51)], b"<>"),
        (9, 51, [], rows[2][1].encode()),
    ]


@pytest.mark.parametrize(
    ("width", "sharding"),
    [(50, ShardingConfig()), (50, TINY_SHARDING), (9, TINY_SHARDING)],
)
def test_matches_reference_regardless_of_sharding(spark, width, sharding):
    rng = random.Random(1)
    source = random_text(400, 1)
    boilerplate = random_text(8, 2)
    spliced_texts = [
        "".join(
            source[offset : offset + rng.randint(20, 140)]
            for offset in rng.sample(range(2_000), 5)
        )
        for _ in range(40)
    ]
    texts = [
        *ODD_TEXTS * 2,
        *spliced_texts,
        *(
            f"{random_text(9, n)} {boilerplate} {random_text(9, n % 7 + 99)}"
            for n in range(10, 50)
        ),
        *(replace_random_words(source, 6, n) for n in range(4)),
        *[
            "a" * 3_000,
            "b" + "a" * 70,
            "ab" * 900,
            "ba" * 40,
            "\0" * 60,
            "\0" * 55,
            source * 3,
        ],
        *[boilerplate[:30], boilerplate[30:] + source[:30], boilerplate + source[:30]],
    ]
    ids = rng.sample(range(-100, 900), len(texts))
    duplicate_id_text = random_text(40, 3)
    null_id_text = random_text(40, 4)
    rows = [
        *zip(ids, texts, strict=True),
        *[(950, duplicate_id_text), (None, null_id_text)] * 2,
        (None, source),
    ]

    assert cut(spark, rows, width, sharding) == reference_passage_dedup(rows, width)


def test_deduplicates_document_spanning_multiple_shards(spark):
    long_text = random_text(60_000, seed=1)
    passage = random_text(20, seed=2)
    rows = [
        (1, passage),
        (2, f"{passage} {long_text} {passage}"),
        (3, replace_random_words(long_text, 30, 1)),
    ]

    assert cut(
        spark, rows, 50, ShardingConfig(100_000, 40_000, 100_000, 5_000)
    ) == reference_passage_dedup(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_tables_without_text(spark, rows):
    assert cut(spark, rows) == reference_passage_dedup(rows)


def test_sample_digests_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_stored_rows(sample_dir)]

    assert rows_of(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_passage_dedup(rows)
    ]
