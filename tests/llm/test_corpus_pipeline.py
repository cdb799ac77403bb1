from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import bpe, queries
from daybook.sources.workspace import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_near_dedup import reference_similarity_join

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_rows(sample_dir) -> list[tuple]:
    english_texts = [
        row["text"] for row in read_stored_rows(sample_dir) if row["lang"] == "en"
    ]
    text = max(english_texts, key=lambda t: len(set(t.split())))
    long_text = " ".join(english_texts[:300])
    return [
        *[(1, text, "en", "a")] * 2,
        (2, f"{text} ", None, "a"),
        (3, replace_random_words(text, 2, seed=1), "en", None),
        (4, long_text, "en", "b"),
        (5, None, None, None),
        (6, "", "en", "b"),
        (7, "123 456", "en", "b"),
        (None, text[:300], "en", "b"),
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [1, 1, 2, 3, 4, None]),
        ("exact_dedup", [2, 3, 4, 5, 7, None]),
        ("near_dedup", [1, 1, 4, 5, 7, None]),
    ],
)
def test_filter_stage_keeps_expected_rows_unchanged(
    spark, sample_dir, odd_rows, name, ids
):
    docs = with_conflicting_columns(
        documents(spark, odd_rows), "score", "kept", "class_id"
    )

    filtered_df = STAGES[name](spark, docs, sample_dir)

    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(ids)


def test_mixes_and_tokenizes_edge_case_rows(spark, sample_dir, odd_rows):
    docs = with_conflicting_columns(
        documents(spark, odd_rows), "copies", "token_ids", "n_tokens"
    )

    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, docs, sample_dir), "mixed"
    )
    tokenized_rows = corpus_pipeline.tokenize(spark, mixed_df, sample_dir).collect()

    assert mixed_df.dtypes == docs.dtypes
    copies = Counter(row.doc_id for row in tokenized_rows)
    assert [copies[doc_id] for doc_id in (1, 2, 3, 4, 5)] == [4, 2, 2, 1, 2]
    assert {row.doc_id for row in tokenized_rows if row.n_tokens == 0} == {5, 6}


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, sample_dir, name):
    assert STAGES[name](spark, documents(spark, []), sample_dir).collect() == []


def test_output_decodes_to_source_texts_without_near_duplicates(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir)}
    decoded = bpe.decode(F.col("token_ids"), queries.load_production_vocabulary())

    rows = corpus_pipeline.run(spark, sample_dir).select("doc_id", decoded).collect()

    assert all(text == texts[doc_id] for doc_id, text in rows)
    assert set(Counter(rows).values()) == {1, 2}
    assert len(set(rows)) > 0.7 * len(texts)
    assert not any(n_links for _, _, n_links in reference_similarity_join(rows))
