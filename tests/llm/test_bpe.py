from __future__ import annotations

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm import bpe, queries
from daybook.llm.texts import TextBatch
from tests.helpers import make_df, get_physical_plan, rows_of
from tests.llm.corpus import ODD_TEXTS, documents, random_text, read_stored_rows

CHARACTERS = " \n\t'sdtmlrevaS1!é世🙂\u00a0\u0085\x1c\u2028½"
FRAGMENTS = [*CHARACTERS, "  ", "'ll", "'re", "<|endoftext|>", "<|"]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def assert_same_ids(vocabulary, library, texts: list[str]) -> None:
    ids = vocabulary.encode(TextBatch.of(pa.array(texts, pa.string())))

    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=8))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    assert_same_ids(vocabulary, library, texts)


def test_tokens_do_not_span_text_boundaries(vocabulary, library):
    assert_same_ids(
        vocabulary, library, ["it'", "s ", "a  ", "b<|endo", "ftext|>we'l", "l"]
    )


def test_ties_and_long_pretokens_merge_left_to_right(vocabulary, library):
    runs = [symbol * n for symbol in "a.0 " for n in (3, 7, 8, 511, 512, 513, 5_001)]

    assert_same_ids(
        vocabulary, library, [*runs, random_text(20_000, 1).replace(" ", "")]
    )


def test_column_encode_decode_round_trip(spark, vocabulary):
    rows = [*enumerate(ODD_TEXTS), (3, "one"), (None, random_text(900_000, seed=1))]
    ids = bpe.encode(F.col("text"), vocabulary)

    decoded_df = documents(spark, rows).select("doc_id", bpe.decode(ids, vocabulary))

    assert rows_of(decoded_df) == rows_of((doc_id, text or "") for doc_id, text in rows)
    assert documents(spark, []).select(ids).collect() == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    partial_char_ids = library.encode("a世b").ids[:2]
    rows = [
        (1, partial_char_ids),
        (2, [64, 10**6, 50256]),
        (3, [-1, None, 64]),
        (4, None),
    ]
    ids_df = make_df(spark, {"n": "int", "ids": "array<int>"}, rows)

    decoded = rows_of(ids_df.select("n", bpe.decode(F.col("ids"), vocabulary)))

    expected = [
        (n, library.decode(ids, skip_special_tokens=False)) for n, ids in rows[:2]
    ]
    assert decoded == [*expected, (3, "a"), (4, "")]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    digests_df = queries.token_digests(spark, sample_dir)

    assert get_physical_plan(digests_df).count("ArrowEvalPython") == 1
    assert rows_of(digests_df) == sorted(
        map(build_expected_row, read_stored_rows(sample_dir))
    )
