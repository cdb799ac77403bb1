"""Document-level statistics used as features for quality models.

A word is a run of characters other than ASCII whitespace (0x09-0x0D, 0x20). All counts are exact.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import changes, dense_ids, segment_ids, window_ids
from daybook.llm.texts import TextBatch, is_whitespace, map_texts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words",
    "chars_per_word",
    "words_per_line",
    "symbol_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "dup_line_share",
    "repeat_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "short_word_share",
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of ``COUNTS`` and ``FEATURES``; all are 0 for a null or empty text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts those in ``SYMBOLS``.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 8-gram that occurs at least twice in a text.
    """
    fields = [f"{name} bigint" for name in COUNTS] + [
        f"{name} double" for name in FEATURES
    ]
    return map_texts(text, _compute_statistics, ", ".join(fields))


def feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    """Build a matrix with one row per document and one column for each of ``FEATURES``."""
    return np.column_stack([statistics.field(name).to_numpy() for name in FEATURES])


def labelled_features(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and boolean labels (true if good) for up to ``max_examples`` documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other labels, null ids and
    labels without a document are ignored; a document with conflicting labels is treated as bad.
    Sampling takes the documents with the smallest id hashes, so it is independent of row order.
    """
    sample_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            sample_hash.alias("draw"),
            "quality",
            text_statistics(F.col("text")).alias("statistics"),
        )
        .orderBy("draw", "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = feature_matrix(examples["statistics"].combine_chunks())
    return features, examples["quality"].to_numpy() == 1


def _compute_statistics(texts: TextBatch) -> pa.StructArray:
    words, n_words = texts.words()
    text_ids = segment_ids(n_words)
    # Scope word ids to their text so that repeats are never detected across texts.
    word_ids = dense_ids(text_ids << 32 | dense_ids(words.as_arrow()))
    word_freqs = np.bincount(word_ids)[word_ids]

    def count_per_text(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[word_mask], minlength=len(texts))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    word_chars = texts.sizes - texts.count(
        is_whitespace(texts.data) | (texts.data & 0xC0 == 0x80)
    )
    n_symbols = _count_characters(texts, SYMBOLS)
    n_lines, n_dup_lines = _count_lines(texts)
    n_repeat_words = count_per_text(_in_repeated_window(word_ids))
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, text_ids, word_freqs)
    columns = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words),
        "chars_per_word": safe_divide(word_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "symbol_share": safe_divide(n_symbols, word_chars),
        "capital_share": safe_divide(
            _count_characters(texts, string.ascii_uppercase), word_chars
        ),
        "digit_share": safe_divide(_count_characters(texts, string.digits), word_chars),
        "punctuation_share": safe_divide(
            _count_characters(texts, string.punctuation), word_chars
        ),
        "dup_line_share": safe_divide(n_dup_lines, n_lines),
        "repeat_word_share": safe_divide(n_repeat_words, n_words),
        "distinct_word_share": safe_divide(
            count_per_text(_is_first_occurrence(word_ids)), n_words
        ),
        "top_word_share": safe_divide(max_word_freq, n_words),
        "stutter_share": safe_divide(count_per_text(~changes(word_ids)), n_words),
        "short_word_share": safe_divide(
            count_per_text(words.sizes <= SHORT_WORD_BYTES), n_words
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each dense id. Ids must be assigned in order of appearance."""
    return changes(np.maximum.accumulate(ids))


def _count_characters(texts: TextBatch, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return texts.count(
        np.frombuffer(texts.data.tobytes().translate(lookup_table), bool)
    )


def _count_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts[:, row] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    windows = window_ids(word_ids, REPEAT_WINDOW_WORDS)
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
