"""Language identification with a byte-level recurrent network.

Each text is split into consecutive windows. The network classifies every byte of every window, and
a document's language probabilities are the mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import gru
from daybook.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from daybook.llm.texts import TextBatch, map_texts, sanitize_text, with_struct_fields

UNDETERMINED = "und"

WINDOW_BYTES = 64
_EXCERPT_BYTES = 8 * WINDOW_BYTES
# Inference batch size, chosen so the gate activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_examples`` caps the labelled documents collected to the driver.

    The other defaults suit a few languages; increase ``hidden_units`` and ``steps`` for more.
    """

    max_examples: int = 8_000
    hidden_units: int = 8
    steps: int = 300
    windows_per_step: int = 48
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...] = ()
    network: gru.Network | None = None

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return a (texts, languages) probability matrix, mean-pooled over each text's bytes."""
        n_windows = -(-texts.sizes // WINDOW_BYTES)
        text_ids = segment_ids(n_windows)
        starts = texts.offsets[text_ids] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _windows(texts, text_ids[batch], starts[batch])
            np.add.at(
                sums, text_ids[batch], self.network.probabilities(windows).sum(axis=0).T
            )
        return sums / np.maximum(texts.sizes, 1)[:, None]

    def identify(self, texts: TextBatch) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.network:
            has_letter = pc.match_substring_regex(
                texts.as_arrow().view(pa.large_string()), r"\pL"
            )
            mask = has_letter.to_numpy(zero_copy_only=False)
            probs = self.probabilities(texts)[mask]
            predictions[mask] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[mask] = probs.max(axis=1).clip(max=1)
        columns = [pa.array(predictions, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a bounded, language-balanced sample.

    Rows with a null ``lang`` or a null or empty text are ignored; if none remain, the model is
    empty. Training is deterministic and independent of row order.
    """
    examples = _sample_examples(docs, config)
    if not examples.num_rows:
        return LanguageModel()
    languages, counts = np.unique(examples["lang"].to_numpy(), return_counts=True)
    rng = np.random.default_rng(config.seed)
    network = gru.Network.initial(len(languages), config.hidden_units, rng)
    batches = _generate_batches(
        TextBatch.of(examples["excerpt"]), counts, config.windows_per_step, rng
    )
    gru.train(
        network, batches, np.linspace(config.learning_rate, 0, config.steps, False)
    )
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    Ties go to the first language in code point order, and duplicate rows get the same result.
    Existing columns with these names are overwritten; all others pass through. Requires no shuffle.
    """
    prediction = map_texts(
        F.col("text"), model.identify, "lang_pred string, score double"
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.45
) -> DataFrame:
    """Return the unmodified rows where one of the model's languages scores at least ``min_score``.

    The default threshold keeps texts that are split evenly between two languages.
    """
    scored = identify_language(docs.select("text", F.struct("*").alias("row")), model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.filter(is_identified).select("row.*")


def _sample_examples(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return excerpts at random offsets in a stratified sample of documents, sorted by language."""
    labelled = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    labelled = labelled.filter("lang IS NOT NULL")
    counts = dict(labelled.groupBy("lang").count().take(config.max_examples + 1))
    if len(counts) > config.max_examples:
        raise ValueError(
            f"{config.max_examples} examples can't cover all the languages"
        )
    quota = config.max_examples / max(len(counts), 1)
    fractions = F.lit([quota / count for count in counts.values()])
    fraction = F.map_from_arrays(F.lit(list(counts)).cast("array<string>"), fractions)[
        F.col("lang")
    ]

    doc_hash = F.xxhash64("doc_id", F.lit(config.seed))
    data = sanitize_text(F.col("text")).cast("binary")
    start = 1 + F.pmod(
        F.hash(doc_hash), F.greatest(F.length(data) - _EXCERPT_BYTES + 1, F.lit(1))
    )
    sort_columns = ["draw", "lang", "excerpt"]
    examples = (
        labelled.filter(F.pmod(doc_hash, F.lit(2**52)) < fraction * 2**52)
        .select(doc_hash, "lang", F.substring(data, start, _EXCERPT_BYTES))
        .toDF(*sort_columns)
        .filter("length(excerpt) > 0")
        .orderBy(sort_columns)
        .limit(config.max_examples)
    )
    return examples.toArrow().sort_by("lang")


def _generate_batches(
    excerpts: TextBatch, counts: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and labels indefinitely, sampling languages uniformly."""
    while True:
        labels = rng.integers(len(counts), size=batch_size)
        text_ids = sizes_to_offsets(counts)[labels] + rng.integers(counts[labels])
        shifts = rng.integers(
            np.maximum(excerpts.sizes[text_ids] - WINDOW_BYTES // 2, 1)
        )
        yield _windows(excerpts, text_ids, excerpts.offsets[text_ids] + shifts), labels


def _windows(texts: TextBatch, text_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return one column of symbols per start offset, padded past the end of its text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    symbols = texts.data.take(positions, mode="clip")
    return np.where(
        positions < texts.offsets[text_ids + 1], symbols, np.int16(gru.PADDING)
    )
