from __future__ import annotations

import zlib

import numpy as np
import pytest

from daybook.llm import gru, queries
from daybook.llm.language import (
    TrainingConfig,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.helpers import rows_of
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "ghijkl", "cc": "жзиклм"}
FAST_TRAINING = TrainingConfig(
    max_examples=30, hidden_units=6, steps=40, windows_per_step=16
)
LABELLED = [
    (n, random_text(60, n, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, random_text(60, 1), None), (901, None, "zz"), (902, "", "zz")]
    return train_language_model(
        documents(spark, LABELLED + invalid_rows), FAST_TRAINING
    )


def small_network() -> tuple[gru.Network, np.ndarray]:
    rng = np.random.default_rng(0)
    network = gru.Network(*(w.astype(float) for w in gru.Network.initial(3, 4, rng)))
    windows = rng.integers(5, size=(7, 2))
    windows[4:, 1] = gru.PADDING
    return network, windows


def test_backpropagation_matches_finite_differences():
    (network, windows), labels = small_network(), np.array([2, 0])

    def compute_loss() -> float:
        true_class_probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(true_class_probs[windows != gru.PADDING]).mean()

    for weights, gradient in zip(
        network, network.gradient(windows, labels), strict=True
    ):
        delta = 1e-6 * np.random.default_rng(1).normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


def test_network_is_bidirectional_and_masks_padding():
    network, windows = small_network()
    probs = network.probabilities(windows)

    assert probs[:4, :, 1] == pytest.approx(network.probabilities(windows[:4])[:, :, 1])
    assert not probs[4:, :, 1].any()
    for position in (0, 6):
        perturbed = windows.copy()
        perturbed[position, 0] += 1
        assert (network.probabilities(perturbed)[3, :, 0] != probs[3, :, 0]).all()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = f"{random_text(30_000, 1, ALPHABETS['aa'])} {random_text(90_000, 2, ALPHABETS['bb'])}"
    rows = [
        (1, mixed_text, "aa"),
        (2, "жзик"),
        (3, None),
        (4, ""),
        (5, "12 !? 🙂\n"),
        (None, "abba"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")

    results = collect_by_id(identify_language(docs, model))

    predictions = {doc_id: row["lang_pred"] for doc_id, row in results.items()}
    assert predictions == {1: "bb", 2: "cc", 3: "und", 4: "und", 5: "und", None: "aa"}
    assert results[1]["score"] == pytest.approx(0.75, abs=0.03)
    assert results[3]["score"] == results[5]["score"] == 0


def test_filter_keeps_only_rows_with_dominant_language(spark, model):
    mixed_text = " ".join(
        random_text(90 if n < 2 else 50, n, a) for n, a in enumerate(ALPHABETS.values())
    )
    docs = with_conflicting_columns(
        documents(spark, [*LABELLED[:2] * 2, (7, mixed_text), (8, None)]), "score"
    )

    assert rows_of(filter_by_language_score(docs, model)) == rows_of(
        docs.filter("doc_id < 2")
    )


def test_training_ignores_row_order(spark):
    first = train_language_model(documents(spark, LABELLED), FAST_TRAINING)
    second = train_language_model(
        documents(spark, LABELLED[::-1], partitions=5), FAST_TRAINING
    )

    assert first.languages == second.languages == tuple(ALPHABETS)
    assert all(map(np.array_equal, first.network, second.network))


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_language_is_undetermined_without_labelled_data(spark, rows):
    docs = documents(spark, rows)

    result_df = identify_language(docs, train_language_model(docs))

    assert rows_of(result_df.select("lang_pred", "score")) == [("und", 0.0)] * len(rows)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    results = collect_by_id(queries.language_predictions(spark, sample_dir))
    labels = {row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir)}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }

    assert {doc_id for doc_id in labels if results[doc_id]["held_out"]} == held_out_ids
    assert (
        np.mean(
            [results[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in results.values())
