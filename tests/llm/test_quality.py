from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.quality_classifier import (
    BoostingConfig,
    fit_boosted_trees,
    train_quality_classifier,
    score_quality,
)
from daybook.llm.quality_rules import (
    Condition,
    DecisionList,
    Rule,
    apply_quality_rules,
    fit_decision_list,
    learn_quality_rules,
)
from daybook.llm.statistics import COUNTS, FEATURES, labelled_features
from tests.helpers import make_df, get_physical_plan, rows_of
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)

LABELS = {"doc_id": "bigint", "quality": "int"}


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    eight_words = random_text(8, seed=1)
    texts = [
        *ODD_TEXTS,
        eight_words,
        eight_words,
        f"{eight_words} x {eight_words}",
        f"{random_text(150_000, 2)}\n{eight_words} " * 2,
    ]

    result_df = apply_quality_rules(documents(spark, enumerate(texts)), DecisionList())

    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert rows_of(result_df.select("doc_id", *COUNTS)) == expected


def test_base_thresholds_are_exact_at_boundaries(spark):
    repeated_text = f"{random_text(15, 1)} between {random_text(15, 1)}"
    texts = [
        random_text(19, 2),
        random_text(20, 2),
        f"{repeated_text} {random_text(69, 3)}",
        f"{repeated_text} {random_text(68, 3)}",
    ]

    result_df = apply_quality_rules(documents(spark, enumerate(texts)), DecisionList())

    assert rows_of(result_df.select("doc_id", "kept")) == [
        *enumerate([False, True, True, False])
    ]


def test_reports_first_matching_rule_and_replaces_conflicting_columns(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", True, 0.5), Condition("digit_share", False, 0.0))
    )
    rules = DecisionList(
        (uppercase_rule, Rule((Condition("capital_share", True, 0.1),)))
    )
    uppercase_text = random_text(30, 1).upper()
    rows = [
        (1, uppercase_text),
        (1, uppercase_text),
        (2, f"{uppercase_text} 7"),
        (None, random_text(30, 1)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "kept", "rule", "capital_share"
    )

    result_df = apply_quality_rules(docs_df, rules)

    assert rows_of(result_df.select("doc_id", "rule", "kept", "salt")) == [
        *[(1, "capital_share > 0.5 AND digit_share <= 0", False, "mine")] * 2,
        (2, "capital_share > 0.1", False, "mine"),
        (None, None, True, "mine"),
    ]
    assert get_physical_plan(result_df.filter("kept")).count("ArrowEvalPython") == 1


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, len(FEATURES)))
    is_bad = (features[:, 0] > 0.9) | ((features[:, 3] > 0.6) & (features[:, 4] <= 0.3))

    rules = fit_decision_list(
        features[:4_000], is_bad[:4_000] ^ (rng.random(4_000) < 0.03)
    ).rules

    assert {frozenset(c.feature for c in rule.conditions) for rule in rules} == {
        frozenset({"log_words"}),
        frozenset({"symbol_share", "capital_share"}),
    }
    is_rejected = np.any([rule.covers(features[4_000:]) for rule in rules], axis=0)
    assert (is_rejected == is_bad[4_000:]).mean() > 0.99


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).random((4_000, 3))
    is_good = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_boosted_trees(
        features[:3_000], is_good[:3_000], BoostingConfig(trees=30, depth=3)
    )

    def predict_reference(row: np.ndarray) -> float:
        log_odds = model.base_log_odds
        for tree in range(30):
            node = 1
            while node < 8:
                value = row[model.feature[tree, node]]
                node = 2 * node + int(value > model.threshold[tree, node])
            log_odds += model.leaves[tree, node - 8]
        return 1 / (1 + np.exp(-log_odds))

    scores = model.probabilities(features[3_000:])
    assert ((scores > 0.5) == is_good[3_000:]).mean() > 0.98
    assert scores[:50] == pytest.approx(
        [predict_reference(row) for row in features[3_000:3_050]]
    )


def test_training_sample_is_bounded_and_ignores_row_order_and_invalid_labels(spark):
    rows = [(n, random_text(20 + n, n)) for n in range(40)]
    invalid_labels = [(None, 1), (999, 0), (39, None), (38, 7)]
    labels_df = make_df(spark, LABELS, [(n, n % 2) for n in range(38)] + invalid_labels)

    features, _ = labelled_features(documents(spark, rows), labels_df, max_examples=10)
    features_from_reversed, _ = labelled_features(
        documents(spark, rows[::-1], 5), labels_df, max_examples=10
    )

    assert len(features) == 10 and (features == features_from_reversed).all()
    assert (
        len(labelled_features(documents(spark, rows), labels_df, max_examples=100)[0])
        == 38
    )


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(ODD_TEXTS), (3, "one"), (None, "no id")]]
)
def test_empty_labels_produce_no_rules_and_neutral_scores(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "quality")
    labels_df = make_df(spark, LABELS, [])

    assert learn_quality_rules(docs_df, labels_df) == DecisionList()
    assert apply_quality_rules(docs_df, DecisionList()).filter(
        "rule IS NULL"
    ).count() == len(rows)
    scored_df = score_quality(docs_df, train_quality_classifier(docs_df, labels_df))
    assert rows_of(scored_df.select("score")) == [(0.5,)] * len(rows)


def test_rules_and_trees_predict_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    held_out_ids = [n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2]
    train_labels_df = make_df(
        spark, LABELS, [pair for pair in labels.items() if pair[0] not in held_out_ids]
    )
    docs_df = queries.read_table(spark, sample_dir, "documents")

    verdicts_by_id = collect_by_id(
        apply_quality_rules(docs_df, learn_quality_rules(docs_df, train_labels_df))
    )
    scores_by_id = collect_by_id(queries.quality_scores(spark, sample_dir))

    assert [n for n in labels if scores_by_id[n]["held_out"]] == held_out_ids
    assert (
        np.mean([scores_by_id[n]["predicted"] == labels[n] for n in held_out_ids])
        > 0.97
    )
    base_passed_ids = [n for n in held_out_ids if not verdicts_by_id[n]["base_failed"]]
    assert (
        np.mean([verdicts_by_id[n]["kept"] == labels[n] for n in base_passed_ids])
        > 0.97
    )


def test_verdicts_cover_every_sample_document(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)

    expected = [
        (row["doc_id"], *reference_counts(row["text"]))
        for row in read_stored_rows(sample_dir)
    ]
    assert rows_of(verdicts_df.select("doc_id", *COUNTS)) == sorted(expected)
    assert "Exchange" not in get_physical_plan(verdicts_df)
