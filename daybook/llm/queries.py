"""Queries that run the operators with production settings on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and
``quality``. Texts and token ids are reported as SHA-256 digests, which makes runs easy to compare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, mixing
from daybook.llm.arrays import flatten_list_array, sizes_to_offsets
from daybook.llm.exact_dedup import find_exact_duplicates
from daybook.llm.language import LanguageModel, identify_language, train_language_model
from daybook.llm.near_dedup import find_near_duplicates
from daybook.llm.passage_dedup import remove_repeated_passages
from daybook.llm.quality_classifier import train_quality_classifier, score_quality
from daybook.llm.quality_rules import apply_quality_rules, learn_quality_rules
from daybook.llm.statistics import COUNTS
from daybook.llm.texts import TextBatch

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2
QUALITY_SCORE_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id", *COUNTS, "base_failed", "kept", "rule"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using a tree ensemble trained with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    forest = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(docs, forest).select("doc_id", held_out, "score", predicted)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with one of three folds held out."""
    model = build_language_model(spark, data_dir)
    predictions = identify_language(read_table(spark, data_dir, "documents"), model)
    return predictions.select("doc_id", _in_fold(1, of=3), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard threshold 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    assignments = build_mix_plan(sizes).assign(sizes, MIX_SHARE)
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    ]
    return assignments.selectExpr(*columns)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_production_vocabulary()

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def summarize_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in batches:
            ids, sizes = flatten_list_array(token_lists)
            packed = TextBatch(
                ids.astype("<i4", copy=False).view(np.uint8),
                4 * sizes_to_offsets(sizes),
            )
            decoded = TextBatch.of(vocabulary.decode(token_lists))
            columns = [sizes.astype(np.int64), _sha256(packed), _sha256(decoded)]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    report = summarize_tokens(bpe.encode(F.col("text"), vocabulary)).alias("report")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", report).select("doc_id", "report.*")


def build_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    return train_language_model(
        read_table(spark, data_dir, "documents").filter(~_in_fold(1, of=3))
    )


def build_mix_plan(sizes: DataFrame) -> mixing.MixPlan:
    weights = mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS)
    return mixing.plan_mix(sizes, weights, [MIX_SHARE], MIX_MAX_EPOCHS)


def load_production_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``directory``, or else from the ``TOKENIZER_DIR`` env var's path."""
    return bpe.Vocabulary.from_file(
        Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _in_fold(fold: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")


def _sha256(texts: TextBatch) -> pa.Array:
    return pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string())
