"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, regardless of column names, and empty input
produces empty output. Each result is materialized as Parquet in shared cluster storage before
the next stage reads it, so losing an executor never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, queries
from daybook.llm.exact_dedup import drop_exact_duplicates
from daybook.llm.language import filter_by_language_score
from daybook.llm.mixing import document_sizes
from daybook.llm.near_dedup import drop_near_duplicates
from daybook.llm.texts import small_transfers
from daybook.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows identified as one of the languages in the ``documents`` table in ``sf_dir``.

    Only the text is scored. Rows whose text is null, empty or has no letters are dropped.
    """
    return filter_by_language_score(docs, queries.build_language_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace differences. Identical rows also collapse.

    Keeps the longest text, breaking ties by smallest id (nulls last). Null text counts as empty.
    """
    with small_transfers(spark):
        return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, and rows with a null id.

    Texts with no words, including nulls, form a single cluster.
    """
    with small_transfers(spark):
        return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the mix plan.

    A null source is treated as a separate source, and null text has a word count of zero. Rows
    that share an id are sampled the same number of times.
    """
    with small_transfers(spark):
        return queries.build_mix_plan(document_sizes(docs)).take(
            docs, queries.MIX_SHARE
        )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    Existing columns with those names are overwritten. The result is materialized here because
    encoding must execute while ``small_transfers`` is active.
    """
    token_ids = bpe.encode(F.col("text"), queries.load_production_vocabulary())
    encoded = docs.withColumn("token_ids", token_ids).drop("text")
    with_token_counts = encoded.withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )
    with small_transfers(spark):
        return materialize(with_token_counts, "tokens")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The last stage materializes its own output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *selection_stages, (_, encode) = STAGES
    with small_transfers(spark):
        for name, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir)
