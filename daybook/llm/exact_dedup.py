"""Exact deduplication with counting quotient filters.

Texts are duplicates if they are identical after removing whitespace. Each partition counts its text
fingerprints in one filter per fingerprint range, and the filters are then merged by range. A
fingerprint with a count of one guarantees that its text is unique. Only the remaining texts are
shuffled and compared byte by byte, so fingerprint collisions never cause false positives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import changes, runs
from daybook.llm.joins import (
    SALT,
    replicate_per_salt,
    add_salt,
    split_by_bitmap_filter,
    with_group_aggregates,
)
from daybook.llm.quotient_filter import CountingQuotientFilter
from daybook.llm.texts import TextBatch, map_texts
from daybook.sources.workspace import materialize

_WHITE_SPACE = b" \t\n\v\f\r"


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = 56, rows_per_filter: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Each duplicate group keeps the text with the most code points, breaking ties by the smallest
    ``doc_id`` (nulls last). Null, empty and blank texts are all equal. Identical rows each count
    toward ``group_size`` and get the same result. Texts are compared in full regardless of length,
    and columns other than ``doc_id`` and ``text`` are ignored.

    ``fingerprint_bits`` and ``rows_per_filter`` (the merged filter size) affect only performance.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be between 1 and 60")
    leading_bits = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    fingerprint = F.shiftright(leading_bits, 60 - fingerprint_bits)
    join_keys = ["fingerprint", SALT]

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    digests = materialize(
        docs.select("doc_id", _digest(docs.text).alias("text_sha256")), "digests"
    )
    digests = add_salt(digests.withColumn("fingerprint", fingerprint), "doc_id")
    duplicate_keys = _find_duplicate_fingerprints(
        digests, fingerprint_bits, rows_per_filter
    )
    duplicate_keys = materialize(
        replicate_per_salt(duplicate_keys, digests, "fingerprint"), "repeated"
    )

    unique = digests.join(duplicate_keys, join_keys, "left_anti").withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("bigint"),
            "kept": F.lit(True),
        }
    )
    candidates, _ = split_by_bitmap_filter(
        docs, digests.join(duplicate_keys, join_keys, "left_semi"), "doc_id"
    )
    candidates = (
        candidates.select(
            "doc_id", _rank().alias("rank"), _strip_text(F.col("text")).alias("body")
        )
        .withColumn("text_sha256", F.sha2("body", 256))
        .withColumn("fingerprint", fingerprint)
    )
    candidates = add_salt(candidates, "doc_id").join(
        duplicate_keys, join_keys, "left_semi"
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return unique.select(columns).union(_verify_candidates(candidates).select(columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_exact_duplicates``.

    Among tied rows, including identical ones, keep the first when ordered by serialized values.
    """
    duplicates = find_exact_duplicates(docs).filter("group_size > 1")
    duplicates = materialize(
        duplicates.select("doc_id", "text_sha256", "kept"), "copies"
    )
    candidates, unique = split_by_bitmap_filter(docs, duplicates, "doc_id")
    dedup_key = F.struct("doc_id", "text_sha256").alias("identity")
    deduplicated = (
        candidates.select(
            "doc_id",
            _digest(F.col("text")).alias("text_sha256"),
            F.struct(_rank(), F.to_json(F.struct("*"))).alias("rank"),
            F.struct("*").alias("row"),
        )
        .select(dedup_key, "rank", "row")
        .groupBy("identity")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    keep_flags = duplicates.groupBy(dedup_key).agg(F.bool_or("kept").alias("kept"))
    deduplicated = deduplicated.join(keep_flags, "identity", "left").filter(
        "kept IS NOT FALSE"
    )
    return unique.union(deduplicated.select("row.*"))


def _strip_text(text: Column) -> Column:
    def remove_whitespace(texts: TextBatch) -> pa.Array:
        return pa.array(
            [raw.translate(None, _WHITE_SPACE) for raw in texts], pa.binary()
        )

    return map_texts(text, remove_whitespace, "binary")


def _digest(text: Column) -> Column:
    def hash_texts(texts: TextBatch) -> pa.Array:
        normalized = (raw.translate(None, _WHITE_SPACE) for raw in texts)
        return pa.array(
            [hashlib.sha256(data).hexdigest() for data in normalized], pa.string()
        )

    return map_texts(text, hash_texts, "string")


def _rank() -> Column:
    """Return a sort key that orders the row to keep first."""
    neg_length = -F.coalesce(F.length("text"), F.lit(0))
    return F.struct(
        neg_length.alias("shortness"), F.isnull("doc_id").alias("unnamed"), "doc_id"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidate duplicates by their normalized bytes to rule out fingerprint collisions."""
    groups = with_group_aggregates(
        materialize(candidates, "suspects"),
        ["fingerprint", "body"],
        salt_by="doc_id",
        best=F.min("rank"),
        group_size=F.count("*"),
    )
    return groups.withColumns(
        {"keep_id": F.col("best.doc_id"), "kept": F.expr("rank = best")}
    )


def _find_duplicate_fingerprints(
    digests: DataFrame, bits: int, rows_per_filter: int
) -> DataFrame:
    """Return the fingerprints that occur more than once across all partitions."""
    parallelism = digests.sparkSession.sparkContext.defaultParallelism
    range_bits = min(
        bits, max(digests.count() // rows_per_filter, parallelism - 1).bit_length()
    )
    low_bits = bits - range_bits

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = pa.chunked_array(
            [batch["fingerprint"] for batch in batches], pa.int64()
        )
        fingerprints, counts = np.unique(column.to_numpy(), return_counts=True)
        high, low = np.divmod(fingerprints, 1 << low_bits)
        starts, sizes = runs(changes(high))
        filters = [
            CountingQuotientFilter.from_sorted(
                low[part], counts[part], low_bits
            ).to_bytes()
            for part in map(slice, starts, starts + sizes)
        ]
        yield pa.record_batch(
            {"range": high[starts], "filter": pa.array(filters, pa.binary())}
        )

    def merge_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            batch_filters = map(
                CountingQuotientFilter.from_bytes, batch["filter"].to_pylist()
            )
            merged = [CountingQuotientFilter.merge([*merged, *batch_filters])]
        low, counts = merged[0].entries()
        yield pa.record_batch(
            {"fingerprint": key[0].as_py() << low_bits | low[counts > 1]}
        )

    filters = digests.select("fingerprint").mapInArrow(
        build_filters, "range bigint, filter binary"
    )
    return filters.groupBy("range").applyInArrow(merge_filters, "fingerprint bigint")
