"""Compressed bundles of whole documents, addressable by byte offset across multiple passes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    bounded_slices,
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
)
from daybook.llm.texts import TextBatch
from daybook.sources.workspace import materialize

_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Bundle:
    """A group of documents sorted by id, with nulls last."""

    number: int
    doc_ids: pa.Array
    texts: TextBatch

    @classmethod
    def of(cls, row: pa.Table) -> Bundle:
        data = np.frombuffer(zstandard.decompress(row["data"][0].as_py()), np.uint8)
        texts = TextBatch(data, sizes_to_offsets(flatten_list_array(row["sizes"])[0]))
        return cls(row["bundle"][0].as_py(), row["doc_ids"][0].values, texts)

    def document_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, offsets, side="right") - 1

    def id_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the document id at each byte offset. Null ids map to the maximum int64 value."""
        return self.doc_ids.fill_null(_NO_ID).to_numpy()[self.document_at(offsets)]


def store_bundles(docs_df: DataFrame, bundle_bytes: int) -> DataFrame:
    """Materialize documents as compressed bundles, one per row.

    Each bundle holds up to ``bundle_bytes`` of text, or a single document larger than that.
    """

    def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                TextBatch.of(batch["text"]).offsets, bundle_bytes
            ):
                chunk = batch[row_slice].sort_by("doc_id")
                texts = TextBatch.of(chunk["text"])
                list_offsets = [0, len(chunk)]
                yield pa.record_batch(
                    {
                        "n_bytes": [len(texts.data)],
                        "doc_ids": to_list_array(list_offsets, chunk["doc_id"]),
                        "sizes": to_list_array(list_offsets, texts.sizes),
                        "data": [zstandard.compress(texts.data, level=1)],
                    }
                )

    binary_df = docs_df.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(CAST(text AS string) AS binary) AS text"
    )
    schema = "n_bytes bigint, doc_ids array<bigint>, sizes array<bigint>, data binary"
    bundles_df = binary_df.mapInArrow(pack_bundles, schema).withColumn(
        "bundle", F.monotonically_increasing_id()
    )
    return materialize(bundles_df, "bundles")
