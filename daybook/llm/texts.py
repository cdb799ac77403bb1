"""Batches of texts as flat byte arrays, and column functions that run a kernel over them."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.arrays import bounded_slices

# Small enough that a kernel's working arrays fit in the CPU cache.
_BATCH_BYTES = 1 << 19

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1 << 21


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a UTF-8 string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __iter__(self) -> Iterator[bytes]:
        for rows in bounded_slices(self.offsets, _BATCH_BYTES):
            chunk = self[rows]
            data = chunk.data.tobytes()
            yield from [
                data[start:end] for start, end in pairwise(chunk.offsets.tolist())
            ]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> TextBatch:
        return TextBatch.of(self.as_arrow().take(indices))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def word_starts(self) -> np.ndarray:
        """Return a mask flagging the first byte of every word."""
        is_space = is_whitespace(self.data)
        after_boundary = np.concatenate([[True], is_space])
        after_boundary[self.offsets] = True
        return after_boundary[:-1] & ~is_space

    def words(self) -> tuple[TextBatch, np.ndarray]:
        """Split on whitespace, returning all words in order and the word count per text."""
        is_start = self.word_starts()
        in_word = ~is_whitespace(self.data)
        data = self.data[in_word]
        return TextBatch(
            data, np.append(np.flatnonzero(is_start[in_word]), len(data))
        ), self.count(is_start)


def map_texts(
    text: Column,
    kernel: Callable[[TextBatch], pa.Array],
    return_type: str,
    batch_bytes: int = _BATCH_BYTES,
) -> Column:
    """Compute one value per text by applying ``kernel`` to batches of about ``batch_bytes``.

    Texts are never split across batches. Nulls are treated as empty, and invalid UTF-8 is replaced
    with U+FFFD. Results are streamed to Spark, so neither side buffers more than one batch of them.
    """

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(TextBatch.of, batches):
            for rows in bounded_slices(texts.offsets, batch_bytes):
                yield kernel(texts[rows])
            _release_freed_memory()

    # Mark the UDF nondeterministic, or Spark would inline it into filters and evaluate it twice.
    return apply_kernel.asNondeterministic()(sanitize_text(text))


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 2 MiB for jobs run in this context. Results are unaffected.

    Spark's default is 64 MiB, and every task holds several off-heap copies of a batch. An
    explicitly configured size is respected, and the session config is restored on exit.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def _release_freed_memory() -> None:
    """Return freed memory to the OS so that reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sanitize_text(text: Column) -> Column:
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    return map_texts(
        text, lambda texts: pa.array(texts.count(texts.word_starts())), "bigint"
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add fields of a struct as columns, replacing existing columns with the same names."""
    tmp_name = names[0]
    return df.withColumn(tmp_name, struct_col).withColumns(
        {n: F.col(tmp_name)[n] for n in names}
    )
