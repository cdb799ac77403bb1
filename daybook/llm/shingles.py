"""MinHash sketches and exact intersection sizes for sets of word shingles.

A text shorter than the shingle width, including an empty text, yields one shingle of all its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from daybook.llm.arrays import (
    changes,
    dense_ids,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    mix_bits,
    window_ids,
)
from daybook.llm.texts import TextBatch, map_texts

SKETCH_TOKENS = 128
TOKEN_BYTES = 2

# Chunk size, in cells, of the binary matrices that are multiplied to get intersection sizes.
_MATRIX_CELLS = 1 << 22


def sketch(text: Column, width: int, seed: int) -> Column:
    """Return a struct of the words' 128-bit ``digest``, ``n_shingles`` and the MinHash ``sketch``.

    The sketch holds a token for the minimum shingle under each of ``SKETCH_TOKENS`` random
    permutations. Two sketches match at a position with probability equal to the Jaccard similarity.
    """
    coeffs = (
        np.random.default_rng(seed).integers(2**32, size=SKETCH_TOKENS, dtype=np.uint32)
        | 1
    )

    def compute_sketches(texts: TextBatch) -> pa.StructArray:
        words, n_words = texts.words()
        encoded = words.as_arrow().dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, TextBatch.of(encoded.dictionary)), np.uint64
        )
        hashes = hashes[encoded.indices.to_numpy()]
        digests = map(
            xxhash.xxh3_128_digest,
            TextBatch(hashes.view(np.uint8), 8 * sizes_to_offsets(n_words)),
        )

        padded, starts, n_shingles = _pad(hashes, n_words, width)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for position in range(width):
            shingles = mix_bits(shingles + padded[position : position + len(shingles)])
        shingles, offsets = (
            shingles[starts].astype(np.uint32),
            sizes_to_offsets(n_shingles)[:-1],
        )
        min_hashes = np.column_stack(
            [np.minimum.reduceat(shingles * c, offsets) for c in coeffs]
        )
        sketches = [row.tobytes() for row in min_hashes.astype(f"<u{TOKEN_BYTES}")]
        columns = [
            pa.array(digests, pa.binary()),
            n_shingles,
            pa.array(sketches, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "n_shingles", "sketch"])

    return map_texts(
        text, compute_sketches, "digest binary, n_shingles bigint, sketch binary"
    )


def shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle id, text index) pairs as two arrays. Ids are local to the batch."""
    words, n_words = texts.words()
    padded, starts, n_shingles = _pad(dense_ids(words.as_arrow()) + 1, n_words, width)
    pairs = np.sort(window_ids(padded, width)[starts] << 32 | segment_ids(n_shingles))
    return np.divmod(pairs[changes(pairs)], 1 << 32)


def intersection_sizes(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and ``right``."""
    shape = (left.stop - left.start, right.stop - right.start)
    counts = np.zeros(shape, np.int32)
    elements = dense_ids(elements)
    is_shared = np.bincount(elements) > 1
    for side in (left, right):
        side_mask = (set_ids >= side.start) & (set_ids < side.stop)
        is_shared &= np.bincount(elements[side_mask], minlength=len(is_shared)) > 0
    shared_mask = is_shared[elements]
    columns = (np.cumsum(is_shared) - 1)[elements[shared_mask]]
    set_ids = set_ids[shared_mask]

    n_columns = int(is_shared.sum())
    chunk_size = max(_MATRIX_CELLS // n_sets, 1)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        matrix[set_ids[in_chunk], columns[in_chunk] - start] = 1
        counts += (matrix[left] @ matrix[right].T).astype(np.int32)
    return counts


def _pad(words: np.ndarray, n_words: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Zero-pad short texts and return the words, shingle offsets and shingle count per text."""
    lengths = np.maximum(n_words, width)
    offsets = sizes_to_offsets(lengths)
    padded = np.zeros(offsets[-1], words.dtype)
    padded[concat_ranges(offsets[:-1], n_words)] = words
    return padded, concat_ranges(offsets[:-1], lengths - width + 1), lengths - width + 1
