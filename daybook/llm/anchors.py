"""Winnowing fingerprints (anchors) for finding duplicate windows of text.

A window's anchor is the minimum hash over its half-windows (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows always share an anchor, and adjacent windows usually do.
If an anchor occurs in only one document, its windows have no duplicates in other documents.
"""

from __future__ import annotations

import numpy as np

from daybook.llm.arrays import (
    changes,
    sliding_uint64_words,
    concat_ranges,
    runs,
    mix_bits,
)
from daybook.llm.texts import TextBatch

# Number of windows hashed per block, chosen so the hashes fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


def find_anchor_runs(
    texts: TextBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group each text's windows into runs sharing an anchor; return starts, sizes and anchors."""
    is_valid_start = np.ones(len(texts.data), bool)
    tail_sizes = np.minimum(texts.sizes, width - 1)
    is_valid_start[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = False

    block_runs = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for block_start in range(0, len(texts.data) - width + 1, _BLOCK_SIZE):
        anchors = _sliding_min_hashes(
            texts.data[block_start : block_start + _BLOCK_SIZE + width - 1], width
        )
        block_mask = is_valid_start[block_start : block_start + len(anchors)]
        starts, sizes = runs(changes(anchors) | changes(block_mask))
        run_mask = block_mask[starts]
        block_runs.append(
            (block_start + starts[run_mask], sizes[run_mask], anchors[starts[run_mask]])
        )
    starts, sizes, anchors = map(np.concatenate, zip(*block_runs, strict=True))
    return starts, sizes, mix_bits(anchors)


def window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the full contents of each window."""
    words = sliding_uint64_words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes = mix_bits(hashes ^ words[starts + offset])
    return hashes


def _sliding_min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    ngram_size = max(width // 16, 1) * 8
    words = sliding_uint64_words(data)
    ngram_count = len(data) - ngram_size + 1
    hashes = np.ones(ngram_count, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= words[offset : offset + ngram_count]
        mix_bits(hashes)
    current_width = 1
    target_width = width - ngram_size + 1
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
