"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Each symbol's leaf packs the rank of its merge with the next symbol into the high bits and its
position into the low bits. Internal nodes store the minimum of their children, so the root
identifies the leftmost lowest-rank merge. A merge updates three leaves, each in logarithmic time.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from daybook.llm.arrays import concat_ranges

# Sentinel that pads a piece to a power-of-two length and replaces symbols removed by a merge.
GAP = -1

_NO_MERGE = 1 << 62
_POSITION_MASK = (1 << 32) - 1
# Trees with up to this many leaves are common enough to process in vectorized batches.
_MAX_SHARED_TREE_WIDTH = 512
_LEAVES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Merges:
    """BPE merge table indexed by rank: id pairs (``left << 32 | right``) and their merged ids."""

    pairs: pd.Index
    results: np.ndarray

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply merges in place within each piece, replacing removed symbols with ``GAP``."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        # Each tree is wider than its piece, so at least one GAP separates adjacent pieces.
        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        for width in np.unique(widths[sizes > 1]).tolist():
            merge = (
                self._merge_together
                if width <= _MAX_SHARED_TREE_WIDTH
                else self._merge_each
            )
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(_LEAVES_PER_BATCH // width, 1)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                symbol_indices = concat_ranges(starts[batch], sizes[batch])
                leaf_indices = concat_ranges(
                    np.arange(len(batch)) * width, sizes[batch]
                )
                ids = np.full(len(batch) * width, GAP)
                ids[leaf_indices] = symbols[symbol_indices]
                merge(ids, self._trees(ids, width))
                symbols[symbol_indices] = ids[leaf_indices]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks << 32 | positions)

    def _trees(self, ids: np.ndarray, width: int) -> list[np.ndarray]:
        """Build segment trees for equal-width pieces and return their levels, leaves first."""
        levels = [self._leaves(ids, np.roll(ids, -1), np.arange(len(ids)))]
        while len(levels[-1]) > len(ids) // width:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return levels

    def _merge_together(self, ids: np.ndarray, levels: list[np.ndarray]) -> None:
        """Apply every tree's lowest-rank merge in each vectorized step until none remain."""
        prev_pos, next_pos = _neighbours(len(ids))
        while len(best := levels[-1][levels[-1] < _NO_MERGE]):
            left = best & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = self.results[best >> 32], GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left

            changed = np.concatenate([prev_pos[left], left])
            levels[0][changed] = self._leaves(
                ids[changed], ids[next_pos[changed]], changed
            )
            levels[0][right] = _NO_MERGE
            nodes = np.concatenate([changed, right])
            for child_level, parent_level in pairwise(levels):
                child_min = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = child_min

    def _merge_each(self, ids: np.ndarray, levels: list[np.ndarray]) -> None:
        """Apply merges one tree at a time to avoid NumPy overhead on very small arrays."""
        ranks = dict(zip(self.pairs.tolist(), range(len(self.pairs)), strict=True))
        ids, results, prev_pos, next_pos = map(
            memoryview, (ids, self.results, *_neighbours(len(ids)))
        )
        levels = list(map(memoryview, levels))
        for tree in range(len(levels[-1])):
            while (best := levels[-1][tree]) < _NO_MERGE:
                left = best & _POSITION_MASK
                right = next_pos[left]
                ids[left], ids[right] = results[best >> 32], GAP
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left

                for node in (prev_pos[left], left, right):
                    rank = ranks.get(ids[node] << 32 | ids[next_pos[node]])
                    levels[0][node] = _NO_MERGE if rank is None else rank << 32 | node
                    for child_level, parent_level in pairwise(levels):
                        child_min = min(child_level[node], child_level[node ^ 1])
                        node >>= 1
                        if parent_level[node] == child_min:
                            break
                        parent_level[node] = child_min


def _neighbours(size: int) -> tuple[np.ndarray, np.ndarray]:
    positions = np.arange(size)
    return np.roll(positions, 1), np.roll(positions, -1)
