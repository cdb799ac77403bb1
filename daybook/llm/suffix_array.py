"""Suffix arrays and longest common prefix (LCP) arrays in NumPy.

Larsson and Sadakane, "Faster Suffix Sorting", 1999; Kasai, Lee, Arimura, Arikawa and Park,
"Linear-Time Longest-Common-Prefix Computation in Suffix Arrays", 2001.
"""

from __future__ import annotations

import numpy as np

from daybook.llm.arrays import changes, sliding_uint64_words

# Initial sort keys leave room to pack an offset into 2 MiB of text in the same 63-bit integer.
_FIRST_KEY_BITS = 42
# LCP computation is vectorized across lanes, each covering this many consecutive positions.
_LANE_SIZE = 64


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling. Suffixes with the same prefix form a group, ranked by its first slot.
    Each pass sorts only the tied suffixes, by the rank of the suffix that follows the prefix,
    which doubles the sorted prefix length.
    """
    size = len(data)
    keys, prefix_len = _pack_prefixes(data)
    suffixes = np.empty(size, np.int64)
    slots = active_suffixes = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    while len(slots):
        keys, order = _sort_with_indices(keys)
        suffixes[slots] = active_suffixes = active_suffixes[order]
        is_first = changes(keys)
        ranks[active_suffixes] = np.maximum.accumulate(slots * is_first) + 1
        unsorted = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        if prefix_len >= depth:
            break
        slots = slots[unsorted]
        active_suffixes = active_suffixes[unsorted]
        next_ranks = ranks[np.minimum(active_suffixes + prefix_len, size)]
        keys = np.cumsum(is_first[unsorted]) << size.bit_length() | next_ranks
        prefix_len *= 2
    return suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``depth``.

    In text order the LCP decreases by at most one byte, so each comparison resumes from there.
    """
    size = len(data)
    words = sliding_uint64_words(data, spare=8)
    predecessors = np.full(-(-size // _LANE_SIZE) * _LANE_SIZE, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lane_predecessors = predecessors.reshape(-1, _LANE_SIZE).T.astype(
        np.int64, order="C"
    )
    lengths = np.zeros(lane_predecessors.shape, np.int32)

    positions = np.arange(0, size, _LANE_SIZE)
    lcp = np.zeros(len(positions), np.int64)
    for step, pred_positions in enumerate(lane_predecessors):
        # At the depth cap, the previous LCP is reusable only if the predecessor advanced by one.
        can_resume = (lcp < depth) | (pred_positions == lane_predecessors[step - 1] + 1)
        lcp = np.maximum(lcp - 1, 0) * can_resume
        limit = np.clip(size - np.maximum(positions, pred_positions), 0, depth)
        lanes = np.flatnonzero(lcp < limit)
        while len(lanes):
            n_matched = lcp[lanes]
            diff = (
                words[positions[lanes] + n_matched]
                ^ words[pred_positions[lanes] + n_matched]
            )
            n_matched += np.bitwise_count(~diff & (diff - np.uint64(1))) >> 3
            lcp[lanes] = n_matched
            lanes = lanes[np.flatnonzero((diff == 0) & (n_matched < limit[lanes]))]
        lengths[step] = lcp = np.minimum(lcp, limit)
        positions += 1
    return lengths.T.ravel()[suffixes]


def sort_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``width``-byte windows at the distinct offsets ``starts`` lexicographically.

    Returns the sorted window indices and a mask flagging the start of each run of equal windows.
    """
    suffixes = suffix_array(data, width)
    run_ids = np.cumsum(lcp_array(data, suffixes, width) < width)
    window_indices = np.full(len(data), -1, np.int32)
    window_indices[starts] = np.arange(len(starts))
    window_indices = window_indices[suffixes]
    window_slots = np.flatnonzero(window_indices >= 0)
    return window_indices[window_slots], changes(run_ids[window_slots])


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their indices. Packing both in one integer is several times faster."""
    index_bits = (len(keys) - 1).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _pack_prefixes(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix packed into an integer, and the prefix length in bytes.

    Symbol 0 is the end-of-text sentinel.
    """
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(alphabet[-1]).bit_length(), 4)
    prefix_len = _FIRST_KEY_BITS // symbol_bits
    symbols = np.pad(alphabet.astype(np.int16)[data], (0, prefix_len))
    keys = np.zeros(len(data), np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, prefix_len
