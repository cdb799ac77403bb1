"""A counting quotient filter, built and read in bulk.

See Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter", 2017.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from daybook.llm.arrays import changes, sizes_to_offsets

_MAX_LOAD_FACTOR = 0.95
# Quotient bits, remainder bits, bytes per slot and the number of slots.
_HEADER_FORMAT = "<BBBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints of up to 63 bits.

    A fingerprint's high bits (the quotient) index its home slot; only the remainder is stored.
    Remainders with the same quotient form a sorted run that starts at the home slot or is shifted
    to its right. The n-th set bit in ``occupied`` corresponds to the run ending at the n-th set bit
    in ``run_ends``. A repeated remainder is followed by a count slot, flagged in ``counters``, so a
    fingerprint uses at most two slots regardless of its frequency.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        """Build the smallest filter for distinct, ascending fingerprints below ``2 ** bits``."""
        slots_per_entry = 1 + (counts > 1)
        n_used = int(slots_per_entry.sum())
        quotient_bits = min(bits, int(n_used / _MAX_LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits

        home_slots = np.repeat(fingerprints >> remainder_bits, slots_per_entry)
        ranks = np.arange(n_used)
        positions = np.maximum.accumulate(home_slots - ranks) + ranks
        entry_positions = positions[sizes_to_offsets(slots_per_entry)[:-1]]
        counter_positions = entry_positions[counts > 1] + 1

        n_slots = max(1 << quotient_bits, int(positions.max(initial=0)) + 1)
        occupied, run_ends, counters = np.zeros((3, n_slots), bool)
        occupied[home_slots] = True
        run_ends[positions[np.roll(changes(home_slots), -1)]] = True
        counters[counter_positions] = True
        slots = np.zeros(n_slots, "<i8")
        slots[entry_positions] = fingerprints & ((1 << remainder_bits) - 1)
        slots[counter_positions] = counts[counts > 1]
        return cls(quotient_bits, remainder_bits, occupied, run_ends, counters, slots)

    @classmethod
    def merge(cls, filters: Sequence[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Losslessly merge filters of any size with the same fingerprint width, summing counts.

        Each filter's entries are already sorted, so the stable sort only has to merge those runs.
        """
        entries = [cqf.entries() for cqf in filters]
        fingerprints, counts = map(np.concatenate, zip(*entries, strict=True))
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(changes(fingerprints[order]))
        totals = np.add.reduceat(counts[order], group_starts)
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.from_sorted(fingerprints[order[group_starts]], totals, bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        runs_completed = np.cumsum(self.run_ends) - self.run_ends
        in_use = np.cumsum(self.occupied) > runs_completed
        positions = np.flatnonzero(in_use & ~self.counters)
        quotients = np.flatnonzero(self.occupied)[runs_completed[positions]]
        counts = np.ones(len(positions), np.int64)
        counts[np.append(self.counters, False)[positions + 1]] = self.slots[
            self.counters
        ]
        return quotients << self.remainder_bits | self.slots[positions], counts

    def to_bytes(self) -> bytes:
        width = (int(self.slots.max()).bit_length() + 7) // 8
        header = (self.quotient_bits, self.remainder_bits, width, len(self.slots))
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        slots = self.slots.view(np.uint8).reshape(-1, 8)[:, :width]
        return struct.pack(_HEADER_FORMAT, *header) + slots.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        quotient_bits, remainder_bits, width, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, :width] = body[: n_slots * width].reshape(n_slots, width)
        flags = np.unpackbits(body[n_slots * width :], count=3 * n_slots).view(bool)
        return cls(
            quotient_bits,
            remainder_bits,
            *flags.reshape(3, -1),
            slots.view("<i8").ravel(),
        )
