"""Deterministic pseudorandom values derived from a hash of the row's key.

Unlike ``rand()``, they don't depend on row order or partitioning, so task retries and reruns
produce the same values. Different salts give independent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def _seeded_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key)


def uniform(key: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return (
        F.shiftrightunsigned(_seeded_hash(key, seed, salt), 64 - _MANTISSA_BITS)
        / 2**_MANTISSA_BITS
    )


def random_int_below(limit: int, key: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed integer in ``[0, limit)``."""
    return F.pmod(_seeded_hash(key, seed, salt), F.lit(limit))
