"""Arithmetic helpers that are robust to floating-point error."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for the error caused by summing doubles in a different order.
TOLERANCE = 1e-6
_ROUNDING_EPSILON = 1e-7


def positive_or_null(value: Column) -> Column:
    """Return the value if it exceeds ``TOLERANCE``, making it a safe divisor; otherwise null."""
    return F.when(value > TOLERANCE, value)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < math.inf, value)


def differs(left: Column, right: Column) -> Column:
    """Return true if the values differ by more than ``TOLERANCE`` or exactly one is null."""
    return F.coalesce(F.abs(left - right) > TOLERANCE, left.isNull() != right.isNull())


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, treating values within epsilon of a midpoint as ties."""
    return F.round(value + F.signum(value) * _ROUNDING_EPSILON, decimals)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)
