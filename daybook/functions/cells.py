"""Type parsers for CSV cells. Invalid values become null instead of failing the job.

Spark's built-in parsing is both too strict and too lenient for these feeds: an integer column
rejects ``512.0``, while a cast accepts ``7.5d``, ``NaN`` and ``2025``. Each cell is therefore
validated against a regex before casting. The functions take a column name and build SQL
expressions, which keeps query planning cheap for jobs that parse every column of all six feeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A *(?!0000)\d\d\d\d-\d\d-\d\d *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d{1,18} *\z"
# Restricted to these characters, a cast to double accepts exactly the valid decimal numbers.
_DECIMAL_PATTERN = r"\A[0-9.eE +-]*+\z"


def _cast_if_matching(column: str, pattern: str, sql_type: str) -> str:
    return (
        f"if(`{column}` RLIKE r'{pattern}', try_cast(`{column}` AS {sql_type}), NULL)"
    )


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.expr(_cast_if_matching(column, _DATE_PATTERN, "date"))


def parse_number(column: str) -> Column:
    """Parse a finite ASCII decimal with an optional sign, decimal point and exponent."""
    double_expr = _cast_if_matching(column, _DECIMAL_PATTERN, "double")
    # Infinity minus itself is NaN, so this rejects infinite values. Repeating the subexpression
    # in the condition also lets Spark evaluate it once for the whole expression.
    return F.expr(f"if({double_expr} - {double_expr} = 0, {double_expr}, NULL)")


def parse_count(column: str) -> Column:
    """Parse a whole number that fits in 32 bits: ``512``, ``512.0`` and ``5.12e2`` all give 512."""
    double_expr = _cast_if_matching(column, _DECIMAL_PATTERN, "double")
    int_expr = f"try_cast({double_expr} AS int)"
    return F.expr(f"if({double_expr} = {int_expr}, {int_expr}, NULL)")


def parse_integer(column: str) -> Column:
    """Parse an optionally signed integer of up to 18 digits. Rejects forms such as ``512.0``."""
    return F.expr(_cast_if_matching(column, _INTEGER_PATTERN, "bigint"))


def parse_text(column: str) -> Column:
    """Convert empty strings to null and leave other text unchanged."""
    return F.expr(f"nullif(`{column}`, '')")


PARSERS = {
    "date": parse_date,
    "double": parse_number,
    "int": parse_count,
    "string": parse_text,
}
