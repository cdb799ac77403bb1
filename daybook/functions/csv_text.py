"""Split a column of raw CSV text into lines and cells.

``from_csv`` requires a fixed schema and hides a line's actual cell count, which header validation
and malformed-line reports both need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE = r"\A\ufeff?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_CELL_AFTER_COMMA = rf",({_QUOTED_CELL}(?=,|\z)|[^,]*+)"


def split_lines(content: Column) -> Column:
    """Split on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.array_remove(F.split(without_bom.otherwise(content), r"\r?\n"), "")


def first_line(content: Column) -> Column:
    """Return the first line ``split_lines`` would give, or null, without splitting the rest."""
    return F.nullif(F.regexp_extract(content, _FIRST_LINE, 1), F.lit(""))


def split_cells(line: Column) -> Column:
    """Split a line into cells, keeping empty cells and stripping enclosing quotes.

    Quotes that don't enclose an entire cell are treated as literal text.
    """
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unquoted).otherwise(cell)
