"""Tests for cell type parsing and CSV splitting. All malformed input is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from daybook.functions import cells
from daybook.functions.arithmetic import round_half_away
from daybook.functions.csv_text import first_line, split_cells, split_lines
from tests.awkward_data import BYTE_ORDER_MARK
from tests.helpers import make_df


def evaluate_expression(spark, expression, values, sql_type="string") -> dict:
    df = make_df(spark, {"cell": sql_type}, [(value,) for value in values])
    return dict(df.select("cell", expression).collect())


def test_parse_count_accepts_whole_numbers_in_any_notation(spark):
    valid_cases = {
        "512": 512,
        "512.0": 512,
        " 5.12e2 ": 512,
        "-7": -7,
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        None,
        "",
        "512.7",
        "9e9",
        "2147483648",
        "NaN",
        "n/a",
        "1,5",
        "\t3",
        "４２",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)

    assert evaluate_expression(spark, cells.parse_count("cell"), expected) == expected


def test_parse_number_matches_python_float_on_short_strings(spark):
    def parse_with_python(text: str) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("09.e-+ d", repeat=n)
    ]

    assert evaluate_expression(spark, cells.parse_number("cell"), texts) == {
        t: parse_with_python(t) for t in texts
    }


def test_parse_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    valid_cases = {
        " 2025-07-04 ": dt.date(2025, 7, 4),
        "2024-02-29": dt.date(2024, 2, 29),
    }
    invalid_inputs = [
        "2025-02-30",
        "2025-7-4",
        "2025",
        "20250704",
        "2025-07-04T10:00",
        "2025-07-04\n",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)

    assert evaluate_expression(spark, cells.parse_date("cell"), expected) == expected


def test_line_splitting_drops_line_endings_empty_lines_and_bom(spark):
    cases = {
        "a\nb": ["a", "b"],
        f"{BYTE_ORDER_MARK}\r\na\r\n\r\nb\r\n": ["a", "b"],
        "a\rb\n ": ["a\rb", " "],
        "\n\n": [],
    }

    assert evaluate_expression(spark, split_lines(F.col("cell")), cases) == cases
    assert evaluate_expression(spark, first_line(F.col("cell")), cases) == {
        text: next(iter(lines), None) for text, lines in cases.items()
    }


def test_split_cells_matches_csv_reader(spark):
    raw_cells = ["", "a", " a ", '""', '"a,b"', '"say ""hi"""', '""""', '","']
    lines = [",".join(row) for row in itertools.product(raw_cells, repeat=3)]

    assert evaluate_expression(spark, split_cells(F.col("cell")), lines) == dict(
        zip(lines, csv.reader(lines), strict=True)
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_rounds_half_away_from_zero_despite_floating_point_error(spark, sign):
    cases = {1.005: 1.01, 2.675: 2.68, 0.12499999: 0.13, 0.1249: 0.12}
    expected = {sign * value: sign * result for value, result in cases.items()}

    assert (
        evaluate_expression(
            spark, round_half_away(F.col("cell"), 2), expected, "double"
        )
        == expected
    )
