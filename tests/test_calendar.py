from __future__ import annotations

import datetime as dt

import pytest

from daybook.operators.calendar import Period, date_dimension
from tests.helpers import assert_same_rows, run_definition


def test_date_dimension_matches_sql_definition(spark, empty_dir):
    assert_same_rows(date_dimension(spark), run_definition("date_dimension", empty_dir))


def test_day_of_week_numbering_starts_on_sunday(spark):
    assert_same_rows(
        date_dimension(spark, Period.parse("2025-07-19..2025-07-21")),
        [
            (dt.date(2025, 7, 19), 2025, 7, 3, 7, "Saturday", True),
            (dt.date(2025, 7, 20), 2025, 7, 3, 1, "Sunday", True),
            (dt.date(2025, 7, 21), 2025, 7, 3, 2, "Monday", False),
        ],
    )


def test_period_parses_year_or_date_range():
    leap_year = Period.parse("2024")

    assert leap_year.day_count == 366
    assert Period.parse(str(leap_year)) == leap_year


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period.parse("2025-02-01..2025-01-31")
