"""Date ranges and the calendar dimension."""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Spark numbers the days of the week from Sunday.
SUNDAY, SATURDAY = 1, 7


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period formatted as ``2025`` or ``2025-07-01..2025-07-31``."""
        if text.isdigit():
            return cls.year(int(text))
        first, _, last = text.partition("..")
        return cls(dt.date.fromisoformat(first), dt.date.fromisoformat(last))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        _, last_day = monthrange(self.last.year, self.last.month)
        return Period(self.first.replace(day=1), self.last.replace(day=last_day))

    def contains(self, column: str = "date") -> Column:
        return F.expr(f"`{column}` BETWEEN DATE'{self.first}' AND DATE'{self.last}'")

    def day_number(self, column: str = "date") -> Column:
        """Return the number of days since the start of the period."""
        return F.datediff(column, F.lit(self.first))

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one ``date`` row per day of the period."""
        offsets = spark.range(self.day_count, numPartitions=1)
        return offsets.selectExpr(
            f"date_add(DATE'{self.first}', CAST(id AS int)) AS date"
        )


# Default period for the date dimension and calendar-based reports.
REPORTING_YEAR = Period.year(2025)


def is_weekend(column: str = "date") -> Column:
    return F.dayofweek(column).isin(SATURDAY, SUNDAY)


def month_start(column: str = "date") -> Column:
    return F.trunc(column, "month")


def date_range_window(keys: Sequence[str | Column], start: int, end: int) -> WindowSpec:
    """Return a per-key window covering day offsets ``start`` to ``end``, inclusive."""
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(start, end)
    )


def unbounded_date_window(*keys: str) -> WindowSpec:
    """Return an unbounded per-key window, ordered by date for deterministic floating-point sums."""
    by_date = Window.partitionBy(*keys).orderBy("date")
    return by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_calendar_attributes(df: DataFrame) -> DataFrame:
    """Add the calendar attributes of each row's ``date``."""
    return df.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "quarter": F.quarter("date"),
            "day_of_week": F.dayofweek("date"),
            "day_name": F.date_format("date", "EEEE"),
            "is_weekend": is_weekend(),
        }
    )


def date_dimension(spark: SparkSession, period: Period = REPORTING_YEAR) -> DataFrame:
    """Build a date dimension with one row per day of the period."""
    return with_calendar_attributes(period.days(spark))


def build_covering_calendar(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Build a date dimension covering every year that appears in any of ``date_columns``."""
    years = df.select(
        F.explode(F.array(*map(F.year, date_columns))).alias("year")
    ).distinct()
    dates = F.expr(
        "sequence(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)"
    )
    return with_calendar_attributes(years.select(F.explode(dates).alias("date")))
