"""Trailing baselines and drop detection for metric series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.feeds import SERIES_KEY
from daybook.functions.arithmetic import TOLERANCE
from daybook.operators.readings import filter_dated_values


@dataclass(frozen=True)
class DropDetectionRule:
    """Flags values below ``share`` of the mean over the rows ``oldest`` to ``newest`` preceding.

    By default the previous row is excluded, so that the first day of an outage doesn't
    lower the baseline for the second.
    """

    share: float = 0.85
    oldest: int = 10
    newest: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.newest <= self.oldest:
            raise ValueError("a baseline needs 1 <= newest <= oldest")

    def baseline(self, value_col: str, window: WindowSpec) -> Column:
        """Return the trailing mean over an ordered window, or null without enough history."""
        mean = F.avg(value_col).over(window.rowsBetween(-self.oldest, -self.newest))
        return F.when(F.row_number().over(window) > self.oldest, mean)

    def is_drop(self, value: Column, baseline: Column) -> Column:
        return self.share * baseline - value > TOLERANCE


DEFAULT_DROP_RULE = DropDetectionRule()


def with_baseline(
    metrics: DataFrame, rule: DropDetectionRule = DEFAULT_DROP_RULE
) -> DataFrame:
    """Add ``baseline`` to the dated values. The window is row-based, so missing days are skipped.

    A series has one row per day, so window partitions stay small.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    return filter_dated_values(metrics).withColumn(
        "baseline", rule.baseline("value", window)
    )


def find_drops(
    metrics: DataFrame, rule: DropDetectionRule = DEFAULT_DROP_RULE
) -> DataFrame:
    """Return the metric rows flagged as drops, with their ``baseline``."""
    return with_baseline(metrics, rule).filter(
        rule.is_drop(F.col("value"), F.col("baseline"))
    )
