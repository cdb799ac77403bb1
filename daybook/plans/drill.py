"""Recovery drill that interrupts a run mid-write to verify that it resumes on real storage."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from daybook.feeds import Feed
from daybook.operators.cleaning import clean_feed
from daybook.plans.daily_run import DailyRun, RunReport
from daybook.sources.lake import Lake
from daybook.sources.tables import SUCCESS_MARKER_SETTING, JobReport

log = logging.getLogger(__name__)


class RunStoppedError(RuntimeError):
    """Raised when the drill intentionally interrupts a run."""


class InterruptedSilverRun(DailyRun):
    """A run that simulates a failure while committing a silver table.

    It writes only the partition for the first day of each month, with no success marker. The
    output is valid, readable Parquet, but must not be treated as a complete table.
    """

    def build_silver(self, feed: Feed) -> JobReport:
        silver = self.lake.silver(feed)
        partial_df = clean_feed(self.lake.bronze(feed).read(), feed).filter(
            "day(date) = 1"
        )
        writer = partial_df.hint("rebalance", "date").write.option(
            SUCCESS_MARKER_SETTING, False
        )
        writer.parquet(silver.path, mode="overwrite", partitionBy="date")
        raise RunStoppedError(f"stopped while writing {silver.path}")


def stop_and_resume(
    lake: Lake, run_date: dt.date, raw_dfs: Mapping[Feed, DataFrame]
) -> RunReport:
    """Interrupt a run during the silver write, resume it and return the resumed run's report."""
    try:
        InterruptedSilverRun(lake, run_date).from_rows(raw_dfs)
    except RunStoppedError as exc:
        log.info("first attempt %s", exc)
    return DailyRun(lake, run_date, resume=True).from_rows(raw_dfs)
