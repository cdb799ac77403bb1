"""The daily pipeline: raw to bronze to silver to gold for every feed, restartable at any point."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import FEEDS, Feed
from daybook.operators.calendar import REPORTING_YEAR, Period
from daybook.plans import landing, layers
from daybook.session import run_concurrently
from daybook.sources.lake import Lake
from daybook.sources.tables import JobReport, Table

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Job reports for the executed stages, and the names of stages skipped as up to date."""

    ran: dict[str, JobReport] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)


@dataclass
class DailyRun:
    """A single attempt to build the lake for a run date.

    Feeds are processed concurrently. A failed job stops its feed's downstream stages and blocks
    publishing of the metric table; the other feeds finish, so a restart has less work to do.

    Each completed table is stamped with its own version and its input versions. With ``resume``,
    a stage is skipped if its table is complete and its stamp matches the current inputs exactly.
    Partially written tables and complete tables from another run are rebuilt.
    """

    lake: Lake
    run_date: dt.date
    resume: bool = False
    calendar: Period = REPORTING_YEAR
    report: RunReport = field(default_factory=RunReport, init=False)

    def from_rows(self, raw_dfs: Mapping[Feed, DataFrame]) -> RunReport:
        """Run the pipeline for the given feeds, starting from their raw string-typed rows."""
        lake, run_date = self.lake, self.run_date

        def load_bronze(feed: Feed) -> str:
            landing_job = partial(layers.land_feed, lake, feed, raw_dfs[feed], run_date)
            raw_version = self._stage(
                lake.raw(feed, run_date), landing_job, str(run_date)
            )
            bronze_job = partial(layers.build_bronze, lake, feed, run_date)
            return self._stage(lake.bronze(feed), bronze_job, raw_version)

        return self._refine(list(raw_dfs), load_bronze)

    def from_files(self, deliveries: DataFrame, whole: bool = True) -> RunReport:
        """Run the pipeline for all feeds, starting from the files delivered for the run date.

        Files with an invalid header are recorded and skipped. With ``whole``, this is a full load
        with no fallback to older files. Otherwise the deliveries are upserted into the run's landed
        files, and a site with no loadable file for a feed keeps its existing rows.
        """
        lake, run_date = self.lake, self.run_date
        landing_job = partial(landing.land_run, lake, deliveries, run_date, whole)
        input_versions, bronze_job = [str(run_date)], landing.build_bronze_from_files
        if not whole:
            # Include a checksum so different files for the same run date aren't skipped on resume.
            checksum = F.bit_xor(
                F.xxhash64("site_id", "run_date", "file_name", "content")
            )
            input_versions.append(str(deliveries.agg(checksum).first()[0]))
            bronze_job = landing.update_bronze_from_files
        raw_version = self._stage(lake.raw_files, landing_job, *input_versions)

        def load_bronze(feed: Feed) -> str:
            return self._stage(
                lake.bronze(feed),
                partial(bronze_job, lake, feed, run_date),
                raw_version,
            )

        return self._refine(FEEDS, load_bronze)

    def build_silver(self, feed: Feed) -> JobReport:
        """Build the feed's silver table. The recovery drill overrides this to inject a failure."""
        return layers.build_silver(self.lake, feed)

    def _refine(
        self, feeds: Sequence[Feed], load_bronze: Callable[[Feed], str]
    ) -> RunReport:
        lake = self.lake

        def publish_fact(feed: Feed) -> str:
            bronze_version = load_bronze(feed)
            silver_version = self._stage(
                lake.silver(feed), partial(self.build_silver, feed), bronze_version
            )
            return self._stage(
                lake.fact(feed), partial(layers.build_fact, lake, feed), silver_version
            )

        def publish_calendar() -> str:
            calendar_job = partial(layers.build_calendar, lake, self.calendar)
            return self._stage(lake.calendar, calendar_job, str(self.calendar))

        feed_pipelines = [partial(publish_fact, feed) for feed in feeds]
        *fact_versions, _ = run_concurrently(
            lake.spark, *feed_pipelines, publish_calendar
        )
        self._stage(
            lake.metrics, partial(layers.build_metrics, lake, feeds), *fact_versions
        )
        log.info(
            "ran %s; skipped %s", sorted(self.report.ran), sorted(self.report.skipped)
        )
        return self.report

    def _stage(
        self, table: Table, job: Callable[[], JobReport], *input_versions: str
    ) -> str:
        """Run ``job`` unless resuming with an up-to-date table, and return the table's version."""
        table_name = self.lake.name_of(table)
        lineage = ",".join(input_versions)
        version, stored_lineage = table.stamp()
        if self.resume and stored_lineage == lineage and table.is_complete():
            self.report.skipped.append(table_name)
            return version
        if version:
            # Invalidate the old stamp, which would survive an overwrite of only some partitions.
            table.new_stamp(origin="")
        self.report.ran[table_name] = job()
        return table.new_stamp(lineage)
