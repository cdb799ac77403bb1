"""The command line: one subcommand for each job that a scheduler or a person starts."""

from __future__ import annotations

import datetime as dt
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.catalog import discover_queries
from daybook.feeds import FEEDS, OPS_EVENTS
from daybook.incremental import compaction
from daybook.incremental.events import backfill_event_fact
from daybook.operators.calendar import REPORTING_YEAR, Period
from daybook.operators.degrade import SEED
from daybook.operators.deliveries import (
    has_expected_header,
    filter_known_sources,
    parse_text_records,
)
from daybook.plans import landing, layers
from daybook.plans.daily_run import DailyRun
from daybook.plans.export import export_metrics
from daybook.plans.rehearsal import write_degraded_feeds
from daybook.quality import layer_checks
from daybook.quality.audit import audit_lake, check_raw_run, summarize
from daybook.quality.outage_check import check_published_dip
from daybook.quality.quarantine import BadCellsError, quarantine_bad_cells
from daybook.session import build_session, run_concurrently
from daybook.sources.lake import LAYERS, LAYERS_BY_DATE, Lake
from daybook.sources.site_files import read_inbox, read_site_files
from daybook.sources.stages import Published, Received
from daybook.sources.tables import IncompleteTableError, LayoutError
from daybook.streaming.alerts import RevenueAlertStream
from daybook.streaming.bronze import BronzeFileStream, GoldFileStream
from daybook.streaming.conversion import ConversionStream
from daybook.streaming.events import EventCountStream, SilverEventStream
from daybook.streaming.inbox import Inbox, drain
from daybook.streaming.metrics import MetricStream

STREAMS = {
    "bronze": BronzeFileStream,
    "files-to-gold": GoldFileStream,
    "silver-events": SilverEventStream,
    "event-counts": EventCountStream,
    "metrics": MetricStream,
    "revenue-alerts": RevenueAlertStream,
    "conversion": ConversionStream,
}

# Exit codes.
EXIT_CHECKS_FAILED = 1
EXIT_REFUSED = 2

Command = Callable[[Namespace], int | None]

_PERIOD = {"type": Period.parse, "metavar": "YEAR|FIRST..LAST"}


def _session(args: Namespace) -> SparkSession:
    return build_session(args.master)


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    if args.inbox:
        return read_inbox(spark, f"{args.inbox}/{args.run_date}", now)
    if args.csv:
        return read_site_files(spark, args.csv, args.site_id, args.run_date, now)
    return Received(spark, args.deliveries).deliveries()


def run(args: Namespace) -> None:
    """Build all layers of the lake for one run date."""
    spark = _session(args)
    lake = Lake.open(spark, args.lake, args.by_date)
    daily_run = DailyRun(lake, args.run_date, args.resume, args.calendar)
    if args.tables:
        texts = Received(spark, args.tables).all_text()
        start = partial(daily_run.from_rows, texts)
    else:
        deliveries = _read_deliveries(spark, args).filter(
            F.col("run_date") == args.run_date
        )
        if filter_known_sources(deliveries).filter(has_expected_header()).isEmpty():
            raise SystemExit(
                f"no files came for {args.run_date} with a known name and header"
            )
        texts = {
            feed: parse_text_records(filter_known_sources(deliveries), feed)
            for feed in FEEDS
        }
        start = partial(daily_run.from_files, deliveries, whole=bool(args.deliveries))
    if args.bad_cells != "ignore":
        quarantine_bad_cells(lake, texts, strict=args.bad_cells == "fail")
    report = start()
    for name, job in sorted(report.ran.items()):
        print(f"{name:45}{job.rows_written:>15,} rows")
    for name in sorted(report.skipped):
        print(f"{name:45}{'up to date':>20}")


def build(args: Namespace) -> None:
    """Rebuild one kind of table from what the layer before it stored."""
    if args.step == "bronze" and not args.run_date:
        raise SystemExit("bronze is built from one run's raw folder: give --run-date")
    lake = Lake.open(_session(args), args.lake, args.by_date)
    feeds = [feed for feed in FEEDS if args.source in (None, feed.source)]
    jobs = {
        "bronze": [
            partial(layers.build_bronze, lake, feed, args.run_date) for feed in feeds
        ],
        "silver": [partial(layers.build_silver, lake, feed) for feed in feeds],
        "facts": [partial(layers.build_fact, lake, feed) for feed in feeds],
        "calendar": [partial(layers.build_calendar, lake, args.calendar)],
        "metrics": [partial(layers.build_metrics, lake)],
    }
    for job in run_concurrently(lake.spark, *jobs[args.step]):
        print(f"{job.path}: {job.rows_written:,} rows")


def check(args: Namespace) -> int | None:
    """Check the stored layers, print every failed check and exit with 1 if there is any."""
    lake = Lake.open(_session(args), args.lake)
    results = {
        "bronze": layer_checks.check_bronze(lake),
        "silver": layer_checks.check_silver(lake),
        "events kept": layer_checks.check_events_kept(lake).selectExpr(
            "*", "ids_unique AND none_lost AS passed"
        ),
        "gold": layer_checks.check_gold(lake, args.calendar),
        "metric totals": layer_checks.check_metric_totals(lake),
    }
    if args.run_date:
        results["raw"] = check_raw_run(lake, args.run_date)
    if args.outage:
        results["outage"] = check_published_dip(Published(lake))
    failures = 0
    for name, rows in results.items():
        for row in rows.filter("NOT passed").drop("passed").toLocalIterator():
            failures += 1
            print(f"FAILED {name}: {row.asDict()}")
    print(f"failed checks: {failures}")
    return EXIT_CHECKS_FAILED if failures else None


def audit(args: Namespace) -> int | None:
    """Count the failed checks of every suite, from the raw area to the known outage."""
    checks = audit_lake(
        Lake.open(_session(args), args.lake), args.run_date, args.calendar
    )
    suites = sorted(summarize(checks).collect())
    for suite in suites:
        print(
            f"{suite.suite:10}{suite.failed_count:>10,} of {suite.check_count:,} checks failed"
        )
    return None if all(suite.passed for suite in suites) else EXIT_CHECKS_FAILED


def compact(args: Namespace) -> None:
    """Merge the small files that appends have left in the silver events table."""
    rows = compaction.compact(Lake.open(_session(args), args.lake).silver(OPS_EVENTS))
    print(f"rewrote {rows:,} rows")


def backfill(args: Namespace) -> None:
    """Rebuild some days of the event fact, then their months of metrics. Needs gold by date."""
    lake = Lake.open(_session(args), args.lake, by_date=LAYERS)
    rows = backfill_event_fact(lake, lake.silver(OPS_EVENTS).read(), args.days)
    layers.backfill_metrics(lake, args.days)
    print(f"rebuilt {rows:,} rows of the event fact")


def export(args: Namespace) -> None:
    """Write the long metric table as CSV to the lake's export folder."""
    lake = Lake.open(_session(args), args.lake)
    print(export_metrics(lake, lake.metrics.read()).path)


def rehearse(args: Namespace) -> None:
    """Write the lake's clean rows out as received tables, with blanks, repeats and late rows."""
    write_degraded_feeds(Lake.open(_session(args), args.lake), args.to, args.seed)


def stream(args: Namespace) -> None:
    """Run a stream job on what has come into the inbox, resuming from its checkpoint."""
    spark = _session(args)
    job = STREAMS[args.job](Lake.open(spark, args.lake))
    writer = job.writer(Inbox(spark, args.inbox))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        drain(writer)
    if args.show:
        (job.summary() if isinstance(job, BronzeFileStream) else job.read()).show(
            truncate=40
        )


def query(args: Namespace) -> None:
    """Run a named query, and show its first rows or store all of them."""
    function = discover_queries()[args.name]
    given = {
        name: value for name in ("period", "metric") if (value := getattr(args, name))
    }
    for name in given.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{name}")
    rows = function(_session(args), args.folder, **given)
    if args.to:
        rows.write.parquet(args.to)
    else:
        rows.show(truncate=40)


def queries(_: Namespace) -> None:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:30}{function.__doc__}"
            for name, function in discover_queries().items()
        )
    )


def _add_layout_options(options: ArgumentParser) -> None:
    options.add_argument("--calendar", default=REPORTING_YEAR, **_PERIOD)
    options.add_argument(
        "--by-date",
        nargs="*",
        choices=LAYERS,
        default=LAYERS_BY_DATE,
        help="the layers to store with a folder per day (default: bronze silver)",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="daybook", description="Daily feeds in, trustworthy metrics out."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, on_lake: bool = True) -> ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        if on_lake:
            options.add_argument(
                "lake", help="the storage root, as any URI that Hadoop can open"
            )
        return options

    options = add(run)
    options.add_argument("--run-date", type=dt.date.fromisoformat, required=True)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", metavar="FOLDER", help="received tables of all sites"
    )
    source.add_argument(
        "--deliveries", metavar="FOLDER", help="received table of whole files"
    )
    source.add_argument(
        "--csv", metavar="FOLDER", help="one site's CSV files; other sites stay"
    )
    source.add_argument(
        "--inbox", metavar="FOLDER", help="CSV files under RUN_DATE/SITE_ID/"
    )
    options.add_argument(
        "--site-id", type=int, default=1, help="the site that sent --csv"
    )
    options.add_argument(
        "--resume", action="store_true", help="skip the finished stages"
    )
    _add_layout_options(options)
    options.add_argument(
        "--bad-cells",
        choices=["ignore", "quarantine", "fail"],
        default="ignore",
        help="what to do about unreadable cells, besides making them null",
    )

    options = add(build)
    options.add_argument(
        "step", choices=["bronze", "silver", "facts", "calendar", "metrics"]
    )
    options.add_argument(
        "--source", choices=[feed.source for feed in FEEDS], help="only this feed"
    )
    options.add_argument("--run-date", type=dt.date.fromisoformat)
    _add_layout_options(options)

    options = add(check)
    options.add_argument("--calendar", default=REPORTING_YEAR, **_PERIOD)
    options.add_argument(
        "--run-date", type=dt.date.fromisoformat, help="check its raw files too"
    )
    options.add_argument(
        "--outage", action="store_true", help="look for the known outage too"
    )

    options = add(audit)
    options.add_argument("--run-date", type=dt.date.fromisoformat, required=True)
    options.add_argument("--calendar", default=REPORTING_YEAR, **_PERIOD)

    add(compact)
    add(backfill).add_argument("days", **_PERIOD)
    add(export)

    options = add(rehearse)
    options.add_argument("--to", metavar="FOLDER", required=True, help="a new folder")
    options.add_argument("--seed", type=int, default=SEED)

    options = add(stream)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("--inbox", metavar="FOLDER", required=True)
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    options.add_argument(
        "--show", action="store_true", help="then show the table's first rows"
    )

    options = add(query, on_lake=False)
    options.add_argument("name", choices=discover_queries(), metavar="NAME")
    options.add_argument(
        "folder", help="received tables; for reports and models also a lake"
    )
    options.add_argument(
        "--period", help="for the queries that cover a calendar", **_PERIOD
    )
    options.add_argument("--metric", help="for the queries that extract one metric")
    options.add_argument(
        "--to", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )

    add(queries, on_lake=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (BadCellsError, IncompleteTableError, LayoutError) as error:
        print(f"daybook: {error}", file=sys.stderr)
        return EXIT_REFUSED
