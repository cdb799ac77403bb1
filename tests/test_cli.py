"""End-to-end CLI tests covering file ingestion, lake validation and reporting."""

from __future__ import annotations

import re

import pytest

from daybook.catalog import discover_queries
from daybook.cli import main
from daybook.feeds import FEEDS, OPS_EVENTS, SALES
from daybook.incremental.events import overwrite_ingestion_dates
from daybook.operators.cleaning import cast_to_schema
from daybook.plans.layers import land_feed
from daybook.sources.lake import Lake
from daybook.sources.stages import Received
from tests.helpers import assert_same_rows, day, run_definition, make_text_df


@pytest.fixture
def site_folder(tmp_path):
    """Create a directory with one site's six feed files, each holding two days of data."""
    folder = tmp_path / "site"
    folder.mkdir()
    for feed in FEEDS:
        lines = [feed.header]
        for n in range(2):
            cells = {
                "event_id": f"evt-{n:06d}",
                "date": day(n),
                "ingestion_date": day(n),
            }
            lines.append([str(cells.get(name, "4.0")) for name in feed.header])
        (folder / feed.file_name).write_text("\n".join(map(",".join, lines)))
    return folder


def run_site(lake: Lake, folder, *options: str) -> int:
    return main(
        ["run", lake.root, "--run-date", "2025-01-03", "--csv", str(folder), *options]
    )


def test_run_from_site_files_builds_lake_that_passes_checks(
    spark, lake, site_folder, capsys
):
    assert run_site(lake, site_folder, "--site-id", "9") == 0
    assert main(["check", lake.root]) == 0
    assert main(["export", lake.root]) == 0

    export_df = spark.read.csv(capsys.readouterr().out.splitlines()[-1], header=True)
    assert_same_rows(export_df.groupBy("site_id", "value").count(), [("9", "4.0", 20)])
    assert main(["backfill", lake.root, "2025"]) == 2
    assert "is not stored by ['date']" in capsys.readouterr().err


def test_streamed_late_event_fails_checks_until_bronze_and_gold_are_backfilled(
    spark, lake, site_folder, tmp_path, capsys
):
    run_site(lake, site_folder, "--by-date", "bronze", "silver", "gold")
    late_event_df = make_text_df(
        spark, OPS_EVENTS, [("evt-000007", 1, day(0), "deploy", 1, day(4))]
    )
    late_event_df.write.parquet(str(tmp_path / "inbox" / OPS_EVENTS.table))

    main(
        [
            "stream",
            lake.root,
            "silver-events",
            "--inbox",
            str(tmp_path / "inbox"),
            "--show",
        ]
    )
    assert "evt-000007" in capsys.readouterr().out
    assert main(["check", lake.root]) == 1
    assert re.findall("FAILED (.*?):", capsys.readouterr().out) == [
        "events kept",
        "metric totals",
    ]

    main(["backfill", lake.root, "2025-01-01..2025-01-01"])
    overwrite_ingestion_dates(
        lake, OPS_EVENTS, cast_to_schema(late_event_df, OPS_EVENTS), load_no=1
    )
    assert main(["check", lake.root]) == 0


def test_each_table_can_be_built_independently(spark, lake, site_folder):
    run_site(lake, site_folder)
    land_feed(
        lake, SALES, make_text_df(spark, SALES, [(1, day(0), 1, 99, day(0))]), day(3)
    )

    for step in ("bronze", "silver", "facts", "metrics"):
        assert (
            main(
                [
                    "build",
                    lake.root,
                    step,
                    "--source",
                    "sales",
                    "--run-date",
                    str(day(3)),
                ]
            )
            == 0
        )

    assert_same_rows(
        lake.metrics.read().groupBy("value").count(), [(1.0, 1), (4.0, 16), (99.0, 1)]
    )


def test_strict_run_fails_before_loading_data(lake, site_folder, capsys):
    # Inject a synthetic unparseable cell.
    (site_folder / SALES.file_name).write_text(
        f"{','.join(SALES.header)}\n2025-01-01,many,1,\n"
    )

    assert run_site(lake, site_folder, "--bad-cells", "fail") == 2
    assert "sales.orders" in capsys.readouterr().err
    assert not lake.bronze(SALES).is_complete()


def test_run_date_without_deliveries_is_rejected(lake, awkward_dir):
    with pytest.raises(SystemExit, match="no files came for 2024-12-31"):
        main(
            ["run", lake.root, "--run-date", "2024-12-31", "--deliveries", awkward_dir]
        )

    main(
        [
            "run",
            lake.root,
            "--run-date",
            "2025-12-31",
            "--deliveries",
            awkward_dir,
            "--by-date",
        ]
    )
    assert_same_rows(
        lake.metrics.read(), run_definition("daily_run_from_files", awkward_dir)
    )


@pytest.fixture(scope="module")
def awkward_lake(spark, awkward_dir) -> str:
    root = Lake.scratch(spark).root
    main(
        ["run", root, "--run-date", "2026-01-05", "--tables", awkward_dir, "--by-date"]
    )
    return root


def test_rehearse_generates_dirty_feeds_with_same_keys_after_cleaning(
    spark, awkward_lake, tmp_path
):
    lake = Lake(spark, awkward_lake)
    generated_stages = Received(spark, str(tmp_path / "rehearsal"))

    main(["rehearse", lake.root, "--to", generated_stages.folder])

    for feed in (SALES, OPS_EVENTS):
        keys_df = lake.silver(feed).read().select(*feed.key)
        assert generated_stages.text(feed).count() > keys_df.count()
        assert_same_rows(generated_stages.clean(feed).select(*feed.key), keys_df)


def test_period_option_is_passed_only_to_queries_that_accept_it(awkward_lake, capsys):
    main(
        [
            "query",
            "daily_completeness",
            awkward_lake,
            "--period",
            "2024-02-29..2024-02-29",
        ]
    )
    assert capsys.readouterr().out.count("2024-02-29") == 5

    with pytest.raises(SystemExit, match="takes no --period"):
        main(["query", "metric_drops", awkward_lake, "--period", "2024"])


def test_every_query_is_listed_with_one_line_description(capsys):
    main(["queries"])

    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(discover_queries())
    assert all(description.endswith(".") for _, description in listed_queries)
