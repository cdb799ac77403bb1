"""Landing whole files and loading from them. The damaged files are made up for the tests."""

from __future__ import annotations

from daybook.feeds import SALES
from daybook.plans import landing
from daybook.plans.daily_run import DailyRun
from tests.awkward_data import BYTE_ORDER_MARK
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    day,
    make_delivery_df,
    get_physical_plan,
)

MONDAY, TUESDAY = day(5), day(6)
VALID_CSV = "date,orders,revenue,ingestion_date\n2025-01-01,5.0,200.5,2025-01-03\n"
WINDOWS_CSV = BYTE_ORDER_MARK + VALID_CSV.replace("\n", "\r\n")
SWAPPED_COLUMNS_CSV = (
    "date,revenue,orders,ingestion_date\n2025-01-01,200.5,5.0,2025-01-03\n"
)


def test_latest_delivery_is_landed_unchanged(spark, lake):
    files = [
        (1, MONDAY, "sales_daily.csv", VALID_CSV),
        (1, MONDAY, "sales_daily.csv", WINDOWS_CSV),
        (1, MONDAY, "Sales_Daily.csv", SWAPPED_COLUMNS_CSV),
    ]

    landing.land_files(lake, make_delivery_df(spark, files), [MONDAY])

    assert_same_rows(
        lake.raw_files.read().select("source", "content"), [("sales", WINDOWS_CSV)]
    )


def test_rerun_replaces_all_files_for_its_run_date_only(spark, lake):
    files = [
        (1, MONDAY, "sales_daily.csv", VALID_CSV),
        (1, TUESDAY, "sales_daily.csv", VALID_CSV),
        (1, TUESDAY, "ops_events.csv", ""),
    ]
    landing.land_files(lake, make_delivery_df(spark, files), [MONDAY, TUESDAY])
    monday_files = list_data_files(lake.raw_files.path, f"*/run_date={MONDAY}")

    rerun_df = make_delivery_df(spark, [(2, TUESDAY, "sales_daily.csv", VALID_CSV)])
    landing.land_files(lake, rerun_df, [TUESDAY])

    landed_df = lake.raw_files.read().select("site_id", "run_date")
    assert_same_rows(landed_df, [(1, MONDAY), (2, TUESDAY)])
    assert monday_files and monday_files < list_data_files(lake.raw_files.path)


def test_read_prunes_by_run_date_and_preserves_ingestion_date(spark, lake):
    files = [
        (1, MONDAY, "sales_daily.csv", VALID_CSV),
        (1, TUESDAY, "sales_daily.csv", WINDOWS_CSV),
    ]
    landing.land_files(lake, make_delivery_df(spark, files), [MONDAY, TUESDAY])

    lines = landing.read_landings(lake, SALES, TUESDAY)

    assert_same_rows(lines, [(TUESDAY, 1, 1, day(0), 5, 200.5, day(2))])
    assert (
        "run_date"
        in get_physical_plan(lines)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )


def test_rejected_file_is_recorded_without_fallback_to_older_file(spark, lake):
    files = [
        (1, MONDAY, "sales_daily.csv", VALID_CSV),
        (1, TUESDAY, "sales_daily.csv", VALID_CSV),
        (1, TUESDAY, "sales_daily.csv", SWAPPED_COLUMNS_CSV),
        (2, TUESDAY, "sales_daily.csv", VALID_CSV),
        (3, TUESDAY, "sales_daily.csv", None),
    ]

    DailyRun(lake, TUESDAY).from_files(make_delivery_df(spark, files))

    rejected_df = landing.rejected_files(lake).read().select("site_id", "status")
    assert_same_rows(rejected_df, [(1, "reordered"), (3, "empty")])
    assert_same_rows(
        lake.metrics.read(), [(2, day(0), "orders", 5.0), (2, day(0), "revenue", 200.5)]
    )
