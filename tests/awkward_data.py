"""Small tables of edge-case rows. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daybook.feeds import DAILY_FEEDS, FEEDS, OPS_EVENTS, Feed

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
STEADY_SITE, SILENT_SITE, UNDATED_SITE = 7, 8, 9
SITES = (-3, 5_100_000_001, 2**62, STEADY_SITE, SILENT_SITE, UNDATED_SITE)

ODD_NUMBERS = [
    *(
        None,
        "",
        " ",
        " 12 ",
        "\t12",
        "12\n",
        "0",
        "-0.0",
        "-7",
        "+5",
        "5.",
        ".5",
        ".",
        "5.12e2",
    ),
    *(
        "1E-2",
        "1e",
        "9e9",
        "1e999",
        "1e-999",
        "2147483647",
        "2147483648",
        "-2147483648",
        "512.7",
    ),
    *("NaN", "inf", "Infinity", "null", "7.5d", "1f", "0x10", "1_000", "12,5", "４２"),
    *('"3"', "#N/A"),
]
ODD_DATES = [
    *(
        None,
        "",
        " ",
        " 2025-07-04 ",
        "2025-07-04\n",
        "2025-07-04T10:00",
        "2025-7-4",
        "2025",
    ),
    *("20250704", "04/07/2025", "2025-02-30", "2024-02-29", "0000-00-00", "0000-01-01"),
    *(
        "+2025-07-04",
        "0001-01-01",
        "1582-10-10",
        "1970-01-01",
        "2026-01-02",
        "9999-12-31",
    ),
]
ODD_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "unknown",
        "Deploy",
        "deploy ",
        " incident",
        "a,b",
        'say "hi"',
        '"',
    ),
    *('""', "back\\slash", "ends\\", '\\"', "zone/east=2", "#1", "障害"),
    *("😀", "\N{HALFWIDTH BLACK SQUARE}"),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
        "tab\t",
        "nul\0",
        f"{BYTE_ORDER_MARK}mark",
        "note " * 1000,
    ),
]
EVENT_TYPES = ["deploy", "deploy", "config_change", "incident", "scheduled_maintenance"]
DAYS = [
    *(dt.date(2025, 6, 20) + dt.timedelta(n) for n in range(62)),
    *(dt.date(2025, 12, 14) + dt.timedelta(n) for n in range(18)),
]


def _maybe_edge_case(rng: random.Random, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_dates(rng: random.Random, day: dt.date) -> tuple[str | None, str | None]:
    delay = rng.choice([0] * 12 + [-20, -1, 1, 2, 3, 4, 5, 5, 6, 11])
    date = _maybe_edge_case(rng, ODD_DATES, str(day))
    return date, _maybe_edge_case(
        rng, [*ODD_DATES, date], str(day + dt.timedelta(delay))
    )


def _generate_daily_rows(rng: random.Random, feed: Feed) -> list[tuple]:
    def generate_measure(site: int) -> str | None:
        if site in (STEADY_SITE, SILENT_SITE):
            return "100.0" if site == STEADY_SITE else None
        return _maybe_edge_case(rng, ODD_NUMBERS, f"{rng.randint(70, 130)}.0")

    rows = []
    for site in SITES:
        for day in DAYS:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 2, 3])):
                date, arrival = _generate_dates(rng, day)
                values = [generate_measure(site) for _ in feed.measures]
                rows.append(
                    (site, None if site == UNDATED_SITE else date, *values, arrival)
                )
    rows += [(SITES[0], date, *["1"] * len(feed.measures), date) for date in ODD_DATES]
    return rows + rng.choices(rows, k=40) + [rows[3]] * 200


def _generate_event_rows(rng: random.Random) -> list[tuple]:
    large_ids = [
        f"evt-{n:06d}" for n in (2**20 - 1, 2**20, 2**21 + 5, 2**40, 10**18 - 1, 10**18)
    ]
    edge_case_ids = [
        *ODD_TEXTS,
        *large_ids,
        "evt-12345",
        "EVT-000001",
        "evt-000001 ",
        "evt-0000000002",
    ]
    rows = []
    for event_id in [
        *edge_case_ids * 2,
        *(f"evt-{rng.randint(0, 2500):06d}" for _ in range(2000)),
    ]:
        date, arrival = _generate_dates(rng, rng.choice(DAYS))
        event_type = _maybe_edge_case(rng, ODD_TEXTS, rng.choice(EVENT_TYPES))
        count = _maybe_edge_case(rng, ODD_NUMBERS, rng.choice(["1.0", "1.0", "3"]))
        rows.append((event_id, rng.choice(SITES[:4]), date, event_type, count, arrival))
    return rows + rng.choices(rows, k=100)


def _format_csv_line(rng: random.Random, cells: list[str | None]) -> str:
    def format_cell(cell: str | None) -> str:
        text = (cell or "").replace("\n", " ")
        must_quote = '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    return ",".join(map(format_cell, cells))


def _generate_file_content(
    rng: random.Random, feed: Feed, rows: list[tuple]
) -> str | None:
    header = feed.header
    invalid_headers = [
        header[::-1],
        header[1:],
        [*header, "extra"],
        [*header, ""],
        [header[0].upper(), "x"],
    ]
    lines = [
        _format_csv_line(
            rng, rng.choice(invalid_headers) if rng.random() < 0.15 else header
        )
    ]
    for row in rng.choices(rows[:60], k=rng.choice([0, 5, 25, 25])):
        cells = [
            cell
            for name, cell in zip(feed.columns, row, strict=True)
            if name != "site_id"
        ]
        lines.append(
            _format_csv_line(
                rng, _maybe_edge_case(rng, [[], cells[:2], [*cells, ""], [" "]], cells)
            )
        )
    prefix = rng.choice(["", "", BYTE_ORDER_MARK, "\n", f"{BYTE_ORDER_MARK}\r\n"])
    content = (
        prefix
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\n", "\r\n", "\r"])
    )
    return _maybe_edge_case(
        rng, [None, "", "\r\n\n", BYTE_ORDER_MARK, content[:-9]], content
    )


def _generate_deliveries(
    rng: random.Random, rows_by_feed: dict[Feed, list[tuple]]
) -> pa.Table:
    files = []
    for file_id in rng.sample(range(1000), 150):
        feed = rng.choice(FEEDS)
        run_day = rng.randint(28, 31)
        files.append(
            {
                "file_id": file_id,
                "site_id": rng.choice(SITES[:4]),
                "run_date": dt.date(2025, 12, run_day),
                "file_name": _maybe_edge_case(
                    rng, [feed.file_name.upper(), "notes.txt"], feed.file_name
                ),
                "received_at": dt.datetime(2025, 12, 31, rng.randint(5, 6)),
                "content": _generate_file_content(rng, feed, rows_by_feed[feed]),
            }
        )
    unknown_file = {
        "file_id": 1000,
        "site_id": 1,
        "run_date": dt.date(2025, 1, 1),
        "file_name": "x.csv",
    }
    return pa.Table.from_pylist([*files, files[0] | unknown_file])


def make_text_table(feed: Feed, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (n, pa.int64() if n == "site_id" else pa.string()) for n in feed.columns
    )
    return pa.Table.from_pylist(
        [dict(zip(feed.columns, r, strict=True)) for r in rows], schema
    )


def tables(seed: int = 11) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    rows_by_feed = {feed: _generate_daily_rows(rng, feed) for feed in DAILY_FEEDS} | {
        OPS_EVENTS: _generate_event_rows(rng)
    }
    timestamps = [None, *(dt.datetime(2024, 1, day, 23, 59) for day in (1, 2, 3))]
    events = {
        "event_id": rng.choices([None, 1, 2, 3], k=300),
        "ts": rng.choices(timestamps, k=300),
        "event_type": rng.choices(ODD_TEXTS, k=300),
    }
    orders = {
        "o_orderkey": range(300),
        "o_custkey": rng.choices([None, 1, 2], k=300),
        "o_orderstatus": rng.choices([None, "O", "F"], k=300),
        "o_totalprice": rng.choices([None, 0.0, 19.99], k=300),
        "o_orderdate": rng.choices(timestamps, k=300),
    }
    return {
        **{
            feed.table: make_text_table(feed, rng.sample(rows, len(rows)))
            for feed, rows in rows_by_feed.items()
        },
        "feed_files": _generate_deliveries(rng, rows_by_feed),
        "events": pa.table(events),
        "orders": pa.table(orders),
    }


def write_tables(output_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
