from __future__ import annotations

import pytest

from daybook.llm.url_lists import filter_captures, validity_intervals
from tests.helpers import day, make_df, rows_of
from tests.llm.corpus import with_conflicting_columns

ENTRIES = {
    "pattern": "string",
    "action": "string",
    "category": "string",
    "listed_on": "date",
    "expires_on": "date",
}
CAPTURES = {"page_id": "bigint", "url": "string", "fetched_at": "string"}

# Synthetic sites and URL list entries.
HISTORY = [
    ("spam.example", "block", "spam", day(10), None),
    ("spam.example", "remove", None, day(20), None),
    ("HTTP://Spam.Example./", "block", "malware", day(30), day(35)),
    ("spam.example/help", "allow", None, day(12), None),
    ("good.spam.example", "allow", None, day(15), day(99)),
    ("good.spam.example", "remove", None, day(18), None),
    ("old.example", "block", "adult", None, None),
    *[
        ("tie.example", action, None, day(5), None)
        for action in ("allow", "block", "block")
    ],
    ("never.example", "block", None, day(5), day(5)),
    (None, "block", None, day(0), None),
    ("odd.example", None, None, day(0), None),
]


def test_entries_produce_non_overlapping_validity_intervals(spark):
    intervals_df = validity_intervals(make_df(spark, ENTRIES, HISTORY)).filter(
        "pattern != 'old.example'"
    )

    assert rows_of(intervals_df) == [
        ("good.spam.example", "allow", None, day(15), day(18)),
        ("spam.example", "block", "malware", day(30), day(35)),
        ("spam.example", "block", "spam", day(10), day(20)),
        ("spam.example/help", "allow", None, day(12), None),
        ("tie.example", "block", None, day(5), None),
    ]


def test_capture_matches_most_specific_entry_as_of_fetch_time(spark):
    cases = [
        ("http://spam.example", f"{day(9)} 23:59:59", None, True),
        ("http://spam.example", f"{day(10)} 00:00:00", "spam.example", False),
        ("http://spam.example", f"{day(19)} 23:59:59", "spam.example", False),
        ("http://spam.example", day(20), None, True),
        ("http://spam.example", day(34), "spam.example", False),
        ("http://spam.example", day(35), None, True),
        ("http://spam.example", None, None, True),
        ("https://me@WWW.Spam.example.:8080/a?b#c", day(11), "spam.example", False),
        ("http://spam.example@fine.example/spam.example", day(11), None, True),
        ("http://notspam.example", day(11), None, True),
        ("http://spam.example/help/faq", day(11), "spam.example", False),
        ("http://www.spam.example//help/faq", day(12), "spam.example/help", True),
        ("http://spam.example/helpless", day(12), "spam.example", False),
        ("http://good.spam.example/help", day(17), "good.spam.example", True),
        ("http://good.spam.example", day(18), "spam.example", False),
        ("old.example/x", "1990-01-01", "old.example", False),
        ("//old.example", None, "old.example", False),
        (
            f"http://{'a.' * 20_000}old.example{'/b' * 20_000}",
            day(1),
            "old.example",
            False,
        ),
        *(
            (url, day(11), None, True)
            for url in (None, "", "/help", "http://[::1]:80/")
        ),
    ]
    rows = [
        (n, url, fetched_at and str(fetched_at))
        for n, (url, fetched_at, _, _) in enumerate(cases)
    ]
    extra_rows = [rows[1], (None, *rows[1][1:])]
    captures_df = with_conflicting_columns(
        make_df(spark, CAPTURES, rows + extra_rows), "kept", "pattern", "day", "visit"
    )

    result_df = filter_captures(
        captures_df, with_conflicting_columns(make_df(spark, ENTRIES, HISTORY), "entry")
    )

    expected = [
        (n, pattern, is_kept, "mine")
        for n, (_, _, pattern, is_kept) in enumerate(cases)
    ]
    expected += [expected[1], (None, *expected[1][1:])]
    assert rows_of(result_df.select("page_id", "pattern", "kept", "day")) == rows_of(
        expected
    )


@pytest.mark.parametrize(
    ("rows", "history"), [([], HISTORY), ([(1, "old.example", None)], [])]
)
def test_empty_tables_block_nothing(spark, rows, history):
    result_df = filter_captures(
        make_df(spark, CAPTURES, rows), make_df(spark, ENTRIES, history)
    )

    assert rows_of(result_df.select("kept")) == [(True,)] * len(rows)
