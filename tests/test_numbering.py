from __future__ import annotations

from daybook.operators.numbering import number_rows, with_event_ids
from tests.helpers import rows_of


def test_row_numbers_are_ordered_and_contiguous_with_many_ties(spark):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN hash(id) END AS value"
    )

    row_numbers, values = zip(*rows_of(number_rows(df, ["value"])), strict=True)

    assert row_numbers == tuple(range(30_000))
    assert list(values) == sorted(values, key=lambda value: (value is None, value))


def test_event_ids_are_zero_padded_but_not_truncated(spark):
    events = with_event_ids(spark.range(1_000_000), order=["id"])

    assert rows_of(events.filter("id IN (0, 999998, 999999)")) == [
        ("evt-000001", 0),
        ("evt-1000000", 999_999),
        ("evt-999999", 999_998),
    ]
