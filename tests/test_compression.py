"""The room that a run takes in storage. All rows are made up for the tests."""

from __future__ import annotations

import gzip
from pathlib import Path

import pyarrow.parquet as pq

from daybook.feeds import SALES
from daybook.plans import layers
from tests.helpers import assert_same_rows, day, make_text_df


def test_raw_rows_are_stored_as_gzip_csv_with_header_and_load_unchanged(spark, lake):
    rows = [
        (site_id, day(0), site_id % 7, site_id / 4, day(1)) for site_id in range(2_000)
    ]
    layers.land_feed(lake, SALES, make_text_df(spark, SALES, rows).coalesce(1), day(1))
    layers.build_bronze(lake, SALES, day(1))

    [raw_file] = Path(lake.raw(SALES, day(1)).path).glob("part-*")
    [bronze_file] = Path(lake.bronze(SALES).path).glob("*/part-*")
    csv_text = gzip.decompress(raw_file.read_bytes()).decode()

    assert csv_text.splitlines() == [
        ",".join(map(str, row)) for row in [SALES.columns, *rows]
    ]
    assert raw_file.stat().st_size < len(csv_text) / 3
    assert pq.read_metadata(bronze_file).row_group(0).column(0).compression == "ZSTD"
    assert_same_rows(lake.bronze(SALES).read(), rows)
