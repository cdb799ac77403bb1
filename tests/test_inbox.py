"""Reading an inbox of real files. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt

from daybook.sources.folders import Folder
from daybook.sources.site_files import read_inbox
from tests.helpers import assert_same_rows

FILES = {
    "2025-01-01/1/sales_daily.csv": b"\xef\xbb\xbfa,b\r\n\xff",
    "2025-01-01/1/odd name #1 100% é.csv": b"odd",
    "2025-01-01/2/a b/sales_daily.csv": b"",
    "2025-01-01/2/a!/sales_daily.csv": b"replaced",
    "2025-01-01/3/_temporary/sales_daily.csv": b"hidden",
    "2025-01-01/3/.sales_daily.csv": b"hidden",
    "2025-01-01/3/sales_daily.csv._COPYING_": b"unfinished",
    "2025-01-02/-4/ops_events.csv": b"events",
    "2025-01-02/stray.csv": b"no site",
    "stray.csv": b"no run",
}


def test_executor_listing_of_mounted_inbox_matches_spark_listing(
    spark, tmp_path, monkeypatch
):
    for relative_path, content in FILES.items():
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)

    def read_files():
        files = read_inbox(spark, str(tmp_path), dt.datetime(2026, 1, 1))
        return files.withColumn("content", files["content"].cast("binary"))

    mounted_df = read_files()
    assert mounted_df.inputFiles() == []
    assert mounted_df.count() == 4

    monkeypatch.setattr(Folder, "mount_path", lambda folder: None)
    assert_same_rows(mounted_df, read_files())
