"""Source routing, header validation and parsing for delivered CSV files, one file per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.feeds import FEEDS, Feed
from daybook.functions.csv_text import first_line, split_cells, split_lines
from daybook.operators.cleaning import cast_to_schema
from daybook.operators.dedup import keep_first

HEADER_OK = "ok"
UNKNOWN_NAME = "unknown_name"


def _case_by_feed(
    column: str, match: Callable[[Feed], str], result: Callable[[Feed], str]
) -> Column:
    cases = " ".join(f"WHEN '{match(feed)}' THEN '{result(feed)}'" for feed in FEEDS)
    return F.expr(f"CASE {column} {cases} END")


def with_source(files_df: DataFrame) -> DataFrame:
    """Add ``source`` by exact match on the file name, or null for an unknown name."""
    source = _case_by_feed(
        "file_name", lambda feed: feed.file_name, lambda feed: feed.source
    )
    return files_df.withColumn("source", source)


def filter_known_sources(files_df: DataFrame) -> DataFrame:
    """Keep files whose name matches a known feed and add their ``source``."""
    return with_source(
        files_df.filter(F.col("file_name").isin([feed.file_name for feed in FEEDS]))
    )


def get_latest_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the latest received file per site, source and run, regardless of its content."""
    key = ["site_id", "source", "run_date"]
    return keep_first(
        filter_known_sources(files_df), key, [F.desc("received_at"), F.desc("file_id")]
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header``: the fields of the first line, or null for a file with no lines."""
    first_line_df = files_df.withColumn("header", first_line(F.col("content")))
    return first_line_df.withColumn("header", split_cells(F.col("header")))


def with_header_status(files_df: DataFrame) -> DataFrame:
    """Validate each header against its source's schema, adding ``status`` and ``missing_columns``.

    Fields are mapped by position, so a file with reordered columns would silently load values
    into the wrong columns. Only files with status 'ok' are safe to load.
    """
    header_csv = _case_by_feed(
        "source", lambda feed: feed.source, lambda feed: ",".join(feed.header)
    )
    header = F.col("header")
    expected = F.col("_expected")
    missing = F.col("missing_columns")
    missing_names = F.coalesce(F.array_except(expected, header), expected)
    status = (
        F.when(expected.isNull(), UNKNOWN_NAME)
        .when(header.isNull(), "empty")
        .when(missing != "", "missing_columns")
        .when(F.size(header) > F.size(expected), "extra_columns")
        .when(header != expected, "reordered")
        .otherwise(HEADER_OK)
    )
    return (
        with_header(files_df)
        .withColumn("_expected", F.split(header_csv, ","))
        .withColumn("missing_columns", F.array_join(missing_names, ","))
        .withColumn("status", status)
        .drop("header", "_expected")
    )


def has_expected_header() -> Column:
    """Return a filter predicate equivalent to status 'ok', using a single cheap regex match."""

    def build_header_regex(feed: Feed) -> str:
        fields = ",".join(f'(?:{name}|"{name}")' for name in feed.header)
        return rf"\A\ufeff?+(?:\r?\n)*+{fields}(?:\r?\n|\z)"

    cases = " ".join(
        f"WHEN '{f.source}' THEN content RLIKE r'{build_header_regex(f)}'"
        for f in FEEDS
    )
    return F.expr(f"coalesce(CASE source {cases} END, false)")


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per data line, with 1-based ``line_no`` and ``line_text``."""
    metadata_cols = [name for name in files_df.columns if name != "content"]
    return (
        files_df.select(*metadata_cols, split_lines(F.col("content")).alias("_lines"))
        .select(*metadata_cols, F.posexplode(F.expr("slice(_lines, 2, size(_lines))")))
        .selectExpr(*metadata_cols, "pos + 1 AS line_no", "col AS line_text")
    )


def filter_loadable_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the feed's files that have the expected header."""
    return files_df.filter((F.col("source") == feed.source) & has_expected_header())


def records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the output of ``parse_text_records`` cast to the feed's schema."""
    return cast_to_schema(parse_text_records(files_df, feed), feed)


def parse_text_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's files into string columns, skipping files with an invalid header.

    Fields are mapped by position: missing fields become null and extra fields are ignored. The
    other file columns are passed through.
    """
    lines_df = explode_data_lines(filter_loadable_files(files_df, feed))
    split_df = lines_df.withColumn("_cells", split_cells(F.col("line_text")))
    parsed_df = split_df.withColumns(
        {name: F.get("_cells", i) for i, name in enumerate(feed.header)}
    )
    return parsed_df.drop("_cells", "line_text")
