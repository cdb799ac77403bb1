"""Quarantine data that loading would silently drop, so that it can be fixed and resubmitted."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import Feed
from daybook.operators.cleaning import parse_column
from daybook.operators.reshape import union_all
from daybook.quality.file_checks import malformed_lines
from daybook.sources.lake import Lake
from daybook.sources.tables import JobReport, ParquetTable

log = logging.getLogger(__name__)


class BadCellsError(ValueError):
    """Raised when a strict load finds cells that can't be parsed as their column's type."""


def bad_rows_table(lake: Lake) -> ParquetTable:
    schema = {
        "source": "string",
        "site_id": "bigint",
        "cells": "map<string, string>",
        "bad_columns": "array<string>",
    }
    return lake.table("quarantine/bad_rows", schema)


def malformed_lines_table(lake: Lake) -> ParquetTable:
    schema = {
        "file_id": "bigint",
        "line_no": "int",
        "source": "string",
        "header_cells": "int",
        "found_cells": "int",
        "line_text": "string",
    }
    return lake.table("quarantine/malformed_lines", schema)


def find_rows_with_bad_cells(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw values of rows in which a non-blank cell fails to parse.

    Null, empty and all-space cells are treated as missing rather than invalid.
    """
    parse_failed = {
        name: F.expr(f"trim(`{name}`) != ''") & parse_column(feed, name).isNull()
        for name in feed.header
        if feed.typed_schema[name] != "string"
    }
    bad_column_names = [
        F.when(condition, name) for name, condition in parse_failed.items()
    ]
    map_args = ", ".join(f"'{name}', `{name}`" for name in feed.header)
    return text_df.filter(F.coalesce(*bad_column_names).isNotNull()).select(
        F.lit(feed.source).alias("source"),
        "site_id",
        F.expr(f"map({map_args}) AS cells"),
        F.array_compact(F.array(*bad_column_names)).alias("bad_columns"),
    )


def count_bad_cells(lake: Lake) -> DataFrame:
    """Count the unparseable cells in the quarantine table by source, site, column and raw value."""
    return (
        bad_rows_table(lake)
        .read()
        .withColumn("column_name", F.explode("bad_columns"))
        .groupBy(
            "source",
            "site_id",
            "column_name",
            F.expr("cells[column_name] AS raw_value"),
        )
        .agg(F.count("*").alias("cell_count"))
    )


def quarantine_bad_cells(
    lake: Lake, text_dfs: Mapping[Feed, DataFrame], strict: bool = False
) -> dict[str, int]:
    """Quarantine rows with unparseable cells, and return the number of such cells per column.

    With ``strict``, any such cell raises ``BadCellsError`` after the quarantine table is written.
    """
    table = bad_rows_table(lake)
    table.publish(
        union_all(find_rows_with_bad_cells(df, feed) for feed, df in text_dfs.items())
    )
    bad_columns = table.read().select(
        "source", F.explode("bad_columns").alias("column_name")
    )
    counts = bad_columns.groupBy(F.concat_ws(".", "source", "column_name")).count()
    counts_by_column = dict(sorted(counts.collect()))
    log.info("bad cells per column: %s", counts_by_column)
    if strict and counts_by_column:
        raise BadCellsError(
            f"bad cells {counts_by_column}; their rows are in {table.path}"
        )
    return counts_by_column


def quarantine_malformed_lines(lake: Lake, deliveries: DataFrame) -> JobReport:
    """Quarantine lines with too few or too many cells, along with their file id and line number."""
    return malformed_lines_table(lake).publish(malformed_lines(deliveries))
