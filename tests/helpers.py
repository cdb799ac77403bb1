from __future__ import annotations

import datetime as dt
import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from daybook.definitions import build_sql_definition
from daybook.feeds import Feed
from daybook.operators.cleaning import cast_to_schema
from daybook.sources.lake import DELIVERY_SCHEMA, METRIC_SCHEMA
from daybook.sources.tables import SUCCESS_MARKER_SETTING, ParquetTable, Schema, to_ddl


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after 2025-01-01, a Wednesday."""
    return dt.date(2025, 1, 1) + dt.timedelta(offset)


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[tuple]) -> DataFrame:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema, columns, strict=True))), to_ddl(schema)
    )


def make_text_df(spark: SparkSession, feed: Feed, rows: Iterable[tuple]) -> DataFrame:
    """Build a raw feed DataFrame, converting non-null values except ``site_id`` to strings."""

    def stringify_row(row: tuple) -> tuple:
        cells = zip(feed.columns, row, strict=True)
        return tuple(
            c if c is None or name == "site_id" else str(c) for name, c in cells
        )

    return make_df(spark, feed.text_schema, map(stringify_row, rows))


def make_typed_df(spark: SparkSession, feed: Feed, rows: Iterable[tuple]) -> DataFrame:
    return cast_to_schema(make_text_df(spark, feed, rows), feed)


def make_series_rows(
    values: Iterable[float | None], metric: str = "revenue", site: int = 1
) -> list:
    """Build metric rows for consecutive days starting on 2025-01-01."""
    return [
        (site, day(n), metric, None if v is None else float(v))
        for n, v in enumerate(values)
    ]


def make_metric_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, METRIC_SCHEMA, rows)


def make_delivery_df(spark: SparkSession, files: Iterable[tuple]) -> DataFrame:
    """Build deliveries from (site_id, run_date, file_name, content) tuples in arrival order."""
    rows = [
        (
            n,
            site,
            run_date,
            name,
            dt.datetime(2025, 1, 1) + dt.timedelta(minutes=n),
            content,
        )
        for n, (site, run_date, name, content) in enumerate(files)
    ]
    return make_df(spark, DELIVERY_SCHEMA, rows)


def run_definition(
    name: str, data_dir: str, query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run a SQL definition, or a query over its ``result``, on the tables in ``data_dir``."""
    return run_sql(f"WITH result AS ({build_sql_definition(name)}) {query}", data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


@cache
def reported_series(
    data_dir: str, year: int | None = None
) -> dict[tuple, dict[dt.date, float]]:
    """Return the reported values for each site and metric, in date order."""
    series = {}
    for site, date, metric, value in rows_of(
        run_definition("reported_values", data_dir)
    ):
        if year in (None, date.year):
            series.setdefault((site, metric), {})[date] = value
    return series


def rows_of(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect sorted rows. Floating-point error can't affect the order if the rows have a key."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    rows = [tuple(row) for row in table]
    is_float = [
        any(isinstance(v, float) for v in column) for column in zip(*rows, strict=True)
    ]
    sort_columns = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_columns]
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        cells = zip(actual_row, expected_row, strict=True)
        assert actual_row == expected_row or all(
            _values_match(*pair, tolerance) for pair in cells
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def list_data_files(path: str, pattern: str = "**") -> set[str]:
    """Return the paths of a table's data files, relative to the table directory."""
    return {
        str(file.relative_to(path)) for file in Path(path).glob(f"{pattern}/part-*")
    }


def partitions(path: str) -> list[str]:
    return sorted({str(Path(name).parent) for name in list_data_files(path)})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any job that reads its rows."""
    return df.filter(
        "assert_true(site_id IS NULL, 'failure made up for the test') IS NULL"
    )


def expect_injected_failure():
    """Expect a failure injected by ``fail_on_read`` or ``fail_once``."""
    return pytest.raises(Exception, match="failure made up for the test")


def fail_once(monkeypatch, path_part: str) -> None:
    """Fail the next write to a matching Parquet table, leaving data files but no success marker."""
    original_replace = ParquetTable.replace
    pending = [path_part]

    def replace_or_fail(table: ParquetTable, df: DataFrame) -> int:
        if not (pending and path_part in table.path):
            return original_replace(table, df)
        pending.clear()
        writer = df.select(*table.schema).write.option(SUCCESS_MARKER_SETTING, False)
        writer.parquet(
            table.path, mode="overwrite", partitionBy=list(table.partition_by)
        )
        raise OSError("failure made up for the test")

    monkeypatch.setattr(ParquetTable, "replace", replace_or_fail)
