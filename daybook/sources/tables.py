"""Parquet and CSV tables, addressed by path and read with a declared schema."""

from __future__ import annotations

import logging
import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.session import small_row_group_options
from daybook.sources.folders import SUCCESS_MARKER, Folder

log = logging.getLogger(__name__)

Schema = Mapping[str, str]
Transform = Callable[[DataFrame], DataFrame]
Aggregates = Callable[[Schema], Sequence[Column]]

# Standard CSV: quotes are escaped by doubling and whitespace in fields is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_ROWS_PER_CSV_FILE = 2_000_000
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_FAST_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Enough for most dates to get their own shuffle partition; AQE coalesces the small ones.
_REBALANCE_PARTITIONS = 1024

# Small Parquet pages make page-level data skipping more effective on sorted tables.
_SORTED_PAGES = {"parquet.page.row.count.limit": "2000"}

MONTH = "month"

_STAMP_FILE = "_STAMP"
_PENDING_FILE = "_PENDING"


class IncompleteTableError(RuntimeError):
    """Raised when a table was never written or its last rewrite did not finish."""


class LayoutError(ValueError):
    """Raised when a table's partition layout is incompatible with a partial write."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def parquet_reader(
    spark: SparkSession, schema: Schema | None = None
) -> DataFrameReader:
    """Return a reader for ``ParquetTable`` files, inferring the schema if none is given."""
    return spark.read.schema(to_ddl(schema)) if schema else spark.read


class RowCounter:
    """Counts rows during a write with an ``Observation``, avoiding a separate count job."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, F.expr("count(*) AS rows"))

    @property
    def rows(self) -> int:
        return self._observation.get["rows"]


@dataclass(frozen=True)
class JobReport:
    """Summary of a job's output. ``rows_read`` is set by jobs that consume a feed's rows.

    ``totals`` is set when the job publishes a full table that defines them.
    """

    path: str
    schema: str
    rows_written: int
    rows_read: int | None = None
    totals: Mapping[str, object] | None = None


@dataclass(frozen=True)
class Table(ABC):
    """A table stored as a directory of files, valid only after a write has completed."""

    spark: SparkSession
    path: str
    schema: Schema

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table with the declared columns in schema order."""

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""

    def publish(
        self, df: DataFrame, input_counter: RowCounter | None = None
    ) -> JobReport:
        """Overwrite the table and return a report. ``input_counter`` counts the source rows."""
        return self._report(self.replace(df), input_counter)

    def _report(self, rows_written: int, input_counter: RowCounter | None) -> JobReport:
        report = JobReport(self.path, to_ddl(self.schema), rows_written)
        if input_counter:
            # Spark prunes an empty input from the plan, along with its observation.
            report = replace(
                report, rows_read=input_counter.rows if rows_written else 0
            )
        log.info("%s", report)
        return report

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def with_columns(self, **column_types: str) -> Self:
        """Return a copy of this table definition with additional columns in its schema."""
        return replace(self, schema={**self.schema, **column_types})

    def is_complete(self) -> bool:
        return self.folder.has(SUCCESS_MARKER)

    def require_complete(self) -> None:
        if not self.is_complete():
            raise IncompleteTableError(
                f"{self.path} is missing or was not completely written"
            )

    def stamp(self) -> tuple[str, str]:
        """Return the table's version and lineage, or empty strings if it has no version stamp."""
        version, _, origin = (self.folder.read_text(_STAMP_FILE) or "").partition(" ")
        return version, origin

    def new_stamp(self, origin: str) -> str:
        """Assign and return a new table version, recording ``origin`` as its lineage."""
        version = secrets.token_hex(16)
        self.folder.write_text(_STAMP_FILE, f"{version} {origin}")
        return version


@dataclass(frozen=True)
class CsvTable(Table):
    """A table of CSV files with headers that round-trips any text losslessly.

    Reads fail if a file's header doesn't match the schema. Fields may contain newlines, so files
    are not splittable; capping the rows per file preserves read parallelism. Enabling gzip with
    ``compressed`` therefore costs no parallelism.
    """

    compressed: bool = False

    def read(self) -> DataFrame:
        self.require_complete()
        reader = self.spark.read.schema(to_ddl(self.schema)).options(**CSV_DIALECT)
        return reader.csv(self.path, enforceSchema=False, multiLine=True, lineSep="\n")

    def replace(self, df: DataFrame) -> int:
        counter = RowCounter()
        (
            counter.watch(df.select(*self.schema))
            .write.options(**CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE)
            .options(**(_FAST_GZIP if self.compressed else {}))
            .option(SUCCESS_MARKER_SETTING, True)
            .csv(self.path, mode="overwrite", lineSep="\n")
        )
        return counter.rows


@dataclass(frozen=True)
class ParquetTable(Table):
    """A Parquet table, optionally partitioned. Each write returns the number of rows written.

    Each file is sorted by ``sort_by`` to enable data skipping for filters on those columns.
    ``month_of`` names the date column used to derive an optional ``month`` partition column, which
    appears only in directory names, not in the schema. ``rebalance`` shuffles rows by partition
    column before writing and can be disabled if writes touch few partitions. ``presorted`` skips
    the sort when rows already reach the write tasks in long sorted runs. ``totals`` maps a schema
    to named aggregates, which ``publish`` computes over the rows it writes.
    """

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    month_of: str | None = None
    rebalance: bool = True
    presorted: bool = False
    totals: Aggregates | None = None

    def read(self) -> DataFrame:
        self.require_complete()
        return (
            parquet_reader(self.spark, self.schema)
            .parquet(self.path)
            .select(*self.schema)
        )

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self.is_complete()
            else empty_dataframe(self.spark, self.schema)
        )

    def read_as_stored(self) -> DataFrame:
        """Read with the inferred schema, for checks that must not assume the declared one."""
        self.require_complete()
        try:
            df = parquet_reader(self.spark).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # An empty partitioned table has no data files to infer a schema from.
            return empty_dataframe(self.spark, self.schema)
        return df.drop(MONTH) if self.month_of else df

    def has_declared_layout(self) -> bool:
        """Return whether the existing data, if any, is partitioned by ``partition_by``."""
        expected_prefix = f"{self.partition_by[0]}=" if self.partition_by else "part-"
        return (self.folder.first_visible_name() or expected_prefix).startswith(
            expected_prefix
        )

    def publish(
        self, df: DataFrame, input_counter: RowCounter | None = None
    ) -> JobReport:
        if not self.totals:
            return super().publish(df, input_counter)
        observation = Observation()

        def rebalance_and_observe(df: DataFrame) -> DataFrame:
            # Observe after the shuffle: retried write tasks count once, but map tasks may not.
            return self._rebalanced(df).observe(observation, *self.totals(self.schema))

        report = self._report(self.replace(df, rebalance_and_observe), input_counter)
        return replace(report, totals=observation.get)

    def replace(self, df: DataFrame, arrange: Transform | None = None) -> int:
        if self._pending_mode():
            self._draft.folder.write_text(_PENDING_FILE, "")
        return self._overwrite(df, "static", arrange)

    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table if it does not exist."""
        self.finish_rewrite()
        if not self.is_complete():
            return self.replace(df)
        self._require_same_layout()
        # An interrupted write leaves uncommitted files from its completed tasks. Reusing the
        # attempt ID would include them in the next commit and duplicate their rows.
        attempt_id = str(1 + secrets.randbelow(2**30))
        return self._write(
            df, "append", {"mapreduce.job.application.attempt.id": attempt_id}
        )

    def replace_partitions(self, df: DataFrame) -> int:
        """Dynamically overwrite the partitions present in ``df``, leaving all others untouched.

        The overwrite is not atomic across partitions, so an interrupted write must be rerun.
        """
        if not self.partition_by:
            raise LayoutError(f"{self.path} is not partitioned")
        self._require_same_layout()
        self.finish_rewrite()
        return self._overwrite(df, "dynamic")

    def rewrite(
        self, transform: Transform, whole: bool = True, arrange: Transform | None = None
    ) -> int:
        """Transform the table in place, overwriting all of it or only the partitions in the result.

        The result is first written to a sibling staging table. If the overwrite is interrupted,
        the next write completes it from the staged data, so no rows are lost or duplicated.
        ``arrange`` overrides the default rebalancing of rows across write tasks.
        """
        self.finish_rewrite()
        if self.folder.first_visible_name():
            self.require_complete()
        if not whole:
            self._require_same_layout()
        self._draft.replace(transform(self.read_or_empty()))
        self._draft.folder.write_text(_PENDING_FILE, "static" if whole else "dynamic")
        return self.finish_rewrite(arrange)

    def finish_rewrite(self, arrange: Transform | None = None) -> int:
        """Complete any pending rewrite from the staging table."""
        if not (mode := self._pending_mode()):
            return 0
        staged_df = self._draft.read_as_stored()
        rows_written = self.with_columns(**dict(staged_df.dtypes))._overwrite(
            staged_df, mode, arrange
        )
        self._draft.folder.write_text(_PENDING_FILE, "")
        return rows_written

    def replace_where(self, df: DataFrame, predicate: Column) -> int:
        """Overwrite the partitions matching ``predicate`` with the matching rows of ``df``.

        ``predicate`` must filter on partition columns that hold dates or plain names. Unlike
        ``replace_partitions``, this also truncates matching partitions that receive no new rows.
        """
        old_files = self._one_file_per_partition(predicate)
        rows_written = self.replace_partitions(self._with_month(df).filter(predicate))
        folder = self.folder
        data_schema = {
            n: t for n, t in self.schema.items() if n not in self.partition_by
        }
        for partition_path, old_file in old_files.items():
            if folder.has(f"{partition_path}/{old_file}"):
                stale_partition = ParquetTable(
                    self.spark, f"{self.path}/{partition_path}", data_schema
                )
                stale_partition.replace(empty_dataframe(self.spark, data_schema))
        return rows_written

    def _one_file_per_partition(self, predicate: Column) -> dict[str, str]:
        if not (self.partition_by and self.is_complete()):
            return {}
        partition_path = F.concat_ws(
            "/", *[F.concat(F.lit(f"{c}="), c) for c in self.partition_by]
        )
        table = self.with_columns(**{MONTH: "date"}) if self._by_month else self
        files_df = (
            table.read()
            .filter(predicate)
            .groupBy(partition_path)
            .agg(F.min("_metadata.file_name"))
        )
        return dict(files_df.collect())

    @property
    def _by_month(self) -> bool:
        return bool(self.month_of) and MONTH in self.partition_by

    def _with_month(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(MONTH, F.trunc(self.month_of, "month"))
            if self._by_month
            else df
        )

    def _require_same_layout(self) -> None:
        """Reject a layout mismatch: Spark ignores root-level files beside partition directories."""
        if not self.has_declared_layout():
            raise LayoutError(f"{self.path} is not stored by {list(self.partition_by)}")

    @property
    def _draft(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}.draft", self.schema)

    def _pending_mode(self) -> str | None:
        return self._draft.folder.read_text(_PENDING_FILE)

    def _overwrite(
        self, df: DataFrame, mode: str, arrange: Transform | None = None
    ) -> int:
        rows_written = self._write(
            df, "overwrite", {"partitionOverwriteMode": mode}, arrange
        )
        if not self.is_complete():
            # Spark writes no success marker when a dynamic overwrite creates the table.
            self.folder.write_text(SUCCESS_MARKER, "")
        return rows_written

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        if not (self.partition_by and self.rebalance):
            return df
        # Rebalancing co-locates each partition's rows, so tasks don't all write to every
        # directory, and splits skewed partitions across multiple tasks.
        return df.hint("rebalance", _REBALANCE_PARTITIONS, *self.partition_by)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        options: Mapping[str, str],
        arrange: Transform | None = None,
    ) -> int:
        version, origin = self.stamp()
        if version:
            # Assign a new version to invalidate downstream tables.
            self.new_stamp(origin)
        df = self._with_month(df.select(*self.schema))
        df = arrange(df) if arrange else self._rebalanced(df)
        counter = RowCounter()
        df = counter.watch(df)
        if self.sort_by:
            options = {**options, **_SORTED_PAGES}
            if not self.presorted:
                df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        options = {**options, **_FAST_ZSTD, **small_row_group_options(self.spark)}
        writer = df.write.options(**options).option(SUCCESS_MARKER_SETTING, True)
        writer.parquet(self.path, mode=mode, partitionBy=list(self.partition_by))
        return counter.rows
