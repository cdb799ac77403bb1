"""Merge-on-read upserts on plain Parquet: one partition per load; a key's latest load wins."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.sources.folders import Folder
from daybook.sources.tables import ParquetTable, Schema, empty_dataframe, parquet_reader

_LOAD, _SNAPSHOT = "kind=load", "kind=snapshot"
_LOAD_PARTITION_PREFIX = "load_no="

SETTLED = "settled"


def upsert_rows(
    base_df: DataFrame, updates_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Upsert ``updates_df`` into ``base_df``, matching keys with null-safe equality."""
    update_keys_df = updates_df.select(F.struct(*key).alias("_key"))
    unchanged_df = base_df.join(
        update_keys_df, F.struct(*key) == F.col("_key"), "left_anti"
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table updated through numbered incremental loads.

    A load contains only the keys it inserts or updates, so its cost scales with the change rather
    than the table. Loads are atomic: they never modify earlier loads and become visible only when
    fully written, so a failed load leaves the table unchanged.

    Once at least ``loads_per_snapshot`` loads together reach the size of the last snapshot, the
    current rows are compacted into a new snapshot, and readers start from there. This avoids
    rewriting a large table for small loads.

    With ``cluster_by``, each load and snapshot is sorted by that column, so range filters on it
    skip most non-matching data. With ``gather=False`` each file is sorted without range
    partitioning: this avoids a shuffle and computing the load twice, but a range filter reads a
    page from every file it overlaps. ``sections`` lists low-cardinality columns that lead the sort
    order. Filters on them skip the other sections, while a range filter reads a page from each
    section.

    The optional boolean column ``settled`` marks rows whose key appears in no other load, earlier
    or later. Readers return those rows without comparing keys.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: tuple[str, ...]
    loads_per_snapshot: int = 4
    cluster_by: str | None = None
    gather: bool = True
    sections: tuple[str, ...] = ()

    def last_load(self) -> int:
        """Return the number of the latest complete load, or 0 if there is none."""
        return self._newest(_LOAD)

    def has_load(self, load_no: int) -> bool:
        """Return whether the load was attempted, even if it did not complete."""
        return load_no in self._numbers(_LOAD)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of load ``as_of``. A key may have several rows.

        The oldest partition, usually a snapshot and by far the largest, is filtered but not ranked.
        """
        snapshots, loads = self._parts(self.last_load() if as_of is None else as_of)
        partitions = snapshots + loads
        base_df = self._scan(partitions[:1]).select(*self.schema)
        updates_df = self._scan(partitions[1:])
        if SETTLED not in self.schema or len(partitions) < 2:
            return upsert_rows(base_df, self.current(updates_df), self.key)
        is_settled = F.col(SETTLED).eqNullSafe(True)
        merged_df = upsert_rows(
            base_df.filter(~is_settled),
            self.current(updates_df.filter(~is_settled)),
            self.key,
        )
        return (
            base_df.unionByName(updates_df.drop("load_no"))
            .filter(is_settled)
            .unionByName(merged_df)
        )

    def history(self, as_of: int | None = None) -> DataFrame:
        """Return current and superseded rows with their ``load_no``, without a shuffle.

        For an insert-only table, these are the current rows.
        """
        snapshots, loads = self._parts(self.last_load() if as_of is None else as_of)
        return self._scan(snapshots + loads)

    def _scan(self, partitions: list[ParquetTable]) -> DataFrame:
        schema = {**self.schema, "load_no": "int"}
        for partition in partitions:
            partition.require_complete()
        paths = [partition.path for partition in partitions]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = parquet_reader(self.spark, schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema)

    def current(self, history_df: DataFrame) -> DataFrame:
        """Return each key's rows from its latest load. ``history_df`` may be filtered by key."""
        load_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("load_no"))
        )
        return (
            history_df.withColumn("_rank", load_rank)
            .filter("_rank = 1")
            .select(*self.schema)
        )

    def load(self, load_no: int) -> DataFrame:
        """Return the rows written by a single load."""
        return self._part(_LOAD, load_no).read()

    def upsert(self, df: DataFrame, load_no: int | None = None) -> DataFrame:
        """Write ``df`` as the next load, or as a retry of ``load_no``, and read it back."""
        load_no = load_no or self.last_load() + 1
        self._snapshot_if_due(as_of=load_no - 1)
        self._store(_LOAD, load_no, df)
        return self.load(load_no)

    def upsert_once(self, df: DataFrame, load_no: int) -> DataFrame:
        """Like ``upsert``, but skip the write if the load is already complete."""
        if self._part(_LOAD, load_no).is_complete():
            return self.load(load_no)
        return self.upsert(df, load_no)

    def _snapshot_if_due(self, as_of: int) -> None:
        def total_bytes(partitions: list[ParquetTable]) -> int:
            return sum(partition.folder.size_bytes() for partition in partitions)

        snapshots, loads = self._parts(as_of)
        if len(loads) >= self.loads_per_snapshot and total_bytes(loads) >= total_bytes(
            snapshots
        ):
            self._store(_SNAPSHOT, as_of, self.read(as_of).hint("rebalance"))

    def _store(self, kind: str, load_no: int, df: DataFrame) -> None:
        partition = self._part(kind, load_no)
        if self.cluster_by:
            if self.gather:
                # Including the key columns spreads a skewed value across several files.
                df = df.repartitionByRange(*dict.fromkeys([self.cluster_by, *self.key]))
            partition = replace(partition, sort_by=(*self.sections, self.cluster_by))
        partition.replace(df)

    def _parts(self, as_of: int) -> tuple[list[ParquetTable], list[ParquetTable]]:
        """Return the latest snapshot, if any, and the subsequent loads, up to load ``as_of``."""
        snapshot_no = self._newest(_SNAPSHOT, as_of)
        loads = [
            self._part(_LOAD, n)
            for n in self._numbers(_LOAD)
            if snapshot_no < n <= as_of
        ]
        return [self._part(_SNAPSHOT, snapshot_no)] if snapshot_no else [], loads

    def _part(self, kind: str, load_no: int) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.path}/{kind}/{_LOAD_PARTITION_PREFIX}{load_no}",
            self.schema,
        )

    def _numbers(self, kind: str) -> list[int]:
        names = Folder(self.spark, f"{self.path}/{kind}").names()
        return sorted(
            int(name.removeprefix(_LOAD_PARTITION_PREFIX))
            for name in names
            if name.startswith(_LOAD_PARTITION_PREFIX)
        )

    def _newest(self, kind: str, as_of: int | None = None) -> int:
        load_numbers = [n for n in self._numbers(kind) if as_of is None or n <= as_of]
        return next(
            (n for n in reversed(load_numbers) if self._part(kind, n).is_complete()), 0
        )


@dataclass(frozen=True)
class RevisableTable(ParquetTable):
    """A table that is periodically rebuilt and accepts upserts between rebuilds.

    Revisions and their associated state are stored in hidden subdirectories of the table, so a
    rebuild supersedes them in the same operation.
    """

    key: tuple[str, ...] = ()

    def attachment(
        self, name: str, schema: Schema, *key: str, cluster_by: str
    ) -> KeyedTable:
        path = f"{self.path}/_{name}"
        return KeyedTable(
            self.spark, path, schema, key, cluster_by=cluster_by, gather=False
        )

    def revisions(self, **extra_columns: str) -> KeyedTable:
        schema = {**self.schema, **extra_columns}
        return self.attachment(
            "revisions", schema, *self.key, cluster_by=self.sort_by[-1]
        )

    def read(self) -> DataFrame:
        return self._revised(super().read())

    def read_as_stored(self) -> DataFrame:
        return self._revised(super().read_as_stored())

    def _revised(self, df: DataFrame) -> DataFrame:
        revisions = self.revisions(**{SETTLED: "boolean"})
        if not revisions.last_load():
            return df
        # Without limit(0), Spark would shuffle all revision keys before finding the base empty.
        base_df = df.limit(0) if df.isEmpty() else df
        return upsert_rows(base_df, revisions.read().drop(SETTLED), self.key)
