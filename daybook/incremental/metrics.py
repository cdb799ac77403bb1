"""Incremental refresh of the published long-format metrics table from newly ingested records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import (
    EVENT_METRIC_PREFIX,
    FEEDS,
    MEAN_FILLED_METRICS,
    METRIC_KEY,
    OPS_EVENTS,
    SERIES_KEY,
)
from daybook.functions.arithmetic import differs
from daybook.incremental.events import record_new_events
from daybook.operators.merge import (
    add_stored_totals,
    find_new_records,
    prune_to_batch_dates,
)
from daybook.operators.readings import (
    STACK_KEY,
    STACK_SCHEMA,
    imputed_value,
    has_gap,
    unstack,
)
from daybook.operators.reshape import to_fact_rows, unpivot_fact, union_all
from daybook.session import run_concurrently
from daybook.sources.keyed_table import SETTLED
from daybook.sources.lake import METRIC_SCHEMA, Lake
from daybook.sources.stages import Published
from daybook.sources.tables import IncompleteTableError, empty_dataframe
from daybook.sources.workspace import computed_once

_CHANGE_COLUMNS = {"old_value": "double", "inserted": "boolean", SETTLED: "boolean"}
_RECORD_SCHEMA = STACK_SCHEMA | {"has_gap": "boolean"}
_GAP_SCHEMA = {name: METRIC_SCHEMA[name] for name in METRIC_KEY}
_TOTALS_SCHEMA = {
    "site_id": "bigint",
    "metric_name": "string",
    "total": "double",
    "reported": "bigint",
    "old_mean": "double",
}


class IncrementalMetrics:
    """Maintains the long-format metrics table so that every refresh matches a full rebuild.

    Refreshes must run in ingestion order, because deduplication keeps the earliest record.
    History is never reprocessed. Instead, state tables track the daily records and events seen so
    far, each series' running totals for computing its mean, and the gaps imputed with that mean.

    The first refresh after a daily run bootstraps this state from silver. Changes are stored as
    revisions of the published table and are visible to all readers of the lake until the next
    daily run rebuilds it. The revision is written last and acts as the commit point. State left
    by a failed refresh is overwritten by the next one, which reuses the same load number.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._spark = lake.spark
        get_state_table = lake.metrics.attachment
        self._table = lake.metrics.revisions(**_CHANGE_COLUMNS)
        records_table = get_state_table(
            "records", _RECORD_SCHEMA, *STACK_KEY, cluster_by="date"
        )
        self._records = replace(records_table, sections=("has_gap",))
        self._totals = get_state_table(
            "totals", _TOTALS_SCHEMA, *SERIES_KEY, cluster_by="site_id"
        )
        self._gaps = get_state_table(
            "gaps", _GAP_SCHEMA, *METRIC_KEY, cluster_by="site_id"
        )
        event_schema = lake.silver(OPS_EVENTS).schema
        self._events = get_state_table(
            "events", event_schema, "event_id", cluster_by="event_id"
        )

    def read(self) -> DataFrame:
        return self._lake.metrics.read_or_empty()

    def refresh(
        self, daily_df: DataFrame, events_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge stacked daily rows and typed events, and return the inserted or updated metrics."""
        if not self._table.last_load():
            self._start()
        load_no = self._table.last_load() + 1
        steps = [lambda: self._daily_changes(daily_df, load_no)]
        if events_df is not None:
            steps.append(lambda: self._event_changes(events_df, load_no))
        elif self._events.has_load(load_no):
            self._events.upsert(
                empty_dataframe(self._spark, self._events.schema), load_no
            )
        # After the first load, inputs are read twice: to prune the history, then to merge.
        reused_dfs = [
            df for df in (daily_df, events_df) if df is not None and load_no > 1
        ]
        with computed_once(*reused_dfs):
            changes_df = union_all(run_concurrently(self._spark, *steps))
        stored_df = self._table.upsert(changes_df, load_no)
        value_changed = differs(F.col("old_value"), F.col("value"))
        return stored_df.filter(F.col("inserted") | value_changed).selectExpr(
            *METRIC_KEY,
            "if(inserted, 'inserted', 'updated') AS change_type",
            "old_value",
            "value AS new_value",
        )

    def _start(self) -> None:
        """Bootstrap the state tables from silver in an initial load that changes no metrics."""
        lake = self._lake
        stored_feeds = [feed for feed in FEEDS if lake.silver(feed).folder.names()]
        if not stored_feeds:
            if not self.read().isEmpty():
                raise IncompleteTableError(
                    f"{lake.root} has metrics, but not their silver tables"
                )
            lake.metrics.replace(empty_dataframe(self._spark, METRIC_SCHEMA))
            return
        lake.metrics.require_complete()
        null_ingestion_date = {"ingestion_date": F.lit(None).cast("date")}
        if daily_feeds := [feed for feed in stored_feeds if feed.is_daily]:
            records_df = Published(lake).daily_records(*daily_feeds)
            self._daily_changes(records_df.withColumns(null_ingestion_date), load_no=1)
        self._events.upsert(lake.silver(OPS_EVENTS).read_or_empty(), load_no=1)
        self._table.upsert(empty_dataframe(self._spark, self._table.schema), load_no=1)

    def _daily_changes(self, daily_df: DataFrame, load_no: int) -> DataFrame:
        history_df = self._records.history(as_of=load_no - 1)
        existing_df = (
            prune_to_batch_dates(history_df, daily_df) if load_no > 1 else history_df
        )
        new_records_df = find_new_records(daily_df, existing_df, STACK_KEY).withColumn(
            "has_gap", has_gap()
        )
        records_df = self._records.upsert(new_records_df, load_no)
        readings_df = unstack(records_df)

        is_mean_filled = F.col("metric_name").isin(*MEAN_FILLED_METRICS)
        needs_mean = is_mean_filled & F.isnull("value")
        settled_df = readings_df.filter(~needs_mean).select(
            *METRIC_KEY,
            F.coalesce("value", imputed_value(series_mean=F.lit(None))).alias("value"),
            F.lit(None).cast("double").alias("old_value"),
            F.lit(True).alias("inserted"),
            # The earliest record is kept, so only imputed means and event counts are ever updated.
            F.lit(True).alias(SETTLED),
        )

        # Filter before unstacking so the predicates are pushed down and skip whole table sections.
        mean_inputs_df = unstack(records_df.filter("has_gap IS NOT NULL")).filter(
            is_mean_filled
        )
        missing_df = unstack(records_df.filter("has_gap = true")).filter(needs_mean)
        means_df, _ = run_concurrently(
            self._spark,
            lambda: self._update_means(mean_inputs_df, load_no),
            lambda: self._gaps.upsert(missing_df, load_no),
        )
        gaps_df = self._gaps.history(as_of=load_no)
        imputed_df = gaps_df.join(means_df, list(SERIES_KEY)).selectExpr(
            *METRIC_KEY,
            "mean AS value",
            f"if(load_no < {load_no}, old_mean, NULL) AS old_value",
            f"load_no = {load_no} AS inserted",
            f"false AS {SETTLED}",
        )
        return settled_df.unionByName(
            imputed_df.filter("inserted OR NOT value <=> old_value")
        )

    def _update_means(self, readings_df: DataFrame, load_no: int) -> DataFrame:
        """Update running totals and return ``mean`` and ``old_mean`` for each affected series."""
        deltas_df = readings_df.groupBy(*SERIES_KEY).agg(
            F.expr("coalesce(sum(value), 0) AS total"),
            F.expr("count(value) AS reported"),
        )
        totals_df = add_stored_totals(
            deltas_df, self._totals.read(as_of=load_no - 1), SERIES_KEY
        )
        old_mean = F.try_divide("stored.total", "stored.reported")
        stored_df = self._totals.upsert(
            totals_df.withColumn("old_mean", old_mean), load_no
        )
        return stored_df.select(
            *SERIES_KEY, F.try_divide("total", "reported").alias("mean"), "old_mean"
        )

    def _event_changes(self, events_df: DataFrame, load_no: int) -> DataFrame:
        new_events_df = record_new_events(self._events, events_df, load_no)
        is_event_count = F.col("metric_name").startswith(EVENT_METRIC_PREFIX)
        published_df = self.read().filter(is_event_count)
        counts_df = (
            prune_to_batch_dates(published_df, new_events_df)
            if load_no > 1
            else published_df
        )
        deltas_df = unpivot_fact(to_fact_rows(new_events_df, OPS_EVENTS), OPS_EVENTS)
        return add_stored_totals(deltas_df, counts_df, METRIC_KEY).selectExpr(
            *METRIC_KEY,
            "value",
            "stored.value AS old_value",
            "stored IS NULL AS inserted",
            f"false AS {SETTLED}",
        )
