"""Revenue drop alerts from the streaming sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.feeds import ALLOWED_DELAY_DAYS, SALES, SITE_DAY_KEY
from daybook.operators.baseline import DEFAULT_DROP_RULE, DropDetectionRule
from daybook.operators.calendar import unbounded_date_window
from daybook.operators.dedup import keep_first
from daybook.session import run_concurrently
from daybook.sources.lake import Lake
from daybook.streaming.inbox import (
    Inbox,
    foreach_numbered_batch,
    is_within_allowed_delay,
)

_ALERT_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "revenue": "double",
    "baseline": "double",
}
_DROP_STATUS_SCHEMA = _ALERT_SCHEMA | {"is_drop": "boolean"}
_EVALUATED_SCHEMA = _DROP_STATUS_SCHEMA | {
    "ingestion_date": "date",
    "was_drop": "boolean",
    "still_needed": "boolean",
}


class RevenueAlertStream:
    """Raises revenue drop alerts as daily sales arrive and revises them for late data.

    A late record shifts the baselines of subsequent days, so their alerts may be updated,
    retracted or newly raised. A day is final once the allowed delay has passed. State carried
    between batches is limited to each site's open days and the lookback days their baselines
    need. Records that exceed the allowed delay are quarantined.
    """

    def __init__(
        self,
        lake: Lake,
        rule: DropDetectionRule = DEFAULT_DROP_RULE,
        allowed_delay_days: int = ALLOWED_DELAY_DAYS,
    ) -> None:
        self._lake = lake
        self._rule = rule
        self._allowed_delay_days = allowed_delay_days
        self._judged = lake.keyed_table(
            "state/revenue_alerts/days", _EVALUATED_SCHEMA, "site_id"
        )
        self._verdicts = lake.keyed_table(
            "gold/revenue_alerts", _DROP_STATUS_SCHEMA, *SITE_DAY_KEY
        )
        self.too_late = lake.table(
            "quarantine/late_sales", SALES.typed_schema | {"load_no": "int"}, "load_no"
        )

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        return foreach_numbered_batch(
            inbox.typed(SALES), self._lake, "revenue_alerts", self.apply
        )

    def apply(self, batch_df: DataFrame, load_no: int) -> None:
        is_on_time = is_within_allowed_delay(self._allowed_delay_days)

        def quarantine_late_records() -> None:
            late_df = batch_df.filter(~is_on_time).withColumn("load_no", F.lit(load_no))
            self.too_late.replace_partitions(late_df)

        def upsert_alerts() -> None:
            valid_df = batch_df.filter(is_on_time & F.isnotnull("revenue"))
            evaluated_df = self._judged.upsert_once(
                self._judge(valid_df, load_no), load_no
            )
            # Days retained only as lookback for later baselines have no baseline of their own.
            alert_updates_df = evaluated_df.filter(
                "baseline IS NOT NULL AND (is_drop OR was_drop)"
            )
            self._verdicts.upsert_once(alert_updates_df, load_no)

        run_concurrently(self._lake.spark, quarantine_late_records, upsert_alerts)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._verdicts.read().filter("is_drop").select(*_ALERT_SCHEMA)

    def _judge(self, batch_df: DataFrame, load_no: int) -> DataFrame:
        """Evaluate the drop rule on the retained and new days of each site with new records."""
        columns = [*SITE_DAY_KEY, "revenue", "ingestion_date"]
        state_df = self._judged.current(
            self._judged.history(load_no - 1).filter("still_needed")
        )
        candidates_df = batch_df.select(*columns).unionByName(
            state_df.selectExpr(*columns, "is_drop AS was_drop"),
            allowMissingColumns=True,
        )
        deduped_df = keep_first(
            candidates_df, SITE_DAY_KEY, ["was_drop", "ingestion_date", "revenue"]
        )

        date_window = Window.partitionBy("site_id").orderBy("date")
        site_window = unbounded_date_window("site_id")
        first_open_day = F.date_sub(
            F.max("ingestion_date").over(site_window), self._allowed_delay_days
        )
        last_dependent_day = F.lead("date", self._rule.oldest).over(date_window)
        is_drop = self._rule.is_drop(F.col("revenue"), F.col("baseline"))
        return (
            deduped_df.withColumns(
                {
                    "baseline": self._rule.baseline("revenue", date_window),
                    "still_needed": F.coalesce(
                        last_dependent_day >= first_open_day, F.lit(True)
                    ),
                    "has_news": F.bool_or(F.isnull("was_drop")).over(site_window),
                }
            )
            .filter("has_news")
            .withColumn("is_drop", F.coalesce(is_drop, F.lit(False)))
        )
