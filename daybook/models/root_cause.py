"""Root cause analysis of revenue drop episodes, based on the following causal graph.

    change -> performance -> traffic -> revenue
          company-wide outage -^  ^- marketing spend

A signal is added to an episode's causal chain only if it deviated adversely beyond its normal
variation and its downstream signal also deviated. A reported signal that isn't in the chain is
ruled out; an unreported signal is inconclusive. Where traffic wasn't reported, new customers are
used as a proxy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.analytics.drops import merge_drop_episodes
from daybook.analytics.incidents import with_last_change
from daybook.feeds import SITE_DAY_KEY
from daybook.models.unusual import deviations
from daybook.sources.workspace import materialize

SIGNALS = (
    "revenue",
    "traffic_visits",
    "avg_response_time_ms",
    "error_rate_pct",
    "marketing_spend",
    "new_customers",
)
# Robust z-score thresholds. A cause must be anomalous; its effects need only a smaller deviation.
ANOMALY_THRESHOLD = 3.0
MOVEMENT_THRESHOLD = 2.0
CHANGE_LEAD_DAYS = 1
MIN_SITES_IN_OUTAGE = 3


def _outage_dates(z_scores: DataFrame) -> DataFrame:
    """Flag dates when most sites were degraded, which a change at one site can't explain."""
    degraded_count = F.count_if(F.col("strain") > ANOMALY_THRESHOLD)
    is_outage = (degraded_count >= MIN_SITES_IN_OUTAGE) & (
        2 * degraded_count > F.count("strain")
    )
    return z_scores.groupBy("date").agg(is_outage.alias("in_outage"))


def _with_evidence(drop_episodes: DataFrame, z_scores: DataFrame) -> DataFrame:
    """Add each signal's mean deviation over the episode's anomalous days, and the onset ``date``.

    An episode often starts with an ordinary low-revenue day that says nothing about the cause, so
    only the days with the episode's highest severity are used as evidence.
    """
    is_anomaly = (F.col("strain") > ANOMALY_THRESHOLD) | (
        F.col("revenue") < -ANOMALY_THRESHOLD
    )
    severity = (
        F.when(is_anomaly, 2)
        .when(F.col("revenue") < -MOVEMENT_THRESHOLD, 1)
        .otherwise(0)
    )
    episode_window = Window.partitionBy("site_id", "start_date")
    return (
        drop_episodes.withColumn(
            "date", F.explode(F.sequence("start_date", "end_date"))
        )
        .join(z_scores, list(SITE_DAY_KEY), "left")
        # Safe to broadcast: there is only one row per date.
        .join(F.broadcast(_outage_dates(z_scores)), "date", "left")
        .withColumn("is_evidence", severity == F.max(severity).over(episode_window))
        .withColumn("in_outage", F.bool_or("in_outage").over(episode_window))
        .filter("is_evidence")
        .groupBy(
            "site_id", "start_date", "end_date", "day_count", "shortfall", "in_outage"
        )
        .agg(
            F.expr(
                f"coalesce(min(if(strain > {ANOMALY_THRESHOLD}, date, NULL)), min(date)) AS date"
            ),
            F.avg("revenue").alias("revenue_deviation"),
            F.avg("traffic_visits").alias("traffic_deviation"),
            F.avg("strain").alias("performance_deviation"),
            F.avg("marketing_spend").alias("spend_deviation"),
            F.avg("new_customers").alias("customer_deviation"),
        )
    )


def explain_revenue_drops(
    revenue_drops: DataFrame, readings: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per episode with its ``root_cause``, ``cause_chain`` and supporting evidence.

    An episode with no identified cause is 'weekly_rhythm' if revenue was normal for those weekdays,
    'missing_data' if it consists of imputed values, and 'unexplained' otherwise.
    """
    strain = F.greatest("avg_response_time_ms", "error_rate_pct")
    z_scores = materialize(
        deviations(readings, SIGNALS).withColumn("strain", strain), "deviations"
    )
    episodes = with_last_change(
        _with_evidence(merge_drop_episodes(revenue_drops), z_scores), events
    )

    def is_true(condition: str):
        return F.expr(f"coalesce({condition}, false)")

    is_degraded = is_true(f"performance_deviation > {ANOMALY_THRESHOLD}")
    low_revenue = is_true(f"revenue_deviation < -{MOVEMENT_THRESHOLD}")
    outage_is_cause = (is_degraded | low_revenue) & is_true("in_outage")
    has_recent_change = is_true(f"days_since <= {CHANGE_LEAD_DAYS}")
    change_is_cause = is_degraded & has_recent_change & ~outage_is_cause
    low_visits = is_true(
        f"coalesce(traffic_deviation, customer_deviation) < -{MOVEMENT_THRESHOLD}"
    )
    traffic_is_cause = low_visits & (low_revenue | is_degraded)
    spend_is_cause = (
        is_true(f"spend_deviation < -{ANOMALY_THRESHOLD}")
        & traffic_is_cause
        & ~is_degraded
    )

    causes = [
        F.when(outage_is_cause, "company_outage"),
        F.when(change_is_cause, F.col("change_type")),
        F.when(is_degraded, "performance"),
        F.when(spend_is_cause, "spend"),
        F.when(traffic_is_cause, "traffic"),
    ]
    fallback_cause = (
        F.when(F.isnull("revenue_deviation"), "missing_data")
        .when(low_revenue, "unexplained")
        .otherwise("weekly_rhythm")
    )
    ruled_out = [
        F.when(
            has_recent_change & ~change_is_cause & F.isnotnull("performance_deviation"),
            "change",
        ),
        F.when(F.isnotnull("performance_deviation") & ~is_degraded, "performance"),
        F.when(F.isnotnull("spend_deviation") & ~spend_is_cause, "spend"),
        F.when(F.isnotnull("traffic_deviation") & ~traffic_is_cause, "traffic"),
    ]
    return episodes.select(
        "site_id",
        "start_date",
        "end_date",
        "day_count",
        "shortfall",
        F.coalesce(*causes, fallback_cause).alias("root_cause"),
        F.concat_ws(" -> ", *causes, F.lit("revenue")).alias("cause_chain"),
        F.concat_ws(",", *ruled_out).alias("ruled_out"),
        F.when(change_is_cause, F.col("change_id")).alias("change_id"),
        "revenue_deviation",
        "traffic_deviation",
        "performance_deviation",
        "spend_deviation",
        "customer_deviation",
        F.col("date").alias("onset_date"),
    )
