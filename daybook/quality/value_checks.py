"""Plausibility checks for values that parse as numbers and therefore pass cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import DAILY_METRICS
from daybook.operators.readings import filter_dated_values
from daybook.operators.reshape import pivot_metrics

# Each rule is a SQL predicate over one site's metrics for one day. A match is a violation.
IMPLAUSIBLE_VALUE_RULES = {
    **{f"negative_{metric}": f"{metric} < 0" for metric in DAILY_METRICS},
    "error_rate_above_100": "error_rate_pct > 100",
    "more_visitors_than_visits": "traffic_unique_visitors > traffic_visits",
    "more_orders_than_visits": "orders > traffic_visits",
    "revenue_without_orders": "revenue > 0 AND orders = 0",
}


def find_rule_violations(
    readings: DataFrame, rules: Mapping[str, str] = IMPLAUSIBLE_VALUE_RULES
) -> DataFrame:
    """Return the number of days in violation and the first and last date, per site and rule.

    Imputed values are excluded; otherwise a missing order count would look like zero orders.
    """
    violations = F.array(
        *[F.when(F.expr(condition), name) for name, condition in rules.items()]
    )
    return (
        pivot_metrics(filter_dated_values(readings), DAILY_METRICS)
        .select("site_id", "date", F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
        .groupBy("site_id", "rule")
        .agg(
            F.count("*").alias("day_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
