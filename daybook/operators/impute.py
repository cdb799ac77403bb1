"""Flag and impute missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.feeds import Fill, Statistic


def missing_flag_name(column: str) -> str:
    return f"{column}_was_missing"


def flag_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_was_missing`` flags to distinguish imputed values from reported ones."""
    return df.withColumns({missing_flag_name(name): F.isnull(name) for name in columns})


def restore_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reset values flagged as imputed to null."""
    return df.withColumns(
        {c: F.when(~F.col(missing_flag_name(c)), F.col(c)) for c in columns}
    )


def fill_missing(
    df: DataFrame, fill_rules: Mapping[str, Fill], within: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with a constant or the column mean. Nulls remain if there is nothing to average.

    Means are computed per ``within`` group, and each group must be small, e.g. one site's daily
    rows. Without groups, the global mean is aggregated in parallel by a scalar subquery, since an
    unpartitioned window would send all rows to one task.
    """

    def build_fill_expr(name: str, rule: Fill) -> Column:
        if rule is not Statistic.MEAN:
            return F.lit(rule)
        if within:
            return F.avg(name).over(Window.partitionBy(*within))
        return df.select(F.avg(name)).scalar()

    return df.withColumns(
        {
            name: F.coalesce(name, build_fill_expr(name, rule))
            for name, rule in fill_rules.items()
        }
    )
