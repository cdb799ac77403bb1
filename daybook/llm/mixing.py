"""Sample sources to target mixture weights using hash thresholds.

Each document has a deterministic position, the hash of its id. A source contributes its full epochs
first, then one extra copy of each document whose position is below a threshold. The threshold is
computed from histograms of tokens per hash bucket, refining only the bucket at the budget boundary,
so documents are never sorted. Positions don't depend on the budget, so a larger mix is a superset
of every smaller one.

Per-source tables are materialized before they are joined to documents. This gives Spark their size,
so it can broadcast them when they are small and otherwise split a hot source with a skew join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.texts import word_count
from daybook.operators.numbering import number_rows
from daybook.sources.workspace import materialize

_POSITION_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` holds ``source_size``, ``target``, ``epochs`` and ``threshold``
    for each ``share`` and ``source``."""

    sources: DataFrame
    seed: int

    def assign(self, docs: DataFrame, share: float) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``, the number of times each row is sampled.

        Existing columns with these names are overwritten; all others pass through. Rows with the
        same ``doc_id``, including null, get the same number of copies. Unknown sources get none.
        """
        plan = self.sources.filter(F.col("share") == share).alias("plan")
        has_extra_copy = F.coalesce(
            _hash_position(self.seed) < F.col("plan.threshold"), F.lit(False)
        )
        new_columns = {
            "source_size": F.col("plan.source_size"),
            "target": F.col("plan.target"),
            "copies": F.coalesce("plan.epochs", F.lit(0)) + has_extra_copy.cast("int"),
        }
        join_condition = F.col("docs.source").eqNullSafe(F.col("plan.source"))
        joined = (
            docs.drop(*new_columns).alias("docs").join(plan, join_condition, "left")
        )
        return joined.select(
            "docs.*", *(value.alias(name) for name, value in new_columns.items())
        )

    def take(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the mix: each row, unchanged, repeated the number of times given by ``assign``."""
        assigned = self.assign(
            docs.select("doc_id", "source", F.struct("*").alias("row")), share
        )
        return assigned.select(F.inline(F.array_repeat("row", "copies")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize a table of ``doc_id``, ``source`` and ``size``, the full text's word count."""
    source = F.col("source").cast("string")
    size = word_count(F.col("text"))
    return materialize(
        docs.select("doc_id", source.alias("source"), size.alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""
    sources = number_rows(sizes.select("source").distinct(), ["source"], "place")
    weight = F.get(
        F.lit([float(w) for w in pattern]), (F.col("place") % len(pattern)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    shares: Sequence[float],
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix for each of ``shares``, a token budget given as a multiple of the total size.

    ``sizes`` has the format of ``document_sizes``: null and empty texts have size 0 and duplicate
    rows all count. ``weights`` has one ``weight`` per ``source``. Null is a valid source, and a
    source without a weight is not sampled. Targets are capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources by weight. Each source's sampled
    size is within half a document of its target. Empty input produces an empty plan.
    """
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct(F.col("source").cast("string").alias("source")).alias("key")
    size = F.coalesce("size", F.lit(0)).alias("size")
    hashed_docs = sizes.select(key, size, _hash_position(seed).alias("position"))
    totals = hashed_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    totals = totals.join(weights.select(key, "weight"), "key", "left").withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "limit": F.col("source_size") * max_epochs,
        }
    )
    totals = materialize(totals, "sources")

    targets = reduce(
        DataFrame.union, (_allocate_targets(totals, share) for share in set(shares))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = targets.withColumn("epochs", epochs)
    budgets = targets.select(
        "share", "key", F.expr("target - epochs * source_size AS budget")
    )
    plan = targets.join(
        _find_thresholds(hashed_docs, budgets.filter("budget > 0")),
        ["share", "key"],
        "left",
    )
    columns = ["share", "key.source", "source_size", "target", "epochs", "threshold"]
    return MixPlan(materialize(plan.select(columns), "mix"), seed)


def _hash_position(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - _POSITION_BITS)


def _allocate_targets(totals: DataFrame, share: float) -> DataFrame:
    """Allocate by water-filling: raise the tokens per unit weight until no more sources are capped."""
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= F.col("limit")
        capped_tokens = F.sum(F.when(is_capped, F.col("limit")).otherwise(0))
        remaining_tokens = share * F.sum("source_size") - capped_tokens
        remaining_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_tokens_per_weight = totals.agg(
            F.try_divide(remaining_tokens, remaining_weight)
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            target = F.least(F.col("weight") * tokens_per_weight, "limit")
            return totals.withColumns({"share": F.lit(float(share)), "target": target})
        tokens_per_weight = next_tokens_per_weight


def _find_thresholds(hashed_docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each budget, find the hash threshold that brings the source's sampled size closest to it."""
    resolved = []
    unresolved = budgets.withColumn("bucket", F.lit(0).cast("bigint"))
    for shift in range(_POSITION_BITS, 0, -_BUCKET_BITS):
        candidates = hashed_docs.filter("size > 0").withColumn(
            "bucket", F.shiftright("position", shift)
        )
        if resolved:
            candidates = candidates.join(unresolved, ["key", "bucket"], "left_semi")
        boundary = materialize(
            _refine_boundary_buckets(candidates, unresolved, shift - _BUCKET_BITS),
            "boundary",
        )
        round_up = (2 * F.col("budget") >= F.col("tokens")).cast("bigint")
        threshold = (F.col("lowest") + round_up).alias("threshold")
        resolved.append(
            boundary.filter("lowest = highest").select("share", "key", threshold)
        )
        unresolved = boundary.filter("lowest < highest").select(
            "share", "key", "budget", "bucket"
        )
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved)


def _refine_boundary_buckets(
    candidates: DataFrame, budgets: DataFrame, shift: int
) -> DataFrame:
    """Split each budget's bucket; return the sub-bucket that exhausts it and the remaining budget."""
    histogram = candidates.groupBy(
        "key", "bucket", F.shiftright("position", shift).alias("part")
    ).agg(
        F.sum("size").alias("tokens"),
        F.min("position").alias("lowest"),
        F.max("position").alias("highest"),
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("key", "bucket").orderBy("part")
    )
    return (
        histogram.withColumn("before", cumulative_tokens - F.col("tokens"))
        .join(budgets, ["key", "bucket"])
        .filter("before <= budget AND budget < before + tokens")
        .withColumns(
            {"budget": F.col("budget") - F.col("before"), "bucket": F.col("part")}
        )
        .drop("before", "part")
    )
