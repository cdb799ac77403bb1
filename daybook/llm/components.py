"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.joins import salted_left_join
from daybook.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each row of ``edges`` has a ``node`` and a smaller ``parent``. In each iteration, a node keeps
    only its minimum parent and hooks its other parents onto that one; then every edge is shortcut
    to its grandparent (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Each iteration halves path lengths and is materialized, so losing an
    executor recomputes only one iteration.
    """
    while True:
        parent_bounds = edges.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("greatest")
        )
        parent_bounds = materialize(parent_bounds, "parents")
        roots = parent_bounds.drop("greatest")
        non_root_parents = (
            roots.select(F.col("root").alias("node")).distinct().join(roots, "node")
        )
        if non_root_parents.union(
            parent_bounds.filter("root < greatest").drop("greatest")
        ).isEmpty():
            return roots
        source = F.when(F.col("parent") == F.col("root"), F.col("node")).otherwise(
            F.col("parent")
        )
        hooked = salted_left_join(edges, roots, "node", salt_by="parent").select(
            source, "root"
        )
        grandparents = roots.toDF("parent", "above")
        shortcuts = salted_left_join(
            hooked.toDF("node", "parent"), grandparents, "parent", salt_by="node"
        )
        shortcuts = shortcuts.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )
        edges = materialize(shortcuts.distinct(), "edges")
