"""Candidate buckets for a set similarity join, using the Chosen Path algorithm.

Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. Each branch of a
tree node samples a few sketch positions and partitions the node's sets by their tokens at those
positions. Nodes are split recursively until they are small or their sets are too similar to
separate. The root has one branch per run, and the target recall determines the number of runs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.joins import (
    salted_left_join,
    split_by_bitmap_filter,
    with_group_aggregates,
)
from daybook.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from daybook.sources.workspace import materialize

# Target probability that a pair at the threshold survives a branch. Determines tokens_per_branch.
_BRANCH_SURVIVAL_PROB = 0.4
_MAX_TOKENS_PER_BRANCH = 8
_MAX_RUNS = 200
# Split a node only if its children's total pair count is at most this fraction of its own.
_MAX_SPLIT_PAIR_RATIO = 0.5


@dataclass(frozen=True)
class ChosenPaths:
    """Chosen Path bucketing. A pair with similarity ``threshold`` shares a leaf with probability at
    least ``recall``, regardless of tree depth. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must be between 0 and 1")

    @property
    def tokens_per_branch(self) -> int:
        lengths = range(1, _MAX_TOKENS_PER_BRANCH + 1)
        return max(
            (n for n in lengths if self.threshold**n >= _BRANCH_SURVIVAL_PROB),
            default=1,
        )

    @property
    def branches(self) -> int:
        """Branching factor at which a pair at the threshold is expected to share three children."""
        return math.ceil(3 / self.threshold**self.tokens_per_branch)

    @property
    def runs(self) -> int:
        """Minimum number of runs for the target recall, accounting for sketch sampling error."""
        n_tokens = SKETCH_TOKENS
        matches = np.arange(SKETCH_TOKENS + 1)
        binomials = np.array([float(math.comb(n_tokens, n)) for n in matches])
        pmf = (
            binomials
            * self.threshold**matches
            * (1 - self.threshold) ** (n_tokens - matches)
        )
        collision_prob = (matches / n_tokens) ** self.tokens_per_branch
        # Every split at least halves the pair count, which bounds the tree depth.
        survival_prob = collision_prob
        for _ in range(128):
            survival_prob = collision_prob * (1 - (1 - survival_prob) ** self.branches)
        for runs in range(1, _MAX_RUNS + 1):
            if pmf @ (1 - survival_prob) ** runs <= 1 - self.recall:
                return runs
        raise ValueError(f"a recall of {self.recall} is out of reach at this threshold")

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Return ``(node, bucket)`` rows for a materialized table of ``node`` and ``sketch``."""
        return _merge_overlapping(self._leaves(sketches.select("node", "sketch")))

    def _leaves(self, sketches: DataFrame) -> DataFrame:
        """Return a ``(node, path, size)`` row for each member of each non-singleton leaf."""
        level = self._children(
            sketches.withColumn("path", F.lit(self.seed).cast("bigint")), self.runs
        )
        leaves, is_large = [], F.col("size") > self.leaf_size
        while not (large := level.filter(is_large)).isEmpty():
            members = materialize(large.join(sketches, "node"), "members")
            sparse = materialize(self._sparse_nodes(members), "sparse")
            if sparse.isEmpty():
                break
            # Both sides of these joins are materialized, so Spark can use their sizes to
            # broadcast them or split skewed partitions.
            children = self._children(
                members.join(sparse, "path", "left_semi"), self.branches
            )
            to_split = materialize(_select_nodes_to_split(sparse, children), "split")
            leaves += [
                level.filter(~is_large),
                large.join(to_split, "path", "left_anti"),
            ]
            level = materialize(
                children.join(to_split.toDF("origin"), "origin", "left_semi"), "level"
            )
        parts = (part.select("node", "path", "size") for part in [*leaves, level])
        return reduce(DataFrame.union, parts)

    def _sparse_nodes(self, members: DataFrame) -> DataFrame:
        """Return ``path`` and ``size`` of nodes where a trial branch prunes enough pairs."""
        trial = (
            self._follow(members, F.lit(0)).groupBy("origin", "size", "path").count()
        )
        pair_ratio = F.expr("sum(count / size * (count - 1) / (size - 1)) AS together")
        nodes = trial.groupBy(F.col("origin").alias("path"), "size").agg(pair_ratio)
        return nodes.filter(
            self.branches * F.col("together") <= _MAX_SPLIT_PAIR_RATIO
        ).drop("together")

    def _follow(self, members: DataFrame, branch: Column) -> DataFrame:
        """Hash each set's sampled tokens to a child ``path``, keeping the parent as ``origin``."""
        df = members.withColumn("origin", F.col("path")).withColumn("branch", branch)
        df = df.withColumn("path", F.xxhash64("origin", "branch"))
        token_pos = (F.pmod("path", F.lit(SKETCH_TOKENS)) * TOKEN_BYTES + 1).cast("int")
        next_path = F.xxhash64("path", F.substring("sketch", token_pos, TOKEN_BYTES))
        for _ in range(self.tokens_per_branch):
            df = df.withColumn("path", next_path)
        return df

    def _children(self, members: DataFrame, n_branches: int) -> DataFrame:
        """Assign each set to one child per branch and drop singleton children."""
        branch_ids = F.explode(F.sequence(F.lit(1), F.lit(n_branches)))
        df = self._follow(members, branch_ids).select("node", "origin", "path")
        df, _ = split_by_bitmap_filter(
            df, df.groupBy("path").count().filter("count > 1"), "path"
        )
        with_sizes = with_group_aggregates(
            df, ["path"], salt_by="node", size=F.count("*")
        )
        return materialize(with_sizes.filter("size > 1"), "paths")


def _select_nodes_to_split(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Return the ``path`` of nodes whose actual child-to-parent pair ratio is within the limit."""
    ordered_pair_count = F.sum(F.col("size").cast("double") - 1).alias("partners")
    child_pairs = children.groupBy(F.col("origin").alias("path")).agg(
        ordered_pair_count
    )
    pair_ratio = F.expr("coalesce(partners, 0) / size / (size - 1)")
    return (
        nodes.join(child_pairs, "path", "left")
        .filter(pair_ratio <= _MAX_SPLIT_PAIR_RATIO)
        .select("path")
    )


def _merge_overlapping(leaves: DataFrame) -> DataFrame:
    """Merge heavily overlapping leaves from different runs without losing candidate pairs.

    A set's ``home`` is the largest leaf containing it. If a majority of a leaf's sets have the same
    ``home``, the leaf is merged into that bucket, so a group of near-duplicates is compared once
    rather than once per run.
    """
    with_largest_leaf = (
        leaves.groupBy("node")
        .agg(F.collect_list(F.struct("size", "path")).alias("leaves"))
        .select("node", F.array_max("leaves")["path"].alias("home"), F.inline("leaves"))
    )
    merge_targets = (
        with_largest_leaf.groupBy("path", "size", "home")
        .count()
        .filter("2 * count > size")
    )
    members = salted_left_join(
        leaves, merge_targets.select("path", "home"), "path", salt_by="node"
    )
    return members.select("node", F.coalesce("home", "path").alias("bucket")).distinct()
