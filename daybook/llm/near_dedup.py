"""Cluster near-duplicate documents with a Jaccard similarity self-join on word shingles.

Documents with identical words collapse into one node. The chosen-path method assigns nodes to
buckets, and every pair within a bucket is compared exactly. Large buckets are split into blocks,
and each task compares one pair of blocks (a tile). Tasks return link counts and one edge per node
instead of the matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import flatten_list_array, segment_ids
from daybook.llm.chosen_path import ChosenPaths
from daybook.llm.components import connected_components
from daybook.llm.joins import (
    salted_left_join,
    split_by_bitmap_filter,
    with_group_aggregates,
)
from daybook.llm.shingles import intersection_sizes, shingle_sets, sketch
from daybook.llm.texts import TextBatch, sanitize_text
from daybook.sources.workspace import materialize


@dataclass(frozen=True)
class BlockConfig:
    """Approximate size limits for one block of a bucket. These don't affect results."""

    nodes: int = 1_000
    shingles: int = 500_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    paths: ChosenPaths = ChosenPaths(),
    block_config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and link count (``n_links``).

    Two documents are linked if the Jaccard similarity of their full-text shingles is at least
    ``paths.threshold``. There are no false positives, and ``paths.recall`` bounds the probability
    of missing a link. A cluster is a connected component, identified by its smallest ``doc_id``.
    Texts shorter than a shingle link only to texts with identical words; null, empty and blank
    texts link to each other. Rows are deduplicated by ``doc_id``, keeping the text with the smallest
    hash. Rows with a null id are dropped, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text(F.col("text")).alias("text")
    )
    docs = docs.filter("doc_id IS NOT NULL")
    sketches = _per_document(docs, sketch(docs.text, shingle_words, paths.seed))
    sketches = materialize(sketches, "sketches")
    nodes = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles"),
        F.max("sketch").alias("sketch"),
    )
    nodes = materialize(nodes, "nodes")

    members = paths.buckets(nodes).join(
        nodes.select("node", "copies", "n_shingles"), "node"
    )
    tiles = _build_tiles(docs, materialize(members, "buckets"), block_config)
    links = materialize(_find_links(tiles, shingle_words, paths.threshold), "links")
    clusters = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .filter("copies > 1 OR links > 0")
        .join(
            connected_components(links.filter("parent < node").drop("links")),
            "node",
            "left",
        )
        .select(
            "digest",
            F.coalesce("root", "node").alias("class_id"),
            F.expr("copies - 1 + coalesce(links, 0) AS n_links"),
        )
    )
    result = salted_left_join(
        sketches.select("doc_id", "digest"), clusters, "digest", salt_by="doc_id"
    )
    return result.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Return, unchanged, the rows with each cluster's smallest ``doc_id`` or with a null id."""
    duplicates = find_near_duplicates(docs, shingle_words, paths).filter(
        "doc_id != class_id"
    )
    duplicates = materialize(duplicates.select("doc_id"), "near-copies")
    candidates, unaffected = split_by_bitmap_filter(docs, duplicates, "doc_id")
    return unaffected.unionByName(candidates.join(duplicates, "doc_id", "left_anti"))


def _per_document(docs: DataFrame, record: Column) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the smallest text hash, and expand the ``record`` struct."""
    records = docs.select(
        "doc_id", record.alias("record"), F.xxhash64("text").alias("choice")
    )
    deduplicated = records.groupBy("doc_id").agg(
        F.min_by("record", "choice").alias("record")
    )
    return deduplicated.select("doc_id", "record.*")


def _build_tiles(
    docs: DataFrame, members: DataFrame, block_config: BlockConfig
) -> DataFrame:
    """Join each bucket member to its text and replicate it to every tile that includes its block."""
    load_factor = F.greatest(
        F.count("*") / block_config.nodes, F.sum("n_shingles") / block_config.shingles
    )
    n_blocks = F.least(F.ceil(load_factor), F.count("*"))
    nodes = (
        with_group_aggregates(members, ["bucket"], salt_by="node", n_blocks=n_blocks)
        .groupBy(F.col("node").alias("doc_id"))
        .agg(
            F.max("copies").alias("copies"),
            F.expr("collect_list((bucket, n_blocks)) AS buckets"),
        )
    )
    candidates, _ = split_by_bitmap_filter(
        docs, members.select(F.col("node").alias("doc_id")), "doc_id"
    )
    return (
        nodes.join(_per_document(candidates, F.struct("text")), "doc_id")
        .select("*", F.inline("buckets"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        .selectExpr(
            "bucket",
            "least(block, other) * n_blocks + greatest(block, other) AS tile",
            "CAST(sign(block - other) AS int) AS side",
            "doc_id AS node",
            "copies",
            "filter(buckets.bucket, each -> each < bucket) AS earlier",
            "text",
        )
    )


def _find_links(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    return tiles.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _compare_tile(tile, shingle_words, threshold),
        "node bigint, links bigint, parent bigint",
    )


def _compare_tile(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Return each linked node with its linked document count and its component's smallest node.

    ``side`` is 0 when a block is compared with itself; otherwise it distinguishes the two blocks.
    To avoid double counting, a pair that also shares an ``earlier`` bucket is counted only there.
    """
    tile = tile.sort_by("side")
    node, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    left = slice(0, int((side <= 0).sum()))
    right = slice(int((side < 0).sum()), len(tile))

    shingles, row_indices = shingle_sets(TextBatch.of(tile["text"]), shingle_words)
    sizes = np.bincount(row_indices)
    intersections = intersection_sizes(shingles, row_indices, len(tile), left, right)
    is_linked = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    earlier_buckets, n_earlier = flatten_list_array(tile["earlier"])
    if len(earlier_buckets):
        is_linked &= (
            intersection_sizes(
                earlier_buckets, segment_ids(n_earlier), len(tile), left, right
            )
            == 0
        )
    src, dst = np.nonzero(np.triu(is_linked, 1) if left == right else is_linked)
    dst += right.start

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    sorted_nodes, rank = np.unique(node, return_inverse=True)
    parent = sorted_nodes[_component_roots(rank[src], rank[dst], len(tile))[rank]]
    return pa.table({"node": node, "links": link_counts, "parent": parent}).filter(
        link_counts > 0
    )


def _component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root
