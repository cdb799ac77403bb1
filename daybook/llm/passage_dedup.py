"""Remove passages that already occur in an earlier document, using suffix arrays.

A *window* is the substring of length ``min_bytes`` at a given offset in a document. Comparing all
pairs of shards would be quadratic, so shards are merged in buckets of windows instead:

1. Count. Compute each window's anchor and count anchors across the corpus. A window whose anchor
   occurs in only one document can't be a duplicate and is skipped.
2. Sort. Build a suffix array over each shard's remaining windows. Common prefixes identify groups
   of equal windows, which resolves duplicates within the shard and leaves one representative (the
   *leader*) per group.
3. Merge. Shuffle leaders to their anchor's bucket, packing adjacent ones into a single excerpt.
   Each bucket suffix-sorts them in document order and merges each sorted run into the previous
   ones by binary search. A window that is already present is a duplicate.
4. Cut. Shuffle the duplicates back to their documents and remove them.

Hashes are used only for partitioning; matches are always confirmed by comparing bytes. Each shard
emits a passage once, however often it occurs. To avoid skew, windows that share a very common
anchor are partitioned by the hash of all their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.anchors import find_anchor_runs, window_hashes
from daybook.llm.arrays import (
    bounded_slices,
    changes,
    dense_ids,
    group_minimum,
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from daybook.llm.bundles import Bundle, store_bundles
from daybook.llm.suffix_array import sort_windows
from daybook.llm.texts import TextBatch

_UNIQUE, _SHARED, _COMMON = range(3)
# Each bucket is merged in this many sequential parts to limit the sorted windows held in memory.
_NUM_PARTS = 8
# Sentinel source offset for windows that are already confirmed as duplicates.
_CONFIRMED = -1

_COUNTS_SCHEMA = "bucket bigint, tags array<int>, counts array<smallint>, bundle bigint"
_STATES_SCHEMA = "bundle bigint, bucket bigint, states array<tinyint>"
_REPEATS_SCHEMA = (
    "bundle bigint, starts array<int>, sizes array<int>, sources array<int>"
)
_EXCERPTS_SCHEMA = f"{_REPEATS_SCHEMA}, bucket bigint, ids array<bigint>, parts array<tinyint>, data binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partition sizes, in bytes of text. None of these settings affect results.

    An anchor in more than ``common_anchor_docs`` documents is not used to partition its windows.
    """

    bundle_bytes: int = 8 << 20
    shard_bytes: int = 1 << 18
    bucket_bytes: int = 16 << 20
    merge_bytes: int = 1 << 18
    common_anchor_docs: int = 8_000


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    For every row, returns ``doc_id``, ``n_bytes``, the removed ``spans`` as end-exclusive byte
    offsets, and the ``kept`` bytes. A span may split a multi-byte character. Matching uses the full
    original text, regardless of length and before any removal, and never crosses documents. Null
    text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated
    against each other, and null ids sort last. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    bundles = store_bundles(docs, sharding.bundle_bytes)
    total_bytes = bundles.agg(F.sum("n_bytes")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    job = _PassageSearch(
        min_bytes, max(total_bytes // sharding.bucket_bytes, parallelism), sharding
    )

    by_bundle = bundles.groupBy("bundle")
    anchor_counts = bundles.mapInArrow(job.tally, _COUNTS_SCHEMA).groupBy("bucket")
    states = anchor_counts.applyInArrow(
        lambda rows: job.count(rows), _STATES_SCHEMA
    ).groupBy("bundle")
    excerpts = by_bundle.cogroup(states).applyInArrow(
        lambda a, b: job.sort(a, b), _EXCERPTS_SCHEMA
    )
    duplicates = excerpts.groupBy("bucket").applyInArrow(
        lambda rows: job.merge(rows), _REPEATS_SCHEMA
    )
    cogrouped = by_bundle.cogroup(duplicates.groupBy("bundle"))
    return cogrouped.applyInArrow(lambda a, b: job.cut(a, b), _RESULT_SCHEMA)


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of passage deduplication.

    Windows are run-length encoded as ``sizes`` consecutive windows from bundle offset ``starts``.
    A run in a repeats table is either ``_CONFIRMED`` or inherits the duplicate status of the run at
    its source offset, its first occurrence in the same document.
    """

    width: int
    n_buckets: int
    sharding: ShardingConfig

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each bundle's distinct anchors and their document frequencies, grouped by bucket."""
        for bundle in (
            Bundle.of(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ):
            starts, _, anchors = find_anchor_runs(bundle.texts, self.width)
            addresses, anchor_ids = np.unique(
                self._addresses(anchors), return_inverse=True
            )
            occurrences = np.sort(anchor_ids << 32 | bundle.document_at(starts))
            counts = (
                np.bincount(occurrences[changes(occurrences)] >> 32)
                .clip(max=2**15 - 1)
                .astype(np.int16)
            )
            columns = _group_into_lists(
                "bucket",
                addresses >> 32,
                tags=addresses.astype(np.int32),
                counts=counts,
            )
            yield pa.record_batch(
                columns | {"bundle": np.full(len(columns["bucket"]), bundle.number)}
            )

    def count(self, anchor_counts: pa.Table) -> pa.Table:
        """Sum a bucket's partial counts and return the corpus-wide state of each row's anchors."""
        tags, sizes = flatten_list_array(anchor_counts["tags"])
        anchor_ids = dense_ids(tags)
        totals = np.bincount(anchor_ids, flatten_list_array(anchor_counts["counts"])[0])
        states = np.digitize(totals, [1, self.sharding.common_anchor_docs], right=True)
        state_lists = to_list_array(
            sizes_to_offsets(sizes), states.astype(np.int8)[anchor_ids]
        )
        return anchor_counts.select(["bundle", "bucket"]).append_column(
            "states", state_lists
        )

    def sort(self, bundle_row: pa.Table, anchor_states: pa.Table) -> pa.Table:
        """Return the duplicates within each shard of a bundle, and its leaders as excerpts by bucket."""
        bundle = Bundle.of(bundle_row)
        starts, sizes, anchors = find_anchor_runs(bundle.texts, self.width)
        _, anchor_ids = np.unique(self._addresses(anchors), return_inverse=True)
        states = flatten_list_array(anchor_states.sort_by("bucket")["states"])[0][
            anchor_ids
        ]
        candidates = [
            column[states != _UNIQUE] for column in (starts, sizes, anchors, states)
        ]

        run_offsets = sizes_to_offsets(self._extents(*candidates[:2]))
        shards = list(bounded_slices(run_offsets, self.sharding.shard_bytes)) or [
            slice(0, 0)
        ]
        shard_results = [
            self._sort_shard(bundle, *(c[shard] for c in candidates))
            for shard in shards
        ]
        duplicates, leaders = (
            np.concatenate(parts, axis=1) for parts in zip(*shard_results, strict=True)
        )
        local_duplicates = _repeats_table(
            np.full(duplicates.shape[1], bundle.number), *duplicates
        )
        # Pass shard-local duplicates through an arbitrary bucket to avoid materializing this output.
        bucket = np.full(len(local_duplicates), hash((bundle.number,)) % self.n_buckets)
        tables = [
            local_duplicates.append_column("bucket", [bucket]),
            self._excerpts(bundle, leaders),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def merge(self, rows: pa.Table) -> pa.Table:
        """Find the duplicates among one bucket's excerpts from all shards."""
        excerpt_rows = rows.filter(rows["data"].is_valid())
        (starts, excerpts_per_row), (sizes, _), (ids, _), (parts, _) = (
            flatten_list_array(excerpt_rows[name])
            for name in ("starts", "sizes", "ids", "parts")
        )
        bundle_ids = np.repeat(excerpt_rows["bundle"].to_numpy(), excerpts_per_row)
        data = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                excerpt_rows["data"].to_pylist(),
            )
        )
        excerpts = TextBatch(
            np.frombuffer(data, np.uint8), sizes_to_offsets(sizes + self.width - 1)
        )

        # Among identical excerpts, only the earliest needs sorting; the rest are full duplicates.
        content_ids = dense_ids(excerpts.as_arrow())
        is_later_copy = ids > group_minimum(ids, content_ids)[content_ids]
        duplicates = [np.stack([bundle_ids, starts, sizes])[:, is_later_copy]]
        for part in range(_NUM_PARTS):
            candidates = np.flatnonzero(~is_later_copy & (parts == part))
            candidates = candidates[self._may_overlap(excerpts.take(candidates))]
            candidates = candidates[np.argsort(ids[candidates])]
            is_duplicate = self._seen_earlier(
                excerpts.take(candidates), ids[candidates]
            )
            offsets = concat_ranges(starts[candidates], sizes[candidates])[is_duplicate]
            window_bundle_ids = np.repeat(bundle_ids[candidates], sizes[candidates])[
                is_duplicate
            ]
            run_starts, run_sizes = _find_consecutive_runs(offsets, window_bundle_ids)
            duplicates.append(
                np.stack(
                    [window_bundle_ids[run_starts], offsets[run_starts], run_sizes]
                )
            )
        duplicates = np.concatenate(duplicates, axis=1)
        merged = _repeats_table(
            *duplicates[:, np.argsort(duplicates[0])],
            np.full(duplicates.shape[1], _CONFIRMED),
        )
        local_duplicates = rows.filter(rows["data"].is_null()).select(
            merged.column_names
        )
        return pa.concat_tables([merged, local_duplicates.cast(merged.schema)])

    def cut(self, bundle_row: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from a bundle's documents."""
        bundle = Bundle.of(bundle_row)
        texts = bundle.texts
        is_duplicate = np.zeros(len(texts.data), bool)
        duplicate_runs = np.stack(
            [
                flatten_list_array(duplicates[n])[0]
                for n in ("starts", "sizes", "sources")
            ]
        )
        for offsets, _ in self._windows(
            duplicate_runs[:, duplicate_runs[2] == _CONFIRMED]
        ):
            is_duplicate[offsets] = True
        for offsets, source_offsets in self._windows(
            duplicate_runs[:, duplicate_runs[2] != _CONFIRMED]
        ):
            is_duplicate[offsets] = is_duplicate[source_offsets]

        run_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = run_bounds[::2]
        ends = run_bounds[1::2] + self.width - 1
        doc_indices = bundle.document_at(starts)
        is_new_span = changes(doc_indices) | (starts > np.roll(ends, 1))
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_indices = doc_indices[is_new_span]

        span_bounds = np.column_stack([starts, ends]).ravel()
        segment_sizes = np.diff(span_bounds, prepend=0, append=len(texts.data))
        kept_bytes = texts.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        doc_starts = texts.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_texts = TextBatch(
            kept_bytes, texts.offsets - sizes_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": bundle.doc_ids,
                "n_bytes": texts.sizes,
                "spans": to_list_array(span_offsets, spans),
                "kept": kept_texts.as_arrow().cast(pa.binary()),
            }
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each hash's bucket into the high 32 bits and its tag within that bucket into the low 32."""
        return ((hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _extents(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the byte length of each run of windows, truncated at the start of the next run."""
        return np.minimum(sizes + self.width - 1, np.diff(starts, append=2**62))

    def _windows(
        self, duplicate_runs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand duplicate runs into window offsets and source offsets, in shard-sized chunks."""
        for chunk in bounded_slices(
            sizes_to_offsets(duplicate_runs[1]), self.sharding.shard_bytes
        ):
            starts, sizes, sources = duplicate_runs[:, chunk]
            yield concat_ranges(starts, sizes), concat_ranges(sources, sizes)

    def _sort_shard(
        self,
        bundle: Bundle,
        starts: np.ndarray,
        sizes: np.ndarray,
        anchors: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return duplicate runs (start, size, source) and leader runs (start, size, address)."""
        extents = self._extents(starts, sizes)
        data = bundle.texts.data[concat_ranges(starts, extents)]
        shard_offsets = concat_ranges(sizes_to_offsets(extents)[:-1], sizes)
        offsets = concat_ranges(starts, sizes)
        order, is_first = sort_windows(data, shard_offsets, self.width)
        group_ids = np.cumsum(is_first) - 1
        leader_indices = np.empty_like(order)
        leader_indices[order] = group_minimum(order, group_ids)[group_ids]
        is_leader = leader_indices == np.arange(len(leader_indices))

        ids = np.repeat(bundle.id_at(starts), sizes)
        dup_offsets = offsets[~is_leader]
        sources = offsets[leader_indices[~is_leader]]
        is_confirmed = ids[leader_indices[~is_leader]] < ids[~is_leader]
        run_starts, run_sizes = _find_consecutive_runs(
            dup_offsets, np.where(is_confirmed, 0, dup_offsets - sources)
        )
        duplicates = np.stack(
            [
                dup_offsets[run_starts],
                run_sizes,
                np.where(is_confirmed, _CONFIRMED, sources)[run_starts],
            ]
        )

        hashes = np.repeat(anchors, sizes)
        skewed_leaders = np.flatnonzero(is_leader & np.repeat(states == _COMMON, sizes))
        hashes[skewed_leaders] = window_hashes(
            data, shard_offsets[skewed_leaders], self.width
        )
        offsets = offsets[is_leader]
        hashes = hashes[is_leader]
        run_starts, run_sizes = _find_consecutive_runs(offsets, hashes)
        return duplicates, np.stack(
            [offsets[run_starts], run_sizes, self._addresses(hashes[run_starts])]
        )

    def _excerpts(self, bundle: Bundle, leaders: np.ndarray) -> pa.Table:
        leaders = np.vstack([leaders, bundle.id_at(leaders[0])])
        starts, sizes, addresses, ids = leaders[
            :, np.argsort(leaders[2] >> 32, kind="stable")
        ]
        columns = _group_into_lists(
            "bucket",
            addresses >> 32,
            starts=starts.astype(np.int32),
            sizes=sizes.astype(np.int32),
            ids=ids,
            parts=(addresses % _NUM_PARTS).astype(np.int8),
        )
        text = bundle.texts.data.tobytes()
        compress = zstandard.ZstdCompressor(level=1).compress
        ends = starts + sizes + self.width - 1
        compressed = []
        for bucket_slice in starmap(
            slice, pairwise(columns["starts"].offsets.to_pylist())
        ):
            spans = zip(
                starts[bucket_slice].tolist(), ends[bucket_slice].tolist(), strict=True
            )
            compressed.append(
                compress(b"".join([text[start:end] for start, end in spans]))
            )
        bundle_ids = np.full(len(compressed), bundle.number)
        return pa.table(
            columns | {"data": pa.array(compressed, pa.binary()), "bundle": bundle_ids}
        )

    def _may_overlap(self, excerpts: TextBatch) -> np.ndarray:
        """Return a mask of excerpts with at least one window whose hash matches another window's."""
        sizes = excerpts.sizes - self.width + 1
        hashes = window_hashes(
            excerpts.data, concat_ranges(excerpts.offsets[:-1], sizes), self.width
        )
        index_bits = len(excerpts).bit_length()
        keys = np.sort(hashes.view(np.int64) << index_bits | segment_ids(sizes))
        is_first = changes(keys >> index_bits)
        excerpt_indices = keys[~(is_first & np.roll(is_first, -1))] & (
            (1 << index_bits) - 1
        )
        return np.bincount(excerpt_indices, minlength=len(excerpts)) > 0

    def _seen_earlier(self, excerpts: TextBatch, ids: np.ndarray) -> np.ndarray:
        """Flag windows that also occur under a smaller document id. Excerpts must be sorted by id."""
        merged = np.zeros(0, f"S{self.width}")
        first_ids = np.zeros(0, np.int64)
        duplicate_masks = [np.zeros(0, bool)]
        for chunk in bounded_slices(excerpts.offsets, self.sharding.merge_bytes):
            shard = excerpts[chunk]
            sizes = shard.sizes - self.width + 1
            starts = concat_ranges(shard.offsets[:-1], sizes)
            window_doc_ids = np.repeat(ids[chunk], sizes)
            order, is_first = sort_windows(shard.data, starts, self.width)
            group_ids = np.empty(len(order), np.int64)
            group_ids[order] = np.cumsum(is_first) - 1
            min_doc_ids = group_minimum(window_doc_ids, group_ids)
            windows = sliding_window_view(shard.data, self.width)[
                starts[order[is_first]]
            ]
            windows = windows.view(merged.dtype).ravel()

            positions = np.searchsorted(merged, windows)
            is_seen = positions < len(merged)
            is_seen[is_seen] = merged[positions[is_seen]] == windows[is_seen]
            min_doc_ids[is_seen] = first_ids[positions[is_seen]]
            duplicate_masks.append(min_doc_ids[group_ids] < window_doc_ids)
            if chunk.stop < len(excerpts):
                merged = np.insert(merged, positions[~is_seen], windows[~is_seen])
                first_ids = np.insert(
                    first_ids, positions[~is_seen], min_doc_ids[~is_seen]
                )
        return np.concatenate(duplicate_masks)


def _find_consecutive_runs(
    offsets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive offsets with the same key."""
    return runs(changes(offsets - np.arange(len(offsets))) | changes(keys))


def _group_into_lists(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Group each run of equal keys into one row, collecting each column's values into a list."""
    run_starts, sizes = runs(changes(keys))
    return {key_name: keys[run_starts]} | {
        n: to_list_array(sizes_to_offsets(sizes), v) for n, v in columns.items()
    }


def _repeats_table(bundle_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    starts, sizes, sources = (column.astype(np.int32) for column in columns)
    return pa.table(
        _group_into_lists(
            "bundle", bundle_ids, starts=starts, sizes=sizes, sources=sources
        )
    )
