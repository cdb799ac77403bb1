"""Executor-side functions that list and read a directory mounted on every executor.

This module is pickled by value and shipped with the tasks, so it imports nothing from the package.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle

_BATCH_BYTES = 4 << 20
# The names that Spark's readers skip, and the characters that they escape in a path.
_HIDDEN_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x1f\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')


def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each directory ``path`` into its child paths. File paths pass through unchanged."""
    for path in _iter_paths(batches):
        entry_paths = _children(path) if os.path.isdir(path) else [path]
        yield pa.record_batch({"path": pa.array(entry_paths, pa.string())})


def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the URI-escaped ``path`` and the ``content`` of every file at or under each path."""
    rows, batch_bytes = [], 0
    for path in _files(_iter_paths(batches)):
        with open(path, "rb", buffering=0) as file:
            content = file.read()
        rows.append(
            {
                "path": _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path),
                "content": content,
            }
        )
        batch_bytes += len(path) + len(content)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch["path"].to_pylist()


def _children(folder: str) -> list[str]:
    return [
        os.path.join(folder, name)
        for name in os.listdir(folder)
        if not _HIDDEN_NAME_PATTERN.search(name)
    ]


def _files(paths: Iterable[str]) -> Iterator[str]:
    for path in paths:
        if os.path.isdir(path):
            yield from _files(_children(path))
        elif os.path.isfile(path):
            yield path


cloudpickle.register_pickle_by_value(sys.modules[__name__])
