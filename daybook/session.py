"""Spark session creation, task sizing and concurrent job submission."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary, WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_BYTES_SETTING = "spark.daybook.taskBytes"
_TASK_BYTES = "8m"
# Minimum ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_GROWTH = 2
_FILES_PER_TASK = 64
_ROW_GROUPS_PER_TASK = 2
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_PARTITIONS = 100_000

_session_cache: WeakKeyDictionary[SparkSession, tuple[dict[str, str], SparkSession]] = (
    WeakKeyDictionary()
)
_bounded_sessions: WeakSet[SparkSession] = WeakSet()
_session_cache_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the daybook session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("daybook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    tune_local_session(spark)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_local_session(spark: SparkSession) -> None:
    """Tune a local-mode session's parallelism to the available cores.

    Feed rows compress to about ten bytes, so Spark's defaults assign a million rows to one task
    and leave the other cores idle. Cluster sessions and explicitly configured settings are left
    unchanged. None of these settings affects results.
    """
    if not is_local_mode(spark):
        return
    cores = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_bounded_session(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """Return a session clone that bounds task size, so the task count scales with the input.

    Spark sizes tasks by compressed bytes. A feed row takes five bytes on disk and over a hundred
    in a sort, so a default-sized task needs gigabytes. The clone uses smaller input splits and
    shuffle partitions, with enough shuffle partitions for the largest ``input_bytes`` seen so far;
    AQE coalesces the small ones. All other settings are inherited from ``spark``, which is not
    modified. The clone is cached until those settings change, so generated code is reused.
    """
    with _session_cache_lock:
        session = spark if spark in _bounded_sessions else _get_or_create_clone(spark)
        num_partitions = min(
            _SHUFFLE_GROWTH * input_bytes // max_task_bytes(session), _MAX_PARTITIONS
        )
        default_partitions = session.conf.get("spark.sql.shuffle.partitions")
        if num_partitions > int(
            session.conf.get(_INITIAL_PARTITIONS_SETTING, None) or default_partitions
        ):
            session.conf.set(_INITIAL_PARTITIONS_SETTING, str(num_partitions))
    return session


def with_concurrent_writers(spark: SparkSession) -> SparkSession:
    """Return a session clone whose tasks write to several output partitions concurrently.

    Spark otherwise sorts a task's rows by partition first, even if they all belong to the same one.
    """
    return _clone_session(spark, spark.conf.getAll | _CONCURRENT_WRITER_SETTINGS)


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _get_or_create_clone(spark: SparkSession) -> SparkSession:
    settings = spark.conf.getAll
    cached_settings, clone = _session_cache.get(spark, (None, None))
    if cached_settings != settings:
        clone = _clone_session(spark, settings | _task_limits(spark))
        _session_cache[spark] = settings, clone
        _bounded_sessions.add(clone)
    return clone


def _task_limits(spark: SparkSession) -> dict[str, str]:
    """Return the settings that bound task size, keeping any lower values the session has."""
    scan_bytes = _max_scan_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": scan_bytes,
        "spark.sql.files.openCostInBytes": scan_bytes // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_task_bytes(spark),
        # Spark would otherwise launch a listing task per date partition whenever a table is opened.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": _listing_parallelism(
            spark
        ),
    }
    return {
        name: str(min(_parse_size(spark.conf.get(name)), limit))
        for name, limit in limits.items()
    }


def _listing_parallelism(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum input size per task, in compressed bytes."""
    return _parse_size(spark.conf.get(TASK_BYTES_SETTING, _TASK_BYTES))


def _max_scan_bytes(spark: SparkSession) -> int:
    return max_task_bytes(spark) // _SHUFFLE_GROWTH


def small_row_group_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet write options that keep files of any size splittable into bounded tasks."""
    return {"parquet.block.size": str(_max_scan_bytes(spark) // _ROW_GROUPS_PER_TASK)}


def _parse_size(value: str) -> int:
    """Parse a size such as ``4096``, ``512k`` or ``128MB`` into an integer."""
    if not (match := re.fullmatch(r"(\d+)([kmgtp]?)b?", value.strip().lower())):
        raise ValueError(f"{value!r} is not a size")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs don't underutilize the cluster.

    Every job runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
