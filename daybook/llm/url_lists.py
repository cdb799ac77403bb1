"""Filter web captures against a URL blocklist and allowlist as of their fetch date.

Dated entries are converted to validity intervals. Each capture is expanded into every pattern that
could match its URL, and an as-of join finds the entry in effect on the fetch date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.joins import SALT, add_salt, split_by_bitmap_filter
from daybook.sources.workspace import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a list's history into intervals with ``pattern``, ``action``, ``category``,
    ``valid_from`` and ``valid_to`` (exclusive, or null if open-ended).

    An entry has a ``pattern`` like ``example.org`` or ``example.org/forum``, an ``action``
    (block, allow or remove), a ``category``, ``listed_on`` and ``expires_on``. It is valid until it
    expires or the pattern's next entry supersedes it; a null ``listed_on`` means no lower bound.
    Entries with the same pattern and day are resolved by action (block > allow > remove), then
    latest expiry, then greatest category. Entries without a host or a known action are ignored.
    """
    labels, segments = _parts(F.col("pattern"))
    priority = F.array_position(F.lit([REMOVE, ALLOW, BLOCK]), F.col("action"))
    expiry = F.col("expires_on").cast("date")
    entry = F.struct(
        priority, expiry.isNull(), expiry.alias("expires_on"), "action", "category"
    )
    valid_from = F.coalesce(
        F.col("listed_on").cast("date"), F.expr("DATE '0001-01-01'")
    )
    daily = (
        entries.filter((F.size(labels) > 0) & (priority > 0))
        .groupBy(
            _build_pattern(labels, segments).alias("pattern"),
            valid_from.alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    # Each pattern now has at most one row per day, which bounds the window partition size.
    next_start = F.lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    valid_to = F.least(next_start, "entry.expires_on").alias("valid_to")
    intervals = daily.select(
        "pattern", "entry.action", "entry.category", "valid_from", valid_to
    )
    return intervals.filter(
        f"action != '{REMOVE}' AND (valid_to > valid_from) IS NOT FALSE"
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``kept`` and the best matching entry's ``pattern``, ``action``, ``category`` and
    ``valid_from`` to captures with a ``page_id``, ``url`` and ``fetched_at``.

    A pattern matches its host and path, including all subdomains and subpaths. Scheme, user, port,
    query, fragment and host case are ignored. Among active entries, the longest host takes
    precedence, then the longest path; the capture is kept unless that entry blocks it.
    Dates use the session time zone. A null or hostless URL matches nothing, and a null
    ``fetched_at`` matches open-ended entries. Every row is returned, and duplicates get the same
    result. Existing columns with the added names are replaced and all others pass through.
    """
    intervals = materialize(validity_intervals(entries), "intervals")
    day = F.coalesce(F.col("fetched_at").cast("date"), F.expr("DATE '9999-12-31'"))
    url = F.col("url").cast("string")
    capture_key = F.struct("page_id", url.alias("url"), day.alias("day")).alias("visit")

    probes = captures.select(
        capture_key, F.posexplode(_covering_patterns(url, intervals))
    )
    probes, _ = split_by_bitmap_filter(
        probes.toDF("visit", "detail", "pattern"), intervals, "pattern"
    )
    probes = add_salt(probes.withColumn("day", F.col("visit.day")), "visit")
    entry_cols = ["pattern", "action", "category", "valid_from"]
    best_matches = (
        probes.join(_as_of_join(probes, intervals), ["pattern", "day", SALT])
        .groupBy("visit")
        .agg(F.max_by(F.struct(*entry_cols), "detail").alias("entry"))
    )
    keyed = captures.drop(*entry_cols, "kept").select(
        capture_key, F.struct("*").alias("row")
    )
    is_kept = ~F.col("entry.action").eqNullSafe(BLOCK)
    return keyed.join(best_matches, "visit", "left").select(
        "row.*", "entry.*", is_kept.alias("kept")
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find the active interval for each pattern, day and salt in ``probes``.

    Lookups and intervals are unioned and ordered by day within each pattern. A window partition
    has at most two rows per day, regardless of how many captures a host has.
    """
    lookups = probes.groupBy("pattern", "day").agg(F.collect_set(SALT).alias(SALT))
    interval = F.struct("action", "category", "valid_from", "valid_to").alias(
        "interval"
    )
    interval_starts = intervals.select(
        "pattern", F.col("valid_from").alias("day"), interval
    )
    window = Window.partitionBy("pattern").orderBy("day", F.isnull("interval"))
    return (
        lookups.unionByName(interval_starts, allowMissingColumns=True)
        .withColumn("interval", F.last("interval", ignorenulls=True).over(window))
        .filter("interval IS NOT NULL AND (day < interval.valid_to) IS NOT FALSE")
        .select("pattern", "day", F.explode(SALT).alias(SALT), "interval.*")
    )


def _parts(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _covering_patterns(url: Column, intervals: DataFrame) -> Column:
    """Return a URL's candidate patterns, least specific first, up to the list's maximum depth."""
    max_sizes = [
        F.coalesce(F.max(F.size(part)), F.lit(0)) for part in _parts(F.col("pattern"))
    ]
    max_labels, max_segments = intervals.agg(*max_sizes).first()

    def expand_patterns(parts: Column) -> Column:
        labels, segments = parts[0], parts[1]
        n_labels = F.sequence(
            F.lit(1), F.least(F.size(labels), F.lit(max(max_labels, 1)))
        )
        n_segments = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def build_domain_patterns(n: Column) -> Column:
            domain = F.slice(labels, -n, n)
            return F.transform(
                n_segments, lambda m: _build_pattern(domain, F.slice(segments, 1, m))
            )

        return F.when(
            F.size(labels) > 0, F.flatten(F.transform(n_labels, build_domain_patterns))
        )

    # Passing the parts as an argument parses the URL once instead of once per pattern.
    return F.flatten(F.transform(F.array(F.array(*_parts(url))), expand_patterns))
