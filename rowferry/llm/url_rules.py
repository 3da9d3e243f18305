"""Allow or block URLs by host and path rules using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and all keys sharing a prefix
form an interval in sort order. These intervals are either nested or disjoint, so a sweep over the
sorted intervals and URLs only needs a stack of open intervals. The sweep broadcasts neither side,
and a skewed host is spread across as many range partitions as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import column
from rowferry.llm.rows import pack, unpack
from rowferry.operators.numbering import number_rows, sum_before
from rowferry.session import get_shuffle_partitions
from rowferry.storage import store

RULE_ACTIONS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# UTF-8 never uses this byte, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SUFFIX = b"\xff"
_OPEN, _POINT, _CLOSE = 1, 0, -1


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, then
    the longer host, then block. If no rule matches, the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule with a
    null path matches every path; a rule with a null host matches nothing.

    Duplicate rows are preserved, and existing columns with the output names are overwritten. All
    columns are shuffled and sorted, so drop large ones first. Empty ``pages`` returns no rows, and
    empty ``rules`` applies the default to every row.
    """
    if default not in RULE_ACTIONS:
        raise ValueError(f"default must be one of {RULE_ACTIONS}")
    url = F.coalesce(column(url_column), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pack(pages, host=_ascii_lower(host), path=path)
    rules = store(_normalize_rules(rules))

    # Rules nest by both host and path, so match hosts in one sweep and their paths in a second.
    hosts = rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("value")
    )
    points = parsed.select(
        _host_key(F.col("host")).alias("key"), F.struct("*").alias("point")
    )
    host_matches = match_prefixes(points, hosts.distinct())
    host_matches = store(
        host_matches.withColumn("url_no", F.monotonically_increasing_id())
    )

    candidates = host_matches.select(
        "url_no", "point.path", F.explode("stack").alias("host_key")
    )
    path_matches = match_prefixes(
        candidates.select(_path_key().alias("key"), F.col("url_no").alias("point")),
        rules.select(_path_key().alias("key"), "value"),
    )
    by_url = path_matches.filter(F.size("stack") > 0).groupBy(
        F.col("point").alias("url_no")
    )
    resolved = host_matches.join(
        by_url.agg(F.max(F.array_max("stack")).alias("by")), "url_no", "left"
    )
    return unpack(
        resolved.select("point.*", "by"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("by.rule"),
        verdict=F.coalesce("by.verdict", F.lit(default)),
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` of every matching prefix's ``value``, shortest first.

    Both inputs have a string ``key``, which must be unique in ``prefixes``. Sweep events are
    range-partitioned, and each partition starts with the intervals left open by earlier ones.
    """
    n_partitions = get_shuffle_partitions(points.sparkSession)
    bounds = store(_interval_bounds(prefixes))
    depth = (bounds.agg(F.max("level")).first()[0] or 0) + 1
    probes = points.select(
        F.col("key").cast("binary"), "point", F.lit(_POINT).alias("step")
    )
    sort_keys = [F.col("key"), F.col("step").desc()]
    events = bounds.unionByName(probes, allowMissingColumns=True)
    events = events.repartitionByRange(
        n_partitions, *sort_keys, F.xxhash64(F.col("point").cast("string"))
    )
    events = store(events.withColumn("range", F.spark_partition_id()))
    events = events.unionByName(
        _replicate_open_intervals(events, n_partitions), allowMissingColumns=True
    )

    window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    update = F.struct(F.when(F.col("step") == _OPEN, F.col("value")).alias("value"))
    level_values = (
        F.last(F.when(F.col("level") == level, update), ignorenulls=True).over(window)[
            "value"
        ]
        for level in range(depth)
    )
    event_stacks = events.select("step", "point", F.array(*level_values).alias("stack"))
    point_stacks = event_stacks.filter(F.col("step") == _POINT)
    return point_stacks.select("point", F.array_compact("stack").alias("stack"))


def _interval_bounds(prefixes: DataFrame) -> DataFrame:
    """Return an open and a close event for each prefix, with its nesting ``level``."""
    key = F.col("key").cast("binary")
    step = F.col("step")
    events = prefixes.withColumn(
        "step", F.explode(F.array(F.lit(_OPEN), F.lit(_CLOSE)))
    )
    bound = F.when(step == _OPEN, key).otherwise(
        F.concat(key, F.lit(_UPPER_BOUND_SUFFIX))
    )
    ordered = number_rows(events.withColumn("key", bound), ["key"])
    level = F.col("n_open") + F.least(step, F.lit(0))
    with_open_counts = sum_before(ordered, [], "row_no", step, "n_open")
    return with_open_counts.select("key", "step", "value", level.alias("level"))


def _replicate_open_intervals(events: DataFrame, n_partitions: int) -> DataFrame:
    """Copy each open event to the start of every later partition that its interval overlaps."""
    by_level = events.filter(F.col("step") != _POINT).groupBy("level", "range")
    last_events = by_level.agg(F.max(F.struct("key", "step", "value")).alias("event"))
    end_partition = F.lead("range", 1, n_partitions - 1).over(
        Window.partitionBy("level").orderBy("range")
    )
    spans = last_events.select(
        "level", "range", "event.*", end_partition.alias("until")
    )
    spans = spans.filter((F.col("step") == _OPEN) & (F.col("range") < F.col("until")))
    target_partition = F.explode(F.sequence(F.col("range") + 1, F.col("until")))
    return spans.select(
        "key", "step", "value", "level", target_partition.alias("range")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``host_key`` and ``path``, with a ``value`` that sorts by precedence."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict_error = F.raise_error(
        F.lit(f"a rule's verdict must be one of {RULE_ACTIONS}")
    )
    value = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        F.when(F.col("verdict").isin(*RULE_ACTIONS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        F.concat(host, path).alias("rule"),
    )
    rules_with_host = rules.filter(F.col("host").isNotNull())
    grouped = rules_with_host.groupBy(
        _host_key(host).alias("host_key"), path.alias("path")
    )
    return grouped.agg(F.max(value).alias("value"))


def _host_key(host: Column) -> Column:
    """Reverse ``example.org`` to ``org.example.``. The trailing dot excludes ``examples.org``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    return F.concat("host_key", F.lit("/"), "path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
