"""Point-in-time matching of crawl captures against the URL blocklists and allowlists in effect at fetch time.

A list's history is a change log with the columns ``list_name``, ``verdict`` (``block`` or ``allow``),
``pattern``, ``action`` (``add`` or ``remove``) and ``effective_at``. A pattern is a domain with an optional
path prefix, such as ``example.com/ads``, and also matches all subdomains and subpaths.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    from_json,
    get,
    inline,
    lead,
    lit,
    log2,
    lower,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    unix_seconds,
    when,
)

from tillgauge.llm.frames import column, lookup_join, unique_column_name
from tillgauge.operators.lookups import Lookup
from tillgauge.storage import checkpoint

RULE_COLUMNS = ["list_name", "verdict", "pattern"]
DECISION_COLUMNS = [*RULE_COLUMNS, "valid_from", "valid_to"]

# Histories with more intervals than this are split by week. One-second resolution bounds the intervals per week.
LONG_HISTORY_THRESHOLD = 256
WEEK_SECONDS = 7 * 24 * 3600

# Scheme, user, host (group 1), port and path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?([^?#\s]*+)"


def _extract_host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _epoch_week(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / WEEK_SECONDS)


def _with_adjacent(changes: DataFrame, value_col: str, offset: int) -> DataFrame:
    """Add ``adjacent``, the value from the rule's next (offset 1) or previous (offset -1) change.

    One window runs within each week and another across weeks, so no task sorts a skewed rule's entire history.
    """
    boundary_agg = min_by if offset > 0 else max_by
    weeks = changes.groupBy(*RULE_COLUMNS, "week").agg(
        boundary_agg(value_col, "at").alias("beyond")
    )
    weeks = weeks.withColumn(
        "beyond",
        lead("beyond", offset).over(Window.partitionBy(*RULE_COLUMNS).orderBy("week")),
    )
    adjacent_in_week = lead(value_col, offset).over(
        Window.partitionBy(*RULE_COLUMNS, "week").orderBy("at")
    )
    return (
        changes.join(weeks, [*RULE_COLUMNS, "week"])
        .withColumn("adjacent", coalesce(adjacent_in_week, "beyond"))
        .drop("beyond")
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name, verdict, pattern, valid_from, valid_to`` for each maximal interval in which a rule was active.

    The start is inclusive; the end is exclusive, or null if the rule is still active. Timestamps are truncated
    to seconds, and a removal overrides an addition in the same second. Adding an active rule or removing an
    inactive one is a no-op. Entries with a null field, an unknown verdict or action, or no host are ignored.
    """
    pattern = col("pattern")
    valid_entries = entries.filter(
        expr("verdict IN ('block', 'allow') AND action IN ('add', 'remove')")
        & (size(_extract_host_labels(pattern)) > 0)
    ).select(
        "list_name",
        "verdict",
        _build_pattern(
            _extract_host_labels(pattern), _extract_path_segments(pattern)
        ).alias("pattern"),
        expr("date_trunc('second', try_cast(effective_at AS timestamp)) AS at"),
        "action",
    )
    states = (
        valid_entries.dropna()
        .groupBy(*RULE_COLUMNS, "at")
        .agg(expr("bool_and(action = 'add') AS holds"))
    )
    states = _with_adjacent(states.withColumn("week", _epoch_week("at")), "holds", -1)
    changes = checkpoint(
        states.filter("holds <> coalesce(adjacent, false)").drop("adjacent")
    )
    return (
        _with_adjacent(changes, "at", 1)
        .filter("holds")
        .selectExpr(*RULE_COLUMNS, "at AS valid_from", "adjacent AS valid_to")
    )


def _build_history_lookups(
    intervals: DataFrame, fetches: DataFrame, long_history: int
) -> Iterator[Lookup]:
    """Yield lookups of each rule's sorted intervals, keyed by pattern, or by pattern and crawl week for long histories."""

    def build_lookup(df: DataFrame, *extra_keys: str) -> Lookup:
        history = sort_array(collect_list(struct("valid_from", "valid_to"))).alias(
            "history"
        )
        return Lookup.measure(
            checkpoint(df.groupBy(*RULE_COLUMNS, *extra_keys).agg(history)),
            ["pattern", *extra_keys],
        )

    counts = intervals.groupBy(*RULE_COLUMNS).count()
    skewed_rules = Lookup.measure(
        checkpoint(counts.filter(col("count") > long_history).drop("count")),
        RULE_COLUMNS,
    )
    yield build_lookup(skewed_rules.attach(intervals, "anti"))
    if skewed_rules.n_rows:
        weeks = [row.week for row in fetches.select("week").distinct().collect()]
        first_week = _epoch_week("valid_from")
        last_week = _epoch_week("valid_to")
        crawl_weeks = from_json(lit(str(weeks)), "array<bigint>")
        overlapping_weeks = F.filter(
            crawl_weeks,
            lambda week: week.between(first_week, coalesce(last_week, week)),
        )
        yield build_lookup(
            skewed_rules.attach(intervals, "semi").withColumn(
                "week", explode(overlapping_weeks)
            ),
            "week",
        )


def _explode_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row for each pattern that would match the URL, up to the maximum depth of the listed patterns."""
    parsed = fetches.withColumns(
        {
            "labels": _extract_host_labels(col("url")),
            "segments": _extract_path_segments(col("url")),
        }
    )
    depths = (
        parsed.filter("size(labels) > 0")
        .withColumn(
            "n_labels", expr(f"explode(sequence(1, least(size(labels), {max_labels})))")
        )
        .withColumn(
            "n_segments",
            expr(f"explode(sequence(0, least(size(segments), {max_segments})))"),
        )
    )
    pattern = _build_pattern(
        expr("slice(labels, -n_labels, n_labels)"),
        expr("slice(segments, 1, n_segments)"),
    )
    return depths.withColumn("pattern", pattern).drop("labels", "segments")


def _find_interval_as_of(history: Column, timestamp: Column) -> Column:
    """Binary search for the last interval starting at or before ``timestamp``. Return null if there is none."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(lit(2), bit).cast("int")
        return when(
            get(history, next_index)["valid_from"] <= timestamp, next_index
        ).otherwise(index)

    bits = sequence(ceil(log2(size(history))), lit(0), lit(-1))
    return get(history, aggregate(bits, lit(-1), advance))


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url: str = "url",
    timestamp_col: str = "fetched_at",
    long_history: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add ``blocked`` and the applied rule's ``list_name, verdict, pattern, valid_from, valid_to``.

    The most specific rule active at fetch time takes precedence: longest domain, then longest path, then
    block over allow, then first list name. A capture with no matching rule, a null or empty URL, or a null
    timestamp is not blocked and has null rule columns. Host case, scheme, user, port, query and fragment
    are ignored. Duplicate captures are preserved.

    Histories are joined onto the captures, so even a host with a third of the crawl is never sorted or held in one task.
    """
    join_keys = [
        column(url).cast("string"),
        column(timestamp_col).try_cast("timestamp"),
    ]
    fetches = (
        captures.select(join_keys[0].alias("url"), join_keys[1].alias("at"))
        .dropna()
        .withColumn("week", _epoch_week("at"))
    )
    intervals = checkpoint(build_validity_intervals(entries))
    max_depths = [
        F.max(size(extract(col("pattern"))))
        for extract in (_extract_host_labels, _extract_path_segments)
    ]
    max_labels, max_segments = intervals.agg(*max_depths).first()

    candidates = _explode_candidate_patterns(
        fetches, max_labels or 1, max_segments or 0
    )
    matches = [
        lookup.attach(candidates)
        for lookup in _build_history_lookups(intervals, fetches, long_history)
    ]
    active_matches = (
        reduce(DataFrame.unionByName, matches)
        .select("*", inline(array(_find_interval_as_of(col("history"), col("at")))))
        .filter("valid_from IS NOT NULL AND (valid_to IS NULL OR at < valid_to)")
    )
    precedence = expr("struct(-n_labels, -n_segments, verdict = 'allow', list_name)")
    decisions = active_matches.groupBy("url", "at").agg(
        min_by(struct(*DECISION_COLUMNS), precedence).alias("rule")
    )

    temp_col = unique_column_name(captures)
    rule = col(temp_col)["rule"]
    output_cols = {
        "blocked": rule["verdict"].eqNullSafe("block"),
        **{name: rule[name] for name in DECISION_COLUMNS},
    }
    return (
        lookup_join(captures, join_keys, decisions, temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )
