"""Apply URL blocklists and allowlists to captured pages as of each page's fetch time.

Each list's change log is converted to validity intervals. Each capture is exploded into its few
candidate entries and as-of joined on fetch time: probe rows and interval boundaries are sorted
together, and a running total identifies the open interval for each probe. This avoids joining
captures to every interval of an entry and splits skewed hosts across tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    length,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from reachcast.functions.clock import epoch_micros, timestamp_ntz_lit
from reachcast.llm.corpus import temp_column_name
from reachcast.llm.urls import host_labels, host_of, path_of
from reachcast.llm.workspace import Save, settle, workspace
from reachcast.operators.sliced_window import SlicedWindow

_ENTRY_KEY = ("list_name", "blocks", "entry")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Build ``(list_name, blocks, entry, valid_from, valid_to)`` intervals from a change log.

    A change has a ``list_name``, a ``policy`` (``block`` or ``allow``), an ``entry``, an ``action``
    (``add`` or ``remove``) and a time ``changed_at``. An entry is a domain, optionally with a path.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null while the entry is active.
    Adding a listed entry, removing an unlisted one and duplicate rows are all no-ops. Removals take
    precedence on timestamp ties. Changes with a null or unrecognized field are ignored.
    """
    policy = lower("policy")
    action = lower("action")
    host = host_of("entry")
    is_valid = (
        policy.isin("block", "allow") & action.isin("add", "remove") & (host != "")
    )
    valid_df = changes.where(is_valid).select(
        "list_name",
        (policy == "block").alias("blocks"),
        concat(host, path_of("entry")).alias("entry"),
        "changed_at",
        (action == "add").cast("int").alias("listed"),
    )
    states = (
        valid_df.dropna()
        .groupBy(*_ENTRY_KEY, "changed_at")
        .agg(F.min("listed").alias("listed"))
    )
    with workspace(changes.sparkSession) as save:
        states = save(states.withColumn("at", _to_epoch_micros(states, "changed_at")))
        window = SlicedWindow.over(states, ["at"], _ENTRY_KEY)
        transitions = window.with_trailing_totals(
            was_listed=(col("listed"), 1)
        ).restarted()
        transitions = transitions.where(col("listed") != col("was_listed"))
        boundaries = transitions.with_running_totals(spell=col("listed")).result()

        def transition_time(listed: int) -> Column:
            return F.min(when(col("listed") == listed, col("changed_at")))

        aggs = (
            transition_time(1).alias("valid_from"),
            transition_time(0).alias("valid_to"),
        )
        return settle(boundaries.groupBy(*_ENTRY_KEY, "spell").agg(*aggs).drop("spell"))


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching list entry to rows with ``url`` and ``fetched_at``.

    An entry matches its domain and subdomains, with its path as a prefix of whole segments.
    ``n_active`` counts the entries that matched the URL at fetch time. The longest host takes
    precedence, then the longest path, then block over allow, then the first list by name. The
    selected entry is reported as ``list_name``, ``entry`` and ``listed_since``.

    All rows, including duplicates, are preserved with their other columns. A row is unmatched and
    not blocked if its URL is invalid, its fetch time is null, or ``intervals`` is empty.
    """
    url_key = temp_column_name()
    time_key = temp_column_name()
    with workspace(captures.sparkSession) as save:
        active = _join_active_entries(
            captures.select("url", "fetched_at").dropna(), intervals, save
        )
        host_length = length(substring_index("entry", "/", 1))
        precedence = (-host_length, -length("entry"), ~col("blocks"))
        ranked = struct(*precedence, "list_name", "blocks", "entry", "valid_from")
        matches = active.groupBy(
            col("url").alias(url_key), col("fetched_at").alias(time_key)
        )
        matches = matches.agg(
            F.min(ranked).alias("first"), count("*").alias("n_active")
        )
        matches = settle(
            matches.select(
                url_key,
                time_key,
                col("first.blocks").alias("blocked"),
                "first.list_name",
                "first.entry",
                col("first.valid_from").alias("listed_since"),
                "n_active",
            )
        )
    join_cond = (col("url") == col(url_key)) & (col("fetched_at") == col(time_key))
    joined = (
        captures.drop(*matches.columns)
        .join(matches, join_cond, "left")
        .drop(url_key, time_key)
    )
    defaults = {
        "blocked": col("blocked").eqNullSafe(True),
        "n_active": zeroifnull("n_active"),
    }
    return joined.withColumns(defaults)


def _join_active_entries(
    captures: DataFrame, intervals: DataFrame, save: Save
) -> DataFrame:
    """As-of join each distinct capture to the matching entries active at its fetch time."""
    entry_host = substring_index("entry", "/", 1)
    sizes = (size(host_labels(entry_host)), size(split("entry", "/")))
    max_labels, max_parts = intervals.agg(*map(F.max, sizes)).first()
    parsed = captures.distinct().withColumns(
        {"labels": host_labels(host_of("url")), "parts": split(path_of("url"), "/")}
    )
    entries = explode(_candidate_entries(max_labels or 1, max_parts or 1)).alias(
        "entry"
    )
    probes = parsed.select("url", "fetched_at", entries)
    probes = probes.join(save(intervals.select(*_ENTRY_KEY).distinct()), "entry")

    start = _to_epoch_micros(intervals, "valid_from")
    end = _to_epoch_micros(intervals, "valid_to")
    events = (
        struct(ts.alias("at"), lit(sign).alias("opens"), (sign * start).alias("start"))
        for ts, sign in ((start, 1), (end, -1))
    )
    events = intervals.select(*_ENTRY_KEY, inline(array(*events))).where(
        col("at").isNotNull()
    )
    probes = probes.withColumn("at", _to_epoch_micros(probes, "fetched_at"))
    timeline = save(events.unionByName(probes, allowMissingColumns=True))

    # An entry's intervals are disjoint, so the running sum of starts is the open interval's start.
    order = ["at", col("url").isNotNull().cast("int"), xxhash64("url", "opens")]
    window = SlicedWindow.over(timeline, order, _ENTRY_KEY)
    totals = window.with_running_totals(
        n_open=zeroifnull("opens"), since=zeroifnull("start")
    )
    matches = totals.result().where("url IS NOT NULL AND n_open > 0")
    if _has_timezone(intervals, "valid_from"):
        return matches.withColumn("valid_from", timestamp_micros("since"))
    elapsed = col("since") * expr("INTERVAL '0.000001' SECOND")
    return matches.withColumn(
        "valid_from", timestamp_ntz_lit(datetime(1970, 1, 1)) + elapsed
    )


def _candidate_entries(max_labels: int, max_parts: int) -> Column:
    """Combine every host suffix with every path prefix, up to the maximum depth of any entry."""

    def lengths_up_to(column: str, limit: int) -> Column:
        return sequence(lit(1), least(size(column), lit(limit)))

    def build_entries(n_labels: Column) -> Column:
        host = array_join(F.slice("labels", -n_labels, n_labels), ".")
        return transform(
            lengths_up_to("parts", max_parts),
            lambda n_parts: concat(host, array_join(F.slice("parts", 1, n_parts), "/")),
        )

    return flatten(transform(lengths_up_to("labels", max_labels), build_entries))


def _to_epoch_micros(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column to epoch microseconds, treating naive timestamps as UTC."""
    return (
        unix_micros(column) if _has_timezone(df, column) else epoch_micros(col(column))
    )


def _has_timezone(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)
