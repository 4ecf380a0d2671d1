"""All sites and URL lists in this module are synthetic test data."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from reachcast.frames import create_local_df
from reachcast.llm.url_lists import apply_url_lists, validity_intervals
from tests.llm.samples import with_conflicting_columns

CHANGES_SCHEMA = "list_name string, policy string, entry string, action string, changed_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
VERDICT_COLS = (
    "url",
    "fetched_at",
    "blocked",
    "list_name",
    "entry",
    "listed_since",
    "n_active",
)

ENTRIES = (
    "a.example",
    "www.a.example",
    "a.example/x",
    "a.example/x/y",
    "10.0.0.1",
    "0.1",
)

# Matching list entries for each URL, highest precedence first.
MATCHING_ENTRIES_BY_URL = {
    "http://a.example": ["a.example"],
    " HTTPS://user:pw@WWW.A.Example.:8080/x//y/z?q=/#/": [
        ENTRIES[i] for i in (1, 3, 2, 0)
    ],
    "a.example/x/": ["a.example/x", "a.example"],
    "http://a.example/xy": ["a.example"],
    "http://a.example/X": ["a.example"],
    "http://"
    + "deep." * 3000
    + "a.example"
    + "/x" * 3000: ["a.example/x", "a.example"],
    "http://10.0.0.1/x": ["10.0.0.1"],
    "http://nota.example/x?a.example": [],
    "http://a.example@b.example/": [],
    "http://[::1]:80/": [],
    "://": [],
    "": [],
    None: [],
}


def timestamp_at_hour(hour):
    """Return a timestamp offset from midnight on the day DST starts in the test session's time zone."""
    return None if hour is None else datetime(2024, 3, 10) + timedelta(hours=hour)


def test_builds_validity_intervals_from_change_log(spark):
    change_log = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("ADD", 2),
        ("remove", 3),
        ("remove", 4),
    ]
    change_log += [
        ("add", 5),
        ("remove", 5),
        ("add", 6),
        ("drop", 7),
        (None, 8),
        ("remove", None),
    ]
    rows = [
        ("spam", "block", "*.A.example/", action, timestamp_at_hour(hour))
        for action, hour in change_log
    ]
    rows += [
        (None, "block", "b", "add", timestamp_at_hour(1)),
        ("spam", "warn", "b", "add", timestamp_at_hour(1)),
    ]
    rows += [
        ("spam", "block", entry, "add", timestamp_at_hour(1))
        for entry in (None, "", "/path")
    ]
    intervals_df = validity_intervals(
        with_conflicting_columns(create_local_df(spark, rows, CHANGES_SCHEMA))
    )
    assert sorted(intervals_df.collect()) == [
        ("spam", True, "a.example", timestamp_at_hour(1), timestamp_at_hour(3)),
        ("spam", True, "a.example", timestamp_at_hour(6), None),
    ]


def expected_verdict(changes, url, fetched_at):
    """Compute the expected verdict by replaying the change log up to the fetch time."""
    listed_since = {}
    for list_name, policy, entry, action, changed_at in sorted(
        changes, key=lambda change: change[:2:-1]
    ):
        if (
            fetched_at
            and changed_at <= fetched_at
            and entry in MATCHING_ENTRIES_BY_URL[url]
        ):
            key = (
                MATCHING_ENTRIES_BY_URL[url].index(entry),
                policy == "allow",
                list_name,
                entry,
            )
            listed_since[key] = (
                (listed_since.get(key) or changed_at) if action == "add" else None
            )
    if active_keys := sorted(key for key, added_at in listed_since.items() if added_at):
        _, is_allowed, list_name, entry = active_keys[0]
        return (
            url,
            fetched_at,
            not is_allowed,
            list_name,
            entry,
            listed_since[active_keys[0]],
            len(active_keys),
        )
    return url, fetched_at, False, None, None, None, 0


def test_applies_url_lists_as_of_fetch_time(spark):
    rng = random.Random(14)
    lists = [("spam", "block"), ("malware", "block"), ("good", "allow")]
    entries = [*ENTRIES, *["a.example"] * 5]
    timestamps = [timestamp_at_hour(rng.randrange(200)) for _ in range(900)]
    actions = ["add", "remove"]
    changes = [
        (*rng.choice(lists), rng.choice(entries), rng.choice(actions), changed_at)
        for changed_at in timestamps
    ]
    captures = [
        (
            rng.choice(list(MATCHING_ENTRIES_BY_URL)),
            timestamp_at_hour(rng.randrange(-5, 205)),
        )
        for _ in range(1500)
    ]
    captures += [
        ("http://a.example", None),
        *[("http://a.example", timestamp_at_hour(2))] * 700,
    ]
    captures_df = with_conflicting_columns(
        create_local_df(spark, captures, CAPTURES_SCHEMA)
    )
    verdicts_df = apply_url_lists(
        captures_df, validity_intervals(create_local_df(spark, changes, CHANGES_SCHEMA))
    )
    expected = Counter(
        {
            expected_verdict(changes, *capture): n
            for capture, n in Counter(captures).items()
        }
    )
    assert Counter(map(tuple, verdicts_df.select(*VERDICT_COLS).collect())) == expected
    assert "a.b" in verdicts_df.columns


def test_handles_timezone_aware_timestamps_and_empty_tables(spark):
    def make_tz_aware_df(rows, schema):
        df = create_local_df(spark, rows, schema)
        return df.withColumn(df.columns[-1], col(df.columns[-1]).cast("timestamp"))

    changes_df = make_tz_aware_df(
        [("spam", "block", "a.example", "add", timestamp_at_hour(5))], CHANGES_SCHEMA
    )
    captures_df = make_tz_aware_df(
        [("a.example", timestamp_at_hour(n)) for n in (4, 5)], CAPTURES_SCHEMA
    )
    intervals_df = validity_intervals(changes_df)
    verdicts_df = apply_url_lists(captures_df, intervals_df).selectExpr(
        "blocked", "listed_since = fetched_at"
    )
    assert sorted(verdicts_df.collect()) == [(False, None), (True, True)]
    assert apply_url_lists(captures_df.limit(0), intervals_df).collect() == []
    unmatched_df = apply_url_lists(captures_df, validity_intervals(changes_df.limit(0)))
    assert unmatched_df.select("blocked", "n_active").collect() == [(False, 0)] * 2
