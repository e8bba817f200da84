"""Tests for the temporal URL list join, against a per-capture replay of the entries. Hosts and lists are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import assert_native_plan
from tillgauge.llm.url_lists import (
    WEEK_SECONDS,
    apply_url_rules,
    build_validity_intervals,
)


def make_entries_df(table, rows):
    entries_df = table(
        "list_name string, verdict string, pattern string, action string, at bigint",
        rows,
    )
    return entries_df.selectExpr("*", "timestamp_seconds(at) AS effective_at")


def make_captures_df(table, rows):
    return table("url string, at bigint", rows).selectExpr(
        "*", "timestamp_seconds(at) AS fetched_at"
    )


def reference_decision(entries, host, path, fetched_at):
    active_by_rule = {}
    for *rule, action, effective_at in sorted(
        entries, key=lambda entry: (entry[4], entry[3])
    ):
        if effective_at <= fetched_at:
            active_by_rule[tuple(rule)] = action == "add"
    matches = []
    for (list_name, verdict, pattern), is_active in active_by_rule.items():
        domain, *segments = pattern.split("/")
        if (
            is_active
            and f".{host}".endswith(f".{domain}")
            and path.split("/")[1 : len(segments) + 1] == segments
        ):
            matches.append(
                (
                    -domain.count("."),
                    -len(segments),
                    verdict == "allow",
                    list_name,
                    pattern,
                )
            )
    return (not min(matches)[2], *min(matches)[3:]) if matches else (False, None, None)


def test_merges_entries_into_maximal_validity_intervals(table):
    later_time = 5 * WEEK_SECONDS
    history = [
        ("remove", 1),
        ("add", 10),
        ("add", 10),
        ("add", later_time),
        ("remove", later_time + 1),
        ("add", later_time + 1),
    ]
    rows = [
        ("spam", "block", "HTTP://Bad.example./", *event)
        for event in [*history, ("add", 2 * later_time)]
    ]
    valid_entry = ("spam", "block", "other.example", "add", 0)
    rows += [
        (*valid_entry[:index], None, *valid_entry[index + 1 :]) for index in range(5)
    ]
    rows += [
        ("spam", "block", "", "add", 0),
        ("spam", "warn", "other.example", "add", 0),
    ]
    intervals_df = build_validity_intervals(make_entries_df(table, rows)).selectExpr(
        "pattern", "bigint(valid_from)", "bigint(valid_to)"
    )
    assert sorted(intervals_df.collect()) == [
        ("bad.example", 10, later_time + 1),
        ("bad.example", 2 * later_time, None),
    ]


@pytest.mark.parametrize("long_history, broadcast_bytes", [(256, 1 << 20), (4, 2_000)])
def test_decisions_match_reference_for_random_histories(
    table, configure, long_history, broadcast_bytes
):
    configure("spark.tillgauge.broadcastBytes", broadcast_bytes)
    rng, step = random.Random(3), WEEK_SECONDS // 9
    patterns = ["test", "a.test", "x.a.test", "a.test/en", "a.test/en/1", "b.test"]
    timestamps = range(-9 * step, 40 * step, step)
    choices = (
        ["ads", "spam"],
        ["block", "allow"],
        patterns,
        ["add", "remove", "remove"],
        timestamps,
    )
    entries = [tuple(map(rng.choice, choices)) for _ in range(500)]
    choices = (
        ["a.test", "x.a.test", "xa.test", "b.test", "c.example"],
        ["", "/en", "/en/1/2", "/english"],
    )
    captures = [
        (*map(rng.choice, choices), rng.randrange(-12, 50) * step - rng.randrange(2))
        for _ in range(400)
    ]
    captures_df = make_captures_df(
        table,
        [(f"https://{host}{path}", fetched_at) for host, path, fetched_at in captures],
    )
    decisions_df = apply_url_rules(
        captures_df, make_entries_df(table, entries), long_history=long_history
    )
    result_df = decisions_df.select("url", "at", "blocked", "list_name", "pattern")
    expected = [
        (
            f"https://{host}{path}",
            fetched_at,
            *reference_decision(entries, host, path, fetched_at),
        )
        for host, path, fetched_at in captures
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert_native_plan(result_df)


def test_handles_edge_case_captures_and_column_name_collisions(table):
    blocked_urls = ["bad.test", " HTTP://u:p@WWW.Bad.Test.:80/x?y#z"]
    blocked_urls += ["//bad.test/" + "a/" * 20_000, "a." * 9_000 + "bad.test"]
    allowed_urls = [
        None,
        "",
        "not a url",
        "https://bad.test@good.test/",
        "https://good.test/?u=bad.test",
        "http://[::1]/",
    ]
    rows = [(url, 5) for url in blocked_urls * 2 + allowed_urls] + [("bad.test", None)]
    captures_df = make_captures_df(table, rows).selectExpr(
        "*", "1 AS work", "2 AS week", "3 AS blocked"
    )
    actual = apply_url_rules(
        captures_df, make_entries_df(table, [("spam", "block", "bad.test", "add", 5)])
    ).collect()
    assert Counter((row.url, row.at, row.blocked) for row in actual) == Counter(
        (url, fetched_at, url in blocked_urls and fetched_at is not None)
        for url, fetched_at in rows
    )
    assert {(row.work, row.week) for row in actual} == {(1, 2)}


def test_empty_tables(table):
    entries_df = make_entries_df(table, [("spam", "block", "a.test", "add", 0)])
    captures_df = make_captures_df(table, [("a.test", 1)])
    assert apply_url_rules(captures_df.limit(0), entries_df).count() == 0
    assert [
        row.blocked
        for row in apply_url_rules(captures_df, entries_df.limit(0)).collect()
    ] == [False]
