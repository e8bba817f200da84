"""Test that joins and sorts produce complete results and balanced partitions on skewed keys."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import asc_nulls_last, desc, spark_partition_id

from tests.support import get_physical_plan, rows
from tillgauge.operators.lookups import Lookup
from tillgauge.operators.relational import head_rows, top_k, top_k_per_group
from tillgauge.operators.sorting import sort_rows, with_row_numbers

SKEWED_KEYS = ["hot"] * 50 + [None] * 5 + [f"cold {i}" for i in range(20)] + ["unknown"]
LOOKUP_ENTRIES = {"hot": 1, None: 2, "unused": 3, **{f"cold {i}": i for i in range(20)}}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [0, 300, 1 << 20])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    table, configure, limit, how
):
    configure("spark.tillgauge.broadcastBytes", limit)
    lookup = Lookup.measure(
        table("key string, entry int", LOOKUP_ENTRIES.items()), ["key"]
    )
    joined_df = lookup.attach(table("key string", zip(SKEWED_KEYS)), how, busy_keys=2)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (limit <= 300)
    assert Counter(rows(joined_df)) == Counter(
        (key, LOOKUP_ENTRIES.get(key))
        for key in SKEWED_KEYS
        if how == "left" or key in LOOKUP_ENTRIES
    )


@pytest.mark.parametrize("limit", [0, 100, 1 << 20])
def test_semi_and_anti_joins_are_complementary(table, configure, limit):
    configure("spark.tillgauge.broadcastBytes", limit)
    lookup = Lookup.measure(table("key string", [(None,), ("cold 3",)]), ["key"])
    matched, unmatched = (
        rows(lookup.attach(table("key string", zip(SKEWED_KEYS)), how, busy_keys=2))
        for how in ("semi", "anti")
    )
    assert matched == [(None,)] * 5 + [("cold 3",)]
    assert Counter(matched + unmatched) == Counter(zip(SKEWED_KEYS))


def test_lookup_size_accounts_for_string_length(table, configure):
    configure("spark.tillgauge.broadcastBytes", 1000)
    assert Lookup.measure(table("key string", [("short",)]), ["key"]).is_small
    assert not Lookup.measure(table("key string", [("long" * 300,)]), ["key"]).is_small


def test_hot_key_broadcast_respects_size_limit(spark, configure):
    configure("spark.tillgauge.broadcastBytes", 10_000)
    lookup_df = spark.range(8).selectExpr("repeat(string(id), 3000) AS key", "id")
    joined_df = Lookup.measure(lookup_df, ["key"]).attach(
        lookup_df.selectExpr("key", "explode(sequence(0, id))")
    )
    assert {
        len(in_list.split(","))
        for in_list in re.findall(r" IN \(([^)]*)\)", get_physical_plan(joined_df))
    } == {3}
    assert joined_df.count() == 36


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 5, id * 7919 % 50) AS value"
    )
    numbered_rows = with_row_numbers(df, [desc("value")]).collect()
    assert [row.position for row in numbered_rows] == list(range(1, 1001))
    assert [row.value for row in numbered_rows] == sorted(
        (row.value for row in df.collect()), reverse=True
    )


def test_sort_spreads_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(3200, numPartitions=16).selectExpr(
        "id DIV 3200 AS value"
    )
    partition_sizes = Counter(
        row[0]
        for row in sort_rows(duplicates_df, ["value"])
        .select(spark_partition_id())
        .collect()
    )
    assert max(partition_sizes.values()) <= 800


def test_top_k_breaks_ties_and_sorts_nulls_last(table):
    df = table(
        "score int, id int", [(None, 1), (9, None), (9, 4), (9, 4), (9, 2), (3, 0)]
    )
    top_df = top_k(df, "score", 9, tie_break=["id"])
    assert rows(top_df) == [
        (1, 9, 2),
        (2, 9, 4),
        (3, 9, 4),
        (4, 9, None),
        (5, 3, 0),
        (6, None, 1),
    ]
    assert rows(head_rows(df, 1, order_by=[asc_nulls_last("id")])) == [(3, 0)]


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS parity", "id"), ["parity"], "id", k=2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
