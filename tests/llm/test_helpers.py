"""Test word splitting, rolling hashes, interval merging, batching, connected components and skew joins."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_components, lower_ascii, split_words
from tillgauge.llm.arrays import merge_intervals, find_component_roots, slice_by_weight
from tillgauge.llm.components import connected_components
from tillgauge.llm.frames import skew_join
from tillgauge.llm.tasks import rebatch_by_group
from tillgauge.llm.words import HASH_BASE, Words, window_hashes

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.none() | st.text("aB \t\x0b\x1cÉ😀\x00", max_size=12)))
def test_word_splitting_matches_reference_regex(texts):
    words = Words.of(
        pa.array(["before the slice", *texts], pa.string())[1:], lower=True
    )
    expected = [split_words(lower_ascii(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.values.to_pylist()] == sum(expected, [])


def test_word_hashes_are_consistent_and_do_not_collide():
    base_words = ["a" * length for length in range(1, 50)]
    words = base_words + [
        word[:pos] + char + word[pos + 1 :]
        for word in base_words
        for pos in range(len(word))
        for char in "b\0"
    ]
    joined_hashes, separate_hashes = np.split(
        Words.of(pa.array([" ".join(words), *words])).hashes(), 2
    )
    assert joined_hashes.tolist() == separate_hashes.tolist() and len(
        set(joined_hashes)
    ) == len(words)


def test_window_hashes_match_rabin_karp_polynomial():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 50, np.uint64)
    expected = [
        sum(int(hashes[start + i]) * HASH_BASE**i for i in range(7)) % (1 << 64)
        for start in range(44)
    ]
    assert window_hashes(hashes, np.arange(44), 7).tolist() == expected


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 9))))
def test_merges_overlapping_and_adjacent_intervals(intervals):
    row_ids, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    for row_id, spans in enumerate(
        merge_intervals(3, row_ids, starts, starts + lengths).to_pylist()
    ):
        covered = {
            pos
            for interval_row_id, start, n in intervals
            if interval_row_id == row_id
            for pos in range(start, start + n)
        }
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == sorted(covered)
        assert all(span["end"] not in covered for span in spans)


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_root_is_smallest_node_in_component(edges):
    roots = find_component_roots(30, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_components(range(30), edges)


def test_slices_respect_weight_limit_and_isolate_oversized_rows():
    assert list(slice_by_weight(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_no_group_is_split_between_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ] == [[1], [2, 2, 2, 2], [3]]


@pytest.mark.parametrize("edges_at_once", [1, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(
    table, configure, edges_at_once
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_at_once)
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50, 80)],
        (45, 45),
        (46, 47),
        (47, 46),
    ]
    actual = connected_components(
        table("a bigint, b bigint", edges), edges_at_once
    ).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in reference_components(range(100), edges).items()
        if pair[0] != pair[1]
    )


def test_skew_join_splits_hot_key_when_joined_with_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
