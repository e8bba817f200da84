"""Tests for the traced Fisher-Yates shuffle, against a sequential reference, and for shard assignment."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import support
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, assert_native_plan
from tillgauge.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def reference_fisher_yates(draws):
    items = list(range(len(draws)))
    for i, j in enumerate(draws):
        items[i], items[j] = items[j], items[i]
    return np.argsort(items).tolist()


def assert_balanced_and_contiguous(rows, n_shards):
    base_size, remainder = divmod(len(rows), n_shards)
    expected = [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_fisher_yates_matches_reference(table):
    rng = random.Random(0)
    cases = [
        list(draws)
        for size in range(1, 6)
        for draws in product(*[range(step + 1) for step in range(size)])
    ]
    cases += [
        [rng.randint(0, step) for step in range(3_000)],
        [max(step - 1, 0) for step in range(1_025)],
        [0] * 99,
    ]
    draws = col("draws")
    positions_col = fisher_yates(F.size(draws), lambda step: draws[step])
    result_df = table("draws array<bigint>", zip(cases)).select(draws, positions_col)
    assert all(
        positions == reference_fisher_yates(case)
        for case, positions in result_df.collect()
    )


def test_shuffle_is_random_and_depends_only_on_seed(spark):
    docs = spark.range(5_003).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 7)) AS text"
    )
    shuffled_df = shuffle_into_shards(docs, 24)
    baseline = sorted(shuffled_df.collect())
    assert_balanced_and_contiguous(baseline, 24)
    assert_native_plan(shuffled_df)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: \[row#",
                support.get_physical_plan(shuffle_into_shards(docs, 24)),
            )
        )
        == 1
    )
    assert baseline == sorted(shuffle_into_shards(docs.repartition(7), 24).collect())
    reseeded = sorted(shuffle_into_shards(docs, 24, seed=1, bucket_bytes=3).collect())
    assert_balanced_and_contiguous(reseeded, 24)
    assignments = np.array(
        [(a.doc_id, a.shard, a.slot, b.shard) for a, b in zip(baseline, reseeded)]
    )
    assert np.abs(np.corrcoef(assignments.T) - np.eye(4)).max() < 0.05


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs = spark.range(15_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    rows = shuffle_into_shards(docs, 10).collect()
    assert_balanced_and_contiguous(rows, 10)
    assert all(
        400 < n < 600
        for n in Counter(row.shard for row in rows if row.doc_id == 0).values()
    )


def test_write_shards_handles_edge_case_rows_and_column_name_collisions(
    table, tmp_path
):
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    docs = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS bucket", "map('a', 2) AS row", "'old' AS shard"
    )
    written_rows = write_shards(
        shuffle_into_shards(docs, 24), str(tmp_path / "shards")
    ).collect()
    assert_balanced_and_contiguous(written_rows, 24)
    actual = Counter(
        (row.doc_id, row.text, row.bucket, row.row["a"]) for row in written_rows
    )
    assert actual == Counter((*row, 1, 2) for row in rows)
    assert len(list(tmp_path.glob("shards/shard=*"))) == len(rows)


def test_accepts_empty_table_and_rejects_zero_shards(table, tmp_path):
    assert (
        write_shards(
            shuffle_into_shards(table(DOCS_SCHEMA), 3), str(tmp_path / "shards")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least one"):
        shuffle_into_shards(table(DOCS_SCHEMA), 0)
