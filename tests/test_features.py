"""Test categorical encoding, feature assembly and train/test splits."""

import hashlib
from collections import Counter

import pytest

from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows,
)
from tillgauge.operators.encoding import CategoryCodes
from tillgauge.operators.features import (
    FeatureEncoder,
    assemble_features,
    unpack_features,
)
from tillgauge.operators.splits import keyed_split, train_test_split
from tillgauge.plans import cleaning_sql, preparation
from tillgauge.plans.rules_sql import CATEGORICAL, VALID_PREDICATE
from tillgauge.reports import latest_report
from tillgauge.sources.tables import read_table


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_category_codes_are_ordered_by_frequency_then_code_point(
    table, configure, limit
):
    configure("spark.tillgauge.broadcastBytes", limit)
    train_values = [
        "c",
        "c",
        "c",
        "b",
        "b",
        "a",
        "a",
        "\U0001f381",
        "\uff21",
        "",
        None,
        None,
        None,
        None,
    ]
    codes = CategoryCodes.fit(table("g string", zip(train_values)), ["g"])
    encoded_df = codes.apply(table("g string", zip({*train_values, "new"})))
    assert dict(rows(encoded_df)) == {
        "c": 0,
        "a": 1,
        "b": 2,
        "": 3,
        "\uff21": 4,
        "\U0001f381": 5,
        None: None,
        "new": None,
    }


def test_assemble_features_skips_or_raises_on_invalid_values(table):
    df = table(
        "x int, y double", [(1, 2.0), (0, 0.0), (3, None), (4, NAN)]
    ).repartition(1)
    assert rows(unpack_features(assemble_features(df, ["x", "y"], "skip"), [], 2)) == [
        (0, 0),
        (1, 2),
    ]
    with pytest.raises(Exception, match="while assembling a row"):
        assemble_features(df, ["x", "y"]).collect()


def test_encoder_orders_numeric_features_first_and_assigns_unique_codes(table):
    df = table(
        "id int, g string, x int, note string",
        [(n, g, n * 10, "") for n, g in enumerate("aaabbcd")],
    )
    encoder = FeatureEncoder.fit(df, ["g"], exclude=["id"])
    assert encoder.names == ["x", "g"]
    assert [
        code for _, code in rows(unpack_features(encoder.transform(df), [], 2))
    ] == [0, 0, 0, 1, 1, 2, 3]


def test_saved_preparation_reproduces_features_and_counts_rejected_records(
    spark, odd_tables, tmp_path
):
    features_df = preparation.prepare_features(spark, odd_tables, str(tmp_path))
    report = latest_report(spark, str(tmp_path))
    reproduced_df = preparation.Preparation.load(report).transform(
        read_table(spark, odd_tables, "purchase_feed")
    )
    assert_same_rows(
        unpack_features(reproduced_df, ["record_id"], 7).distinct(),
        features_df.toArrow(),
    )

    is_known_sql = " AND ".join(
        f"{name} IN (SELECT {name} FROM purchases WHERE {VALID_PREDICATE})"
        for name in CATEGORICAL
    )
    n_null, n_unseen = (
        connect_duckdb(odd_tables)
        .execute(
            f"""SELECT count(*) FILTER (NOT is_set), count(*) FILTER (is_set AND is_known IS NOT true)
            FROM (SELECT DISTINCT record_id, gender || purchase_category IS NOT NULL AS is_set, {is_known_sql} AS is_known
                  FROM purchase_feed WHERE {VALID_PREDICATE})"""
        )
        .fetchone()
    )
    assert n_null and n_unseen
    assert report.figures("records_refused") == {
        "null_category": n_null,
        "unseen_category": n_unseen,
    }


def test_keyed_split_assigns_rows_by_md5_of_key(table):
    keys = [None, -7, *range(6_000_000_000, 6_000_000_100)]
    buckets = {
        key: int(hashlib.md5(f"{key or ''}:42".encode()).hexdigest()[:8], 16) % 100
        for key in keys
    }
    split_by_key = dict(rows(keyed_split(table("key bigint", zip(keys)), "key")))
    assert split_by_key == {
        key: "train" if bucket < 70 else "test" for key, bucket in buckets.items()
    }


def test_train_test_split_is_disjoint_and_complete_after_shuffle(spark):
    train, test = map(rows, train_test_split(spark.range(2000).repartition(5, "id")))
    assert sorted(train + test) == [(i,) for i in range(2000)]
    assert len(train) == pytest.approx(1400, abs=100)


def test_random_split_is_complete_unbiased_and_independent_of_partitioning(
    spark, sample_tables, configure
):
    split_df = preparation.random_split(spark, sample_tables)
    assert_matches_sql(
        split_df.drop("split_name"), cleaning_sql.CLEAN_PURCHASES, sample_tables
    )
    baseline = split_df.toArrow()
    purchases = baseline.to_pylist()
    [(top_customer_id, _)] = Counter(
        row["customer_id"] for row in purchases
    ).most_common(1)
    for group in (
        purchases,
        [row for row in purchases if row["customer_id"] == top_customer_id],
    ):
        n_train = sum(row["split_name"] == "train" for row in group)
        assert n_train == pytest.approx(0.7 * len(group), abs=2 * len(group) ** 0.5)

    configure("spark.sql.files.maxPartitionBytes", 4096)
    assert_same_rows(preparation.random_split(spark, sample_tables), baseline)
