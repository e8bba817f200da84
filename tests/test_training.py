"""Test that training bounds partition sizes and produces the same model regardless of input partitioning."""

import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import spark_partition_id

from tillgauge.models import tree
from tillgauge.models.logistic import LogisticSettings, fit_logistic
from tillgauge.models.training import training_examples
from tillgauge.operators.features import FeatureEncoder
from tillgauge.plans import classifiers, scoring
from tillgauge.storage import cached

TASK_VALUES_CONF = "spark.tillgauge.fitTaskValues"


def count_rows_per_partition(df):
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def fits(monkeypatch):
    """Record the per-partition row counts of every DataFrame passed to ``Estimator.fit``."""
    partition_sizes, original_fit = [], Estimator.fit

    def fit_spy(estimator, train_df):
        partition_sizes.append(count_rows_per_partition(train_df))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(Estimator, "fit", fit_spy)
    return partition_sizes


@pytest.fixture(scope="module")
def one_partition(spark):
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "xxhash64(id) / 1e19 AS x",
        "string(id % 5) AS category",
        "int(x + id % 5 / 4 + xxhash64(id, 1) / 1e19 > 0.5) AS label",
    )
    return df, FeatureEncoder.fit(df, ["category"], exclude=["label"])


@pytest.mark.parametrize(
    ("n", "width", "tasks"),
    [(1000, 2, 1), (4000, 2, 4), (12_000, 2, 12), (1000, 10, 5)],
)
def test_partition_count_scales_with_data_size_even_for_identical_rows(
    spark, configure, n, width, tasks
):
    configure(TASK_VALUES_CONF, 2000)
    df = spark.range(0, n, 1, 1).selectExpr(*[f"1 AS c{i}" for i in range(width)])
    with training_examples(df, "c0", df.columns[1:]) as (train_df, n_rows):
        assert (n_rows, count_rows_per_partition(train_df)) == (n, [n // tasks] * tasks)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_tree_training_caches_and_fits_bounded_partitions_without_changing_model(
    one_partition, configure, monkeypatch, fits, broadcast_bytes
):
    df, encoder = one_partition
    baseline_model = tree.fit_tree(df, "label", encoder)
    cached_partition_sizes = []

    def cache_spy(input_df):
        cached_partition_sizes.append(count_rows_per_partition(input_df))
        return cached(input_df)

    monkeypatch.setattr(tree, "cached", cache_spy)
    configure(TASK_VALUES_CONF, 3000)
    configure("spark.tillgauge.broadcastBytes", broadcast_bytes)
    assert tree.fit_tree(df, "label", encoder).root == baseline_model.root
    assert cached_partition_sizes == [[1000] * 6]
    assert fits == [[6000], pytest.approx([1000] * 6, abs=5)]


def test_tree_splits_off_single_row_bins_in_large_dataset(spark):
    df = spark.range(0, 2_000_000, 1, 8).selectExpr(
        "int(id = 7) - int(id = 3) AS x", "int(x != 0) AS label"
    )
    root = tree.fit_tree(
        df, "label", FeatureEncoder.fit(df, [], exclude=["label"])
    ).root
    assert [(leaf.negatives, leaf.positives) for leaf in root.leaves().values()] == [
        (0, 1),
        (1_999_998, 0),
        (0, 1),
    ]


def test_logistic_training_uses_bounded_partitions_without_changing_model(
    one_partition, configure, fits
):
    (df, encoder), weak_regularisation = one_partition, LogisticSettings(strength=0.01)
    baseline_model = fit_logistic(df, "label", encoder, weak_regularisation).log_odds
    configure(TASK_VALUES_CONF, 3000)
    repartitioned_model = fit_logistic(
        df, "label", encoder, weak_regularisation
    ).log_odds
    assert fits == [[6000], [1000] * 6]
    assert repartitioned_model.intercept == pytest.approx(
        baseline_model.intercept, rel=1e-9
    )
    assert repartitioned_model.coefficients == pytest.approx(
        baseline_model.coefficients, rel=1e-9
    )


@pytest.mark.parametrize(
    ("job", "n_fits"),
    [
        (scoring.score_new_purchases, 1),
        (classifiers.classifier_report, 2),
        (classifiers.high_spender_logistic, 1),
        (classifiers.logit_odds_ratios, 1),
        (classifiers.outcome_tree, 1),
        (classifiers.tree_depth_search, 1),
        (classifiers.tree_importances, 1),
        (classifiers.tree_rules, 1),
        (classifiers.logit_without_leak, 1),
    ],
)
def test_jobs_split_single_input_file_into_bounded_training_partitions(
    spark, odd_tables, configure, fits, job, n_fits
):
    configure(TASK_VALUES_CONF, 1200)
    job(spark, odd_tables)
    assert len(fits) == n_fits
    # Every model has a label and at least five features.
    assert all(max(sizes) <= 1200 // 6 < sum(sizes) for sizes in fits)
