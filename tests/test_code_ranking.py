"""Test that tasks ranking a small vocabulary never read other columns' value counts, regardless of their cardinality."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from tillgauge.plans import classifiers

N_PURCHASES = 2400


@pytest.fixture
def pinned_reads(spark, configure, monkeypatch):
    """Count the rows each task reads from checkpointed DataFrames."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows_per_task = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def count_rows(batches):
        for batch in batches:
            rows_per_task.add(
                Counter({TaskContext.get().taskAttemptId(): batch.num_rows})
            )
            yield batch

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: original_checkpoint(df).mapInArrow(count_rows, df.schema),
    )
    return rows_per_task


def write_purchases(spark, output_dir, n_categories):
    """Write synthetic purchases with unique amounts and return the output directory."""
    spark.range(0, N_PURCHASES, 1, 1).selectExpr(
        "id AS customer_id",
        "int(18 + id % 60) AS age",
        "if(id % 3 = 0, 'Male', 'Female') AS gender",
        "int(20000 + id % 7 * 5000) AS annual_income",
        "int(1 + id % 100) AS spending_score",
        f"concat('category ', id % {n_categories}) AS purchase_category",
        "int(1 + id % 11) AS total_purchases",
        "double(1 + id / 100) AS purchase_amount",
    ).write.parquet(f"{output_dir}/purchases.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        classifiers.classifier_report,
        classifiers.high_spender_logistic,
        classifiers.logit_odds_ratios,
        classifiers.logit_without_leak,
    ],
)
def test_no_single_task_reads_all_amount_value_counts(
    spark, tmp_path, pinned_reads, job
):
    assert job(spark, write_purchases(spark, tmp_path, n_categories=5)).collect()
    assert max(pinned_reads.value.values()) < N_PURCHASES / 4


@pytest.mark.parametrize(
    "job",
    [
        classifiers.outcome_tree,
        classifiers.tree_depth_search,
        classifiers.tree_importances,
        classifiers.tree_rules,
    ],
)
def test_ranking_small_vocabulary_does_not_scan_large_vocabulary(
    spark, tmp_path, configure, pinned_reads, job
):
    configure("spark.tillgauge.broadcastBytes", 1000)
    assert job(
        spark, write_purchases(spark, tmp_path, n_categories=N_PURCHASES)
    ).collect()
    assert max(pinned_reads.value.values()) < N_PURCHASES / 4
