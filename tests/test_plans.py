"""Test query plans for column pruning, predicate pushdown and minimal shuffles."""

import re

import pytest

from tests.support import get_physical_plan
from tillgauge.plans import (
    categories,
    classifiers,
    cleaning,
    distributions,
    model_logs,
    preparation,
    profiles,
    regression,
    segments,
)


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (preparation.label_top_quantile, 0),
        (preparation.keyed_split, 0),
        (preparation.random_split, 0),
        (regression.ridge_residuals, 0),
        (segments.top_spenders, 0),
        (profiles.missing_value_counts, 1),
        (cleaning.cleaning_audit, 1),
        (regression.ridge_by_category, 1),
        (segments.customer_spend_stats, 1),
        (model_logs.regression_metrics, 1),
        (model_logs.threshold_sweep, 2),
        (model_logs.roc_auc, 3),
        (categories.top_customers_by_category, 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, sample_tables, job, shuffles
):
    plan = get_physical_plan(job(spark, sample_tables))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = get_physical_plan(segments.segment_filter(spark, sample_tables))
    pushed_filters, read_schema = (
        re.search(rf"{field}: (.*)", plan)[1]
        for field in ("PushedFilters", "ReadSchema")
    )
    assert all(
        predicate in pushed_filters
        for predicate in ("LessThan(age,50)", "Not(EqualTo(annual_income,0))")
    )
    assert not any(
        name in read_schema
        for name in ("gender", "purchase_category", "total_purchases")
    )


def test_small_lookup_tables_are_broadcast_without_shuffle(spark, sample_tables):
    plan = get_physical_plan(preparation.string_index(spark, sample_tables))
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 0)


@pytest.mark.parametrize(
    "job",
    [
        classifiers.tree_importances,
        distributions.blood_pressure_stats,
        distributions.box_summary,
        model_logs.sort_scored_rows,
        regression.amount_ridge,
    ],
)
def test_result_does_not_depend_on_persisted_rdds(spark, sample_tables, job):
    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_persisted_rdd_ids()
    result_df = job(spark, sample_tables)
    assert get_persisted_rdd_ids() <= initial_rdd_ids
    assert result_df.count() > 0
