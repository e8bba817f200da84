"""Tests for jobs with error bounds or nondeterministic output, validated against the full dataset."""

from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_near_rank,
    connect_duckdb,
    finite_values,
    kernel_density,
    rows,
)
from tillgauge.plans import (
    categories,
    cleaning,
    distributions,
    model_logs,
    model_logs_sql,
    preparation,
    profiles,
)
from tillgauge.plans.rules_sql import VALID_PREDICATE, WITH_CLEAN
from tillgauge.reports import latest_report


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_values(tables_dir: str, sql: str) -> list:
    return [value for (value,) in connect_duckdb(tables_dir).sql(sql).fetchall()]


def test_imputation_uses_approximate_medians_and_preserves_other_values(
    spark, tables, tmp_path
):
    imputed_df = cleaning.impute_median(spark, tables, str(tmp_path))
    report = latest_report(spark, str(tmp_path))
    fill_values = report.figures("fills")
    for name, fill_value in fill_values.items():
        assert_near_rank(
            fill_value, query_values(tables, f"SELECT {name} FROM purchases"), 0.5, 0.01
        )
    impute_sql = ", ".join(
        f"coalesce(nullif({name}, 0), {fill_value})::DOUBLE AS {name}"
        for name, fill_value in fill_values.items()
    )
    assert_matches_sql(
        imputed_df, f"SELECT * REPLACE ({impute_sql}) FROM purchases", tables
    )
    assert len(report.figures("missing_values")) == 8


def test_purchase_count_quartiles(spark, tables, tmp_path):
    counts = query_values(tables, f"{WITH_CLEAN} SELECT total_purchases FROM clean")
    actual = rows(distributions.purchase_quartiles(spark, tables, str(tmp_path)))
    assert [row[:2] for row in actual] == [
        (quartile, len(counts)) for quartile in (1, 2, 3)
    ]
    for quartile, _, value in actual:
        assert_near_rank(value, counts, quartile / 4, 0.01)
    report = latest_report(spark, str(tmp_path))
    n_outliers = report.read("purchases_box_outliers").selectExpr("sum(n)").first()[0]
    assert n_outliers == report.figures("purchases_box")["n_outliers"]


def test_high_spender_thresholds(spark, tables):
    actual = rows(preparation.percentile_thresholds(spark, tables))
    assert [row[0] for row in actual] == ["purchase_amount", "spending_score"]
    for name, n, threshold in actual:
        values = query_values(tables, f"{WITH_CLEAN} SELECT {name} FROM clean")
        assert n == len(finite_values(values))
        assert_near_rank(threshold, values, 0.7, 0.0001)


def test_quantile_profile(spark, tables):
    values_by_col = (
        connect_duckdb(tables).table("purchases_wide").to_arrow_table().to_pydict()
    )
    actual = rows(profiles.quantile_profile(spark, tables))
    measures = sorted(
        set(values_by_col) - {"customer_id", "gender", "purchase_category"}
    )
    assert [row[:2] for row in actual] == [
        (name, pct) for name in measures for pct in (1, 5, 25, 50, 70, 75, 95, 99)
    ]
    for name, pct, n, value in actual:
        assert n == len(finite_values(values_by_col[name]))
        assert_near_rank(value, values_by_col[name], pct / 100, 0.0001)


def test_blood_pressure_stats(spark, tables):
    readings = finite_values(
        query_values(
            tables, f"SELECT blood_pressure FROM purchases_wide WHERE {VALID_PREDICATE}"
        )
    )
    [stats] = rows(distributions.blood_pressure_stats(spark, tables))
    name, n, min_value, max_value, mean, median, variance, stddev = stats
    assert (name, n, min_value, max_value) == (
        "purchases_wide",
        len(readings),
        readings[0],
        readings[-1],
    )
    assert (mean, variance, stddev) == pytest.approx(
        (readings.mean(), readings.var(ddof=1), readings.std(ddof=1))
    )
    assert_near_rank(median, readings, 0.5, 0.0001)


def test_amount_density_per_category(spark, tables):
    amounts = connect_duckdb(tables).sql(
        f"""SELECT purchase_category, list(purchase_amount) FROM purchases
            WHERE {VALID_PREDICATE} AND isfinite(purchase_amount) AND purchase_category IS NOT NULL
            GROUP BY ALL HAVING count(DISTINCT purchase_amount) > 1"""
    )
    amounts_by_category = dict(amounts.fetchall())
    actual = rows(categories.amount_density_approx(spark, tables))
    assert Counter(row[0] for row in actual) == dict.fromkeys(amounts_by_category, 200)
    for category, values in amounts_by_category.items():
        _, density = kernel_density(values)
        estimate = np.array([row[4] for row in actual if row[0] == category])
        assert np.abs(estimate - density).max() <= 0.01 * density.max()


def test_approximate_roc_auc_is_within_tolerance(spark, tables):
    exact = sorted(
        connect_duckdb(tables).sql(model_logs_sql.ROC_AREA_PER_MODEL).fetchall()
    )
    assert rows(model_logs.roc_auc_approx(spark, tables)) == [
        pytest.approx(row, abs=0.002) for row in exact
    ]


def test_preview_is_subset_of_source_rows(spark, tables):
    connection = connect_duckdb(tables)
    connection.from_arrow(profiles.head_rows(spark, tables).toArrow()).create("preview")
    assert len(connection.table("preview")) == min(
        1000, len(connection.table("purchases"))
    )
    assert connection.sql("FROM preview EXCEPT ALL FROM purchases").fetchall() == []


def test_empty_tables_return_zero_counts_and_null_metrics(spark, empty_tables):
    assert rows(distributions.purchase_quartiles(spark, empty_tables)) == [
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
    ]
    assert rows(distributions.blood_pressure_stats(spark, empty_tables)) == [
        ("purchases_wide", 0, *[None] * 6)
    ]
    assert {
        row[2:] for row in rows(profiles.quantile_profile(spark, empty_tables))
    } == {(0, None)}
    for job in (
        cleaning.impute_median,
        categories.amount_density_approx,
        model_logs.roc_auc_approx,
    ):
        assert rows(job(spark, empty_tables)) == []
