"""Compare moment-based ridge regression with MLlib and a direct least-squares solution."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from tests.support import NAN, connect_duckdb, rows
from tillgauge.models.linear import LinearModel
from tillgauge.models.ridge import fit_ridge, fit_ridge_by_group
from tillgauge.operators.features import assemble_features
from tillgauge.plans.regression import ridge_all_features
from tillgauge.plans.rules_sql import (
    MEASURES,
    OPTIONAL_MEASURES,
    TRAIN_PREDICATE,
    WITH_CLEAN_WIDE,
)


@pytest.mark.parametrize("features", [["a"], ["a", "b", "c"]])
def test_coefficients_match_mllib(table, features):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(200, 3)) * [1, 1000, 0.01] + [0, 50_000, 3]
    y = x @ [2, 0.003, -50] + rng.normal(size=200)
    df = table(
        "a double, b double, c double, label double", np.column_stack([x, y]).tolist()
    )
    expected = LinearRegression(regParam=0.3, solver="normal").fit(
        assemble_features(df, features)
    )
    model = fit_ridge(
        df.union(table(df.schema, [(NAN, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, None)])),
        "label",
        features,
    )
    assert model.intercept == pytest.approx(expected.intercept)
    assert list(model.coefficients.values()) == pytest.approx(
        list(expected.coefficients)
    )


@pytest.mark.parametrize("features", [["x"], ["x", "flat"]])
def test_handles_constant_label_and_empty_input(table, features):
    df = table("x int, flat double, y double", [(x, 0.1, 0.7) for x in range(50)])
    assert fit_ridge(df, "y", features) == LinearModel(0.7, dict.fromkeys(features, 0))
    assert fit_ridge(df.limit(0), "y", features) == LinearModel(
        None, dict.fromkeys(features)
    )


def test_duplicate_features_share_weight_without_penalty(table):
    df = table(
        "a int, b int, flat double, y int", [(x, x, 0.1, 4 * x + 1) for x in range(50)]
    )
    model = fit_ridge(df, "y", ["a", "b", "flat"], penalty=0)
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        [1, 2, 2, 0]
    )


def test_holdout_rows_do_not_affect_fit(table):
    df = table(
        "x int, y int, trains boolean", [(0, 1, True), (2, 5, True), (1, 103, False)]
    )
    [fit_result] = rows(fit_ridge_by_group(df, "x", "y", col("trains"), penalty=0))
    assert fit_result == pytest.approx((2, 1, 2, 1, 100, None))


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_ridge_all_features_minimises_penalised_loss(spark, request, tables):
    tables = request.getfixturevalue(tables)
    features = [
        name for name in MEASURES + OPTIONAL_MEASURES if name != "purchase_amount"
    ]
    query = f"{WITH_CLEAN_WIDE} SELECT {TRAIN_PREDICATE}, purchase_amount, 1, {', '.join(features)} FROM clean"
    data = np.array(connect_duckdb(tables).sql(query).fetchall(), dtype=float)
    data = data[np.isfinite(data).all(axis=1)]
    is_train = data[:, 0] == 1
    y = data[:, 1]
    x = data[:, 2:-1]

    # Express the L2 penalty as extra rows of a least-squares problem. The last feature is constant and is excluded.
    penalty = np.diag(
        x[is_train].std(axis=0) * np.sqrt(is_train.sum() * 0.3 / y[is_train].std())
    )
    weights = np.linalg.lstsq(
        np.vstack([x[is_train], penalty]),
        np.append(y[is_train], np.zeros(len(penalty))),
    )[0]
    rmse = np.sqrt(np.mean((y[~is_train] - x[~is_train] @ weights) ** 2))
    expected = sorted(zip(["intercept", *features], [*weights, 0], strict=True))
    assert rows(ridge_all_features(spark, tables)) == [
        pytest.approx((*term, rmse)) for term in expected
    ]


def test_ridge_all_features_returns_nulls_for_empty_input(spark, empty_tables):
    assert [row[1:] for row in rows(ridge_all_features(spark, empty_tables))] == [
        (None, None)
    ] * 11
