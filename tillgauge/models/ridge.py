"""Ridge regression computed from moments (sufficient statistics).

The model minimises

    mean squared error + penalty / sd(label) * sum((coefficient * sd(feature))**2)

using population standard deviations and an unpenalised intercept, matching MLlib's ``LinearRegression``.
Both the solution and its error on any other dataset depend only on means and centred sums of
products, so a single scan can fit and evaluate a model for every group, fold and penalty.
Rows with a null or non-finite value in any model column are skipped.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, min_by, posexplode

from tillgauge.functions.columns import all_finite
from tillgauge.functions.moments import MOMENTS_SCHEMA, pair_moments
from tillgauge.functions.sql import quoted
from tillgauge.models.linear import LinearModel
from tillgauge.operators.correlation import EMPTY_MOMENTS, moment_matrix, merge_moments
from tillgauge.operators.splits import key_bucket
from tillgauge.storage import small_table

PENALTY = 0.3


def _select_finite_points(
    df: DataFrame, x: str, y: str, *extra_cols: Column | str
) -> DataFrame:
    xy_cols = [expr(f"double({quoted(x)}) AS _x"), expr(f"double({quoted(y)}) AS _y")]
    return df.filter(all_finite(x, y)).select(*extra_cols, *xy_cols)


def _with_coefficients(moments_df: DataFrame) -> DataFrame:
    """Add ``slope`` and ``intercept``, computed from the ``train`` moments and ``penalty`` columns."""
    slope_sql = """CASE WHEN train.xx > 0 AND train.yy > 0
                    THEN train.xy / (train.xx * (1 + penalty / sqrt(train.yy / train.n)))
                    WHEN train.n > 0 THEN 0D END AS slope"""
    return moments_df.selectExpr("*", slope_sql).selectExpr(
        "*", "train.y_mean - slope * train.x_mean AS intercept"
    )


def _with_error_metrics(fits_df: DataFrame) -> DataFrame:
    """Add ``mse``, ``rmse`` and ``r2``, computed from the fitted coefficients and the ``test`` moments."""
    centred_rss = (
        "greatest(test.yy - 2 * slope * test.xy + slope * slope * test.xx, 0D)"
    )
    bias = "test.y_mean - intercept - slope * test.x_mean"
    return fits_df.selectExpr(
        "*", f"try_divide({centred_rss}, test.n) + pow({bias}, 2) AS mse"
    ).selectExpr(
        "*", "sqrt(mse) AS rmse", "1 - try_divide(mse * test.n, test.yy) AS r2"
    )


def fit_ridge_by_group(
    df: DataFrame,
    x: str,
    y: str,
    is_train: Column,
    by: Sequence[str] = (),
    penalty: float = PENALTY,
) -> DataFrame:
    """Regress y on x per group in one scan, returning ``by, n_train, n_test, slope, intercept, rmse, r2``.

    Rows matching ``is_train`` form the training set and the rest form the test set. Undefined results are null.
    """
    keys = [quoted(key) for key in by]
    split_df = _select_finite_points(
        df, x, y, *keys, is_train.alias("_trains")
    ).selectExpr(
        *keys,
        "if(_trains, _x, NULL) AS _train_x",
        "if(_trains, NULL, _x) AS _test_x",
        "_y",
    )
    moments_df = split_df.groupBy(*keys).agg(
        pair_moments("_train_x", "_y").alias("train"),
        pair_moments("_test_x", "_y").alias("test"),
    )
    return _with_error_metrics(
        _with_coefficients(moments_df.withColumn("penalty", lit(float(penalty))))
    ).selectExpr(
        *keys,
        "train.n AS n_train",
        "test.n AS n_test",
        "slope",
        "intercept",
        "rmse",
        "r2",
    )


def cross_validate_ridge(
    df: DataFrame, x: str, y: str, key: str, penalties: Sequence[float], folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation for every penalty in one scan, assigning rows to folds by ``key``.

    Returns ``penalty_no`` (1-based), ``fold`` (0-based), ``penalty, n_test, slope, intercept, rmse`` and
    each penalty's ``mean_rmse`` across folds.
    """
    by_fold = _select_finite_points(
        df, x, y, key_bucket(key, folds).alias("part")
    ).groupBy("part")
    padding_df = small_table(
        df.sparkSession,
        f"part int, {MOMENTS_SCHEMA}",
        [(i, *EMPTY_MOMENTS) for i in range(folds)],
    )
    moments_df = (
        by_fold.agg(pair_moments("_x", "_y").alias("moments"))
        .select("part", "moments.*")
        .union(padding_df)
    )
    split_df = moments_df.selectExpr(
        "*", f"explode(sequence(0, {folds - 1})) AS fold"
    ).selectExpr("*", "part = fold AS tests")
    trials_df = (
        merge_moments(split_df.repartition("fold"), ["fold", "tests"])
        .groupBy("fold")
        .agg(
            min_by("moments", "tests").alias("train"),
            max_by("moments", "tests").alias("test"),
        )
        .select(
            "*",
            posexplode(lit([float(penalty) for penalty in penalties])).alias(
                "place", "penalty"
            ),
        )
    )
    return _with_error_metrics(_with_coefficients(trials_df)).selectExpr(
        "place + 1 AS penalty_no",
        "fold",
        "penalty",
        "test.n AS n_test",
        "slope",
        "intercept",
        "rmse",
        "avg(rmse) OVER (PARTITION BY place) AS mean_rmse",
    )


def _fit_ridge_model(train: DataFrame, x: str, y: str, penalty: float) -> LinearModel:
    moments_df = _select_finite_points(train, x, y).agg(
        pair_moments("_x", "_y").alias("train")
    )
    fit = _with_coefficients(
        moments_df.withColumn("penalty", lit(float(penalty)))
    ).first()
    return LinearModel(fit.intercept, {x: fit.slope})


def fit_ridge(
    train: DataFrame, label: str, features: Sequence[str], penalty: float = PENALTY
) -> LinearModel:
    """Fit a ridge regression in one scan. A coefficient is 0 if its feature or the label is constant."""
    if len(features) == 1:
        return _fit_ridge_model(train, features[0], label, penalty)
    columns = [*features, label]
    n = 0
    means = np.zeros(len(columns))
    comoments = np.zeros((len(columns), len(columns)))
    for i, j, moments in (
        moment_matrix(train.filter(all_finite(*columns)), columns)
        .filter("moments.n > 0")
        .collect()
    ):
        n, means[i] = moments.n, moments.x_mean
        comoments[i, j] = comoments[j, i] = moments.xy
    if not n:
        return LinearModel(None, dict.fromkeys(features))

    coefficients = np.zeros(len(features))
    stddevs = np.sqrt(comoments.diagonal() / n)
    nonconstant = np.flatnonzero(stddevs[:-1])
    if stddevs[-1] > 0 and nonconstant.size:
        scales = stddevs[nonconstant]
        correlations = (
            comoments[np.ix_(nonconstant, nonconstant)] / n / np.outer(scales, scales)
        )
        ridge_matrix = correlations + penalty / stddevs[-1] * np.eye(nonconstant.size)
        coefficients[nonconstant] = (
            np.linalg.lstsq(ridge_matrix, comoments[nonconstant, -1] / n / scales)[0]
            / scales
        )
    return LinearModel(
        float(means[-1] - coefficients @ means[:-1]),
        dict(zip(features, coefficients.tolist())),
    )


def fit_predict_ridge(
    train: DataFrame,
    test: DataFrame,
    label: str,
    features: Sequence[str],
    penalty: float = PENALTY,
) -> tuple[LinearModel, DataFrame]:
    """Fit on ``train`` and return the model and ``test`` with a ``prediction`` column added."""
    model = fit_ridge(train, label, features, penalty)
    return model, test.withColumn("prediction", model.value())


def ridge_coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return a ``term, coefficient`` row for the intercept and for each feature."""
    terms = [("intercept", model.intercept), *model.coefficients.items()]
    return small_table(spark, "term string, coefficient double", terms)
