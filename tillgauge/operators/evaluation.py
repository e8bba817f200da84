"""Model evaluation metrics: accuracy, confusion matrices and regression error.

Each operator takes any scored DataFrame, plus ``by`` columns to evaluate several models at once. All
use partial aggregation before the shuffle, so they tolerate skew towards one model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from tillgauge.functions.columns import all_finite, all_not_null, column
from tillgauge.functions.sql import quoted


def accuracy(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, n, n_correct, accuracy`` over rows with a non-null label. Null predictions count as incorrect."""
    counts_df = df.groupBy(*map(quoted, by)).agg(
        expr(f"count({quoted(label)}) AS n"),
        expr(f"count_if({quoted(label)} = {quoted(prediction)}) AS n_correct"),
    )
    return counts_df.selectExpr("*", "try_divide(n_correct, n) AS accuracy")


def confusion_counts(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, actual, predicted, n`` for each observed pair of classes. Supports streaming."""
    pair = [column(label).alias("actual"), column(prediction).alias("predicted")]
    return (
        df.filter(all_not_null(label, prediction))
        .groupBy(*map(quoted, by), *pair)
        .agg(expr("count(*) AS n"))
    )


def confusion_dense(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``confusion_counts`` as a dense, zero-filled matrix over the classes seen in either column.

    The matrix is built from the aggregated counts, so its cost depends only on the number of classes.
    """
    keys = [quoted(key) for key in by]
    matrices_df = (
        confusion_counts(df, label, prediction, by)
        .groupBy(*keys)
        .agg(expr("collect_list(struct(actual, predicted, n)) AS cells"))
        .selectExpr("*", "array_union(cells.actual, cells.predicted) AS classes")
    )
    matrix_rows_df = matrices_df.selectExpr(
        "*", "explode(classes) AS actual"
    ).selectExpr(
        *keys,
        "actual",
        "classes",
        "filter(cells, cell -> cell.actual = actual) AS cells",
    )
    return matrix_rows_df.selectExpr("*", "explode(classes) AS predicted").selectExpr(
        *keys,
        "actual",
        "predicted",
        "coalesce(get(filter(cells, cell -> cell.predicted = predicted), 0).n, 0L) AS n",
    )


def residuals(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Add a ``residual`` column (actual minus predicted). Supports streaming."""
    return df.withColumn(
        "residual", expr(f"double({quoted(label)}) - double({quoted(prediction)})")
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, n, rmse, r2`` over the rows where both label and prediction are finite.

    R squared compares the mean squared error with the label variance of those same rows, and is
    null if that variance is zero.
    """
    is_valid = all_finite(label, prediction)
    residuals_df = residuals(df, label, prediction).select(
        *map(quoted, by),
        when(is_valid, column(label).cast("double")).alias("_actual"),
        when(is_valid, column("residual")).alias("_error"),
    )
    unexplained_fraction = "try_divide(avg(_error * _error), var_pop(_actual))"
    return residuals_df.groupBy(*map(quoted, by)).agg(
        expr("count(_actual) AS n"),
        expr("sqrt(avg(_error * _error)) AS rmse"),
        expr(
            f"if(min(_actual) < max(_actual), 1 - {unexplained_fraction}, NULL) AS r2"
        ),
    )
