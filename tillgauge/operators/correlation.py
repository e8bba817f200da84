"""Pearson correlation with pairwise deletion of missing values. A constant column yields null, not an error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillgauge.functions.columns import finite_or_null, numeric_columns
from tillgauge.functions.matrix_moments import partition_moments
from tillgauge.functions.moments import MOMENTS_SCHEMA, pair_moments, pearson
from tillgauge.functions.sql import quoted
from tillgauge.storage import small_table

EMPTY_MOMENTS = (0, None, None, None, None, None)


def merge_moments(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments (``MOMENTS_SCHEMA``) of disjoint row sets into one ``moments`` struct per group.

    Means are shifted by the group's minimum mean. This avoids catastrophic cancellation with large
    offsets and keeps a constant column's variance at exactly zero.
    """
    keys = [quoted(key) for key in by]
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    shifted_df = partials_df.selectExpr(
        "*",
        f"min(if(n > 0, x_mean, NULL)) {window} AS x0",
        f"min(if(n > 0, y_mean, NULL)) {window} AS y0",
    ).selectExpr("*", "x_mean - x0 AS dx", "y_mean - y0 AS dy")
    pooled_moments_sql = """struct(
        sum(n) AS n,
        min(x0) + try_divide(sum(n * dx), sum(n)) AS x_mean,
        min(y0) + try_divide(sum(n * dy), sum(n)) AS y_mean,
        sum(xx + n * dx * dx) - try_divide(sum(n * dx) * sum(n * dx), sum(n)) AS xx,
        sum(yy + n * dy * dy) - try_divide(sum(n * dy) * sum(n * dy), sum(n)) AS yy,
        sum(xy + n * dx * dy) - try_divide(sum(n * dx) * sum(n * dy), sum(n)) AS xy
    ) AS moments"""
    return shifted_df.groupBy(*keys).agg(expr(pooled_moments_sql))


def moment_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``i, j, moments`` for every pair of column indices i <= j, computed in a single scan.

    Each partition is pre-aggregated to one row per column pair before the shuffle.
    """
    schema = f"i int, j int, {MOMENTS_SCHEMA}"
    pairs = [(i, j, *EMPTY_MOMENTS) for j in range(len(columns)) for i in range(j + 1)]
    partials_df = small_table(df.sparkSession, schema, pairs)
    if columns:
        numeric_df = df.selectExpr(
            *[
                f"double({quoted(name)}) AS c{index}"
                for index, name in enumerate(columns)
            ]
        )
        partials_df = numeric_df.mapInArrow(partition_moments, schema).union(
            partials_df
        )
    return merge_moments(partials_df, ["i", "j"])


def pearson_corr(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the count ``n`` and Pearson coefficient ``r`` over the rows where both columns are finite."""
    moments_df = df.select(
        finite_or_null(x).alias("x"), finite_or_null(y).alias("y")
    ).agg(pair_moments("x", "y").alias("moments"))
    return moments_df.select("moments.n", pearson("moments").alias("r"))


def corr_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``col_a, col_b, n, r`` for every ordered pair of columns. Defaults to all numeric columns."""
    columns = numeric_columns(df) if columns is None else columns
    names = lit(list(columns)).cast("array<string>")
    upper_triangle_df = moment_matrix(df, columns).select(
        "i", "j", "moments.n", pearson("moments").alias("r")
    )
    symmetric_df = upper_triangle_df.selectExpr(
        "inline(array_distinct(array(struct(i AS a, j AS b), struct(j AS a, i AS b))))",
        "n",
        "if(i = j, sign(r), r) AS r",
    )
    return symmetric_df.select(
        names[col("a")].alias("col_a"), names[col("b")].alias("col_b"), "n", "r"
    )
