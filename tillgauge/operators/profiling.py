"""Column counts and summary statistics. Each function scans a column once, regardless of the number of metrics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, grouping, when

from tillgauge.functions import sql
from tillgauge.functions.columns import column, finite_or_null, numeric_columns
from tillgauge.functions.sql import NULL, literal, quoted
from tillgauge.operators.quantiles import find_thresholds
from tillgauge.storage import checkpoint, small_table

# Columns added by ``marginals``, named to avoid collisions with feature columns.
MARGINAL_NAME = "_counted"
MARGINAL_COUNT = "_count"

DESCRIPTION_FIELDS = "n bigint, mean_value double, stddev_value double, min_num double, max_num double, min_str string, max_str string"


def summarise(
    df: DataFrame,
    schema: str,
    row_exprs: Iterable[Sequence[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build summary rows from SQL aggregates and literals in a single scan.

    With ``by``, return one set of rows per group. Supports streaming DataFrames.
    """
    keys = [quoted(key) for key in by]
    return (
        df.groupBy(*keys)
        .agg(expr(f"{sql.records(schema, row_exprs)} AS _rows"))
        .selectExpr(*keys, "inline(_rows)")
    )


def select_finite_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given numeric columns as doubles, replacing non-finite values with null."""
    return df.selectExpr(*[f"{sql.finite(name)} AS {quoted(name)}" for name in columns])


def _count_nulls_sql(name: str) -> str:
    return f"count(*) - count({quoted(name)})"


def _count_equal_sql(name: str, value: float) -> str:
    return f"count_if({quoted(name)} = {literal(value)})"


def row_count(df: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Return the row count as ``n``, optionally filtering by a predicate first."""
    return (df if predicate is None else df.filter(predicate)).selectExpr(
        "count(*) AS n"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, n_null`` for every column. NaN and empty strings do not count as null."""
    return summarise(
        df,
        "column_name string, n_null bigint",
        [(literal(name), _count_nulls_sql(name)) for name in df.columns],
    )


def zero_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, n_zero`` for the given numeric columns."""
    return summarise(
        df,
        "column_name string, n_zero bigint",
        [(literal(name), _count_equal_sql(name, 0)) for name in columns],
    )


def missing_value_counts(
    df: DataFrame, zero_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, column_name, n_rows, n_null, n_zero`` per non-key column; ``n_zero`` only for ``zero_columns``."""
    row_exprs = [
        (
            literal(name),
            "count(*)",
            _count_nulls_sql(name),
            _count_equal_sql(name, 0) if name in zero_columns else NULL,
        )
        for name in df.columns
        if name not in by
    ]
    return summarise(
        df,
        "column_name string, n_rows bigint, n_null bigint, n_zero bigint",
        row_exprs,
        by,
    )


def invalid_counts(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Count null and sentinel values per column, returning ``column_name, n_invalid, has_invalid``."""
    row_exprs = [
        (
            literal(name),
            f"{_count_nulls_sql(name)} + {_count_equal_sql(name, sentinel)}",
        )
        for name in columns
    ]
    return summarise(df, "column_name string, n_invalid bigint", row_exprs).selectExpr(
        "*", "n_invalid > 0 AS has_invalid"
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, min_value, max_value`` over each column's finite values."""
    row_exprs = [
        (literal(name), f"min({quoted(name)})", f"max({quoted(name)})")
        for name in columns
    ]
    return summarise(
        select_finite_columns(df, columns),
        "column_name string, min_value double, max_value double",
        row_exprs,
    )


def _describe_column_sql(name: str, is_numeric: bool) -> list[str]:
    col_sql = quoted(name)
    min_max = [f"min({col_sql})", f"max({col_sql})"]
    numeric_stats = [
        f"avg({col_sql})",
        sql.sample_stddev(col_sql),
        *min_max,
        NULL,
        NULL,
    ]
    return [
        literal(name),
        f"count({col_sql})",
        *(numeric_stats if is_numeric else [NULL] * 4 + min_max),
    ]


def describe_table(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of every numeric or string column.

    Unlike ``DataFrame.describe``, statistics keep their types and non-finite values are ignored, so a NaN
    does not propagate to the mean. String columns get a min and max in code point order and no numeric statistics.

    String aggregates disable whole-stage codegen, so string and numeric columns are scanned separately.
    """
    schema = f"column_name string, {DESCRIPTION_FIELDS}"
    numeric_cols = numeric_columns(df)
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    finite_df = df.withColumns({name: finite_or_null(name) for name in numeric_cols})
    col_groups = (
        [numeric_cols, string_cols]
        if numeric_cols and string_cols
        else [numeric_cols + string_cols]
    )
    summaries = [
        summarise(
            finite_df,
            schema,
            [_describe_column_sql(name, name in numeric_cols) for name in cols],
        )
        for cols in col_groups
    ]
    return reduce(DataFrame.union, summaries)


def column_stats(df: DataFrame, name: str, rank_error: float = 0.0001) -> DataFrame:
    """Return one row of statistics for a column, or an empty DataFrame if the column is missing.

    The median requires a separate scan. Variance and standard deviation are sample statistics.
    """
    schema = (
        "n bigint, min_value double, max_value double, mean_value double, "
        "median_value double, variance_value double, stddev_value double"
    )
    if name not in df.columns:
        return small_table(df.sparkSession, schema)
    col_sql = quoted(name)
    median = find_thresholds(df, [name], 0.5, rank_error)[name]
    basic_stats = [
        f"{aggregate}({col_sql})" for aggregate in ("count", "min", "max", "avg")
    ]
    row = [
        *basic_stats,
        literal(median),
        sql.sample_variance(col_sql),
        sql.sample_stddev(col_sql),
    ]
    return summarise(select_finite_columns(df, [name]), schema, [row])


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a checkpointed frequency table with the count ``n`` of each value combination, including nulls.

    For low-cardinality columns, multi-pass statistics can read this small table instead of the full input.
    """
    return checkpoint(df.groupBy(*map(quoted, columns)).agg(expr("count(*) AS n")))


def marginals(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's marginal ``frequencies`` per ``by`` group in a single scan.

    Each row holds one value of the column named in ``MARGINAL_NAME`` and its ``MARGINAL_COUNT``.
    The other value columns are null.
    """
    keys, value_cols = ([column(name) for name in names] for names in (by, columns))
    marginal_name = coalesce(
        *[when(grouping(col) == 0, name) for name, col in zip(columns, value_cols)]
    )
    grouped = df.groupingSets([[*keys, col] for col in value_cols], *keys, *value_cols)
    return checkpoint(
        grouped.agg(
            marginal_name.alias(MARGINAL_NAME), count("*").alias(MARGINAL_COUNT)
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], drop_null: bool = True
) -> DataFrame:
    """Return ``column_name, value, n`` for each column's distinct values. The columns must share a common type."""
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    if drop_null:
        unpivoted_df = unpivoted_df.filter("value IS NOT NULL")
    return unpivoted_df.groupBy("column_name", "value").agg(expr("count(*) AS n"))
