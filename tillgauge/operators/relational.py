"""Column and row selection: projections, SQL over temporary views, segment filters, previews and top-k queries."""

import threading
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit, row_number

from tillgauge.functions.columns import numeric_columns
from tillgauge.functions.sql import quoted

# Concurrent jobs in a session may use the same view name.
_TEMP_VIEW_LOCK = threading.Lock()


def select_columns(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the ``include`` columns (by default all, in schema order), omitting those in ``exclude``."""
    names = df.columns if include is None else include
    return df.select(*[quoted(name) for name in names if name not in exclude])


def select_numeric(df: DataFrame) -> DataFrame:
    """Select all numeric columns, including numeric identifiers."""
    return select_columns(df, numeric_columns(df))


def union_named_results(
    results: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Union results with the same schema, prepending a column with each result's name."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(name_col), "*") for name, df in results.items()),
    )


def sql_view(df: DataFrame, query: str, view_name: str = "customers") -> DataFrame:
    """Register the DataFrame as a temporary view and run a SQL query."""
    with _TEMP_VIEW_LOCK:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.sql(query)


def segment_filter(
    df: DataFrame, predicate: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Filter by the predicate and select the given columns, keeping duplicates."""
    return select_columns(df.filter(predicate), columns)


def head_rows(
    df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows. Without ``order_by``, the rows are arbitrary and not a random sample."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _top_k_order(by: str, tie_break: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(quoted(by)),
        *[asc_nulls_last(quoted(name)) for name in tie_break],
    ]


def top_k(
    df: DataFrame, by: str, k: int = 5, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest ``by`` values, with their 1-based rank in ``place``.

    Ties are broken by ``tie_break`` ascending, and nulls sort last. Each task emits only its
    local top ``k`` rows, which avoids a global sort.
    """
    top_df = df.orderBy(*_top_k_order(by, tie_break)).limit(k).coalesce(1)
    return top_df.selectExpr("int(monotonically_increasing_id() + 1) AS place", "*")


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    by: str,
    k: int = 5,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_k`` rows of each group.

    Spark applies the limit in every task before the shuffle, so a large group shuffles only ``k`` rows
    per task.
    """
    window = Window.partitionBy(*map(quoted, group_keys)).orderBy(
        *_top_k_order(by, tie_break)
    )
    return df.withColumn("place", row_number().over(window)).filter(f"place <= {k}")


def segment_or_top(
    df: DataFrame,
    predicate: Column | str,
    columns: Sequence[str],
    by: str,
    k: int = 5,
    tie_break: Sequence[str] = (),
    n_matches: int | None = None,
) -> DataFrame:
    """Return the matching rows or, if there are none, the overall ``top_k`` flagged with ``is_fallback``.

    Pass ``n_matches`` if the match count is already known, to avoid an extra Spark action.
    """
    matched_df = segment_filter(df, predicate, columns)
    is_fallback = matched_df.isEmpty() if n_matches is None else n_matches == 0
    result_df = (
        select_columns(top_k(df, by, k, tie_break), columns)
        if is_fallback
        else matched_df
    )
    return result_df.withColumn("is_fallback", lit(is_fallback))
