"""DataFrame and column helpers shared by the corpus operators. All use built-in Spark expressions."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from tillgauge.functions.sql import quoted

SPANS_TYPE = "array<struct<start: int, end: int>>"


def column(name: str) -> Column:
    """Return a column by its exact name, escaping any special characters."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash as binary."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda inside ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str = "work") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df)
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def lookup_join(
    df: DataFrame,
    join_keys: Sequence[Column],
    lookup_df: DataFrame,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Join ``join_keys`` to the leading columns of ``lookup_df``, adding the matching row as the struct ``output_col``.

    Null keys match each other. A null-safe join also reshuffles both sides instead of reusing an aggregate's
    partitioning, which is the only plan shape in which adaptive query execution (AQE) splits a skewed key.
    """
    entries_df = lookup_df.select(struct("*").alias(output_col))
    conditions = [
        key.eqNullSafe(col(output_col)[name])
        for key, name in zip(join_keys, lookup_df.columns)
    ]
    return df.join(entries_df, reduce(and_, conditions), how)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``lookup_join`` on shared key columns, adding the non-key columns of ``lookup_df`` to ``df``."""
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    joined_df = lookup_join(
        df,
        [col(key) for key in join_keys],
        lookup_df.select(*join_keys, *value_cols),
        "entry",
        how,
    )
    return joined_df.select(
        *df.columns, *[col("entry")[name].alias(name) for name in value_cols]
    )


def repartition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Assign integer ``bucket`` values to partitions round-robin, avoiding the imbalance of hash partitioning."""
    n_partitions = min(
        n_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, "bucket")


def merge_spans(spans: Column) -> Column:
    """Sort an array of ``start``/``end`` structs and merge overlapping and adjacent spans."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )
