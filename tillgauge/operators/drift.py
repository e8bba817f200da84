"""Per-column distribution drift between a baseline (``past``) and a current (``new``) dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillgauge.functions import sql
from tillgauge.functions.columns import numeric_columns
from tillgauge.functions.sql import NULL, literal, quoted
from tillgauge.operators.lookups import Lookup
from tillgauge.storage import checkpoint, small_table


def _count_values_by_dataset(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    sentinel: float,
) -> DataFrame:
    """Return value counts per dataset as ``column_name, number, text, past, new``.

    For a missing value, both ``number`` and ``text`` are null.
    """
    numeric_names = numeric_columns(baseline_df)

    def build_record(name: str) -> tuple[str, str, str]:
        if name in numeric_names:
            return (
                literal(name),
                f"nullif({sql.finite(name)}, {literal(sentinel)})",
                NULL,
            )
        return literal(name), NULL, quoted(name)

    unpivot_sql = f"inline({sql.records('column_name string, number double, text string', map(build_record, columns))})"
    combined_df = baseline_df.selectExpr(unpivot_sql, "true AS is_past").union(
        current_df.selectExpr(unpivot_sql, "false AS is_past")
    )
    return combined_df.groupBy("column_name", "number", "text").agg(
        expr("count_if(is_past) AS past"), expr("count_if(NOT is_past) AS new")
    )


def column_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    sentinel: float = 0,
) -> DataFrame:
    """Return ``column_name, n_past, n_new, missing_past, missing_new, distance, n_outside`` for each column.

    Nulls count as missing, as do the sentinel, NaN and infinities in numeric columns. Over the remaining values,
    ``distance`` is the Kolmogorov-Smirnov distance for numbers and the total variation distance for strings.
    ``n_outside`` counts current values outside the baseline range or, for strings, absent from the baseline.
    Both are exact, and null if either dataset has no values.

    Each input is scanned once. The value counts are then range-partitioned, and each partition's cumulative
    counts are offset by the totals of the preceding partitions, so no task sorts a whole column.
    """
    partitioned_df = _count_values_by_dataset(
        baseline_df, current_df, columns, sentinel
    ).repartitionByRange("column_name", "number", "text")
    is_missing_sql = "number IS NULL AND text IS NULL AS is_missing"
    counts_df = checkpoint(
        partitioned_df.selectExpr("*", "spark_partition_id() AS part", is_missing_sql)
    )
    keys = ["column_name", "is_missing", "part"]
    column_window = "PARTITION BY column_name, is_missing"
    offsets_df = (
        counts_df.groupBy(*keys)
        .agg(F.sum("past").alias("past"), F.sum("new").alias("new"))
        .selectExpr(
            *keys,
            *[
                f"sum({side}) OVER ({column_window}) AS n_{side}"
                for side in ("past", "new")
            ],
            *[
                f"sum({side}) OVER ({column_window} ORDER BY part) - {side} AS {side}_before"
                for side in ("past", "new")
            ],
        )
    )
    running_window = f"{column_window}, part ORDER BY number ROWS UNBOUNDED PRECEDING"
    running_totals = [
        f"{side}_before + sum({side}) OVER ({running_window}) AS {side}_so_far"
        for side in ("past", "new")
    ]
    diff_template = "abs(try_divide(past{0}, n_past) - try_divide(new{0}, n_new))"
    metrics_df = (
        Lookup.measure(checkpoint(offsets_df), keys)
        .attach(counts_df)
        .selectExpr("*", *running_totals)
        .groupBy("column_name", "is_missing")
        .agg(
            F.max("n_past"),
            F.max("n_new"),
            expr(
                f"if(count(number) > 0, max({diff_template.format('_so_far')}), sum({diff_template.format('')}) / 2)"
            ),
            expr(
                "sum(if(past = 0 AND (number IS NULL OR past_so_far IN (0, n_past)), new, 0))"
            ),
        )
    )
    metrics = {
        (name, is_missing): values for name, is_missing, *values in metrics_df.collect()
    }

    def build_row(name: str) -> tuple:
        n_past, n_new, *drift = metrics.get((name, False), (0, 0))
        return (
            name,
            n_past,
            n_new,
            *metrics.get((name, True), (0, 0))[:2],
            *(drift if n_past and n_new else (None, None)),
        )

    return small_table(
        baseline_df.sparkSession,
        "column_name string, n_past bigint, n_new bigint, missing_past bigint, missing_new bigint, "
        "distance double, n_outside bigint",
        map(build_row, columns),
    )
