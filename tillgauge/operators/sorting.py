"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tillgauge.storage import checkpoint


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows globally using range partitioning.

    The input partition ID breaks ties, so even a heavily skewed sort key is split across tasks.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Sort the rows and prepend a column of consecutive row numbers starting at 1.

    Rows are numbered within each partition, then offset by the row count of preceding partitions. The sorted
    rows are checkpointed first, because recomputing the sort could choose different range boundaries.
    """
    sorted_df = checkpoint(
        sort_rows(df, order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_id, size in sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    ):
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = expr(f"_id + array({offsets_sql})[_range]").alias(output_col)
    return sorted_df.select(row_number, "*").drop("_range", "_id")
