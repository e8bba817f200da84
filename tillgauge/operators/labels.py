"""Binary labels based on quantiles of the input data. A null or non-finite input is labelled 0."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillgauge.functions.sql import finite, literal
from tillgauge.operators.quantiles import find_thresholds


def exceeds_threshold(column: str, threshold: float | None) -> Column:
    """Return 1.0 where the column is strictly above the threshold, otherwise 0.0."""
    return expr(f"if({finite(column)} > {literal(threshold)}, 1D, 0D)")


def meets_all_thresholds(thresholds: Mapping[str, float | None]) -> Column:
    """Return 1 where every column is at or above its threshold, otherwise 0."""
    condition = " AND ".join(
        f"{finite(column)} >= {literal(threshold)}"
        for column, threshold in thresholds.items()
    )
    return expr(f"if({condition}, 1, 0)")


def label_above_median(
    df: DataFrame, column: str, label: str = "outcome", rank_error: float = 0.0
) -> DataFrame:
    """Label rows strictly above the column's lower median as positive, so at most half are positive."""
    return df.withColumn(
        label,
        exceeds_threshold(
            column, find_thresholds(df, [column], 0.5, rank_error)[column]
        ),
    )


def label_top_quantile(
    df: DataFrame,
    columns: Sequence[str],
    prob: float = 0.7,
    label: str = "high_spender",
    rank_error: float = 0.0,
) -> DataFrame:
    """Label rows as positive if every given column is at or above its ``prob`` quantile."""
    return df.withColumn(
        label, meets_all_thresholds(find_thresholds(df, columns, prob, rank_error))
    )
