"""Profiling jobs for the purchase tables: previews, summaries, missing values, quantiles, correlations and drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillgauge.functions.columns import numeric_columns
from tillgauge.operators import correlation, drift, profiling, quantiles, relational
from tillgauge.parallel import run_concurrently
from tillgauge.plans.rules import (
    AGE,
    CUSTOMER,
    SCORE,
    ZERO_COUNT_COLUMNS,
    cleaned_purchases,
)
from tillgauge.sources.tables import PURCHASE_COLUMNS, discover_table, read_table

PREVIEW_ROWS = 1000

# Covers both tails and includes the 70th percentile, the high-spender threshold.
PROFILE_PERCENTILES = (1, 5, 25, 50, 70, 75, 95, 99)


def purchase_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Load the wide pharmacy table and the main purchases table with all stored columns, keyed by table name."""
    table_names = ("purchases_wide", "purchases")
    return dict(
        zip(
            table_names,
            run_concurrently(
                spark,
                *[partial(discover_table, spark, tables, name) for name in table_names]
            ),
        )
    )


def head_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Preview 1,000 raw purchases."""
    return relational.head_rows(read_table(spark, tables, "purchases"), PREVIEW_ROWS)


def describe_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of each raw column."""
    return profiling.describe_table(read_table(spark, tables, "purchases"))


def missing_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw rows, nulls per column, and zeros that represent missing values."""
    return profiling.missing_value_counts(
        read_table(spark, tables, "purchases"), ZERO_COUNT_COLUMNS
    )


def column_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the age and score ranges of cleaned rows, to check whether a segment filter can match any rows."""
    return profiling.column_ranges(
        cleaned_purchases(spark, tables, [SCORE]), [AGE, SCORE]
    )


def corr_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns in each raw purchase table."""
    source_dfs = purchase_tables(spark, tables)
    return relational.union_named_results(
        {name: correlation.corr_matrix(raw_df) for name, raw_df in source_dfs.items()}
    )


def quantile_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute eight percentiles for each measure column of the raw wide table, within a rank error of 0.01%."""
    wide_df = discover_table(spark, tables, "purchases_wide")
    probs = [percent / 100 for percent in PROFILE_PERCENTILES]
    quantiles_df = quantiles.quantiles(
        wide_df, numeric_columns(wide_df, exclude=[CUSTOMER]), probs, rank_error=0.0001
    )
    return quantiles_df.selectExpr(
        "column_name", "int(rint(prob * 100)) AS pct", "n", "value AS quantile_value"
    )


def feed_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per-column drift between the feed and the historical purchases used to fit fill values and models."""
    columns = [name for name in PURCHASE_COLUMNS if name != CUSTOMER]
    feed_df = (
        read_table(spark, tables, "purchase_feed")
        .select("record_id", *columns)
        .distinct()
    )
    return drift.column_drift(read_table(spark, tables, "purchases"), feed_df, columns)
