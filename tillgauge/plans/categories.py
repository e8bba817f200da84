"""Spending analysis by purchase category. Category strings are used as stored, without normalisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from tillgauge.functions.columns import all_not_null
from tillgauge.functions.moments import pair_moments, pearson
from tillgauge.operators.boxes import group_outliers
from tillgauge.operators.density import group_density
from tillgauge.operators.group_quantiles import group_quantiles
from tillgauge.operators.relational import top_k_per_group
from tillgauge.plans.rules import (
    AMOUNT,
    CATEGORY,
    CUSTOMER,
    HIGH_SPENDER,
    SCORE,
    SEGMENT_PREDICATE,
    filter_categorised,
    cleaned_purchases,
    valid_purchases,
    with_labels,
)

# Treat amounts this close to an IQR fence as equal to it: fences have floating-point error, amounts are whole pence.
FENCE_TOLERANCE = 0.000001


def category_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-category mean and median amount, amount-score correlation, and segment and high-spender counts."""
    purchases_df = filter_categorised(
        with_labels(cleaned_purchases(spark, tables, [SCORE]), [HIGH_SPENDER]).rows
    )
    aggregates = [
        count("*").alias("n"),
        avg(AMOUNT).alias("mean_amount"),
        pair_moments(AMOUNT, SCORE).alias("moments"),
        expr(f"count_if({SEGMENT_PREDICATE}) AS n_segment"),
        F.sum(HIGH_SPENDER).alias("n_high_spenders"),
    ]
    return group_quantiles(purchases_df, [CATEGORY], AMOUNT, [0.5], aggregates).select(
        CATEGORY,
        "n",
        "mean_amount",
        expr("quantiles[0] AS median_amount"),
        pearson("moments").alias("r"),
        "n_segment",
        "n_high_spenders",
    )


def category_amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid purchases whose amount is an outlier within their category, using the IQR rule."""
    purchases_df = filter_categorised(valid_purchases(spark, tables)).select(
        CUSTOMER, CATEGORY, AMOUNT
    )
    return group_outliers(purchases_df, [CATEGORY], AMOUNT, tolerance=FENCE_TOLERANCE)


def top_customers_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five customers in each category by total spend, net of refunds."""
    totals_df = (
        filter_categorised(valid_purchases(spark, tables))
        .filter(all_not_null(CUSTOMER))
        .groupBy(CATEGORY, CUSTOMER)
        .agg(count("*").alias("n"), F.round(F.sum(AMOUNT), 2).alias("total_amount"))
    )
    top_df = top_k_per_group(
        totals_df, [CATEGORY], "total_amount", tie_break=[CUSTOMER]
    )
    return top_df.select(CATEGORY, "place", CUSTOMER, "n", "total_amount")


def amount_density_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the density of valid amounts per category, to within 1% of the peak density."""
    return group_density(
        filter_categorised(valid_purchases(spark, tables)), [CATEGORY], AMOUNT
    )
