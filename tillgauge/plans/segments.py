"""Customer segmentation: the young high-score segment, top spenders and per-customer spend statistics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tillgauge.functions.columns import all_finite, all_not_null
from tillgauge.functions.moments import sample_stddev
from tillgauge.operators import relational
from tillgauge.operators.group_quantiles import group_quantiles
from tillgauge.parallel import run_concurrently
from tillgauge.plans.profiles import purchase_tables
from tillgauge.plans.rules import (
    AGE,
    AMOUNT,
    CUSTOMER,
    SCORE,
    SEGMENT_PREDICATE,
    TIE_BREAK,
    clean,
    cleaned_purchases,
    valid_purchases,
)
from tillgauge.reports import Report, new_report

# Aggregates that show whether the segment predicate can match any rows.
SEGMENT_AGGREGATES = f"""
    min(age) AS min_age, max(age) AS max_age, min(spending_score) AS min_score, max(spending_score) AS max_score,
    count_if({SEGMENT_PREDICATE}) AS n_matches"""


def report_segments(
    clean_tables: Mapping[str, DataFrame], report: Report
) -> dict[str, DataFrame]:
    """Return each table's segment, falling back to its top five rows by score if the segment is empty.

    Each table is registered in turn as the ``customers`` view, and the last one stays registered. The
    ``segments`` metrics record each table's age range, score range and match count.
    """
    query = f"SELECT {SEGMENT_AGGREGATES} FROM customers"
    summary_dfs = [
        relational.sql_view(df, query, "customers") for df in clean_tables.values()
    ]
    summary_rows = run_concurrently(
        report.spark, *[summary_df.first for summary_df in summary_dfs]
    )
    metrics = report.note(
        "segments",
        {name: row.asDict() for name, row in zip(clean_tables, summary_rows)},
    )
    return {
        name: relational.segment_or_top(
            df,
            SEGMENT_PREDICATE,
            [AGE, SCORE],
            by=SCORE,
            tie_break=TIE_BREAK,
            n_matches=metrics[name]["n_matches"],
        )
        for name, df in clean_tables.items()
    }


def segment_or_top(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each table's cleaned rows with age under 50 and score above 100, or its top five by score if none match."""
    raw_tables = purchase_tables(spark, tables)
    cleaned_dfs = run_concurrently(
        spark, *[partial(clean, raw_df, [SCORE]) for raw_df in raw_tables.values()]
    )
    with new_report(spark, output) as report:
        return relational.union_named_results(
            report_segments(dict(zip(raw_tables, cleaned_dfs)), report)
        )


def segment_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the customer ID, age and score of every cleaned purchase in the young high-score segment."""
    return relational.segment_filter(
        cleaned_purchases(spark, tables, [SCORE]),
        SEGMENT_PREDICATE,
        [CUSTOMER, AGE, SCORE],
    )


def top_spenders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five cleaned rows, ranked by spending score."""
    cleaned_df = cleaned_purchases(spark, tables, [SCORE]).select(CUSTOMER, AGE, SCORE)
    return relational.top_k(cleaned_df, SCORE, tie_break=TIE_BREAK)


def customer_spend_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, min, max, mean, median and standard deviation of each customer's valid amounts."""
    valid_df = valid_purchases(spark, tables).filter(
        all_not_null(CUSTOMER) & all_finite(AMOUNT)
    )
    aggregates = [
        count("*").alias("n"),
        F.min(AMOUNT).alias("min_amount"),
        F.max(AMOUNT).alias("max_amount"),
        avg(AMOUNT).alias("mean_amount"),
        sample_stddev(AMOUNT).alias("stddev_amount"),
    ]
    return group_quantiles(valid_df, [CUSTOMER], AMOUNT, [0.5], aggregates).selectExpr(
        CUSTOMER,
        "n",
        "min_amount",
        "max_amount",
        "mean_amount",
        "quantiles[0] AS median_amount",
        "stddev_amount",
    )
