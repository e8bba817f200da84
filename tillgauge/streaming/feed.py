"""Streaming jobs on the point-of-sale purchase feed, which has at-least-once, out-of-order delivery."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr

from tillgauge.functions.columns import all_finite, all_present, all_not_null, utc_date
from tillgauge.functions.moments import pair_moments, pearson, sample_stddev
from tillgauge.models.linear import LinearModel
from tillgauge.models.ridge import fit_ridge
from tillgauge.operators.cleaning import fill_missing, compute_median_fills
from tillgauge.operators.evaluation import residuals
from tillgauge.operators.profiling import missing_value_counts
from tillgauge.plans.rules import (
    AGE,
    AMOUNT,
    CATEGORY,
    CUSTOMER,
    IMPUTED_COLUMNS,
    INCOME,
    MEASURES,
    SCORE,
    SEGMENT_PREDICATE,
    filter_categorised,
    is_train_customer,
    filter_valid,
    valid_purchases,
)
from tillgauge.sources.tables import PURCHASE_COLUMNS, read_table, stream_table
from tillgauge.streaming.deliveries import deduplicate_stream
from tillgauge.streaming.sinks import StreamRun

RECORD_KEY = "record_id"


def _stream_purchase_feed(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "purchase_feed")


def _event_time() -> Column:
    """Return the till's purchase timestamp, falling back to the time the record was first sent."""
    return coalesce("purchased_at", "sent_at")


def stream_clean_purchases(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Impute missing values with historical purchase medians and write each valid record exactly once."""
    run = StreamRun.at(spark, output, interval)
    medians = run.remember(
        "fills",
        lambda: compute_median_fills(
            read_table(spark, tables, "purchases"), IMPUTED_COLUMNS
        ),
    )
    cleaned_df = fill_missing(
        filter_valid(_stream_purchase_feed(spark, tables)), medians
    ).select(RECORD_KEY, *PURCHASE_COLUMNS)
    return run.append(
        deduplicate_stream(cleaned_df, RECORD_KEY),
        "clean_purchases",
        state_on_disk=True,
    )


def stream_ridge_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Predict each valid record's amount from income and write the predictions and residuals.

    The ridge model is fitted on historical purchases.
    """
    run = StreamRun.at(spark, output, interval)
    model_params = run.remember(
        "line",
        lambda: asdict(
            fit_ridge(
                valid_purchases(spark, tables).filter(is_train_customer()),
                AMOUNT,
                [INCOME],
            )
        ),
    )
    valid_df = filter_valid(_stream_purchase_feed(spark, tables)).filter(
        all_finite(AMOUNT)
    )
    predictions_df = valid_df.withColumn(
        "prediction", LinearModel(**model_params).value()
    )
    residuals_df = residuals(predictions_df, AMOUNT).select(
        RECORD_KEY, "prediction", "residual"
    )
    return run.append(
        deduplicate_stream(residuals_df, RECORD_KEY), "residuals", state_on_disk=True
    )


def stream_missing_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor data quality with daily null and zero counts per measure, including duplicate deliveries."""
    deliveries_df = _stream_purchase_feed(spark, tables).select(
        utc_date(_event_time()).alias("event_date"), *MEASURES
    )
    counts_df = missing_value_counts(deliveries_df, MEASURES, by=["event_date"])
    return StreamRun.at(spark, output, interval).upsert(
        counts_df, "missing_counts", keys=["event_date", "column_name"]
    )


def stream_category_stats(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running statistics of valid amounts per category, including correlation with spending score."""
    amounts_df = filter_categorised(
        filter_valid(_stream_purchase_feed(spark, tables))
    ).selectExpr(RECORD_KEY, CATEGORY, AMOUNT, f"double(nullif({SCORE}, 0)) AS {SCORE}")
    aggregated_df = (
        deduplicate_stream(amounts_df, RECORD_KEY)
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("n"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            avg(AMOUNT).alias("mean_amount"),
            sample_stddev(AMOUNT).alias("stddev_amount"),
            pair_moments(AMOUNT, SCORE).alias("moments"),
        )
    )
    stats_df = aggregated_df.withColumn("r", pearson("moments")).drop("moments")
    return StreamRun.at(spark, output, interval).upsert(
        stats_df, "category_stats", keys=[CATEGORY], state_on_disk=True
    )


def stream_segment_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest age and score, flagging those in the young high-score segment.

    The output table is the only state. The latest record is chosen by event time, not arrival
    order, so stale or duplicate deliveries have no effect.
    """
    valid_df = filter_valid(_stream_purchase_feed(spark, tables)).filter(
        all_not_null(CUSTOMER) & all_present(SCORE)
    )
    updates_df = valid_df.select(
        CUSTOMER,
        RECORD_KEY,
        AGE,
        SCORE,
        expr(f"{SEGMENT_PREDICATE} AS in_segment"),
        _event_time().alias("event_time"),
    )
    run = StreamRun.at(spark, output, interval)
    return run.upsert(
        updates_df, "customers", keys=[CUSTOMER], newest_by=["event_time", RECORD_KEY]
    ).drop("event_time")
