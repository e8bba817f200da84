"""Batch scoring: train and save the spending-score decision tree once, then score new records with the saved model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from tillgauge.functions.columns import all_finite, all_present, all_not_null
from tillgauge.models.tree import TreeClassifier, fit_tree
from tillgauge.operators.cleaning import fill_missing, compute_median_fills
from tillgauge.operators.features import FeatureEncoder
from tillgauge.operators.labels import label_above_median
from tillgauge.plans.rules import (
    CATEGORICAL,
    REQUIRED_COLUMNS,
    CUSTOMER,
    IMPUTED_COLUMNS,
    OUTCOME,
    SCORE,
)
from tillgauge.reports import Report, new_report
from tillgauge.sources.tables import read_table


def _is_complete() -> Column:
    return (
        all_present(*REQUIRED_COLUMNS)
        & all_finite(*REQUIRED_COLUMNS)
        & all_not_null(*CATEGORICAL)
    )


def save_score_model(raw: DataFrame, report: Report) -> None:
    """Train the tree on all complete historical purchases and save it with its fill values and category codes."""
    complete_df = raw.filter(_is_complete())
    fill_values = report.note("fills", compute_median_fills(raw, IMPUTED_COLUMNS))
    labelled_df = label_above_median(
        fill_missing(complete_df, fill_values), SCORE, OUTCOME
    )
    # The tree fits its own category codes, so the encoder only needs the schema.
    encoder = FeatureEncoder.fit(
        complete_df.limit(0), CATEGORICAL, exclude=[CUSTOMER, SCORE]
    )
    fit_tree(labelled_df, OUTCOME, encoder).save(report)


def score_records(df: DataFrame, model_report: Report) -> DataFrame:
    """Score deduplicated records with a saved model and return ``record_id, status, probability, prediction``.

    The status is ``invalid`` for an incomplete record, ``unseen`` if its gender or category never
    occurred in training, and otherwise ``scored``. Only scored records have a probability.
    """
    tree = TreeClassifier.load(model_report)
    fill_values = {
        name: value
        for name, value in model_report.figures("fills").items()
        if name in tree.encoder.names
    }
    imputed_df = fill_missing(
        df.select("record_id", *tree.encoder.names).distinct(), fill_values
    )
    status = (
        when(~_is_complete(), "invalid")
        .when(isnull("probability"), "unseen")
        .otherwise("scored")
    )
    return (
        tree.score(imputed_df, known_only=True)
        .withColumn("status", status)
        .selectExpr(
            "record_id",
            "status",
            "if(status = 'scored', probability, NULL) AS probability",
            "if(status = 'scored', prediction, NULL) AS prediction",
        )
    )


def score_new_purchases(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the decision tree on historical purchases, save it, and score the feed with the reloaded model."""
    with new_report(spark, output) as report:
        save_score_model(read_table(spark, tables, "purchases"), report)
    return score_records(read_table(spark, tables, "purchase_feed"), report)
