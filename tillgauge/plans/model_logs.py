"""Jobs that evaluate external models from their prediction logs. Log entries are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last

from tillgauge.operators import evaluation, roc
from tillgauge.operators.charts import scatter_panels
from tillgauge.operators.sorting import with_row_numbers
from tillgauge.reports import new_report
from tillgauge.sources.tables import read_table

PER_MODEL = ("model_name",)


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC of each logged classifier."""
    return roc.roc_auc(
        read_table(spark, tables, "class_scores"), "actual", "score", PER_MODEL
    )


def roc_auc_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each logged classifier's ROC AUC to within 0.002, without shuffling its scores."""
    return roc.roc_auc_approx(
        read_table(spark, tables, "class_scores"), "actual", "score", PER_MODEL
    )


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each logged classifier's confusion counts, ROC points and accuracy at 101 thresholds."""
    return roc.threshold_sweep(
        read_table(spark, tables, "class_scores"), "actual", "score", PER_MODEL
    )


def model_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each logged classifier's accuracy on rows with a non-null label."""
    return evaluation.accuracy(
        read_table(spark, tables, "class_scores"), "actual", "predicted", PER_MODEL
    )


def confusion_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each logged classifier's full confusion matrix, including zero-count cells."""
    return evaluation.confusion_dense(
        read_table(spark, tables, "class_scores"), "actual", "predicted", PER_MODEL
    )


def accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the overall accuracy across all logged classifiers."""
    return evaluation.accuracy(
        read_table(spark, tables, "class_scores"), "actual", "predicted"
    )


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows by actual and predicted class across all logged classifiers."""
    return evaluation.confusion_counts(
        read_table(spark, tables, "class_scores"), "actual", "predicted"
    )


def sort_scored_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all predictions sorted by actual class, predicted class and descending score, numbered from 1.

    This groups errors of the same type, highest score first. The output files preserve the sort order.
    """
    predictions = read_table(spark, tables, "class_scores").select(
        "score_id", "model_name", "actual", "predicted", "score"
    )
    sort_keys = [
        asc_nulls_first("actual"),
        asc_nulls_first("predicted"),
        desc_nulls_last("score"),
        "score_id",
    ]
    with new_report(spark, output) as report:
        return report.write(
            "scored_cases", with_row_numbers(predictions, sort_keys, "sort_position")
        )


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the RMSE and R-squared of each logged amount model."""
    forecasts = read_table(spark, tables, "amount_forecasts")
    return evaluation.regression_metrics(
        forecasts, "actual_amount", "predicted_amount", PER_MODEL
    )


def residual_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Bin each logged amount model's residuals against its predictions into a 30 by 30 grid of counts."""
    residuals_df = evaluation.residuals(
        read_table(spark, tables, "amount_forecasts"),
        "actual_amount",
        "predicted_amount",
    )
    return scatter_panels(residuals_df, PER_MODEL, "predicted_amount", "residual")


def residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the residual of each logged amount forecast, or null if either amount is missing."""
    return evaluation.residuals(
        read_table(spark, tables, "amount_forecasts"),
        "actual_amount",
        "predicted_amount",
    )
