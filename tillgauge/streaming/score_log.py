"""Monitor external classifiers by streaming their prediction log."""

from pyspark.sql import DataFrame, SparkSession

from tillgauge.functions.columns import utc_date
from tillgauge.operators.evaluation import confusion_counts
from tillgauge.sources.tables import stream_table
from tillgauge.streaming.sinks import StreamRun


def stream_confusion_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain confusion matrix counts per classifier and UTC scoring date."""
    predictions_df = stream_table(spark, tables, "class_scores").withColumn(
        "event_date", utc_date("scored_at")
    )
    counts_df = confusion_counts(
        predictions_df, "actual", "predicted", by=["model_name", "event_date"]
    )
    return StreamRun.at(spark, output, interval).upsert(
        counts_df,
        "confusion_counts",
        keys=["model_name", "event_date", "actual", "predicted"],
    )
