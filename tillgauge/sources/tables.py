"""Readers for the retailer's Parquet tables. Each is a ``<name>.parquet`` file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillgauge import settings

PURCHASE_SCHEMA = (
    "customer_id bigint, age int, gender string, annual_income int, spending_score int, "
    "purchase_category string, total_purchases int, purchase_amount double"
)
PURCHASE_COLUMNS = tuple(field.split()[0] for field in PURCHASE_SCHEMA.split(", "))

LINE_SCHEMA = "file_id bigint, channel string, line_no int, line_text string"

SCHEMAS = {
    "purchases": PURCHASE_SCHEMA,
    "purchase_feed": f"record_id bigint, purchased_at timestamp, sent_at timestamp, {PURCHASE_SCHEMA}",
    "export_lines": LINE_SCHEMA,
    "partner_lines": LINE_SCHEMA,
    "class_scores": (
        "score_id bigint, model_name string, scored_at timestamp, customer_id bigint, "
        "score double, predicted int, actual int"
    ),
    "amount_forecasts": (
        "forecast_id bigint, model_name string, customer_id bigint, "
        "predicted_amount double, actual_amount double"
    ),
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def discover_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that handle optional columns."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size.

    By default Spark ignores files more than a week older than the newest, which would skip late uploads
    that preserve their modification time. This reader effectively disables that age limit.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=settings.stream_batch_bytes(spark), maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # The braces make the path a glob, which is the only way a file stream accepts a single-file table.
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{tables}/{{{name}}}.parquet")
    )
