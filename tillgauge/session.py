"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillgauge.storage import is_local_mode

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report runs hundreds of small stages, many of which can reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("tillgauge").config(
        map={**DEFAULTS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Streaming opens one state store per shuffle partition, and the default of 200 overloads a single machine.
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
