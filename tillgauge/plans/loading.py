"""Jobs that inspect and ingest point-of-sale CSV exports and quarantine malformed lines."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tillgauge.functions import sql
from tillgauge.functions.columns import finite_or_null
from tillgauge.functions.csv_fields import INFERRED_TYPES, infer_type_index
from tillgauge.operators.profiling import DESCRIPTION_FIELDS
from tillgauge.operators.validation import find_malformed_lines
from tillgauge.parallel import run_concurrently
from tillgauge.reports import new_report
from tillgauge.sources import csv_files
from tillgauge.sources.csv_files import FILE_ORDER_SQL
from tillgauge.sources.exports import read_bundles, read_exports
from tillgauge.sources.line_archive import bundled_lines, merged_lines, write_files
from tillgauge.sources.tables import PURCHASE_SCHEMA, read_table
from tillgauge.storage import (
    get_path_depth,
    checkpoint,
    new_scratch_path,
    scratch_space,
)

PREVIEW_RECORDS = 5

# Spark's directory name for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _restore_archive(
    spark: SparkSession, tables: str, archive: str, folder: str
) -> str:
    return write_files(merged_lines(read_table(spark, tables, archive)), folder)


@contextmanager
def restored_exports(
    spark: SparkSession, tables: str, archive: str = "export_lines"
) -> Iterator[str]:
    """Yield a temporary directory with the archive restored as CSV files, merged by channel and header."""
    with scratch_space(spark, "exports") as folder:
        yield _restore_archive(spark, tables, archive, folder)


def _channel() -> Column:
    """Extract the channel from the URL-encoded ``folder`` column, accepting both ``web`` and ``channel=web``."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    folder_name = percent_decode(col("folder"))
    partition_value = percent_decode(
        regexp_replace(folder_name, f"^channel=({_EMPTY_PARTITION})?", "")
    )
    return (
        when(folder_name.startswith("channel="), partition_value)
        .otherwise(folder_name)
        .alias("channel")
    )


def _describe_columns(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer each column's type and compute its summary statistics per ``folder`` in a single aggregation.

    Headers are joined to the aggregates rather than to the records. The join drops statistics for
    extra fields that have no header column.
    """
    typed_df = csv_files.explode_fields(records, "fields", ["folder"]).withColumn(
        "type_no", infer_type_index("text")
    )
    parsed_df = typed_df.withColumn(
        "number", expr("try_cast(text AS double)")
    ).withColumn("number", finite_or_null("number"))
    # collect_set makes Spark use hash aggregation. With string min/max alone, it would sort all fields.
    widest_type_index = array_max(collect_set("type_no"))
    numeric_aggs = f"count(number), avg(number), {sql.sample_stddev('number')}, min(number), max(number), NULL, NULL"
    string_aggs = "count(*), NULL, NULL, NULL, NULL, min(text), max(text)"
    summaries = expr(sql.records(DESCRIPTION_FIELDS, [[numeric_aggs], [string_aggs]]))
    stats_df = parsed_df.groupBy("folder", "place").agg(
        lit(list(INFERRED_TYPES))[widest_type_index].alias("data_type"),
        count("*").alias("n_values"),
        summaries.alias("both"),
    )
    return (
        headers.selectExpr("folder", "posexplode(names) AS (place, column_name)")
        .join(stats_df, ["folder", "place"], "left")
        .selectExpr(
            "*",
            "place + 1 AS column_no",
            "true AS is_nullable",
            "both[int(data_type = 'string')] AS summary",
        )
        .select(_channel(), *csv_files.CsvColumn._fields, "summary.*")
        .fillna({"data_type": "string", "n_values": 0, "n": 0})
    )


def inspect_exports(
    spark: SparkSession, exports: str, output: str | None = None
) -> DataFrame:
    """Infer the schema of each channel's export directory.

    Column names come from the channel's first header. The report contains a ``columns`` table of summary
    statistics and a ``preview`` of five records per channel. All channels share the same two scans.
    """
    root_pattern = (
        f"^[^:]*:(?://[^/]*)?+(?:/[^/]*+){{{get_path_depth(spark, exports)}}}"
    )

    def with_folder(lines: DataFrame) -> DataFrame:
        return lines.withColumn(
            "folder", regexp_extract("source_file", f"{root_pattern}/([^/]*+)/", 1)
        )

    first_lines = checkpoint(
        with_folder(
            csv_files.read_first_lines(spark, exports, 1 + PREVIEW_RECORDS)
        ).filter("folder <> ''")
    )
    headers = (
        csv_files.extract_headers(first_lines)
        .groupBy("folder")
        .agg(expr(f"min_by(names, {FILE_ORDER_SQL}) AS names"))
    )
    preview = (
        first_lines.filter("line_no > 1")
        .withColumn(
            "record_no",
            expr(
                f"row_number() OVER (PARTITION BY folder ORDER BY {FILE_ORDER_SQL}, line_no)"
            ),
        )
        .filter(f"record_no <= {PREVIEW_RECORDS}")
        .select(_channel(), "record_no", col("texts").alias("fields"))
    )
    column_profiles = _describe_columns(
        with_folder(csv_files.read_records(spark, exports)), headers
    )
    with new_report(spark, output) as report:
        columns_df, _ = run_concurrently(
            spark,
            lambda: report.write("columns", column_profiles),
            lambda: report.write("preview", preview),
        )
    return columns_df.select("channel", *csv_files.CsvColumn._fields)


def ingest_exports(
    spark: SparkSession, exports: str, output: str | None = None
) -> DataFrame:
    """Load an export directory into the typed ``purchases`` table, tagging each record with its file ID.

    A rerun with the same output directory overwrites the table, so it does not create duplicates.
    """
    with new_report(spark, output) as report:
        return report.write("purchases", read_exports(spark, exports))


def load_and_inspect(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Infer the schema and preview the records of each channel in the archived exports."""
    with restored_exports(spark, tables) as exports:
        return inspect_exports(spark, exports, output)


def csv_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived exports of all channels into a single table using the declared schema."""
    with scratch_space(spark, "bundles") as bundles_dir, new_report(
        spark, output
    ) as report:
        write_files(
            bundled_lines(read_table(spark, tables, "export_lines")), bundles_dir
        )
        return report.write("purchases", read_bundles(spark, bundles_dir))


def csv_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer a single schema across the archived exports of all channels."""
    with restored_exports(spark, tables) as exports:
        return csv_files.csv_schema(spark, exports)


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the archived exports as one typed DataFrame, without writing an output table."""
    exports = _restore_archive(
        spark, tables, "export_lines", new_scratch_path(spark, "exports")
    )
    return csv_files.csv_scan(spark, exports, PURCHASE_SCHEMA)


def csv_validation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine archived lines that don't match their header or the numeric column types, with a reason for each."""
    malformed_lines = find_malformed_lines(
        read_table(spark, tables, "export_lines"), StructType.fromDDL(PURCHASE_SCHEMA)
    )
    with new_report(spark, output) as report:
        return report.write("quarantine", malformed_lines).select(
            "file_id", "line_no", "fault", "field_no"
        )
