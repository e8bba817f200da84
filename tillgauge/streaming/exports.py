"""Streaming ingestion of CSV exports from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from tillgauge.functions.columns import all_present
from tillgauge.parallel import run_concurrently
from tillgauge.plans.rules import REQUIRED_COLUMNS, filter_valid
from tillgauge.reports import Report, new_report, list_committed_reports
from tillgauge.sources.exports import read_bundles, read_exports
from tillgauge.sources.line_archive import (
    MANIFEST_SCHEMA,
    bundled_lines,
    filter_new_lines,
    build_manifest,
    write_files,
)
from tillgauge.sources.tables import PURCHASE_SCHEMA, read_table
from tillgauge.storage import cached
from tillgauge.streaming.sinks import StreamRun, read_batches


def _read_committed_batches(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    return read_batches(
        spark,
        list(list_committed_reports(spark, f"{output}/batches").values()),
        name,
        schema,
    )


def read_valid_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid records that ``watch_exports`` has committed so far."""
    return _read_committed_batches(
        spark, output, "records", f"file_id bigint, {PURCHASE_SCHEMA}"
    )


def read_file_audit(spark: SparkSession, output: str) -> DataFrame:
    """Return ``file_id, rows_before, rows_removed, rows_after`` for each export with records ingested so far."""
    counts_df = _read_committed_batches(
        spark, output, "counts", "file_id bigint, n_read bigint, n_kept bigint"
    )
    return counts_df.groupBy("file_id").agg(
        expr("sum(n_read) AS rows_before"),
        expr("sum(n_read - n_kept) AS rows_removed"),
        expr("sum(n_kept) AS rows_after"),
    )


def _run_audit_stream(records: DataFrame, run: StreamRun) -> DataFrame:
    """Run the audit stream. Each micro-batch is parsed once, and its records and counts are committed atomically."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = Report.create(run.spark, f"{run.folder}/batches", batch_id)
        with cached(batch_df) as cached_df:
            counts_df = cached_df.groupBy("file_id").agg(
                count("*").alias("n_read"),
                count_if(all_present(*REQUIRED_COLUMNS)).alias("n_kept"),
            )
            valid_df = filter_valid(cached_df)
            run_concurrently(
                run.spark,
                lambda: report.write("records", valid_df),
                lambda: report.write("counts", counts_df),
            )
        report.seal()

    run.execute(records.writeStream.foreachBatch(write_batch))
    return read_file_audit(run.spark, run.folder)


def watch_exports(
    spark: SparkSession,
    exports: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest valid records from new exports in a directory and count the invalid rows dropped per file."""
    return _run_audit_stream(
        read_exports(spark, exports, streaming=True),
        StreamRun.at(spark, output, interval),
    )


def _restore_to_inbox(lines: DataFrame, inbox_dir: str) -> str:
    """Restore archived lines that are not yet in the inbox, and return a glob matching all committed batches.

    A batch is visible only once committed, so a partial write is never read and is redone on the next run.
    """
    spark = lines.sparkSession
    committed_batches = list(list_committed_reports(spark, inbox_dir).values())
    if committed_batches:
        lines = filter_new_lines(
            lines, read_batches(spark, committed_batches, "manifest", MANIFEST_SCHEMA)
        )
    if not committed_batches or not lines.isEmpty():
        with new_report(spark, inbox_dir) as batch:
            run_concurrently(
                spark,
                lambda: write_files(bundled_lines(lines), batch.path("exports")),
                lambda: batch.write("manifest", build_manifest(lines)),
            )
        committed_batches.append(batch)
    dir_names = ",".join(batch.folder.rpartition("/")[2] for batch in committed_batches)
    return f"{inbox_dir}/{{{dir_names}}}/exports"


def stream_csv_audit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the archived exports into a table of valid records and count the invalid rows dropped per file.

    Reruns with the same output are incremental: they process only files and lines added since the last run.
    """
    run = StreamRun.at(spark, output)
    inbox_glob = _restore_to_inbox(
        read_table(spark, tables, "export_lines"), f"{run.folder}/inbox"
    )
    return _run_audit_stream(read_bundles(spark, inbox_glob, streaming=True), run)
