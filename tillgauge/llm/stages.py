"""Pipeline stages that turn raw documents into token ids, and a runner that applies them in sequence.

A stage takes the Spark session, the previous stage's output and the tables directory. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when, xxhash64

from tillgauge.llm import jobs, sentence_pieces
from tillgauge.llm.decontamination import find_contamination
from tillgauge.llm.frames import unique_column_name
from tillgauge.llm.jaccard_join import drop_near_duplicates
from tillgauge.llm.pii import redact_pii
from tillgauge.reports import new_report
from tillgauge.sources.tables import discover_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``row`` struct of all columns, so that operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on the labelled ones. Texts without words are kept."""
    classified = jobs.classify_toxicity(
        _wrap_rows(docs), discover_table(spark, tables, "labels")
    )
    return classified.filter("NOT rejected").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts without words are kept."""
    flagged = find_contamination(
        _wrap_rows(docs),
        discover_table(spark, tables, "benchmark"),
        jobs.BENCHMARK_WINDOW,
    )
    return flagged.filter("NOT contaminated").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Redact PII and update ``n_chars`` where the text changed. All rows are kept, and null texts stay null."""
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    hash_col = unique_column_name(docs, "original")
    n_chars = when(xxhash64("text") != col(hash_col), length("text")).otherwise(
        col("n_chars")
    )
    return (
        redact_pii(docs.withColumn(hash_col, xxhash64("text")))
        .withColumn("n_chars", n_chars)
        .drop(hash_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each document's n-best segmentations, replacing columns of the same name. A null text has no token ids."""
    return sentence_pieces.encode(docs, jobs.load_piece_model(), jobs.N_BEST)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables: str,
    output: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result under the stage name and reading it back for the next."""
    docs = discover_table(spark, tables, "documents")
    with new_report(spark, output) as report:
        for name, stage in stages:
            docs = report.write(name, stage(spark, docs, tables))
    return docs
