"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py TABLES OUTPUT``."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillgauge.llm import stages
from tillgauge.session import create_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_copies),
    ("decontamination", stages.drop_contaminated),
    ("pii", stages.mask_personal_data),
    ("sentencepiece", stages.tokenize),
]


def run_pipeline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run toxicity filtering, deduplication, decontamination, PII masking and tokenization.

    Source tables are read from ``input_dir``. Each stage's output is written as Parquet under
    ``output_dir``, which defaults to the cluster's shared directory.
    """
    return stages.run_stages(spark, STAGES, input_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of every stage")
    arguments = parser.parse_args()
    run_pipeline(create_session(), arguments.tables, arguments.output)
