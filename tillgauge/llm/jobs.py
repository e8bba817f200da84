"""Jobs that apply each corpus operator to a full table in a tables directory and return compact per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillgauge.llm import pii, sentence_pieces
from tillgauge.llm.decontamination import find_contamination
from tillgauge.llm.embedding_dedup import cluster_embeddings
from tillgauge.llm.frames import text_or_empty
from tillgauge.llm.jaccard_join import assign_similarity_classes
from tillgauge.llm.lm_scoring import score_documents, train_language_model
from tillgauge.llm.sharding import shuffle_into_shards, write_shards
from tillgauge.llm.substring_dedup import remove_repeats
from tillgauge.llm.toxicity import fit_chain, score_toxicity
from tillgauge.sources.tables import discover_table
from tillgauge.storage import new_scratch_path

MIN_COSINE = 0.93
BENCHMARK_WINDOW = 10
REPEAT_WINDOW = 20
N_SHARDS = 24
ID_BYTES = 8
N_BEST = 4
PIECE_MODEL = "piece_bpe_32k.model"

# Documents are split into seven folds by the CRC32 of their id. One is held out from language model training.
N_FOLDS = 7
HELD_OUT_FOLD = 2


def load_piece_model(model_dir: str | None = None) -> sentence_pieces.PieceModel:
    """Load the corpus's SentencePiece model from ``model_dir``, which defaults to ``TOKENIZER_DIR``."""
    return sentence_pieces.PieceModel.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and apply a classifier chain on the ``junk`` then ``toxic`` labels. Only ``toxic`` rejects a document."""
    targets = labels.select("doc_id", (1 - col("quality")).alias("junk"), "toxic")
    return score_toxicity(
        docs, fit_chain(docs, targets, ["junk", "toxic"]), reject=["toxic"]
    )


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity, and mark the first of each cluster as kept."""
    clusters = cluster_embeddings(
        discover_table(spark, tables, "embeddings"), MIN_COSINE
    )
    return clusters.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents, and score all documents."""
    scored = classify_toxicity(
        discover_table(spark, tables, "documents"),
        discover_table(spark, tables, "labels"),
    )
    return scored.select("doc_id", "p_junk", "p_toxic", col("rejected").alias("toxic"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and the benchmark items they match."""
    docs = discover_table(spark, tables, "documents")
    benchmark = discover_table(spark, tables, "benchmark")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_manifest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Shuffle the documents, write them as shards with equal row counts, and return the manifest.

    Shards are balanced by row count, so changing their number changes the layout, and ``grown_shard`` is null.
    """
    shuffled = shuffle_into_shards(discover_table(spark, tables, "documents"), N_SHARDS)
    text_bytes = text_or_empty("text").cast("binary")
    return write_shards(shuffled, output or new_scratch_path(spark, "shards")).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def piece_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document as its n-best segmentations, and check that it decodes to the same text."""
    docs = discover_table(spark, tables, "documents").select("doc_id", "text")
    return sentence_pieces.encode(docs, load_piece_model(), N_BEST).drop("text")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Detect PII spans in each document using patterns and learned context."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return pii.find_pii(discover_table(spark, tables, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.PII_PATTERNS
        ],
        sha2(format_spans(filter_spans(*pii.PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        size(filter_spans(pii.DISCOVERED_KIND)).cast("bigint").alias("n_discovered"),
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's class and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    classes = assign_similarity_classes(discover_table(spark, tables, "documents"))
    return classes.select(
        "doc_id", "class_id", "n_links", expr("doc_id <=> class_id AS kept")
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages that occurred earlier in the corpus, and return a SHA-256 digest of the remaining words."""
    deduped = remove_repeats(discover_table(spark, tables, "documents"), REPEAT_WINDOW)
    normalised_text = trim(
        regexp_replace(
            text_or_empty("kept_text"), r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "
        )
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train the language model on six of seven folds, and score all documents. Null ids go in the training set."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    docs = discover_table(spark, tables, "documents")
    docs = docs.select(
        "doc_id", "text", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
