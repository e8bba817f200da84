"""Test the jobs against reference implementations on sample data, and the pipeline on synthetic and edge-case documents."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text, split_words
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_lm_scoring import tokens_of, reference_unigram_scores
from tests.llm.test_pii import REFERENCE_FORMATS, format_spans
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_substring_dedup import reference_kept_words
from tests.support import assert_same_rows
from tillgauge.llm import jobs, jobs_sql
from tillgauge.llm.sentence_pieces import decode
from tillgauge.reports import latest_report

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def hex_digest(parts, separator):
    return sha256(separator.join(parts).encode()).hexdigest()


def read_id_text_pairs(sf_dir, table_name):
    arrow_table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_tables):
    return dict(read_id_text_pairs(sample_tables, "documents"))


REFERENCE_QUERIES = {
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.near_duplicate_classes: jobs_sql.NEAR_DUPLICATE_CLASSES,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(spark, sample_tables, job):
    conn = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        conn.from_arrow(pq.read_table(f"{sample_tables}/{table_name}.parquet")).create(
            table_name
        )
    assert_same_rows(
        job(spark, sample_tables), conn.sql(REFERENCE_QUERIES[job]).to_arrow_table()
    )


def test_benchmark_overlap(spark, sample_tables, texts):
    actual = collect_by_id(jobs.benchmark_overlap(spark, sample_tables))
    for doc_id, (n_words, positions, item_ids) in zip(
        texts,
        reference_overlaps(
            texts.values(), read_id_text_pairs(sample_tables, "benchmark")
        ),
    ):
        assert actual[doc_id] == (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hex_digest(item_ids, ","),
            bool(positions),
        )


def test_shard_manifest(spark, sample_tables, texts):
    actual = collect_by_id(jobs.shard_manifest(spark, sample_tables))
    assert_balanced_and_contiguous(actual.values(), 24)
    for doc_id, text in texts.items():
        assert actual[doc_id][1:4] == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "rows",
        )


def test_toxicity_scores_match_labels(spark, sample_tables, texts):
    actual = collect_by_id(jobs.toxicity_scores(spark, sample_tables))
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    assert actual.keys() == texts.keys()
    assert sum(
        actual[row["doc_id"]].toxic == row["toxic"] for row in labels
    ) > 0.9 * len(labels)
    assert any(row.toxic for row in actual.values())


def test_piece_encodings_round_trip(spark, sample_tables, texts):
    actual = collect_by_id(
        decode(jobs.piece_encodings(spark, sample_tables), jobs.load_piece_model())
    )
    assert {doc_id: row.decoded for doc_id, row in actual.items()} == texts


def test_embedding_components_deduplicate_within_each_label(spark, table, tmp_path):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [0.94, 0.34], 0),
        (3, [0.92, -0.39], 0),
        (4, [1.0, 0.0], 1),
    ]
    table("vec_id bigint, embedding array<float>, label int", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(
        row[:4] for row in jobs.embedding_components(spark, str(tmp_path)).collect()
    )
    assert actual == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_personal_data(spark, sample_tables, texts):
    actual = collect_by_id(jobs.personal_data(spark, sample_tables))
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in format_spans(text)]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_FORMATS
        ]
        assert actual[doc_id][1:6] == (*counts, hex_digest(spans, ","))
        assert actual[doc_id].spans.startswith(",".join(spans))


def test_repeated_passages(spark, sample_tables, texts):
    actual = collect_by_id(jobs.repeated_passages(spark, sample_tables))
    for doc_id, words in reference_kept_words(texts.items(), 20).items():
        n_words = len(split_words(texts[doc_id]))
        assert actual[doc_id] == (
            doc_id,
            n_words,
            n_words - len(words),
            hex_digest(words, " "),
        )


def test_language_model_scores(spark, sample_tables, texts):
    actual = collect_by_id(jobs.language_model_scores(spark, sample_tables))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    for doc_id, expected in zip(
        texts, reference_unigram_scores(training_texts, texts.values())
    ):
        row = actual[doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.base_score) == (
            doc_id in held_out_ids,
            *expected,
        )
    assert {row.train_tokens for row in actual.values()} == {
        sum(len(tokens_of(text)) for text in training_texts)
    }
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )


def write_tables(table, output_dir, documents, labels, items):
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in documents
    ]
    colliding_cols = [
        f"'mine' AS {name}"
        for name in ("row", "work", "rejected", "n_words", "class_id", "original")
    ]
    table(DOCUMENTS_SCHEMA, rows).selectExpr("*", *colliding_cols).coalesce(
        2
    ).write.parquet(f"{output_dir}/documents.parquet")
    table("doc_id bigint, quality int, toxic int", labels).coalesce(1).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table("item_id bigint, text string", items).coalesce(1).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_filters_or_transforms_expected_documents(spark, table, tmp_path):
    # The toxic term and the email address are synthetic.
    documents = [
        (doc_id, generate_text(doc_id, 60, 300) + " grobnik" * 3 * (doc_id < 20))
        for doc_id in range(100)
    ]
    documents += [
        (100, f"{generate_text(50, 60, 300)} more"),
        documents[51],
        (101, f"quoting {generate_text(-1, 12)}"),
    ]
    documents += [
        (102, "write to a@b.example now"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    labels = [
        (doc_id, None if doc_id % 9 else 1, int(doc_id < 20)) for doc_id in range(5, 90)
    ]
    write_tables(table, tmp_path, documents, labels, [(1, generate_text(-1, 30))])
    encoded = collect_by_id(
        corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "out"))
    )

    report = latest_report(spark, str(tmp_path / "out"))
    expected_ids = [doc_id for doc_id, _ in documents]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20), [100, 51], [101], []]
    ):
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        stage_df = report.read(stage_name)
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        )
        assert Counter(
            row.doc_id for row in stage_df.collect() if set(row[5:]) == {"mine"}
        ) == Counter(expected_ids)
    assert {doc_id: row.text for doc_id, row in encoded.items()} == {
        doc_id: dict(documents)[doc_id] for doc_id in expected_ids
    } | {102: "write to [PII] now"}
    assert encoded[102].n_chars == 18 and all(
        row.round_trips for row in encoded.values()
    )


def test_pipeline_on_empty_tables(spark, table, tmp_path):
    write_tables(table, tmp_path, [], [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
