"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tests import made_up_tables
from tests.support import assert_matches_sql, assert_same_rows, rows
from tillgauge.functions.columns import SECONDS_PER_DAY
from tillgauge.reports import Report
from tillgauge.streaming import exports, feed, feed_sql, score_log, score_log_sql
from tillgauge.streaming.deliveries import deduplicate_within_batches
from tillgauge.streaming.sinks import ROCKSDB_STATE_CONF, KeyedTable

REFERENCE_QUERIES = {
    feed.stream_clean_purchases: feed_sql.CLEAN_RECORDS,
    feed.stream_ridge_scoring: feed_sql.RECORD_RESIDUALS,
    feed.stream_missing_counts: feed_sql.DAILY_MISSING_COUNTS,
    feed.stream_category_stats: feed_sql.CATEGORY_STATS,
    feed.stream_segment_upsert: feed_sql.LATEST_PER_CUSTOMER,
    score_log.stream_confusion_counts: score_log_sql.DAILY_CONFUSION_COUNTS,
}


def write_input_batch(tables: Path, batch_index: int) -> None:
    """Write one third of the shuffled edge-case feed and score log. Later batches get older modification times."""
    for name in ("purchase_feed", "class_scores"):
        records = made_up_tables.generate_edge_case_rows()[name]
        random.Random(12).shuffle(records)
        table_dir = tables / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            made_up_tables.make_arrow_table(name, records[batch_index::3]),
            table_dir / "_landing",
        )
        os.utime(
            table_dir / "_landing",
            (0, time.time() - batch_index * 30 * SECONDS_PER_DAY),
        )
        (table_dir / "_landing").rename(table_dir / f"{batch_index}.parquet")


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_restart_handles_late_and_duplicate_records(
    spark, odd_tables, tmp_path, configure, job
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    configure("spark.tillgauge.streamBatchBytes", 1)
    tables = made_up_tables.write(
        tmp_path, purchases=made_up_tables.generate_edge_case_rows()["purchases"]
    )
    write_input_batch(tmp_path, 0)
    job(spark, tables, str(tmp_path / "output"))

    # Parameters fitted on historical purchases must be reused even if that table changes.
    made_up_tables.write(
        tmp_path,
        purchases=made_up_tables.generate_edge_case_rows(seed=6)["purchases"][:20],
    )
    write_input_batch(tmp_path, 1)
    write_input_batch(tmp_path, 2)
    assert_matches_sql(
        job(spark, tables, str(tmp_path / "output")), REFERENCE_QUERIES[job], odd_tables
    )
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_CONF] == [None, None]


def test_csv_audit_ingests_new_files_and_lines_after_interrupted_restore(
    spark, tmp_path, monkeypatch
):
    lines = made_up_tables.generate_edge_case_rows()["export_lines"]
    resumed_dir = str(tmp_path / "resumed")
    fresh_dir = str(tmp_path / "fresh")
    tables = made_up_tables.write(tmp_path, export_lines=lines[:100])
    exports.stream_csv_audit(spark, tables, resumed_dir)

    def fail_commit(report):
        raise InterruptedError

    made_up_tables.write(tmp_path, export_lines=lines[:165])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Report, "seal", fail_commit)
        exports.stream_csv_audit(spark, tables, resumed_dir)

    made_up_tables.write(tmp_path, export_lines=lines)
    expected = rows(exports.stream_csv_audit(spark, tables, fresh_dir))
    for _ in range(2):
        assert rows(exports.stream_csv_audit(spark, tables, resumed_dir)) == expected
    assert_same_rows(
        exports.read_valid_records(spark, resumed_dir),
        exports.read_valid_records(spark, fresh_dir).toArrow(),
    )


def test_deduplicates_hot_key_before_shuffle_without_data_loss(spark):
    records_df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS record_id"
    )
    counts_by_id = Counter(
        record_id
        for (record_id,) in deduplicate_within_batches(
            records_df, "record_id"
        ).collect()
    )
    assert (counts_by_id[-1], len(counts_by_id)) == (3, 20_001)


def inject_commit_failure(monkeypatch, after_commit: bool) -> None:
    original_commit = Report.seal

    def fail_commit(report: Report) -> None:
        if after_commit:
            original_commit(report)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Report, "seal", fail_commit)


@pytest.mark.parametrize("after_the_seal", [False, True])
def test_counts_recover_from_mid_batch_failure(
    spark, odd_tables, tmp_path, monkeypatch, after_the_seal
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_commit_failure(patch, after_the_seal)
        feed.stream_missing_counts(spark, odd_tables, str(tmp_path))
    resumed_df = feed.stream_missing_counts(spark, odd_tables, str(tmp_path))
    assert_matches_sql(resumed_df, feed_sql.DAILY_MISSING_COUNTS, odd_tables)


@pytest.mark.parametrize("after_the_seal", [False, True])
def test_exports_are_written_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, after_the_seal
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    # Synthetic records; the second has a missing age.
    csv_text = f"{made_up_tables.HEADER}\n1,30,Male,20000,40,Food,3,10.5\n2,,Male,20000,40,Food,3,10.5\n"
    assert rows(exports.watch_exports(spark, str(input_dir), output_dir)) == []
    (input_dir / "first.csv").write_text(csv_text)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_commit_failure(patch, after_the_seal)
        exports.watch_exports(spark, str(input_dir), output_dir)
    (input_dir / "second.csv").write_text(csv_text)
    assert [
        row[1:]
        for row in rows(exports.watch_exports(spark, str(input_dir), output_dir))
    ] == [(2, 1, 1)] * 2
    assert rows(
        exports.read_valid_records(spark, output_dir).select("customer_id")
    ) == [(1,), (1,)]


def test_job_with_trigger_interval_keeps_processing_new_files(
    spark, odd_tables, tmp_path
):
    def process_available_data() -> StreamingQuery:
        while not spark.streams.active:
            assert not job_future.done(), job_future.exception()
            time.sleep(0.1)
        [query] = spark.streams.active
        query.processAllAvailable()
        return query

    write_input_batch(tmp_path, 0)
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            score_log.stream_confusion_counts,
            spark,
            str(tmp_path),
            interval="100 milliseconds",
        )
        query = process_available_data()
        try:
            write_input_batch(tmp_path, 1)
            write_input_batch(tmp_path, 2)
            # The first call may return after a trigger that listed the directory before the new files arrived.
            process_available_data()
            process_available_data()
        finally:
            query.stop()
    assert_matches_sql(
        job_future.result(), score_log_sql.DAILY_CONFUSION_COUNTS, odd_tables
    )


def test_upsert_keeps_latest_row_across_snapshots_and_replays(spark, table, tmp_path):
    schema = StructType.fromDDL("key string, time int")
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], newest_by=["time"], snapshot_every=2
    )
    assert rows(keyed_table.read()) == []
    batches = [
        [("a", 5), ("a", 1), (None, 1)],
        [("b", 2)],
        [("a", 3), ("c", 1)],
        [],
        [("b", 9)],
        [(None, 2)],
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        for _ in range(2 if batch_id == 2 else 1):
            keyed_table.upsert(table(schema, batch), batch_id)
        for key, timestamp in batch:
            expected[key] = max(timestamp, expected.get(key, 0))
        actual = rows(keyed_table.read())
        assert (dict(actual), len(actual)) == (expected, len(expected))
