"""Test report storage, the shared checkpoint directory and job outputs."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import NAN, assert_matches_sql, rows
from tillgauge import settings
from tillgauge.plans import (
    cleaning,
    distributions,
    distributions_sql,
    model_logs,
    profiles_sql,
    segments,
)
from tillgauge.reports import (
    Report,
    latest_report,
    new_report,
    latest_run_number,
    list_committed_reports,
)
from tillgauge.storage import new_scratch_path, get_checkpoint_dir


def test_only_committed_run_replaces_latest_report(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "mine.txt").write_text("not the job's")
    with pytest.raises(FileNotFoundError):
        latest_report(spark, output_dir)
    with new_report(spark, output_dir) as report:
        report.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), new_report(spark, output_dir) as report:
        report.write("numbers", spark.range(2))
        raise InterruptedError
    assert latest_report(spark, output_dir).read("numbers").count() == 1
    with new_report(spark, output_dir) as report:
        report.write("numbers", spark.range(3))
    assert latest_report(spark, output_dir).read("numbers").count() == 3
    assert (tmp_path / "mine.txt").exists()


def test_lists_committed_reports_by_run_number(spark, tmp_path):
    for run_number in (0, 1, 10, 999_999, 1_000_000):
        Report.create(spark, str(tmp_path), run_number).seal()
    assert list(list_committed_reports(spark, str(tmp_path))) == [
        0,
        1,
        10,
        999_999,
        1_000_000,
    ]
    assert list(
        list_committed_reports(spark, str(tmp_path), [1, 2, 100_000, 1_000_000])
    ) == [1, 1_000_000]


def test_latest_run_number_skips_uncommitted_runs(spark, tmp_path):
    assert latest_run_number(spark, str(tmp_path / "missing")) == 0
    for run_number in (999_999, 1_000_000):
        Report.create(spark, str(tmp_path), run_number).seal()
    for run_number in (1_000_000, 1_000_001, 1_000_002):
        Report.create(spark, str(tmp_path), run_number).note("begun", True)
    assert latest_run_number(spark, str(tmp_path)) == 1_000_000


def test_temporary_settings_are_restored_and_do_not_override_session_config(
    spark, configure
):
    with pytest.raises(InterruptedError), settings.batched_listing(spark):
        assert spark.conf.get(settings.LISTING_PARALLELISM_KEY, None)
        raise InterruptedError
    assert spark.conf.get(settings.LISTING_PARALLELISM_KEY, None) is None
    configure(settings.LISTING_PARALLELISM_KEY, 3)
    with settings.batched_listing(spark):
        assert spark.conf.get(settings.LISTING_PARALLELISM_KEY) == "3"
    assert spark.conf.get(settings.LISTING_PARALLELISM_KEY) == "3"


def test_metrics_are_valid_json_and_size_limited(spark, tmp_path):
    with new_report(spark, str(tmp_path)) as report:
        report.note("figures", {"amount": NAN, "name": "Caf\u00e9"})
        assert report.figures("figures") == {"amount": "NaN", "name": "Caf\u00e9"}
        with pytest.raises(ValueError, match="too large"):
            report.note("everything", spark.range(20_000))


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    # Stub a cluster session that has no spark.checkpoint.dir.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def read_column_in_file_order(output_dir: Path, table_name: str, column: str) -> list:
    files = sorted(output_dir.glob(f"*/{table_name}/*.parquet"))
    return [
        value for path in files for value in pq.read_table(path)[column].to_pylist()
    ]


def test_raw_charts_are_written_by_descending_count_with_density_and_correlations(
    spark, odd_tables, tmp_path
):
    distributions.raw_data_charts(spark, odd_tables, str(tmp_path))
    for chart in ("gender", "purchase_category"):
        counts = read_column_in_file_order(tmp_path, f"raw_charts/chart={chart}", "n")
        assert len(counts) > 2
        assert counts == sorted(counts, reverse=True)
    report = latest_report(spark, str(tmp_path))
    age_density_sql = distributions_sql.density_curve("purchases", "age")
    assert_matches_sql(
        report.read("raw_densities").drop("chart"), age_density_sql, odd_tables
    )
    correlation_sql = f"SELECT * EXCLUDE (table_name) FROM ({profiles_sql.CORRELATION_MATRICES}) WHERE table_name = 'purchases'"
    assert_matches_sql(report.read("raw_correlations"), correlation_sql, odd_tables)


def test_scored_rows_are_sorted_across_output_files(
    spark, odd_tables, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_rows = model_logs.sort_scored_rows(spark, odd_tables, str(tmp_path)).count()
    assert len(list(tmp_path.glob("*/scored_cases/*.parquet"))) > 1
    assert read_column_in_file_order(tmp_path, "scored_cases", "sort_position") == list(
        range(1, n_rows + 1)
    )


def test_clean_table_is_written_with_audit_counts(spark, odd_tables, tmp_path):
    cleaning.clean_purchases(spark, odd_tables, str(tmp_path))
    report = latest_report(spark, str(tmp_path))
    audit = report.figures("rows_removed")
    assert (
        report.read("clean_purchases").count()
        == audit["rows_after"]
        == audit["rows_before"] - audit["rows_removed"]
    )


def test_box_plot_is_written_with_one_point_per_outlier_value(
    spark, sample_tables, tmp_path
):
    distributions.purchase_quartiles(spark, sample_tables, str(tmp_path))
    report = latest_report(spark, str(tmp_path))
    points_df = report.read("purchases_box_outliers")
    outliers_sql = distributions_sql.PURCHASE_COUNT_OUTLIERS
    counts_sql = f"SELECT total_purchases, side, count(*) AS n FROM ({outliers_sql}) GROUP BY ALL"
    assert_matches_sql(points_df, counts_sql, sample_tables)
    assert (
        report.figures("purchases_box")["n_outliers"]
        == sum(point.n for point in points_df.collect())
        > 0
    )


def test_blood_pressure_is_charted_or_reported_as_missing(spark, odd_tables, tmp_path):
    [stats] = distributions.blood_pressure_stats(
        spark, odd_tables, str(tmp_path)
    ).collect()
    report = latest_report(spark, str(tmp_path))
    assert report.figures("purchases_blood_pressure") == {"has_column": False}
    histogram_df = report.read("purchases_wide_blood_pressure_charts")
    assert rows(histogram_df.selectExpr("sum(n)", "count(*)", "max(x_bin)")) == [
        (stats.n, 20, 19)
    ]
    assert report.read("purchases_wide_blood_pressure_densities").count() == 200


def test_segment_job_counts_matches_and_registers_temp_view(
    spark, odd_tables, tmp_path
):
    n_matches = (
        segments.segment_or_top(spark, odd_tables, str(tmp_path))
        .filter("NOT is_fallback")
        .count()
    )
    metrics = latest_report(spark, str(tmp_path)).figures("segments")
    assert (
        metrics["purchases"]["n_matches"],
        metrics["purchases_wide"]["n_matches"],
    ) == (n_matches, 0)
    assert metrics["purchases_wide"]["max_score"] == 100
    assert (
        spark.sql(
            "SELECT * FROM customers WHERE age < 50 AND spending_score > 100"
        ).count()
        == n_matches
    )


def test_temporary_setting_is_kept_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        settings.defaults(spark, {"spark.tillgauge.borrowed": "1"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("spark.tillgauge.borrowed") == "1"
    assert spark.conf.get("spark.tillgauge.borrowed", None) is None
