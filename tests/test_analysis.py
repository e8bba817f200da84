"""End-to-end tests for the analysis pipeline and the CLI."""

import csv
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import made_up_tables
from tests.support import assert_near_rank, connect_duckdb, rows, value_at_rank
from tillgauge import cli
from tillgauge.plans import (
    analysis,
    distributions_sql,
    loading_sql,
    regression_sql,
    segments_sql,
)
from tillgauge.plans.rules_sql import TRAIN_PREDICATE, WITH_CLEAN
from tillgauge.reports import latest_report
from tillgauge.sources.tables import PURCHASE_COLUMNS, PURCHASE_SCHEMA


def assert_summary_agrees_with_sql(summary, tables_dir, records_sql):
    connection = connect_duckdb(tables_dir)
    connection.execute(f"CREATE OR REPLACE TABLE purchases AS {records_sql}")
    raw = connection.table("purchases").to_arrow_table().to_pydict()
    counts = [
        count
        for (count,) in connection.sql(
            f"{WITH_CLEAN} SELECT total_purchases FROM clean"
        ).fetchall()
    ]

    fill_values = [
        value_at_rank(raw[name], 0.5) for name in ("spending_score", "total_purchases")
    ]
    assert summary[:4] == (len(raw["age"]), *fill_values, len(counts))
    for quartile in (1, 2, 3):
        assert_near_rank(summary[f"purchases_q{quartile}"], counts, quartile / 4, 0.01)
    [(_, r)] = connection.sql(distributions_sql.AMOUNT_SCORE_CORRELATION).fetchall()
    assert summary.amount_score_r == pytest.approx(r)
    assert summary.segment_rows == len(connection.sql(segments_sql.SEGMENT_PURCHASES))
    assert summary[-2:] == pytest.approx(
        connection.sql(regression_sql.AMOUNT_LINE).fetchall()[0][-2:]
    )


def test_summary_matches_sql_and_report_is_complete(spark, sample_tables, tmp_path):
    [summary] = analysis.purchase_analysis_run(
        spark, sample_tables, str(tmp_path)
    ).collect()
    assert_summary_agrees_with_sql(summary, sample_tables, loading_sql.TYPED_RECORDS)
    assert (
        min(
            summary.tree_auc,
            summary.tree_accuracy,
            summary.logit_auc,
            summary.logit_accuracy,
        )
        > 0.7
    )

    model_outputs = ("examples", "features", "predictions", "confusion", "assessment")
    assert {path.stem for path in tmp_path.glob("run-*/[a-z]*")} == {
        *("raw_purchases", "schema", "preview", "column_summary", "missing_values"),
        *("raw_charts", "raw_densities", "raw_correlations"),
        *(
            "fills",
            "rows_removed",
            "clean_purchases",
            "clean_charts",
            "clean_densities",
        ),
        *("blood_pressure", "blood_pressure_charts", "blood_pressure_densities"),
        *("purchases_quartiles", "purchases_box", "purchases_box_outliers"),
        *("amount_score_correlation", "segments", "segment"),
        *(
            f"{model}_{output}"
            for model in ("outcome_tree", "high_spender_logistic")
            for output in model_outputs
        ),
        *("ridge", "ridge_charts", "summary"),
    }


def test_summary_matches_sql_for_malformed_exports(spark, odd_tables):
    [summary] = analysis.purchase_analysis_run(spark, odd_tables).collect()
    assert_summary_agrees_with_sql(summary, odd_tables, loading_sql.TYPED_RECORDS)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_wide_table_analysis_uses_all_columns(spark, request, tmp_path, tables):
    tables = request.getfixturevalue(tables)
    [summary] = analysis.pharmacy_analysis_run(spark, tables, str(tmp_path)).collect()
    assert_summary_agrees_with_sql(summary, tables, "FROM purchases_wide")
    assert min(summary.tree_auc, summary.logit_auc) > 0.7
    features = {
        row["feature"]
        for row in latest_report(spark, str(tmp_path)).figures("outcome_tree_features")
    }
    assert features == set(connect_duckdb(tables).table("purchases_wide").columns) - {
        "customer_id",
        "spending_score",
    }


def read_partner_records(tables_dir):
    """Parse partner exports with Python's ``csv`` module into string columns named by lowercased headers."""
    headers, records = {}, []
    for line in (
        pq.read_table(f"{tables_dir}/partner_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        fields = next(csv.reader([line["line_text"]]), [])
        if line["line_no"] == 1:
            headers[line["file_id"]] = [name.lower() for name in fields]
        elif line["line_text"].strip(" "):
            records.append(
                {
                    name: field or None
                    for name, field in zip(headers[line["file_id"]], fields)
                }
            )
    column_names = sorted({name for header in headers.values() for name in header})
    return pa.Table.from_pylist(
        records, pa.schema([(name, pa.string()) for name in column_names])
    )


def test_partner_export_analysis_uses_per_file_headers(spark, tmp_path):
    # The smallest sample has too few test rows to evaluate a model.
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

    def build_cast_sql(name, data_type):
        pattern = " *[+-]?[0-9]+ *" if "int" in data_type else ".*"
        return f"if(regexp_full_match({name}, '{pattern}'), TRY_CAST({name} AS {data_type}), NULL)"

    pq.write_table(read_partner_records(tables_dir), tmp_path / "records.parquet")
    extra_features = ["basketsize", "discountrate", "rewardpoints"]
    fields = re.findall(r"(\w+) (\w+)", PURCHASE_SCHEMA) + [
        (name, "double") for name in [*extra_features, "bloodpressure"]
    ]
    select_list = ", ".join(
        f"{build_cast_sql(name.replace('_', ''), data_type)} AS {name}"
        for name, data_type in fields
    )
    records_sql = f"SELECT {select_list} FROM '{tmp_path}/records.parquet'"
    [summary] = analysis.analyse_exports_by_header(spark, tables_dir).collect()
    assert_summary_agrees_with_sql(summary, tables_dir, records_sql)

    usable_predicate = f"gender || purchase_category IS NOT NULL AND isfinite(purchase_amount + {' + '.join(extra_features)})"
    connection = connect_duckdb(tables_dir)
    connection.execute(f"CREATE OR REPLACE TABLE purchases AS {records_sql}")
    counts_sql = ", ".join(
        f"count(*) FILTER ({usable_predicate} AND {split})"
        for split in (TRAIN_PREDICATE, f"NOT {TRAIN_PREDICATE}")
    )
    [expected] = connection.sql(
        f"{WITH_CLEAN} SELECT avg(bloodpressure), {counts_sql} FROM clean"
    ).fetchall()
    assert (summary.pressure_mean, summary.n_train, summary.n_test) == pytest.approx(
        expected
    )
    assert summary.extra_features == ",".join(extra_features)
    assert min(summary.tree_auc, summary.logit_auc) > 0.9


def test_header_only_export_returns_null_metrics(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(made_up_tables.HEADER)
    [summary] = rows(analysis.analyse_exports(spark, str(tmp_path / "empty.csv")))
    assert summary == (0, None, None, 0, None, None, None, None, 0, *[None] * 6)
    [summary] = rows(
        analysis.analyse_exports(spark, str(tmp_path / "empty.csv"), by_header=True)
    )
    assert summary == (0, None, None, 0, *[None] * 5, 0, "", 0, 0, *[None] * 6)


def run_cli(spark, *args):
    return cli.run_job(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_cli_analyses_single_file_by_header(spark, sample_tables, tmp_path):
    export_path = tmp_path / "purchases.csv"
    output_dir = tmp_path / "output"
    aliased_cols = [
        f"{column} AS {name}"
        for column, name in zip(PURCHASE_COLUMNS, made_up_tables.HEADER.split(","))
    ]
    select_list = ", ".join(["basket_size AS BasketSize", *reversed(aliased_cols)])
    connect_duckdb(sample_tables).sql(
        f"SELECT {select_list} FROM purchases_wide"
    ).write_csv(str(export_path))
    assert (
        run_cli(spark, "analyse_exports", export_path, output_dir, "--by-header")
        .first()
        .segment_rows
        == 0
    )
    report = latest_report(spark, str(output_dir))
    assert "extra_basket_size" in {
        row["feature"] for row in report.figures("outcome_tree_features")
    }
    assert report.figures("blood_pressure") == {"has_column": False}
    assert [row[1:] for row in rows(report.read("segment"))] == [(100, True)] * 5


def test_cli_writes_result_for_job_without_report(spark, sample_tables, tmp_path):
    result_df = run_cli(spark, "cleaning_audit", sample_tables, tmp_path)
    assert rows(latest_report(spark, str(tmp_path)).read("result")) == rows(result_df)


def test_help_lists_jobs_and_excludes_helpers():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in (
            "analyse_exports",
            "outcome_tree",
            "watch_exports",
            "stream_segment_upsert",
        )
    )
    assert not any(
        name in help_text
        for name in ("restored_exports", "purchase_tables", "valid_purchases")
    )
