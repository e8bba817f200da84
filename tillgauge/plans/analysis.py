"""End-to-end analysis pipeline, from CSV exports or a raw purchases table to a saved report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from tillgauge.functions.columns import finite_or_null
from tillgauge.functions.moments import pair_moments, pearson
from tillgauge.operators.profiling import (
    MARGINAL_COUNT,
    describe_table,
    marginals,
    missing_value_counts,
)
from tillgauge.operators.relational import head_rows, segment_or_top, select_columns
from tillgauge.parallel import run_concurrently
from tillgauge.plans import distributions
from tillgauge.plans.classifiers import (
    HIGH_SPENDER_LOGISTIC,
    OUTCOME_TREE,
    Examples,
    report_classifier,
)
from tillgauge.plans.cleaning import save_clean_purchases
from tillgauge.plans.loading import restored_exports
from tillgauge.plans.regression import report_ridge
from tillgauge.plans.rules import (
    AGE,
    AMOUNT,
    BLOOD_PRESSURE,
    CATEGORICAL,
    PURCHASE_COUNT,
    SCORE,
    SEGMENT_PREDICATE,
    TIE_BREAK,
    ZERO_COUNT_COLUMNS,
)
from tillgauge.plans.segments import SEGMENT_AGGREGATES
from tillgauge.reports import Report, new_report
from tillgauge.sources.exports import (
    read_exports_by_header,
    read_exports_with_blood_pressure,
)
from tillgauge.sources.tables import PURCHASE_COLUMNS, discover_table
from tillgauge.storage import small_table

SUMMARY_FIELDS = (
    "rows_read bigint, score_fill double, purchases_fill double, rows_clean bigint, "
    "purchases_q1 double, purchases_q2 double, purchases_q3 double, amount_score_r double, segment_rows bigint, "
    "tree_auc double, tree_accuracy double, logit_auc double, logit_accuracy double, ridge_rmse double, ridge_r2 double"
)

CLASSIFIERS = (OUTCOME_TREE, HIGH_SPENDER_LOGISTIC)


def _report_raw(raw: DataFrame, report: Report) -> None:
    report.note("schema", dict(raw.dtypes))
    run_concurrently(
        report.spark,
        lambda: report.note("preview", head_rows(raw)),
        lambda: report.note("column_summary", describe_table(raw)),
        lambda: report.note(
            "missing_values", missing_value_counts(raw, ZERO_COUNT_COLUMNS)
        ),
        lambda: distributions.report_raw_charts(raw, report),
    )


def _report_labelled(examples: Examples, report: Report) -> None:
    """Report the segment, correlation and classifiers.

    Ranges, segment size, correlation and class balances are computed in a single aggregation.
    """
    labelled_df = examples.labelled.rows
    stats_df = labelled_df.withColumns(
        {"_amount": finite_or_null(AMOUNT), "_score": finite_or_null(SCORE)}
    ).agg(
        expr(f"struct({SEGMENT_AGGREGATES}) AS outlook"),
        pair_moments("_amount", "_score").alias("moments"),
        array(*map(examples.balance, CLASSIFIERS)).alias("balances"),
    )
    segment_stats, n_pairs, r, balances = stats_df.select(
        "outlook", "moments.n", pearson("moments"), "balances"
    ).first()
    report.note("segments", {"purchases": segment_stats.asDict()})
    report.note("amount_score_correlation", {"n": n_pairs, "r": r})
    segment_df = segment_or_top(
        labelled_df,
        SEGMENT_PREDICATE,
        [AGE, SCORE],
        by=SCORE,
        tie_break=TIE_BREAK,
        n_matches=segment_stats.n_matches,
    )
    model_steps = [
        partial(report_classifier, examples, model, report, balance)
        for model, balance in zip(CLASSIFIERS, balances)
    ]
    run_concurrently(
        report.spark, *model_steps, lambda: report.write("segment", segment_df)
    )


def _report_from_marginals(clean_df: DataFrame, report: Report) -> None:
    """Compute marginal counts in one scan and reuse them for quartiles, label thresholds and category codes."""
    marginals_df = marginals(clean_df, [PURCHASE_COUNT, SCORE, AMOUNT, *CATEGORICAL])
    purchase_counts_df = marginals_df.select(
        PURCHASE_COUNT, F.col(MARGINAL_COUNT).alias("n")
    ).dropna()
    run_concurrently(
        report.spark,
        lambda: _report_labelled(Examples.from_clean(clean_df, marginals_df), report),
        lambda: distributions.report_quartiles(purchase_counts_df, report),
    )


def _report_clean(
    raw: DataFrame, model_columns: Sequence[str] | None, report: Report
) -> None:
    clean_df = save_clean_purchases(raw, report)
    charts = [*distributions.CLEAN_CHARTS, distributions.AMOUNT_SCORE_CHART]
    run_concurrently(
        report.spark,
        lambda: _report_from_marginals(select_columns(clean_df, model_columns), report),
        lambda: report_ridge(clean_df, report),
        lambda: distributions.store_charts(clean_df, charts, report, "clean"),
        lambda: distributions.report_blood_pressure(clean_df, report),
    )


def _build_summary(report: Report) -> DataFrame:
    row_counts = report.figures("rows_removed")
    fill_values = report.figures("fills")
    ridge_metrics = report.figures("ridge")
    tree_metrics, logit_metrics = (
        report.figures(f"{model.name}_assessment") for model in CLASSIFIERS
    )
    row = (
        row_counts["rows_before"],
        fill_values["spending_score"],
        fill_values["total_purchases"],
        row_counts["rows_after"],
        *[
            quartile["quartile_value"]
            for quartile in report.figures("purchases_quartiles")
        ],
        report.figures("amount_score_correlation")["r"],
        report.figures("segments")["purchases"]["n_matches"],
        tree_metrics["auc"],
        tree_metrics["accuracy"],
        logit_metrics["auc"],
        logit_metrics["accuracy"],
        ridge_metrics["rmse"],
        ridge_metrics["r2"],
    )
    return small_table(report.spark, SUMMARY_FIELDS, [row])


def report_analysis(
    raw: DataFrame, report: Report, model_columns: Sequence[str] | None = None
) -> DataFrame:
    """Profile, clean, chart and model a stored table of raw purchases, and return the summary metrics.

    Classifier features are taken from ``model_columns``, which defaults to all columns. Independent
    steps run concurrently.
    """
    run_concurrently(
        report.spark,
        lambda: _report_clean(raw, model_columns, report),
        lambda: _report_raw(raw, report),
    )
    summary_df = _build_summary(report)
    report.note("summary", summary_df.first().asDict())
    return summary_df


def _analyse_by_header(exports: str, report: Report) -> DataFrame:
    parsed_exports = read_exports_by_header(report.spark, exports)
    raw, _ = run_concurrently(
        report.spark,
        lambda: report.write("raw_purchases", parsed_exports.records),
        lambda: report.write("further_columns", parsed_exports.further_columns),
    )
    summary_df = report_analysis(
        raw, report, [*PURCHASE_COLUMNS, *parsed_exports.features.values()]
    )
    tree_metrics = report.figures(f"{OUTCOME_TREE.name}_assessment")
    extra_cols_after = {
        "rows_clean": [
            lit(report.figures(BLOOD_PRESSURE).get("mean_value"))
            .cast("double")
            .alias("pressure_mean")
        ],
        "segment_rows": [
            lit(",".join(sorted(parsed_exports.features))).alias("extra_features"),
            *[
                lit(tree_metrics[name]).cast("bigint").alias(name)
                for name in ("n_train", "n_test")
            ],
        ],
    }
    return summary_df.select(
        *[
            col
            for name in summary_df.columns
            for col in (name, *extra_cols_after.get(name, ()))
        ]
    )


def analyse_exports(
    spark: SparkSession,
    exports: str,
    output: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load, profile, clean, chart and model a CSV export file or directory, and return the summary metrics.

    The first eight fields of each record are the purchase columns, and only these are used by the models.
    With ``by_header``, columns are resolved from each file's header instead, and any extra numeric column present
    in all files becomes a classifier feature. The summary then also includes those features, the
    classifiers' row counts and the mean blood pressure, and the ``further_columns`` table records why any
    column was excluded.

    Records are written to Parquet first, so downstream steps do not reparse the CSV. Rerunning with the same
    output directory overwrites the whole report, even after an interrupted run.
    """
    with new_report(spark, output) as report:
        if by_header:
            return _analyse_by_header(exports, report)
        raw = report.write(
            "raw_purchases", read_exports_with_blood_pressure(spark, exports)
        )
        return report_analysis(raw, report, PURCHASE_COLUMNS)


def purchase_analysis_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis on the archived CSV exports and write the report."""
    with restored_exports(spark, tables) as exports:
        return analyse_exports(spark, exports, output)


def analyse_exports_by_header(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis on the archived partner exports, whose schemas vary by file."""
    with restored_exports(spark, tables, "partner_lines") as exports:
        return analyse_exports(spark, exports, output, by_header=True)


def pharmacy_analysis_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis on the wide table, using all its optional columns as classifier features."""
    with new_report(spark, output) as report:
        return report_analysis(discover_table(spark, tables, "purchases_wide"), report)
