"""Jobs that clean raw purchases and audit the effect of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillgauge.operators import cleaning
from tillgauge.operators.profiling import missing_value_counts
from tillgauge.parallel import run_concurrently
from tillgauge.plans.rules import (
    REQUIRED_COLUMNS,
    IMPUTED_COLUMNS,
    MEASURES,
    ZERO_COUNT_COLUMNS,
    filter_valid,
)
from tillgauge.reports import Report, new_report
from tillgauge.sources.tables import read_table


def _audit_cleaning(raw: DataFrame) -> DataFrame:
    column_renames = {
        "invalid_annual_income": "invalid_income",
        "invalid_purchase_amount": "invalid_amount",
    }
    return cleaning.cleaning_audit(raw, REQUIRED_COLUMNS).withColumnsRenamed(
        column_renames
    )


def save_clean_purchases(raw: DataFrame, report: Report) -> DataFrame:
    """Write the ``clean_purchases`` table and record ``fills`` and ``rows_removed`` in the report."""

    def clean_and_write() -> DataFrame:
        fill_values = report.note(
            "fills", cleaning.compute_median_fills(raw, IMPUTED_COLUMNS)
        )
        return report.write(
            "clean_purchases", filter_valid(cleaning.fill_missing(raw, fill_values))
        )

    clean_df, _ = run_concurrently(
        report.spark,
        clean_and_write,
        lambda: report.note("rows_removed", _audit_cleaning(raw).first().asDict()),
    )
    return clean_df


def impute_median(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report missing values, then impute scores and purchase counts with approximate medians (1% rank error)."""
    raw = read_table(spark, tables, "purchases")
    with new_report(spark, output) as report:
        _, fill_values = run_concurrently(
            spark,
            lambda: report.note(
                "missing_values", missing_value_counts(raw, ZERO_COUNT_COLUMNS)
            ),
            lambda: cleaning.compute_median_fills(
                raw, IMPUTED_COLUMNS, rank_error=0.01
            ),
        )
        return cleaning.fill_missing(raw, report.note("fills", fill_values))


def clean_purchases(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute scores and purchase counts, drop rows missing age, income or amount, and write the result.

    A rerun with the same output directory replaces the table only after the run completes.
    """
    with new_report(spark, output) as report:
        return save_clean_purchases(read_table(spark, tables, "purchases"), report)


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows dropped by cleaning and the invalid values in each required column."""
    return _audit_cleaning(read_table(spark, tables, "purchases"))


def cleaning_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Show how imputation and filtering change each measure's count, mean, standard deviation and median."""
    return cleaning.cleaning_impact(
        read_table(spark, tables, "purchases"),
        MEASURES,
        IMPUTED_COLUMNS,
        REQUIRED_COLUMNS,
    )
