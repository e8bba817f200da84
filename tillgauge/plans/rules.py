"""The retailer's business rules for missing values, data cleaning and labelling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tillgauge.functions.columns import (
    all_finite,
    all_present,
    all_not_null,
    numeric_columns,
)
from tillgauge.operators.cleaning import (
    drop_invalid,
    fill_missing,
    impute_median,
    compute_median_fills,
)
from tillgauge.operators.labels import exceeds_threshold, meets_all_thresholds
from tillgauge.operators.profiling import MARGINAL_COUNT, frequencies
from tillgauge.operators.quantiles import find_quantiles
from tillgauge.operators.splits import is_train_key
from tillgauge.sources.tables import read_table

CUSTOMER = "customer_id"
AGE = "age"
GENDER = "gender"
INCOME = "annual_income"
SCORE = "spending_score"
CATEGORY = "purchase_category"
PURCHASE_COUNT = "total_purchases"
AMOUNT = "purchase_amount"
BLOOD_PRESSURE = "blood_pressure"

# Null and 0 both mean "missing" in these columns. Imputed columns are filled with the median;
# a missing value in a required column makes the row invalid.
MEASURES = (AGE, INCOME, SCORE, PURCHASE_COUNT, AMOUNT)
IMPUTED_COLUMNS = (SCORE, PURCHASE_COUNT)
REQUIRED_COLUMNS = (AGE, INCOME, AMOUNT)

# Columns whose zeros are counted in the missing-value report.
ZERO_COUNT_COLUMNS = (SCORE, PURCHASE_COUNT, AMOUNT, INCOME)

CATEGORICAL = (GENDER, CATEGORY)

# Segment filter for young, high-scoring customers, and tie-break columns for top-k rankings.
SEGMENT_PREDICATE = "age < 50 AND spending_score > 100"
TIE_BREAK = (CUSTOMER, AGE)

# The outcome label marks scores above the median. A high spender is in the top 30% by both score and amount.
OUTCOME = "outcome"
HIGH_SPENDER = "high_spender"
HIGH_SPENDER_COLUMNS = (SCORE, AMOUNT)
HIGH_SPENDER_QUANTILE = 0.7


def filter_valid(df: DataFrame) -> DataFrame:
    """Drop rows with a missing age, income or amount."""
    return drop_invalid(df, REQUIRED_COLUMNS)


def filter_categorised(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null category and a finite amount."""
    return df.filter(all_not_null(CATEGORY) & all_finite(AMOUNT))


def clean(raw: DataFrame, filled: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Impute with medians of the full raw table, then drop invalid rows. Limit ``filled`` to the columns a job reads."""
    return filter_valid(impute_median(raw, filled))


def clean_frequencies(raw: DataFrame, filled: str) -> DataFrame:
    """Return the values ``clean`` would produce for one imputed column, with frequency weights in ``n``.

    The raw table is scanned once. The fill value and any downstream statistics are computed from the counts.
    """
    counts_df = frequencies(
        raw.withColumn("is_valid", all_present(*REQUIRED_COLUMNS)), [filled, "is_valid"]
    )
    return fill_missing(
        counts_df.filter("is_valid"),
        compute_median_fills(counts_df, [filled], weight="n"),
    ).select(filled, "n")


def valid_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Read the valid rows of the purchases table, for jobs that use no imputed columns."""
    return filter_valid(read_table(spark, tables, "purchases"))


def cleaned_purchases(
    spark: SparkSession, tables: str, filled: Sequence[str] = IMPUTED_COLUMNS
) -> DataFrame:
    """Read and clean the purchases table."""
    return clean(read_table(spark, tables, "purchases"), filled)


def is_train_customer() -> Column:
    """Return a predicate matching the 70% of customers assigned to the training set."""
    return is_train_key(CUSTOMER)


def numeric_features(df: DataFrame, hidden: Sequence[str] = ()) -> list[str]:
    """Return all numeric column names except the customer ID, the labels and those in ``hidden``."""
    return numeric_columns(df, exclude=[CUSTOMER, OUTCOME, HIGH_SPENDER, *hidden])


def label_columns(labels: Sequence[str]) -> tuple[str, ...]:
    """Return the source columns from which the given labels are derived."""
    return HIGH_SPENDER_COLUMNS if HIGH_SPENDER in labels else (SCORE,)


@dataclass(frozen=True)
class LabelledData:
    """Cleaned, labelled rows and the thresholds used, keyed by label and then by source column."""

    rows: DataFrame
    thresholds: dict[str, dict[str, float | None]]


def with_labels(
    df: DataFrame,
    labels: Sequence[str] = (OUTCOME, HIGH_SPENDER),
    marginals_df: DataFrame | None = None,
) -> LabelledData:
    """Label cleaned rows. Thresholds for both labels are computed in shared scans, or from ``marginals_df`` if given."""
    columns, (source_df, weight_column) = label_columns(labels), (
        (df, None) if marginals_df is None else (marginals_df, MARGINAL_COUNT)
    )
    quantiles = find_quantiles(
        source_df, columns, [0.5, HIGH_SPENDER_QUANTILE], weight=weight_column
    )
    median = quantiles[SCORE].values[0]
    high_spender_thresholds = {name: quantiles[name].values[1] for name in columns}
    thresholds = {OUTCOME: {SCORE: median}, HIGH_SPENDER: high_spender_thresholds}
    label_exprs = {
        OUTCOME: exceeds_threshold(SCORE, median),
        HIGH_SPENDER: meets_all_thresholds(high_spender_thresholds),
    }
    labelled_df = df.withColumns({label: label_exprs[label] for label in labels})
    return LabelledData(labelled_df, {label: thresholds[label] for label in labels})
