"""Analysis jobs for the wide pharmacy purchases table, one job per step.

The table has optional columns in addition to the eight standard ones. These jobs discover them from
the schema, so new columns are profiled and used as model features without a code change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, count, desc

from tillgauge.functions.columns import all_finite, numeric_columns
from tillgauge.models import ridge
from tillgauge.operators import (
    charts,
    correlation,
    profiling,
    relational,
    sorting,
    splits,
)
from tillgauge.operators.features import unpack_features
from tillgauge.operators.quantiles import quantiles as column_quantiles
from tillgauge.plans.classifiers import (
    HIGH_SPENDER_LOGISTIC,
    OUTCOME_TREE,
    Classifier,
    Examples,
)
from tillgauge.plans.preparation import Preparation
from tillgauge.plans.rules import (
    AGE,
    AMOUNT,
    BLOOD_PRESSURE,
    CATEGORICAL,
    REQUIRED_COLUMNS,
    CUSTOMER,
    INCOME,
    TIE_BREAK,
    clean,
    is_train_customer,
    filter_valid,
)
from tillgauge.sources.tables import discover_table

PRESSURE_BY_DECADE = """
    SELECT floor(age / 10) * 10 AS age_from, count(*) AS n,
           avg(spending_score) AS mean_score, avg(nullif(blood_pressure, 0)) AS mean_pressure
    FROM pharmacy_customers
    GROUP BY age_from"""


def _read_raw_purchases(spark: SparkSession, tables: str) -> DataFrame:
    return discover_table(spark, tables, "purchases_wide")


def _read_priced_purchases(spark: SparkSession, tables: str) -> DataFrame:
    return filter_valid(_read_raw_purchases(spark, tables)).filter(all_finite(AMOUNT))


def row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count pharmacy records with a successful (positive) blood pressure reading."""
    return profiling.row_count(
        _read_raw_purchases(spark, tables), f"{BLOOD_PRESSURE} > 0"
    )


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls in each column of the pharmacy table."""
    return profiling.null_counts(_read_raw_purchases(spark, tables))


def zero_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count zeros in each measure column of the pharmacy table."""
    raw_df = _read_raw_purchases(spark, tables)
    return profiling.zero_counts(raw_df, numeric_columns(raw_df, exclude=[CUSTOMER]))


def invalid_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values in each required column (age, income and amount) of the pharmacy table."""
    return profiling.invalid_counts(
        _read_raw_purchases(spark, tables), REQUIRED_COLUMNS
    )


def value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count pharmacy records per gender and per category, in descending order of frequency."""
    return profiling.value_counts(
        _read_raw_purchases(spark, tables), CATEGORICAL
    ).orderBy("column_name", desc("n"), "value")


def select_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return pharmacy records without the customer ID and blood pressure columns."""
    return relational.select_columns(
        _read_raw_purchases(spark, tables), exclude=[CUSTOMER, BLOOD_PRESSURE]
    )


def select_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Select the numeric columns of the pharmacy table."""
    return relational.select_numeric(_read_raw_purchases(spark, tables))


def drop_invalid(spark: SparkSession, tables: str) -> DataFrame:
    """Drop pharmacy records with a missing age, income or amount, leaving the rest unchanged."""
    return filter_valid(_read_raw_purchases(spark, tables))


def sql_view(spark: SparkSession, tables: str) -> DataFrame:
    """Register cleaned pharmacy records as a SQL view and query mean score and blood pressure by age decade."""
    return relational.sql_view(
        clean(_read_raw_purchases(spark, tables)),
        PRESSURE_BY_DECADE,
        "pharmacy_customers",
    )


def column_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the optional ``distance_km`` column of valid pharmacy records, including its exact median."""
    return profiling.column_stats(
        filter_valid(_read_raw_purchases(spark, tables)), "distance_km", rank_error=0.0
    )


def quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact quartiles for each measure column of the cleaned pharmacy records."""
    clean_df = clean(_read_raw_purchases(spark, tables))
    return column_quantiles(clean_df, numeric_columns(clean_df, exclude=[CUSTOMER]))


def pearson_corr(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Pearson correlation of age and blood pressure for valid records with a successful reading."""
    return correlation.pearson_corr(
        filter_valid(_read_raw_purchases(spark, tables)).filter(
            f"{BLOOD_PRESSURE} > 0"
        ),
        AGE,
        BLOOD_PRESSURE,
    )


def histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of valid pharmacy purchase amounts with 30 equal-width bins."""
    return charts.histogram(filter_valid(_read_raw_purchases(spark, tables)), AMOUNT)


def density_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the density curve for the histogram of valid pharmacy purchase amounts."""
    return charts.density_curve(
        filter_valid(_read_raw_purchases(spark, tables)), AMOUNT
    )


def top_k(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five valid pharmacy purchases by amount."""
    return relational.top_k(
        _read_priced_purchases(spark, tables).select(*TIE_BREAK, AMOUNT),
        AMOUNT,
        tie_break=TIE_BREAK,
    )


def sort_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sort valid pharmacy purchases by customer ID, then by amount descending."""
    return sorting.sort_rows(
        _read_priced_purchases(spark, tables), [asc_nulls_last(CUSTOMER), desc(AMOUNT)]
    )


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Impute, encode and assemble pharmacy records into logistic regression features."""
    raw_df = _read_raw_purchases(spark, tables)
    preparation = Preparation.fit(raw_df)
    return unpack_features(
        preparation.transform(raw_df), [CUSTOMER], len(preparation.encoder.names)
    )


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the train and test splits of valid pharmacy purchases to check that they are comparable."""
    grouped_by_split = splits.keyed_split(
        _read_priced_purchases(spark, tables), CUSTOMER
    ).groupBy("split_name")
    return grouped_by_split.agg(
        count("*").alias("n"),
        *[avg(name).alias(f"mean_{name}") for name in REQUIRED_COLUMNS],
    )


def _predict(spark: SparkSession, tables: str, classifier: Classifier) -> DataFrame:
    _, predictions_df = Examples.from_raw(
        _read_raw_purchases(spark, tables), [classifier.label]
    ).predict(classifier)
    return predictions_df


def tree_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Train the spending-score decision tree with the optional columns as extra features and score the test set."""
    return _predict(spark, tables, OUTCOME_TREE)


def logit_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Train the high-spender logistic model with the optional columns as extra features and score the test set."""
    return _predict(spark, tables, HIGH_SPENDER_LOGISTIC)


def ridge_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a ridge regression of pharmacy purchase amount on income and return test set predictions."""
    split_dfs = splits.train_test_split(
        _read_priced_purchases(spark, tables).select(CUSTOMER, INCOME, AMOUNT),
        key=CUSTOMER,
    )
    _, predictions_df = ridge.fit_predict_ridge(*split_dfs, AMOUNT, [INCOME])
    return predictions_df


def ridge_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the intercept and slope of a ridge regression of pharmacy purchase amount on income."""
    return ridge.ridge_coefficients(
        spark,
        ridge.fit_ridge(
            _read_priced_purchases(spark, tables).filter(is_train_customer()),
            AMOUNT,
            [INCOME],
        ),
    )
