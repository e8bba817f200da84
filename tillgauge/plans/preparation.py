"""Preprocessing jobs for purchase data: labelling, categorical encoding, feature assembly and train/test splits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillgauge.functions.columns import all_not_null
from tillgauge.operators import encoding, features, labels, quantiles, splits
from tillgauge.operators.cleaning import FillValues, fill_missing, compute_median_fills
from tillgauge.operators.features import FeatureEncoder
from tillgauge.operators.profiling import value_counts
from tillgauge.parallel import run_concurrently
from tillgauge.plans.rules import (
    CATEGORICAL,
    CUSTOMER,
    IMPUTED_COLUMNS,
    HIGH_SPENDER,
    HIGH_SPENDER_COLUMNS,
    HIGH_SPENDER_QUANTILE,
    OUTCOME,
    PURCHASE_COUNT,
    SCORE,
    clean,
    cleaned_purchases,
    filter_valid,
    valid_purchases,
    with_labels,
)
from tillgauge.reports import Report, new_report
from tillgauge.sources.tables import discover_table, read_table


@dataclass(frozen=True)
class Preparation:
    """Fill values and a feature encoder, fitted on historical purchases to preprocess new ones."""

    fills: FillValues
    encoder: FeatureEncoder

    @classmethod
    def fit(cls, raw: DataFrame) -> "Preparation":
        """Compute median fill values from all raw rows and fit the encoder on the valid rows."""
        return cls(
            *run_concurrently(
                raw.sparkSession,
                lambda: compute_median_fills(raw, IMPUTED_COLUMNS),
                lambda: FeatureEncoder.fit(
                    filter_valid(raw), CATEGORICAL, exclude=[CUSTOMER]
                ),
            )
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        """Impute valid rows and add ``features``, skipping rows with a missing feature or an unseen category."""
        return self.encoder.transform(
            filter_valid(fill_missing(raw, self.fills)), "skip"
        )

    def entries(self, raw: DataFrame, key: str) -> DataFrame:
        """Return the same rows as ``transform``, as the key and scalar feature columns ``f0, f1, ...``."""
        return self.encoder.entries(filter_valid(fill_missing(raw, self.fills)), [key])

    def refusals(self, raw: DataFrame, key: str) -> dict[str, int]:
        """Count the distinct valid records that ``transform`` rejects, by reason: null or unseen category."""
        unmatched_df = self.encoder.codes.apply(filter_valid(raw)).filter(
            ~all_not_null(*map(encoding.code_column, CATEGORICAL))
        )
        rejected_df = unmatched_df.select(
            key, all_not_null(*CATEGORICAL).alias("is_set")
        ).distinct()
        counts_df = rejected_df.selectExpr(
            "count_if(NOT is_set) AS null_category",
            "count_if(is_set) AS unseen_category",
        )
        return counts_df.first().asDict()

    def save(self, report: Report) -> None:
        """Save the fill values and encoder for reuse on other tables."""
        report.note("fills", self.fills)
        self.encoder.save(report)

    @classmethod
    def load(cls, report: Report) -> "Preparation":
        """Load a ``Preparation`` written by ``save``."""
        return cls(report.figures("fills"), FeatureEncoder.load(report))


def label_counts(labelled_df: DataFrame) -> DataFrame:
    """Return class counts for both labels as ``label_name, label_value, n``."""
    counts_df = value_counts(labelled_df, [OUTCOME, HIGH_SPENDER])
    return counts_df.selectExpr(
        "column_name AS label_name", "int(value) AS label_value", "n"
    )


def label_above_median(spark: SparkSession, tables: str) -> DataFrame:
    """Label each cleaned row by whether its spending score is above the median."""
    return labels.label_above_median(cleaned_purchases(spark, tables), SCORE, OUTCOME)


def percentile_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 70th percentiles of score and amount on cleaned rows, within a rank error of 0.01%."""
    clean_df = cleaned_purchases(spark, tables, [SCORE])
    return quantiles.percentile_thresholds(
        clean_df, HIGH_SPENDER_COLUMNS, HIGH_SPENDER_QUANTILE
    )


def label_top_quantile(spark: SparkSession, tables: str) -> DataFrame:
    """Label each cleaned row by whether both its score and its amount are in the top 30%."""
    clean_df = cleaned_purchases(spark, tables)
    return labels.label_top_quantile(
        clean_df, HIGH_SPENDER_COLUMNS, HIGH_SPENDER_QUANTILE, HIGH_SPENDER
    )


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Count cleaned rows per class for both labels."""
    return label_counts(with_labels(cleaned_purchases(spark, tables, [SCORE])).rows)


def string_index(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Index gender and category by descending frequency and report the number of rows rejected for nulls."""
    valid_df = valid_purchases(spark, tables).select(CUSTOMER, *CATEGORICAL)
    with new_report(spark, output) as report:
        indexed_df, rejected_count = run_concurrently(
            spark,
            lambda: encoding.string_index(valid_df, CATEGORICAL),
            valid_df.filter(~all_not_null(*CATEGORICAL)).count,
        )
        report.note("rows_refused", {"null_category": rejected_count})
    return indexed_df


def feature_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each feature of the cleaned wide table for values that would make a model skip or reject rows."""
    clean_df = clean(discover_table(spark, tables, "purchases_wide"))
    return features.audit_invalid_features(
        clean_df, [name for name in clean_df.columns if name != CUSTOMER]
    )


def assemble_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write decision tree feature vectors for usable rows of the cleaned wide table and return them unpacked."""
    raw_df = discover_table(spark, tables, "purchases_wide")
    clean_df, encoder = run_concurrently(
        spark,
        lambda: clean(raw_df, [PURCHASE_COUNT]),
        lambda: FeatureEncoder.fit(
            filter_valid(raw_df), CATEGORICAL, exclude=[CUSTOMER, SCORE]
        ),
    )
    with new_report(spark, output) as report:
        report.note("feature_names", encoder.names)
        vectors_df = report.write(
            "features", encoder.transform(clean_df, "skip").select(CUSTOMER, "features")
        )
    return features.unpack_features(vectors_df, [CUSTOMER], len(encoder.names))


def prepare_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build logistic regression features for new records, using preprocessing fitted on historical purchases.

    The report stores the fitted state for ``Preparation.load``, along with rejected record counts.
    """
    preparation = Preparation.fit(read_table(spark, tables, "purchases"))
    feed_df = read_table(spark, tables, "purchase_feed")
    with new_report(spark, output) as report:
        run_concurrently(
            spark,
            lambda: preparation.save(report),
            lambda: report.note(
                "records_refused", preparation.refusals(feed_df, "record_id")
            ),
        )
    return preparation.entries(feed_df, "record_id").distinct()


def random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly split cleaned rows 70/30 into train and test sets, reproducibly for the same input files."""
    return splits.random_split(
        cleaned_purchases(spark, tables), row_id=splits.ROW_ID_COLUMNS
    )


def keyed_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split cleaned rows roughly 70/30 by customer ID, deterministically across runs and clusters."""
    return splits.keyed_split(cleaned_purchases(spark, tables), CUSTOMER)
