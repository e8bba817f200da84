"""Two classifiers: a decision tree for above-median scores and a logistic regression for high spenders.

Both use a 70/30 train/test split by customer, so no customer appears in both sets.
The tree's features exclude the score its label is derived from. The logistic regression's features
include the score and amount its label is derived from, so target leakage inflates its metrics;
``logit_without_leak`` fits it without them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, expr, struct, when

from tillgauge.functions.columns import all_finite, all_present
from tillgauge.models import logistic, tree
from tillgauge.models.depth_search import search_depth
from tillgauge.operators.cleaning import fill_missing, compute_median_fills
from tillgauge.operators.encoding import CategoryCodes
from tillgauge.operators.evaluation import confusion_dense
from tillgauge.operators.features import FeatureEncoder
from tillgauge.operators.profiling import MARGINAL_COUNT, MARGINAL_NAME, marginals
from tillgauge.operators.roc import roc_auc
from tillgauge.operators.splits import train_test_split
from tillgauge.parallel import run_concurrently
from tillgauge.plans.rules import (
    AMOUNT,
    CATEGORICAL,
    REQUIRED_COLUMNS,
    CUSTOMER,
    IMPUTED_COLUMNS,
    HIGH_SPENDER,
    HIGH_SPENDER_COLUMNS,
    OUTCOME,
    SCORE,
    LabelledData,
    label_columns,
    numeric_features,
    filter_valid,
    with_labels,
)
from tillgauge.reports import Report, new_report
from tillgauge.sources.tables import read_table
from tillgauge.storage import small_table

WEAK_REGULARISATION = logistic.LogisticSettings(
    strength=0.01, max_iterations=200, tolerance=1e-9
)


@dataclass(frozen=True)
class Classifier:
    """A classifier's label, the columns excluded from its features, and its predict and explain functions.

    ``ranks_by_raw_score`` means the probability increases with the raw score, so both have the same ROC AUC.
    """

    name: str
    label: str
    hidden: Sequence[str]
    predict: Callable[
        [DataFrame, DataFrame, str, FeatureEncoder], tuple[Any, DataFrame]
    ]
    explain: Callable[[SparkSession, Any], DataFrame]
    ranks_by_raw_score: bool


OUTCOME_TREE = Classifier(
    name="outcome_tree",
    label=OUTCOME,
    hidden=[SCORE],
    predict=tree.tree_predict,
    explain=tree.tree_importances,
    ranks_by_raw_score=False,
)
HIGH_SPENDER_LOGISTIC = Classifier(
    name="high_spender_logistic",
    label=HIGH_SPENDER,
    hidden=[],
    predict=logistic.logit_predict,
    explain=logistic.logit_odds_ratios,
    ranks_by_raw_score=True,
)


@dataclass(frozen=True)
class Examples:
    """Cleaned, labelled rows and their category codes, reusable across models."""

    labelled: LabelledData
    codes: CategoryCodes

    @classmethod
    def from_raw(
        cls, raw: DataFrame, labels: Sequence[str] = (OUTCOME, HIGH_SPENDER)
    ) -> "Examples":
        """Clean and label raw purchases, deriving fill values, thresholds and category codes from one scan."""
        columns = list(
            dict.fromkeys([*IMPUTED_COLUMNS, *label_columns(labels), *CATEGORICAL])
        )
        raw_counts = marginals(
            raw.withColumn("is_valid", all_present(*REQUIRED_COLUMNS)),
            columns,
            by=["is_valid"],
        )
        fill_values = compute_median_fills(
            raw_counts, IMPUTED_COLUMNS, weight=MARGINAL_COUNT
        )
        marginal_score = when(col(MARGINAL_NAME) == SCORE, col(SCORE))
        clean_counts = fill_missing(
            raw_counts.filter("is_valid"), {SCORE: fill_values[SCORE]}
        ).withColumn(SCORE, marginal_score)
        return cls.from_clean(
            filter_valid(fill_missing(raw, fill_values)), clean_counts, labels
        )

    @classmethod
    def from_clean(
        cls,
        clean_df: DataFrame,
        value_counts: DataFrame,
        labels: Sequence[str] = (OUTCOME, HIGH_SPENDER),
    ) -> "Examples":
        """Label cleaned purchases, given the ``marginals`` of their categorical and label source columns."""
        return cls(
            *run_concurrently(
                clean_df.sparkSession,
                lambda: with_labels(clean_df, labels, value_counts),
                lambda: CategoryCodes.from_marginals(value_counts, CATEGORICAL),
            )
        )

    def balance(self, classifier: Classifier) -> Column:
        """Return an aggregate struct of a classifier's ``class_0, class_1, usable, skipped`` row counts."""
        is_usable = self.encoder(classifier.hidden).is_usable()
        class_counts = [
            expr(f"count_if({classifier.label} = {value}) AS class_{value}")
            for value in (0, 1)
        ]
        return struct(
            *class_counts,
            count_if(is_usable).alias("usable"),
            count_if(~is_usable).alias("skipped"),
        )

    def encoder(self, hidden: Sequence[str]) -> FeatureEncoder:
        """Build a feature encoder that excludes the ``hidden`` columns."""
        return FeatureEncoder(numeric_features(self.labelled.rows, hidden), self.codes)

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Split the rows into training and test sets by customer."""
        return train_test_split(self.labelled.rows, key=CUSTOMER)

    def predict(self, classifier: Classifier) -> tuple[Any, DataFrame]:
        """Fit the classifier and return the model and its predictions for the usable test rows."""
        return classifier.predict(
            *self.split(), classifier.label, self.encoder(classifier.hidden)
        )


class ClassifierMetrics(NamedTuple):
    """A classifier's test set metrics. ``auc`` is computed from probabilities, ``auc_raw`` from raw scores."""

    model_name: str
    n_train: int
    n_test: int
    n_positive: int
    tp: int
    fp: int
    tn: int
    fn: int
    accuracy: float | None
    auc: float | None
    auc_raw: float | None


CLASSIFIER_METRIC_FIELDS = (
    "model_name string, n_train bigint, n_test bigint, n_positive bigint, "
    "tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, auc double, auc_raw double"
)


def _evaluate_classifier(
    predictions: DataFrame, classifier: Classifier, n_usable: int, report: Report
) -> ClassifierMetrics:
    label = classifier.label
    score_columns = (
        ["raw_score"] if classifier.ranks_by_raw_score else ["probability", "raw_score"]
    )
    scores_df = predictions.unpivot(label, score_columns, "ranking", "score")
    auc_df = roc_auc(
        scores_df, label, "score", by=["ranking"], most_rows=n_usable
    ).select("ranking", "auc")
    confusion_matrix, auc_by_column = run_concurrently(
        report.spark,
        lambda: sorted(confusion_dense(predictions, label).collect()),
        lambda: dict(auc_df.collect()),
    )
    report.note(
        f"{classifier.name}_confusion", [cell.asDict() for cell in confusion_matrix]
    )
    cell_counts = {(actual, predicted): n for actual, predicted, n in confusion_matrix}
    tp, fp, tn, fn = (
        cell_counts.get(cell, 0) for cell in [(1, 1), (0, 1), (0, 0), (1, 0)]
    )
    n_test = sum(cell_counts.values())
    return ClassifierMetrics(
        classifier.name,
        n_train=n_usable - n_test,
        n_test=n_test,
        n_positive=tp + fn,
        tp=tp,
        fp=fp,
        tn=tn,
        fn=fn,
        accuracy=(tp + tn) / n_test if n_test else None,
        auc=auc_by_column.get(score_columns[0]),
        auc_raw=auc_by_column.get("raw_score"),
    )


def report_classifier(
    examples: Examples,
    classifier: Classifier,
    report: Report,
    balance: Row | None = None,
) -> tuple[DataFrame, ClassifierMetrics]:
    """Fit and evaluate a classifier, and return its saved test predictions and its metrics.

    Adds the thresholds, class balance, skipped row count, feature weights, predictions, confusion matrix
    and metrics to the report, each prefixed with the classifier's name. Pass a precomputed
    ``Examples.balance`` result as ``balance`` to avoid an extra scan.
    """
    name = classifier.name

    def fit_and_predict() -> DataFrame:
        model, predictions = examples.predict(classifier)
        report.note(f"{name}_features", classifier.explain(report.spark, model))
        return report.write(f"{name}_predictions", predictions)

    predictions, counts = run_concurrently(
        report.spark,
        fit_and_predict,
        lambda: balance
        or examples.labelled.rows.agg(examples.balance(classifier)).first()[0],
    )
    report.note(
        f"{name}_examples",
        {
            "thresholds": examples.labelled.thresholds[classifier.label],
            **counts.asDict(),
        },
    )
    metrics = _evaluate_classifier(predictions, classifier, counts.usable, report)
    report.note(f"{name}_assessment", metrics._asdict())
    return predictions, metrics


def _examples(spark: SparkSession, tables: str, *labels: str) -> Examples:
    return Examples.from_raw(read_table(spark, tables, "purchases"), labels)


def outcome_tree(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a decision tree to predict above-median spending scores, and score the test set."""
    examples = _examples(spark, tables, OUTCOME)
    with new_report(spark, output) as report:
        predictions, _ = report_classifier(examples, OUTCOME_TREE, report)
    return predictions.select(
        CUSTOMER,
        *examples.encoder(OUTCOME_TREE.hidden).names,
        OUTCOME,
        "probability",
        "prediction",
    )


def high_spender_logistic(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a regularised logistic regression to predict high spenders, and score the test set."""
    with new_report(spark, output) as report:
        predictions, _ = report_classifier(
            _examples(spark, tables, HIGH_SPENDER), HIGH_SPENDER_LOGISTIC, report
        )
    return predictions.drop("raw_score")


def classifier_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare the decision tree and logistic regression by test set confusion counts, accuracy and ROC AUC."""
    examples = _examples(spark, tables, OUTCOME, HIGH_SPENDER)
    with new_report(spark, output) as report:
        tasks = [
            partial(report_classifier, examples, model, report)
            for model in (OUTCOME_TREE, HIGH_SPENDER_LOGISTIC)
        ]
        return small_table(
            spark,
            CLASSIFIER_METRIC_FIELDS,
            [metrics for _, metrics in run_concurrently(spark, *tasks)],
        )


def tree_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the outcome tree's features by importance."""
    model, _ = _examples(spark, tables, OUTCOME).predict(OUTCOME_TREE)
    return tree.tree_importances(spark, model)


def tree_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Export the outcome tree as readable rules, with training and test row counts for each node."""
    examples = _examples(spark, tables, OUTCOME)
    train_df, test_df = examples.split()
    return tree.tree_rules(
        tree.fit_tree(train_df, OUTCOME, examples.encoder(OUTCOME_TREE.hidden)),
        test_df,
        OUTCOME,
    )


def tree_depth_search(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the outcome tree at depths 1 to 8, and flag the depth that performs best on the test set."""
    examples = _examples(spark, tables, OUTCOME)
    return search_depth(
        *examples.split(), OUTCOME, examples.encoder(OUTCOME_TREE.hidden), max_depth=8
    )


def logit_odds_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coefficient and odds ratio of each feature in the high-spender model."""
    model, _ = _examples(spark, tables, HIGH_SPENDER).predict(HIGH_SPENDER_LOGISTIC)
    return logistic.logit_odds_ratios(spark, model)


def logit_without_leak(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit the high-spender model to convergence with weak regularisation, excluding score and amount."""
    examples = _examples(spark, tables, HIGH_SPENDER)
    train_df, _ = examples.split()
    # The amount is not a feature here, but the label is only meaningful when the amount is finite.
    train_df = train_df.filter(all_finite(AMOUNT))
    model = logistic.fit_logistic(
        train_df,
        HIGH_SPENDER,
        examples.encoder(HIGH_SPENDER_COLUMNS),
        WEAK_REGULARISATION,
    )
    terms = {"intercept": model.log_odds.intercept, **model.coefficients}
    with new_report(spark, output) as report:
        report.note(
            "fit",
            {
                "converged": model.converged,
                "iterations": model.iterations,
                "terms": terms,
            },
        )
    return small_table(spark, "term string, coefficient double", terms.items())
