"""Binary elastic-net logistic regression, fitted by MLlib on standardised features."""

import math
import sys
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tillgauge.functions.columns import all_finite
from tillgauge.functions.sql import quoted
from tillgauge.models.linear import LinearModel
from tillgauge.models.training import training_examples, with_prediction
from tillgauge.operators.features import FeatureEncoder
from tillgauge.storage import small_table


@dataclass(frozen=True)
class LogisticSettings:
    """Regularisation strength, L1 ratio and stopping criteria. Defaults to strong regularisation and few iterations."""

    strength: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 10
    tolerance: float = 1e-6


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic regression fitted on the encoder's inputs. Category codes are treated as numeric values."""

    encoder: FeatureEncoder
    log_odds: LinearModel
    iterations: int
    converged: bool

    @property
    def coefficients(self) -> dict[str, float | None]:
        """Feature coefficients on the original scale, keyed by source column name."""
        return dict(zip(self.encoder.names, self.log_odds.coefficients.values()))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score`` (log-odds), ``probability`` (of class 1) and ``prediction`` columns.

        The first two are null for rows with invalid features or an unseen category.
        """
        log_odds = when(all_finite(*self.encoder.inputs), self.log_odds.value())
        scored_df = self.encoder.encode(df).select(
            *map(quoted, df.columns), log_odds.alias("raw_score")
        )
        return with_prediction(
            scored_df.withColumn("probability", expr("1 / (1 + exp(-raw_score))"))
        )


def fit_logistic(
    train: DataFrame,
    label: str,
    encoder: FeatureEncoder,
    settings: LogisticSettings = LogisticSettings(),
) -> LogisticClassifier:
    """Fit a logistic regression on the valid rows. If there are none, the coefficients and all scores are null."""
    valid_df = encoder.encode(train).filter(all_finite(label, *encoder.inputs))
    with training_examples(valid_df, label, encoder.inputs) as (examples_df, n):
        if not n:
            return LogisticClassifier(
                encoder, LinearModel(None, dict.fromkeys(encoder.inputs)), 0, False
            )
        model = LogisticRegression(
            family="binomial",
            regParam=settings.strength,
            elasticNetParam=settings.l1_share,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        ).fit(examples_df)
    log_odds = LinearModel(
        model.intercept,
        dict(zip(encoder.inputs, model.coefficients.toArray().tolist())),
    )
    iterations = model.summary.totalIterations
    return LogisticClassifier(
        encoder, log_odds, iterations, iterations < settings.max_iterations
    )


def logit_predict(
    train: DataFrame,
    test: DataFrame,
    label: str,
    encoder: FeatureEncoder,
    settings: LogisticSettings = LogisticSettings(),
) -> tuple[LogisticClassifier, DataFrame]:
    """Fit on ``train`` and return the model with the scored valid rows of ``test``."""
    model = fit_logistic(train, label, encoder, settings)
    return model, model.score(test.filter(encoder.is_usable()))


def _odds_ratio(coefficient: float | None) -> float | None:
    if coefficient is None:
        return None
    return (
        math.exp(coefficient)
        if coefficient < math.log(sys.float_info.max)
        else math.inf
    )


def logit_odds_ratios(spark: SparkSession, model: LogisticClassifier) -> DataFrame:
    """Return ``feature, coefficient, odds_ratio, odds_rank``, sorted by descending odds ratio, then by name."""
    ratios = [
        (name, weight, _odds_ratio(weight))
        for name, weight in model.coefficients.items()
    ]
    ratios.sort(key=lambda row: (-(row[2] or 0), row[0]))
    rows = [(*row, rank) for rank, row in enumerate(ratios, 1)]
    return small_table(
        spark,
        "feature string, coefficient double, odds_ratio double, odds_rank int",
        rows,
    )
