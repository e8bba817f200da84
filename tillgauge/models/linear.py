"""Fitted linear model shared by ridge and logistic regression."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillgauge.functions.sql import literal, quoted


@dataclass(frozen=True)
class LinearModel:
    """Intercept and per-column coefficients on the original scale. All are None if the training set was empty."""

    intercept: float | None
    coefficients: Mapping[str, float | None]

    def value(self) -> Column:
        """Return the linear predictor as a SQL expression, which needs no feature vectors and supports streaming."""
        terms = [
            f"{quoted(name)} * {literal(weight)}"
            for name, weight in self.coefficients.items()
        ]
        return expr(" + ".join([f"double({literal(self.intercept)})", *terms]))
