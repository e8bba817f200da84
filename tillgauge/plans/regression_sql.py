"""DuckDB reference queries for the regression jobs. Errors are aggregated from per-row residuals, not derived from moments."""

from tillgauge.plans.rules_sql import CUSTOMER_HASH, TRAIN_PREDICATE, VALID_PREDICATE


def with_predictions(table: str, group_expr: str = "true", penalty: str = "0.3") -> str:
    """Build the ``predicted`` CTE: each valid row with its group's ``slope`` and ``intercept`` and its ``prediction``."""
    return f"""
    WITH points AS (
        SELECT *, {group_expr} AS line, annual_income::DOUBLE AS x, purchase_amount AS y
        FROM {table} WHERE {VALID_PREDICATE} AND isfinite(purchase_amount)),
    lines AS (
        SELECT line,
               CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0
                    ELSE covar_pop(x, y) / (var_pop(x) * (1 + min({penalty}) / stddev_pop(y))) END AS slope,
               avg(y) - slope * avg(x) AS intercept
        FROM points WHERE trains GROUP BY line),
    predicted AS (SELECT *, intercept + slope * x AS prediction FROM points LEFT JOIN lines USING (line))"""


def split(table: str) -> str:
    """Build a subquery that adds the training set flag ``trains`` to the table."""
    return f"(SELECT *, {TRAIN_PREDICATE} AS trains FROM {table})"


_TEST_MSE = "avg(pow(y - prediction, 2)) FILTER (NOT trains)"
_REGRESSION_METRICS = f"""
    count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
    min(slope) AS slope, min(intercept) AS intercept, sqrt({_TEST_MSE}) AS rmse,
    CASE WHEN count(DISTINCT y) FILTER (NOT trains) > 1
         THEN 1 - {_TEST_MSE} / var_pop(y) FILTER (NOT trains) END AS r2"""

AMOUNT_LINE = f"{with_predictions(split('purchases'))} SELECT {_REGRESSION_METRICS} FROM predicted"

AMOUNT_RESIDUALS = f"""{with_predictions(split("purchases"))}
SELECT customer_id, annual_income, purchase_amount, prediction, y - prediction AS residual
FROM predicted WHERE NOT trains"""

AMOUNT_LINE_PER_CATEGORY = f"""{with_predictions(split("purchases"), "purchase_category")}
SELECT purchase_category, {_REGRESSION_METRICS}
FROM predicted WHERE purchase_category IS NOT NULL GROUP BY purchase_category HAVING n_train > 0"""

_PENALTY = "[0, 0.03, 0.3, 3, 30][trial // 5 + 1]::DOUBLE"
_TRIALS = f"""(
    SELECT *, {CUSTOMER_HASH} % 5 <> trial % 5 AS trains FROM (SELECT *, unnest(range(25)) AS trial FROM purchases))"""

PENALTY_CROSS_VALIDATION = f"""{with_predictions(_TRIALS, "trial", _PENALTY)},
results AS (SELECT trial, {_REGRESSION_METRICS} FROM predicted GROUP BY trial)
SELECT CAST(trial // 5 + 1 AS INTEGER) AS penalty_no, CAST(trial % 5 AS INTEGER) AS fold, {_PENALTY} AS penalty,
       coalesce(n_test, 0) AS n_test, slope, intercept, rmse, avg(rmse) OVER (PARTITION BY trial // 5) AS mean_rmse
FROM range(25) trials(trial) LEFT JOIN results USING (trial)"""
