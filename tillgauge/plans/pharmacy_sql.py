"""DuckDB reference queries for the pharmacy jobs."""

from tillgauge.plans.distributions_sql import VALID_WIDE, density_curve, histogram
from tillgauge.plans.preparation_sql import feature_columns_sql
from tillgauge.plans.regression_sql import split, with_predictions
from tillgauge.plans.rules_sql import (
    CATEGORICAL,
    MEASURES,
    OPTIONAL_MEASURES,
    TRAIN_PREDICATE,
    WITH_CLEAN_WIDE,
    correlation,
    union_all,
    percentile_sql,
)

_ALL_MEASURES = MEASURES + OPTIONAL_MEASURES

SUCCESSFUL_READINGS = (
    "SELECT count(*) AS n FROM purchases_wide WHERE blood_pressure > 0"
)

NULL_COUNTS = union_all(
    f"SELECT '{name}' AS column_name, count(*) AS n_null FROM purchases_wide WHERE {name} IS NULL"
    for name in ("customer_id", *CATEGORICAL, *_ALL_MEASURES)
)

ZERO_COUNTS = union_all(
    f"SELECT '{name}' AS column_name, count(*) AS n_zero FROM purchases_wide WHERE {name} = 0"
    for name in _ALL_MEASURES
)

INVALID_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n_invalid, count(*) > 0 AS has_invalid
        FROM purchases_wide WHERE coalesce({name}, 0) = 0"""
    for name in ("age", "annual_income", "purchase_amount")
)

CATEGORY_VALUE_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS n
        FROM purchases_wide WHERE {name} IS NOT NULL GROUP BY ALL"""
    for name in CATEGORICAL
)

WITHOUT_ACCOUNT_AND_READING = (
    "SELECT * EXCLUDE (customer_id, blood_pressure) FROM purchases_wide"
)

NUMERIC_COLUMNS = "SELECT * EXCLUDE (gender, purchase_category) FROM purchases_wide"

VALID_RECORDS = f"SELECT * FROM {VALID_WIDE}"

PRICED_RECORDS = f"{VALID_RECORDS} WHERE isfinite(purchase_amount)"

PRESSURE_BY_DECADE = f"""{WITH_CLEAN_WIDE}
SELECT CAST(floor(age / 10) * 10 AS BIGINT) AS age_from, count(*) AS n,
       avg(spending_score) AS mean_score, avg(nullif(blood_pressure, 0)) AS mean_pressure
FROM clean GROUP BY ALL"""

DISTANCE_STATS = f"""
SELECT count(*) AS n, min(distance_km) AS min_value, max(distance_km) AS max_value, avg(distance_km) AS mean_value,
       {percentile_sql(VALID_WIDE, "distance_km", 50)} AS median_value,
       var_samp(distance_km) AS variance_value, stddev_samp(distance_km) AS stddev_value
FROM {VALID_WIDE} WHERE isfinite(distance_km)"""

QUARTILES = WITH_CLEAN_WIDE + union_all(
    f"""SELECT '{name}' AS column_name, {percent}::DOUBLE / 100 AS prob, count(*) AS n,
               {percentile_sql("clean", name, percent)} AS value
        FROM clean WHERE isfinite({name})"""
    for name in _ALL_MEASURES
    for percent in (25, 50, 75)
)

AGE_PRESSURE_CORRELATION = f"""
SELECT count(*) AS n, {correlation("age", "blood_pressure")} AS r FROM {VALID_WIDE} WHERE blood_pressure > 0"""

AMOUNT_HISTOGRAM = histogram(VALID_WIDE, "purchase_amount", 30)

AMOUNT_DENSITY = density_curve(VALID_WIDE, "purchase_amount")

LARGEST_PURCHASES = f"""
SELECT CAST(row_number() OVER (ORDER BY purchase_amount DESC, customer_id NULLS LAST, age) AS INTEGER) AS place,
       customer_id, age, purchase_amount
FROM ({PRICED_RECORDS}) QUALIFY place <= 5"""

PURCHASES_BY_ACCOUNT = (
    f"{PRICED_RECORDS} ORDER BY customer_id NULLS LAST, purchase_amount DESC"
)

LOGISTIC_FEATURES = f"{WITH_CLEAN_WIDE} {feature_columns_sql('customer_id', _ALL_MEASURES, 'clean', 'purchases_wide')}"

SPLIT_COMPARISON = f"""
SELECT if({TRAIN_PREDICATE}, 'train', 'test') AS split_name, count(*) AS n, avg(age) AS mean_age,
       avg(annual_income) AS mean_annual_income, avg(purchase_amount) AS mean_purchase_amount
FROM ({PRICED_RECORDS}) GROUP BY ALL"""

AMOUNT_PREDICTIONS = f"""{with_predictions(split("purchases_wide"))}
SELECT customer_id, annual_income, purchase_amount, prediction FROM predicted WHERE NOT trains"""

AMOUNT_COEFFICIENTS = f"""{with_predictions(split("purchases_wide"))}
SELECT 'intercept' AS term, min(intercept) AS coefficient FROM lines
UNION ALL
SELECT 'annual_income', min(slope) FROM lines"""
