"""DuckDB reference queries for the cleaning jobs."""

from tillgauge.plans.rules_sql import (
    MEASURES,
    VALID_PREDICATE,
    WITH_CLEAN,
    impute_sql,
    union_all,
    percentile_sql,
)

CLEAN_PURCHASES = f"{WITH_CLEAN} SELECT * FROM clean"

CLEANING_AUDIT = f"""
SELECT count(*) AS rows_before,
       count(*) - count(*) FILTER ({VALID_PREDICATE}) AS rows_removed,
       count(*) FILTER ({VALID_PREDICATE}) AS rows_after,
       count(*) FILTER (coalesce(age, 0) = 0) AS invalid_age,
       count(*) FILTER (coalesce(annual_income, 0) = 0) AS invalid_income,
       count(*) FILTER (coalesce(purchase_amount, 0) = 0) AS invalid_amount,
       rows_removed > 0 AS has_invalid
FROM purchases"""

CLEANING_IMPACT = (
    f"{WITH_CLEAN}, imputed AS {impute_sql('purchases')}, raw AS (FROM purchases)"
    + union_all(
        f"""SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n, avg({column}) AS mean_value,
               stddev_samp({column}) AS stddev_value, {percentile_sql(stage, column, 50)} AS median_value
        FROM {stage} WHERE isfinite({column})"""
        for stage in ("raw", "imputed", "clean")
        for column in MEASURES
    )
)
