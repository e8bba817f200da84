"""DuckDB reference queries for the purchase feed's output tables after all records have been processed."""

from tillgauge.plans.regression_sql import split, with_predictions
from tillgauge.plans.rules_sql import (
    MEASURES,
    VALID_PREDICATE,
    correlation,
    impute_sql,
    union_all,
)

_EVENT_TIME = "coalesce(purchased_at, sent_at)"

CLEAN_RECORDS = f"""
SELECT DISTINCT * EXCLUDE (purchased_at, sent_at) FROM {impute_sql("purchase_feed", "purchases")} WHERE {VALID_PREDICATE}"""

RECORD_RESIDUALS = f"""{with_predictions(split("purchases"))}
SELECT record_id, prediction, purchase_amount - prediction AS residual
FROM (SELECT DISTINCT *, (SELECT intercept FROM lines) + (SELECT slope FROM lines) * annual_income AS prediction
      FROM purchase_feed WHERE {VALID_PREDICATE} AND isfinite(purchase_amount))"""

DAILY_MISSING_COUNTS = union_all(
    f"""SELECT CAST(make_timestamp(epoch_us({_EVENT_TIME})) AS DATE) AS event_date, '{name}' AS column_name,
               count(*) AS n_rows, count(*) - count({name}) AS n_null, count(*) FILTER ({name} = 0) AS n_zero
        FROM purchase_feed GROUP BY ALL"""
    for name in MEASURES
)

CATEGORY_STATS = f"""
SELECT purchase_category, count(*) AS n, min(purchase_amount) AS min_amount, max(purchase_amount) AS max_amount,
       avg(purchase_amount) AS mean_amount, stddev_samp(purchase_amount) AS stddev_amount,
       {correlation("purchase_amount", "nullif(spending_score, 0)")} AS r
FROM (SELECT DISTINCT * FROM purchase_feed)
WHERE {VALID_PREDICATE} AND isfinite(purchase_amount) AND purchase_category IS NOT NULL
GROUP BY purchase_category"""

LATEST_PER_CUSTOMER = f"""
SELECT customer_id, record_id, age, spending_score, age < 50 AND spending_score > 100 AS in_segment
FROM purchase_feed WHERE {VALID_PREDICATE} AND spending_score <> 0 AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_EVENT_TIME} DESC, record_id DESC) = 1"""
