"""DuckDB reference queries for the category jobs."""

from tillgauge.plans.rules_sql import VALID_PREDICATE, WITH_LABELLED, correlation

_HAS_CATEGORY_AND_AMOUNT = "purchase_category IS NOT NULL AND isfinite(purchase_amount)"

CATEGORY_PROFILE = f"""{WITH_LABELLED}
SELECT purchase_category, count(*) AS n, avg(purchase_amount) AS mean_amount,
       list_sort(list(purchase_amount))[(count(*) + 1) // 2] AS median_amount,
       {correlation("purchase_amount", "spending_score")} AS r,
       count(*) FILTER (age < 50 AND spending_score > 100) AS n_segment,
       count(*) FILTER (high_spender = 1) AS n_high_spenders
FROM labelled WHERE {_HAS_CATEGORY_AND_AMOUNT} GROUP BY purchase_category"""

CATEGORY_AMOUNT_OUTLIERS = f"""
WITH boxed AS (
    SELECT *, quantile_cont(purchase_amount, [0.25, 0.75]) OVER (PARTITION BY purchase_category) AS q
    FROM purchases WHERE {VALID_PREDICATE} AND {_HAS_CATEGORY_AND_AMOUNT})
SELECT customer_id, purchase_category, purchase_amount,
       q[1] - 1.5 * (q[2] - q[1]) AS fence_lo, q[2] + 1.5 * (q[2] - q[1]) AS fence_hi,
       CASE WHEN purchase_amount < fence_lo - 1e-6 THEN 'low'
            WHEN purchase_amount > fence_hi + 1e-6 THEN 'high' END AS side
FROM boxed WHERE side IS NOT NULL"""

TOP_CUSTOMERS_BY_CATEGORY = f"""
WITH totals AS (
    SELECT purchase_category, customer_id, count(*) AS n, round(sum(purchase_amount), 2) AS total_amount
    FROM purchases WHERE {VALID_PREDICATE} AND {_HAS_CATEGORY_AND_AMOUNT} AND customer_id IS NOT NULL GROUP BY ALL)
SELECT purchase_category,
       row_number() OVER (PARTITION BY purchase_category ORDER BY total_amount DESC, customer_id)::INTEGER AS place,
       customer_id, n, total_amount
FROM totals QUALIFY place <= 5"""
