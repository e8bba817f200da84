"""DuckDB reference queries for the segment and customer jobs."""

from tillgauge.plans.rules_sql import (
    VALID_PREDICATE,
    WITH_CLEAN,
    WITH_CLEAN_WIDE,
    union_all,
)

_IN_SEGMENT = "age < 50 AND spending_score > 100"
_TOP_SCORE_ORDER = (
    "spending_score DESC NULLS LAST, customer_id NULLS LAST, age NULLS LAST"
)

SEGMENT_OR_TOP = union_all(
    f"""{with_clean}
        SELECT '{table}' AS table_name, age, spending_score, false AS is_fallback FROM clean WHERE {_IN_SEGMENT}
        UNION ALL
        (SELECT '{table}', age, spending_score, true FROM clean
         WHERE NOT EXISTS (FROM clean WHERE {_IN_SEGMENT}) ORDER BY {_TOP_SCORE_ORDER} LIMIT 5)"""
    for table, with_clean in {
        "purchases": WITH_CLEAN,
        "purchases_wide": WITH_CLEAN_WIDE,
    }.items()
)

SEGMENT_PURCHASES = f"{WITH_CLEAN} SELECT customer_id, age, spending_score FROM clean WHERE {_IN_SEGMENT}"

TOP_SPENDERS = f"""{WITH_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY {_TOP_SCORE_ORDER}) AS INTEGER) AS place, customer_id, age, spending_score
FROM clean QUALIFY place <= 5"""

CUSTOMER_SPEND_STATS = f"""
SELECT customer_id, count(*) AS n, min(purchase_amount) AS min_amount, max(purchase_amount) AS max_amount,
       avg(purchase_amount) AS mean_amount, list_sort(list(purchase_amount))[(count(*) + 1) // 2] AS median_amount,
       stddev_samp(purchase_amount) AS stddev_amount
FROM purchases WHERE {VALID_PREDICATE} AND customer_id IS NOT NULL AND isfinite(purchase_amount)
GROUP BY customer_id"""
