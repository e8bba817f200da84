"""The retailer's business rules as DuckDB SQL fragments, used in the reference queries that validate the jobs."""

VALID_PREDICATE = "age <> 0 AND annual_income <> 0 AND purchase_amount <> 0"

CUSTOMER_HASH = "CAST('0x' || substr(md5(coalesce(CAST(customer_id AS VARCHAR), '') || ':42'), 1, 8) AS BIGINT)"
TRAIN_PREDICATE = f"{CUSTOMER_HASH} % 100 < 70"

MEASURES = (
    "age",
    "annual_income",
    "spending_score",
    "total_purchases",
    "purchase_amount",
)
OPTIONAL_MEASURES = (
    "blood_pressure",
    "loyalty_months",
    "basket_size",
    "discount_rate",
    "distance_km",
    "tax_percent",
)
CATEGORICAL = ("gender", "purchase_category")


def union_all(queries) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def percentile_sql(table: str, column: str, percent: int) -> str:
    """Build a scalar subquery for the nearest-rank percentile: the finite value at rank ceil(percent * n / 100)."""
    return f"""(
        SELECT CAST({column} AS DOUBLE) FROM {table} WHERE isfinite({column})
        QUALIFY row_number() OVER (ORDER BY {column}) = ({percent} * count(*) OVER () + 99) // 100)"""


def impute_sql(table: str, fit_table: str | None = None) -> str:
    """Build a subquery that imputes scores and purchase counts with medians from ``fit_table`` (default: ``table``)."""
    replace_list = ", ".join(
        f"coalesce(CAST(nullif({name}, 0) AS DOUBLE), {percentile_sql(fit_table or table, name, 50)}) AS {name}"
        for name in ("spending_score", "total_purchases")
    )
    return f"(SELECT * REPLACE ({replace_list}) FROM {table})"


def codes(table: str, column: str) -> str:
    """Build a ``value, code`` lookup subquery from the table's valid rows, indexed by descending frequency."""
    return f"""(
        SELECT {column} AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS DOUBLE) AS code
        FROM {table} WHERE {VALID_PREDICATE} AND {column} IS NOT NULL GROUP BY {column})"""


def category_codes_sql(table: str, fit_table: str) -> str:
    """Build a subquery that adds ``gender_indexed, purchase_category_indexed``, dropping rows that lack either code."""
    return f"""(
        SELECT r.*, g.code AS gender_indexed, c.code AS purchase_category_indexed
        FROM {table} r
        JOIN {codes(fit_table, "gender")} g ON g.value = r.gender
        JOIN {codes(fit_table, "purchase_category")} c ON c.value = r.purchase_category)"""


def correlation(x: str, y: str) -> str:
    """Build an aggregate expression for Pearson's r over non-null pairs; it is null if either column is constant."""
    not_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN min({x}) {not_null_filter} < max({x}) {not_null_filter} AND min({y}) {not_null_filter} < max({y}) {not_null_filter} THEN corr({x}, {y}) END"


def bin_no(column: str, num_bins: int = 30, window: str = "()") -> str:
    """Build a window expression for each value's bin index, using equal-width bins over the column's range."""
    value_expr = f"CAST({column} AS DOUBLE)"
    min_expr = f"min({value_expr}) OVER {window}"
    max_expr = f"max({value_expr}) OVER {window}"
    bin_expr = f"least(floor(({value_expr} - {min_expr}) * {num_bins} / ({max_expr} - {min_expr})), {num_bins - 1})"
    return f"CAST(CASE WHEN {min_expr} = {max_expr} THEN {num_bins // 2} ELSE {bin_expr} END AS INTEGER)"


WITH_CLEAN = (
    f"WITH clean AS (SELECT * FROM {impute_sql('purchases')} WHERE {VALID_PREDICATE})"
)
WITH_CLEAN_WIDE = f"WITH clean AS (SELECT * FROM {impute_sql('purchases_wide')} WHERE {VALID_PREDICATE})"

WITH_LABELLED = f"""{WITH_CLEAN},
labelled AS (
    SELECT *,
        CAST(coalesce(spending_score > {percentile_sql("clean", "spending_score", 50)}, false) AS DOUBLE) AS outcome,
        CAST(coalesce(
            spending_score >= {percentile_sql("clean", "spending_score", 70)}
            AND purchase_amount >= {percentile_sql("clean", "purchase_amount", 70)}
            AND isfinite(purchase_amount), false) AS INTEGER) AS high_spender
    FROM clean)"""
