"""DuckDB reference queries for the label, feature and split jobs."""

from collections.abc import Sequence

from tillgauge.plans.rules_sql import (
    CATEGORICAL,
    MEASURES,
    OPTIONAL_MEASURES,
    TRAIN_PREDICATE,
    VALID_PREDICATE,
    WITH_CLEAN,
    WITH_CLEAN_WIDE,
    WITH_LABELLED,
    impute_sql,
    union_all,
    category_codes_sql,
)

OUTCOME_LABELS = f"{WITH_LABELLED} SELECT * EXCLUDE (high_spender) FROM labelled"

HIGH_SPENDER_LABELS = f"{WITH_LABELLED} SELECT * EXCLUDE (outcome) FROM labelled"

CLASS_BALANCE = WITH_LABELLED + union_all(
    f"SELECT '{label}' AS label_name, CAST({label} AS INTEGER) AS label_value, count(*) AS n FROM labelled GROUP BY ALL"
    for label in ("outcome", "high_spender")
)

CATEGORY_CODES = f"""
SELECT customer_id, gender, purchase_category, gender_indexed, purchase_category_indexed
FROM {category_codes_sql("purchases", "purchases")} WHERE {VALID_PREDICATE}"""

SPLIT_BY_CUSTOMER = f"{WITH_CLEAN} SELECT *, if({TRAIN_PREDICATE}, 'train', 'test') AS split_name FROM clean"


def feature_columns_sql(
    key: str, numeric_columns: Sequence[str], table: str, fit_table: str
) -> str:
    """Build a query selecting the key and ``f0, f1, ...`` for valid rows with no missing features."""
    feature_names = [*numeric_columns, "gender_indexed", "purchase_category_indexed"]
    select_list = ", ".join(
        f"CAST({name} AS DOUBLE) AS f{index}"
        for index, name in enumerate(feature_names)
    )
    not_nan_predicate = " AND ".join(f"NOT isnan({name})" for name in numeric_columns)
    return f"SELECT {key}, {select_list} FROM {category_codes_sql(table, fit_table)} WHERE {VALID_PREDICATE} AND {not_nan_predicate}"


_TREE_MEASURES = [
    name for name in MEASURES + OPTIONAL_MEASURES if name != "spending_score"
]

TREE_FEATURES = f"{WITH_CLEAN_WIDE} {feature_columns_sql('customer_id', _TREE_MEASURES, 'clean', 'purchases_wide')}"

FEED_FEATURES = feature_columns_sql(
    "DISTINCT record_id",
    MEASURES,
    impute_sql("purchase_feed", "purchases"),
    "purchases",
)

_INVALID_FEATURE_CONDITIONS = {
    name: f"coalesce(isnan({name}), true)" for name in MEASURES + OPTIONAL_MEASURES
} | {name: f"({name} IS NULL)" for name in CATEGORICAL}

FEATURE_FAULTS = f"""{WITH_CLEAN_WIDE},
flagged AS (SELECT *, {" + ".join(f"{condition}::INTEGER" for condition in _INVALID_FEATURE_CONDITIONS.values())} AS faults FROM clean)
""" + union_all(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({condition}) AS n_faulty,
               count(*) FILTER ({condition} AND faults = 1) AS n_only, count(*) AS n_kept,
               count(*) FILTER (faults = 0) AS n_usable
        FROM flagged""" for name, condition in _INVALID_FEATURE_CONDITIONS.items()
)
