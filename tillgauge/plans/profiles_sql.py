"""DuckDB reference queries for the profiling jobs."""

from tillgauge.plans.rules_sql import (
    CATEGORICAL,
    MEASURES,
    OPTIONAL_MEASURES,
    WITH_CLEAN,
    correlation,
    union_all,
)

_NUMERIC = ("customer_id", *MEASURES)

COLUMN_SUMMARY = union_all(
    [
        *(
            f"""SELECT '{name}' AS column_name, count(*) AS n, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
                       min(v) AS min_num, max(v) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str
                FROM (SELECT CAST({name} AS DOUBLE) AS v FROM purchases) WHERE isfinite(v)"""
            for name in _NUMERIC
        ),
        *(
            f"SELECT '{name}', count({name}), NULL, NULL, NULL, NULL, min({name}), max({name}) FROM purchases"
            for name in CATEGORICAL
        ),
    ]
)

MISSING_VALUE_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               {f"count(*) FILTER ({name} = 0)" if name in MEASURES and name != "age" else "NULL::BIGINT"} AS n_zero
        FROM purchases"""
    for name in (*_NUMERIC, *CATEGORICAL)
)

CLEAN_RANGES = WITH_CLEAN + union_all(
    f"SELECT '{name}' AS column_name, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value FROM clean"
    for name in ("age", "spending_score")
)


def _corr_matrix_sql(table: str, columns: tuple[str, ...]) -> str:
    pair_structs = ", ".join(
        f"{{col_a: '{a}', col_b: '{b}', a: {a}::DOUBLE, b: {b}::DOUBLE}}"
        for a in columns
        for b in columns
    )
    return f"""
        SELECT '{table}' AS table_name, col_a, col_b, count(x + y) AS n, {correlation("x", "y")} AS r
        FROM (SELECT *, if(isfinite(a), a, NULL) AS x, if(isfinite(b), b, NULL) AS y
              FROM (SELECT unnest([{pair_structs}], recursive := true) FROM (SELECT 1) LEFT JOIN {table} ON true))
        GROUP BY col_a, col_b"""


CORRELATION_MATRICES = union_all(
    [
        _corr_matrix_sql("purchases", _NUMERIC),
        _corr_matrix_sql("purchases_wide", _NUMERIC + OPTIONAL_MEASURES),
    ]
)


def _column_drift_sql(column: str) -> str:
    if column in CATEGORICAL:
        value_expr = column
        distance_expr = "sum(abs(past / all_past - new / all_new)) / 2"
        out_of_domain_predicate = "past = 0"
    else:
        value_expr = f"if(isfinite({column}) AND {column} <> 0, {column}, NULL)"
        distance_expr = "max(abs(past_so_far / all_past - new_so_far / all_new))"
        out_of_domain_predicate = "value NOT BETWEEN lo AND hi"
    return f"""
        WITH both_sides AS (
            SELECT {value_expr} AS value, true AS is_past FROM purchases
            UNION ALL SELECT {value_expr}, false FROM (SELECT DISTINCT * FROM purchase_feed)),
        counts AS (
            SELECT value, count(*) FILTER (is_past) AS past, count(*) FILTER (NOT is_past) AS new
            FROM both_sides WHERE value IS NOT NULL GROUP BY value),
        shares AS (
            SELECT *, sum(past) OVER () AS all_past, sum(past) OVER (ORDER BY value) AS past_so_far,
                   sum(new) OVER () AS all_new, sum(new) OVER (ORDER BY value) AS new_so_far,
                   min(value) FILTER (past > 0) OVER () AS lo, max(value) FILTER (past > 0) OVER () AS hi
            FROM counts QUALIFY all_past > 0 AND all_new > 0)
        SELECT '{column}' AS column_name,
               count(value) FILTER (is_past) AS n_past, count(value) FILTER (NOT is_past) AS n_new,
               count(*) FILTER (is_past) - n_past AS missing_past, count(*) FILTER (NOT is_past) - n_new AS missing_new,
               (SELECT {distance_expr} FROM shares) AS distance,
               (SELECT CAST(sum(if({out_of_domain_predicate}, new, 0)) AS BIGINT) FROM shares) AS n_outside
        FROM both_sides"""


FEED_DRIFT = union_all(map(_column_drift_sql, MEASURES + CATEGORICAL))
