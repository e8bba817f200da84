"""DuckDB reference queries for the distribution and chart jobs."""

from tillgauge.plans.rules_sql import (
    VALID_PREDICATE,
    WITH_CLEAN,
    bin_no,
    correlation,
    union_all,
)


def _chart_cells_sql(
    table: str,
    chart: str,
    x: str | None = None,
    y: str | None = None,
    group: str | None = None,
) -> str:
    group_expr = group or "'all'"
    predicate = " AND ".join(
        [
            *(f"isfinite({column})" for column in (x, y) if column),
            f"{group_expr} IS NOT NULL",
        ]
    )
    return f"""
        SELECT '{chart}' AS chart, group_name, x_bin, y_bin, count(*) AS n
        FROM (SELECT {group_expr} AS group_name, {bin_no(x) if x else -1} AS x_bin, {bin_no(y) if y else -1} AS y_bin
              FROM {table} WHERE {predicate})
        GROUP BY ALL"""


def histogram(table: str, column: str, bins: int) -> str:
    """Build a histogram query returning ``bin_no, lo, hi, n`` for a column, including empty bins."""
    return f"""
        WITH binned AS (SELECT {column} AS v, {bin_no(column, bins)} AS bin_no FROM {table} WHERE isfinite({column})),
        axis AS (
            SELECT min(v)::DOUBLE - if(min(v) = max(v), 0.5, 0) AS low,
                   max(v)::DOUBLE + if(min(v) = max(v), 0.5, 0) AS high
            FROM binned HAVING count(*) > 0),
        bins AS (SELECT *, CAST(unnest(range({bins})) AS INTEGER) AS bin_no FROM axis)
        SELECT bin_no, low + bin_no * (high - low) / {bins} AS lo, low + (bin_no + 1) * (high - low) / {bins} AS hi,
               count(v) AS n
        FROM bins LEFT JOIN binned USING (bin_no) GROUP BY ALL"""


def density_curve(table: str, column: str, bins: int = 30) -> str:
    """Build an exact Gaussian KDE query returning ``point_no, x, density, scaled_count`` for a column."""
    return f"""
        WITH spread AS (
            SELECT v, count(*) OVER () AS n, min(v) OVER () AS lo, max(v) OVER () AS hi,
                   stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
            FROM (SELECT {column}::DOUBLE AS v FROM {table} WHERE isfinite({column}))),
        curve AS (
            SELECT point_no, lo + point_no * (hi - lo) / 199 AS x, n * (hi - lo) / {bins} AS scale,
                   sum(exp(-0.5 * pow((lo + point_no * (hi - lo) / 199 - v) / h, 2)) / (n * h * sqrt(2 * pi()))) AS d
            FROM (SELECT *, CAST(unnest(range(200)) AS INTEGER) AS point_no FROM spread WHERE lo < hi)
            GROUP BY ALL)
        SELECT point_no, x, if(d < 1e-12, 0, d) AS density, density * scale AS scaled_count FROM curve"""


VALID_WIDE = f"(FROM purchases_wide WHERE {VALID_PREDICATE})"

RAW_CHART_CELLS = union_all(
    [
        _chart_cells_sql("purchases", "age", x="age"),
        _chart_cells_sql("purchases", "gender", group="gender"),
        _chart_cells_sql("purchases", "purchase_category", group="purchase_category"),
        _chart_cells_sql(
            "purchases", "income_score", "annual_income", "spending_score", "gender"
        ),
    ]
)

CLEAN_CHART_CELLS = WITH_CLEAN + union_all(
    [
        _chart_cells_sql("clean", "spending_score", x="spending_score"),
        _chart_cells_sql("clean", "purchase_amount", x="purchase_amount"),
        _chart_cells_sql("clean", "age_amount", "age", "purchase_amount", "gender"),
    ]
)

AMOUNT_SCORE_GRID = f"""{WITH_CLEAN}
SELECT x_bin, y_bin, n FROM ({_chart_cells_sql("clean", "amount_score", "purchase_amount", "spending_score")})"""

AMOUNT_SCORE_CORRELATION = f"""{WITH_CLEAN}
SELECT count(spending_score) AS n, {correlation("purchase_amount", "spending_score")} AS r
FROM clean WHERE isfinite(purchase_amount)"""

BLOOD_PRESSURE_HISTOGRAM = histogram(VALID_WIDE, "blood_pressure", 20)

DENSITY_CURVES = WITH_CLEAN + union_all(
    f"SELECT '{column}' AS column_name, * FROM ({density_curve(table, column, bins)})"
    for table, column, bins in [
        ("purchases", "age", 30),
        ("clean", "spending_score", 30),
        ("clean", "purchase_amount", 30),
        (VALID_WIDE, "blood_pressure", 20),
    ]
)

_WITH_FENCES = f"""{WITH_CLEAN},
boxed AS (SELECT *, quantile_cont(total_purchases, [0.25, 0.5, 0.75]) OVER () AS q FROM clean),
fenced AS (
    SELECT *, CASE WHEN total_purchases < q[1] - 1.5 * (q[3] - q[1]) THEN 'low'
                   WHEN total_purchases > q[3] + 1.5 * (q[3] - q[1]) THEN 'high' END AS side
    FROM boxed)"""

PURCHASE_COUNT_BOX = f"""{_WITH_FENCES}
SELECT count(total_purchases) AS n, min(q[1]) AS q1, min(q[2]) AS q2, min(q[3]) AS q3,
       min(total_purchases) FILTER (side IS NULL) AS whisker_lo,
       max(total_purchases) FILTER (side IS NULL) AS whisker_hi, count(side) AS n_outliers
FROM fenced"""

PURCHASE_COUNT_OUTLIERS = (
    f"{_WITH_FENCES} SELECT * EXCLUDE (q) FROM fenced WHERE side IS NOT NULL"
)
