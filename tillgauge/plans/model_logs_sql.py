"""DuckDB reference queries for the model log jobs."""

from tillgauge.plans.rules_sql import bin_no

_VALID_SCORE_AND_LABEL = "isfinite(score) AND actual IN (0, 1)"

ROC_AREA_PER_MODEL = f"""
WITH ranked AS (
    SELECT model_name, actual,
           rank() OVER (PARTITION BY model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM class_scores WHERE {_VALID_SCORE_AND_LABEL})
SELECT model_name, count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
       (sum(mean_rank) FILTER (actual = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT DISTINCT model_name FROM class_scores) LEFT JOIN ranked USING (model_name)
GROUP BY model_name"""

THRESHOLD_SWEEP = f"""
WITH called AS (
    SELECT *, score > cutoff_percent::DOUBLE / 100 AS is_called
    FROM (SELECT *, CAST(unnest(range(101)) AS INTEGER) AS cutoff_percent FROM class_scores WHERE {_VALID_SCORE_AND_LABEL}))
SELECT model_name, cutoff_percent,
       count(*) FILTER (is_called AND actual = 1) AS tp, count(*) FILTER (is_called AND actual = 0) AS fp,
       count(*) FILTER (NOT is_called AND actual = 1) AS fn, count(*) FILTER (NOT is_called AND actual = 0) AS tn,
       tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr, (tp + tn) / count(*) AS accuracy
FROM called GROUP BY model_name, cutoff_percent"""

_ACCURACY = """
    count(actual) AS n, count(*) FILTER (actual = predicted) AS n_correct, n_correct / nullif(n, 0) AS accuracy"""

ACCURACY_PER_MODEL = (
    f"SELECT model_name, {_ACCURACY} FROM class_scores GROUP BY model_name"
)

OVERALL_ACCURACY = f"SELECT {_ACCURACY} FROM class_scores"

OVERALL_CONFUSION_COUNTS = """
SELECT actual, predicted, count(*) AS n
FROM class_scores WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL"""

CONFUSION_MATRIX_PER_MODEL = """
WITH cases AS (FROM class_scores WHERE actual IS NOT NULL AND predicted IS NOT NULL),
classes AS (SELECT DISTINCT model_name, unnest([actual, predicted]) AS class FROM cases),
cells AS (SELECT model_name, a.class AS actual, p.class AS predicted FROM classes a JOIN classes p USING (model_name))
SELECT model_name, actual, predicted, count(score_id) AS n
FROM cells LEFT JOIN cases USING (model_name, actual, predicted) GROUP BY ALL"""

SORTED_CASES = """
SELECT row_number() OVER (ORDER BY actual NULLS FIRST, predicted NULLS FIRST, score DESC NULLS LAST, score_id)
           AS sort_position,
       score_id, model_name, actual, predicted, score
FROM class_scores"""

FORECAST_RESIDUALS = (
    "SELECT *, actual_amount - predicted_amount AS residual FROM amount_forecasts"
)

_FINITE_AMOUNTS = "isfinite(actual_amount) AND isfinite(predicted_amount)"

FORECAST_ERROR_PER_MODEL = f"""
SELECT model_name, count(y) AS n, sqrt(avg(pow(y - predicted_amount, 2))) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - avg(pow(y - predicted_amount, 2)) / var_pop(y) END AS r2
FROM (SELECT *, CASE WHEN {_FINITE_AMOUNTS} THEN actual_amount END AS y FROM amount_forecasts)
GROUP BY model_name"""

RESIDUAL_GRID_PER_MODEL = f"""
SELECT model_name, x_bin, y_bin, count(*) AS n
FROM (SELECT model_name, {bin_no("predicted_amount", window="model")} AS x_bin,
             {bin_no("residual", window="model")} AS y_bin
      FROM ({FORECAST_RESIDUALS}) WHERE {_FINITE_AMOUNTS} WINDOW model AS (PARTITION BY model_name))
GROUP BY ALL"""
