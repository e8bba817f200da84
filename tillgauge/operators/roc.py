"""ROC curves and area under the curve (AUC) for binary classification scores.

Only rows with a finite score and a label of 0 or 1 are counted. AUC is the fraction of
positive-negative pairs in which the positive scores higher, with ties counting as half. It is null
when either class is absent.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tillgauge import settings
from tillgauge.functions.columns import all_finite, finite_or_null
from tillgauge.functions.grids import GRID_BITS, grid_cell
from tillgauge.functions.sql import quoted
from tillgauge.operators.lookups import Lookup
from tillgauge.storage import checkpoint

# Shard each class's sketch so that no single task merges the sketches of all input partitions.
SKETCH_SHARDS = 256

# Windows can spill to disk, so a cell may be this many times the size of a group sorted in memory.
CELL_ROWS_PER_GROUP_ROW = 8


def _prepare_scores(
    df: DataFrame, label: str, score: str, keys: Sequence[str]
) -> DataFrame:
    """Select the keys, ``_score`` and the 0/1 indicators ``_pos`` and ``_neg``.

    Invalid rows are kept with zero weight so that their group still appears in the result.
    """
    has_finite_score = all_finite(score)
    return df.select(
        *keys,
        coalesce(finite_or_null(score), lit(0.0)).alias("_score"),
        (has_finite_score & expr(f"{quoted(label)} <=> 1"))
        .cast("bigint")
        .alias("_pos"),
        (has_finite_score & expr(f"{quoted(label)} <=> 0"))
        .cast("bigint")
        .alias("_neg"),
    )


def _sum_class_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*keys).agg(
        expr("sum(_pos) AS _pos"), expr("sum(_neg) AS _neg")
    )


def _add_concordant_pairs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to ``_wins`` the concordant pairs each run of scores forms with the lower runs in its group."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    negatives_below = f"sum(_neg) OVER ({partition_clause} ORDER BY _score ROWS UNBOUNDED PRECEDING) - _neg"
    return runs_df.withColumn(
        "_wins", expr(f"_wins + double(_pos) * ({negatives_below})")
    )


def _merge_runs(runs_df: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    """Count the concordant pairs within each grid cell and merge its runs into one.

    Taking the running totals from each cell's last row avoids the extra shuffle of a groupBy.
    """
    cell_keys = [*keys, "_cell"]
    window_spec = f"PARTITION BY {', '.join(cell_keys)} ORDER BY _score"
    totals = [
        f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name in ("_pos", "_neg", "_wins")
    ]
    return (
        _add_concordant_pairs(
            runs_df.withColumn("_cell", grid_cell("_score", bits)), cell_keys
        )
        .selectExpr(
            *keys, "_score", *totals, f"lead(_score) OVER ({window_spec}) AS _next"
        )
        .filter("_next IS NULL")
        .drop("_next")
    )


def _compute_auc(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    total_pairs = "double(sum(_pos)) * sum(_neg)"
    return (
        _add_concordant_pairs(runs_df, keys)
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(_pos), 0) AS n_positive"),
            expr("coalesce(sum(_neg), 0) AS n_negative"),
            expr(f"try_divide(least(sum(_wins), {total_pairs}), {total_pairs}) AS auc"),
        )
    )


def _group_tied_scores(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _sum_class_counts(scores_df, [*keys, "_score"]).selectExpr(
        "*", "0.5D * _pos * _neg AS _wins"
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str = "probability",
    by: Sequence[str] = (),
    most_rows: float = math.inf,
) -> DataFrame:
    """Compute the exact ROC AUC, returning ``by, n_positive, n_negative, auc``.

    Tied scores are aggregated first, then adjacent scores are merged on a grid. Cells too large for one task
    are first merged on a finer grid, which bounds the scores per task regardless of skew.
    ``most_rows`` is an upper bound on group size, if known. If it fits in one task, the grid is skipped.
    """
    keys, (coarse_bits, fine_bits, _) = [quoted(key) for key in by], GRID_BITS
    scores_df = _prepare_scores(df, label, score, keys)
    cell = grid_cell("_score", coarse_bits)
    runs_df = _group_tied_scores(scores_df, keys)
    max_cell_rows = CELL_ROWS_PER_GROUP_ROW * settings.small_group_rows(df.sparkSession)
    if most_rows <= max_cell_rows:
        return _compute_auc(runs_df, keys)
    cell_sizes_df = scores_df.groupBy(*keys, cell.alias("_cell")).agg(
        expr("count(*) AS _size")
    )
    skewed_cells_df = cell_sizes_df.filter(f"_size > {max_cell_rows}").drop("_size")
    if not skewed_cells_df.isEmpty():
        binned_df = runs_df.withColumn("_cell", cell)
        lookup = Lookup.measure(checkpoint(skewed_cells_df), [*by, "_cell"])
        merged_df = _merge_runs(lookup.attach(binned_df, "semi"), keys, fine_bits)
        runs_df = merged_df.unionByName(lookup.attach(binned_df, "anti").drop("_cell"))
    return _compute_auc(_merge_runs(runs_df, keys, coarse_bits), keys)


def roc_auc_approx(
    df: DataFrame,
    label: str,
    score: str = "probability",
    by: Sequence[str] = (),
    points: int = 1000,
) -> DataFrame:
    """Return ``by, n_positive, n_negative, auc`` with exact counts and an AUC error of at most 1.4 / ``points``.

    A single scan approximates each class with a sketch of evenly spaced quantiles. Only sketches
    are shuffled, and because they are rank-based, the range and skew of the scores do not affect accuracy.
    """
    keys = [quoted(key) for key in by]
    midpoints = ", ".join(f"{(i + 0.5) / points!r}D" for i in range(points))
    sketch = expr(
        f"percentile_approx(_score, array({midpoints}), {5 * points}) AS _scores"
    )
    scores_df = _prepare_scores(df, label, score, keys).selectExpr(
        "*", f"spark_partition_id() % {SKETCH_SHARDS} AS _shard"
    )
    sketches_df = scores_df.groupBy(*keys, "_pos", "_neg", "_shard").agg(
        expr("count(*) AS _n"), sketch
    )
    weighted_df = sketches_df.selectExpr(
        *keys, "explode(_scores) AS _score", "_pos * _n AS _pos", "_neg * _n AS _neg"
    )
    return _compute_auc(_group_tied_scores(weighted_df, keys), keys).selectExpr(
        *keys,
        f"n_positive DIV {points} AS n_positive",
        f"n_negative DIV {points} AS n_negative",
        "auc",
    )


def threshold_sweep(
    df: DataFrame, label: str, score: str = "probability", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, cutoff_percent, tp, fp, fn, tn, tpr, fpr, accuracy`` for each threshold from 0% to 100%.

    A row is predicted positive if its score is strictly above the threshold. Rows are bucketed once by the
    number of thresholds they exceed, and the 101 results are derived from at most 102 bucket counts.
    """
    keys = [quoted(key) for key in by]
    bucketed_df = (
        _prepare_scores(df, label, score, keys)
        .filter("_pos + _neg > 0")
        .selectExpr("*", "int(rint(least(greatest(_score, 0D), 1D) * 100)) AS _nearest")
        .selectExpr("*", "_nearest + int(_score > _nearest / 100D) AS _passed")
    )
    bucket_counts_df = _sum_class_counts(bucketed_df, [*keys, "_passed"])
    histogram_df = bucket_counts_df.groupBy(*keys).agg(
        expr("collect_list(struct(_passed, _pos, _neg)) AS _steps")
    )

    def sum_buckets_sql(count_field: str, comparison: str) -> str:
        return f"aggregate(_steps, 0L, (n, step) -> n + if(step._passed {comparison} cutoff_percent, step.{count_field}, 0L))"

    confusion_df = (
        histogram_df.filter("size(_steps) > 0")
        .selectExpr("*", "explode(sequence(0, 100)) AS cutoff_percent")
        .selectExpr(
            *keys,
            "cutoff_percent",
            f"{sum_buckets_sql('_pos', '>')} AS tp",
            f"{sum_buckets_sql('_neg', '>')} AS fp",
            f"{sum_buckets_sql('_pos', '<=')} AS fn",
            f"{sum_buckets_sql('_neg', '<=')} AS tn",
        )
    )
    return confusion_df.selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
        "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
    )
