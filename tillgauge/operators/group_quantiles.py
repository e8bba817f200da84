"""Exact quantiles per group, for any number of groups of any size.

A small group is sorted in one task. A large one, such as a guest account with a third of all rows,
is never collected into one task: it uses the iterative range narrowing described in ``quantiles``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillgauge import settings
from tillgauge.functions.columns import finite_or_null
from tillgauge.functions.grids import COARSE_GRID_BITS
from tillgauge.functions.sql import quoted
from tillgauge.operators.lookups import Lookup
from tillgauge.operators.quantiles import cells_at_ranks, ranks_sql, probability_sql
from tillgauge.storage import checkpoint

_RESOLVED_VALUE_SQL = (
    "CASE WHEN _lo = _hi OR _within = 1 THEN _lo WHEN _within = _size THEN _hi END"
)


def _select_ranks_by_sorting(
    df: DataFrame, by: Sequence[str], ranks: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return the aggregates and a ``_picks`` array of the values at the given ranks for each small group."""
    keys = [quoted(key) for key in by]
    rank_values_sql = ", ".join(f"get(_sorted, int({rank} - 1))" for rank in ranks)
    # Repartition first: every value must be shuffled anyway, so a map-side collect_list would only add bytes.
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(*agg_exprs, expr("sort_array(collect_list(_value)) AS _sorted"))
        .withColumn("_picks", expr(f"array({rank_values_sql})"))
        .drop("_sorted")
    )


def _select_ranks_by_narrowing(
    values_df: DataFrame, large_groups: Lookup, ranks: Sequence[str]
) -> DataFrame:
    """Return a ``_picks`` array of the values at the given ranks for each large group."""
    by = large_groups.keys
    keys = [quoted(key) for key in large_groups.keys]
    # Every task counts cells for every large group, so start with a coarser grid than for ungrouped quantiles.
    initial_df = cells_at_ranks(
        large_groups.attach(values_df, "semi"),
        by,
        COARSE_GRID_BITS[0],
        f"array({', '.join(ranks)})",
    )
    passes = [checkpoint(initial_df.withColumnRenamed("_slot", "_pick"))]
    for bits in COARSE_GRID_BITS[1:]:
        unresolved_df = (
            passes[-1]
            .filter(f"{_RESOLVED_VALUE_SQL} IS NULL")
            .selectExpr(*keys, "_pick", "_lo", "_hi", "_within AS _rank")
        )
        unresolved_lookup = Lookup.measure(unresolved_df, by)
        if not unresolved_lookup.n_rows:
            break
        candidates_df = unresolved_lookup.attach(values_df).filter(
            "_value >= _lo AND _value <= _hi"
        )
        passes.append(
            checkpoint(
                cells_at_ranks(
                    candidates_df, [*by, "_pick", "_rank"], bits, "array(_rank)"
                )
            )
        )
    rank_values_df = reduce(
        DataFrame.union,
        (
            df.selectExpr(*keys, "_pick", f"{_RESOLVED_VALUE_SQL} AS _value")
            for df in passes
        ),
    )
    return (
        rank_values_df.filter("_value IS NOT NULL")
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(_pick, _value)))._value AS _picks"))
    )


def _quantile_sql(index: int, prob: float, interpolate: bool) -> str:
    if not interpolate:
        return f"_picks[{index}]"
    lower = f"_picks[{2 * index}]"
    upper = f"_picks[{2 * index + 1}]"
    return f"{lower} + double({probability_sql(prob)} * (_n - 1) % 1) * ({upper} - {lower})"


def group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probs: Sequence[float],
    aggregates: Sequence[Column] = (),
    interpolate: bool = False,
) -> DataFrame:
    """Return one row per group with any additional ``aggregates`` and a ``quantiles`` array for the column.

    Quantiles are defined as in ``find_quantiles``. The additional aggregates need no extra scan.
    """
    keys = [quoted(key) for key in by]
    ranks = [rank for prob in probs for rank in ranks_sql(prob, interpolate)]
    prepared_df = df.withColumn("_value", finite_or_null(column))
    agg_exprs = [*aggregates, expr("count(_value) AS _n")]

    is_large = f"_n > {settings.small_group_rows(df.sparkSession)}"
    large_groups = Lookup.measure(
        checkpoint(prepared_df.groupBy(*keys).agg(*agg_exprs).filter(is_large)), by
    )
    groups_df = _select_ranks_by_sorting(
        (
            large_groups.attach(prepared_df, "anti")
            if large_groups.n_rows
            else prepared_df
        ),
        by,
        ranks,
        agg_exprs,
    )
    if large_groups.n_rows:
        values_df = prepared_df.selectExpr(*keys, "_value", "1L AS _weight").filter(
            "_value IS NOT NULL"
        )
        groups_df = groups_df.unionByName(
            large_groups.attach(
                _select_ranks_by_narrowing(values_df, large_groups, ranks)
            )
        )

    quantiles_sql = ", ".join(
        _quantile_sql(index, prob, interpolate) for index, prob in enumerate(probs)
    )
    return groups_df.withColumn("quantiles", expr(f"array({quantiles_sql})")).drop(
        "_n", "_picks"
    )
