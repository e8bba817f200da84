"""Column quantiles, exact or within a rank error, without a global sort.

Quantiles are selected by iterative histogram refinement. The first scan counts the values in each cell of a
coarse grid, and cumulative counts locate the cell containing the target rank. This often resolves the quantile,
because the cell has one distinct value (always true for integers up to 8,192) or the rank is close enough to a
cell boundary. Otherwise the next scan refines only that cell on a finer grid. The third grid is exact, so at most
three scans are needed, or four for a large rank error, which starts on a coarser grid. Only cell counts are
shuffled, one row per quantile is collected, and the result is independent of partitioning.

Nulls, NaN and infinities are ignored.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillgauge.functions.grids import COARSE_GRID_BITS, GRID_BITS, grid_cell
from tillgauge.functions.sql import finite, literal, quoted, row_weight
from tillgauge.storage import small_table

QUARTILES = (0.25, 0.5, 0.75)

# At or above this rank error, the coarse grid almost always resolves a quantile in one scan.
COARSE_RANK_ERROR = 0.01

# (column name, SQL expression for a target rank)
_RankTarget = tuple[str, str]


class Quantiles(NamedTuple):
    """A column's count of finite values and its quantiles, which are None if the count is zero."""

    n: int
    values: tuple[float | None, ...]


def _to_decimal(prob: float) -> Decimal:
    """Convert a probability to a Decimal as written, so that 0.07 of 100 rows is exactly 7."""
    if not 0 <= prob <= 1:
        raise ValueError(f"A probability must lie between 0 and 1, not {prob}")
    return Decimal(repr(float(prob)))


def probability_sql(prob: float) -> str:
    """Format a probability as an exact SQL decimal literal."""
    return f"{_to_decimal(prob):f}BD"


def ranks_sql(prob: float, interpolate: bool) -> tuple[str, ...]:
    """Return SQL for the 1-based ranks needed to compute a quantile of ``_n`` values.

    These are ceil(p * n), or the two neighbours of position p * (n - 1) when interpolating.
    """
    prob_sql = probability_sql(prob)
    if interpolate:
        return tuple(
            f"bigint({round_fn}({prob_sql} * (_n - 1))) + 1"
            for round_fn in ("floor", "ceil")
        )
    return (f"greatest(bigint(ceil({prob_sql} * _n)), 1)",)


def cells_at_ranks(
    values_df: DataFrame, keys: Sequence[str], bits: int, ranks: str
) -> DataFrame:
    """Run one refinement step: find the grid cell of ``_value`` containing each target rank in each group.

    Values are weighted by ``_weight``. ``ranks`` is a SQL array expression that may reference the keys
    and the group size ``_n``. The result has the keys, the rank's array index ``_slot``, ``_n``,
    the cell's ``_size``, min ``_lo`` and max ``_hi``, and the rank ``_within`` the cell.
    """
    keys = [quoted(key) for key in keys]
    cells_df = values_df.groupBy(*keys, grid_cell("_value", bits)).agg(
        expr("sum(_weight) AS _size"),
        expr("min(_value) AS _lo"),
        expr("max(_value) AS _hi"),
    )
    window_prefix = (
        f"PARTITION BY {', '.join(keys)} ORDER BY _lo ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    return (
        cells_df.selectExpr(
            *keys,
            "_size",
            "_lo",
            "_hi",
            f"sum(_size) OVER ({window_prefix} AND CURRENT ROW) - _size AS _below",
            f"sum(_size) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _n",
        )
        .selectExpr("*", f"posexplode({ranks}) AS (_slot, _wanted)")
        .selectExpr(
            *keys, "_slot", "_n", "_size", "_lo", "_hi", "_wanted - _below AS _within"
        )
        .filter("_within BETWEEN 1 AND _size")
    )


@dataclass(frozen=True)
class _Cell:
    """A range containing ``size`` values, where ``within`` is the target rank inside the range."""

    size: int
    lo: float
    hi: float
    within: int

    def answer(self, slack: int) -> float | None:
        """Return the cell's min or max if it is known to be within ``slack`` ranks of the target, else None."""
        if self.lo == self.hi or self.within - 1 <= slack:
            return self.lo
        return self.hi if self.size - self.within <= slack else None


def _scan_rank_cells(
    df: DataFrame, series: Sequence[str], bits: int, ranks: str
) -> list[tuple[int, int, int, _Cell]]:
    """Locate the target ranks of all series in one scan, returning ``(series_idx, rank_idx, n, cell)`` for each."""
    values_df = df.selectExpr(
        f"posexplode(array({', '.join(series)})) AS (_series, _value)", "_weight"
    )
    cell_rows = cells_at_ranks(
        values_df.filter("_value IS NOT NULL"), ["_series"], bits, ranks
    ).collect()
    return [
        (series_idx, rank_idx, n, _Cell(*cell))
        for series_idx, rank_idx, n, *cell in cell_rows
    ]


def _refine_cells(
    df: DataFrame, cells: Mapping[_RankTarget, _Cell], bits: int
) -> dict[_RankTarget, _Cell]:
    """Refine all the given cells on a finer grid in a single scan."""
    value_exprs = [f"double({quoted(name)})" for name, _ in cells]
    predicates = [
        f"{value} >= {literal(cell.lo)} AND {value} <= {literal(cell.hi)}"
        for value, cell in zip(value_exprs, cells.values())
    ]
    series = [
        f"if({predicate}, {value}, NULL)"
        for value, predicate in zip(value_exprs, predicates)
    ]
    ranks = ", ".join(f"{cell.within}L" for cell in cells.values())
    refined = _scan_rank_cells(
        df.filter(" OR ".join(predicates)),
        series,
        bits,
        f"array(array({ranks})[_series])",
    )
    targets = list(cells)
    return {targets[series_idx]: cell for series_idx, _, _, cell in refined}


def _values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[str], rank_error: float
) -> tuple[dict[str, int], dict[_RankTarget, float]]:
    """Return each column's count of finite values and its value at each rank."""
    counts, cells = {}, {}
    initial_bits, *finer_bits = (
        COARSE_GRID_BITS if rank_error >= COARSE_RANK_ERROR else GRID_BITS
    )
    for col_idx, rank_idx, n, cell in _scan_rank_cells(
        df, list(map(finite, columns)), initial_bits, f"array({', '.join(ranks)})"
    ):
        counts[columns[col_idx]], cells[columns[col_idx], ranks[rank_idx]] = n, cell

    def resolve(target: _RankTarget) -> float | None:
        return cells[target].answer(slack=math.floor(rank_error * counts[target[0]]))

    for bits in finer_bits:
        if unresolved := {
            target: cell for target, cell in cells.items() if resolve(target) is None
        }:
            cells.update(_refine_cells(df, unresolved, bits))
    return counts, {target: resolve(target) for target in cells}


def find_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    rank_error: float = 0.0,
    interpolate: bool = False,
    weight: str | None = None,
) -> dict[str, Quantiles]:
    """Compute each column's quantiles at the given probabilities, sharing scans across columns.

    A quantile is the observed value at rank ceil(p * n). With ``interpolate``, it is linearly interpolated
    between the neighbours of position p * (n - 1), as in a box plot. ``rank_error`` is the allowed
    rank deviation as a fraction of the row count, and usually saves the second scan. For a
    frequency table, ``weight`` names the column holding each value's row count.
    """
    weighted_df = df.withColumn("_weight", expr(row_weight(weight)))
    ranks = list(
        dict.fromkeys(rank for prob in probs for rank in ranks_sql(prob, interpolate))
    )
    counts, rank_values = (
        _values_at_ranks(weighted_df, columns, ranks, rank_error)
        if columns and ranks
        else ({}, {})
    )

    def compute_quantile(name: str, prob: float) -> float | None:
        if name not in counts:
            return None
        neighbours = [rank_values[name, rank] for rank in ranks_sql(prob, interpolate)]
        lower, upper = neighbours[0], neighbours[-1]
        return lower + float(_to_decimal(prob) * (counts[name] - 1) % 1) * (
            upper - lower
        )

    return {
        name: Quantiles(
            counts.get(name, 0), tuple(compute_quantile(name, prob) for prob in probs)
        )
        for name in columns
    }


def find_thresholds(
    df: DataFrame,
    columns: Sequence[str],
    prob: float,
    rank_error: float = 0.0,
    weight: str | None = None,
) -> dict[str, float | None]:
    """Return one quantile per column, keyed by column name. A probability of 0.5 gives the lower median."""
    column_quantiles = find_quantiles(df, columns, [prob], rank_error, weight=weight)
    return {name: values[0] for name, (_, values) in column_quantiles.items()}


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    rank_error: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Return ``column_name, prob, n, value`` for every column and probability."""
    column_quantiles = find_quantiles(df, columns, probs, rank_error, weight=weight)
    rows = [
        (name, prob, n, value)
        for name, (n, values) in column_quantiles.items()
        for prob, value in zip(probs, values)
    ]
    return small_table(
        df.sparkSession, "column_name string, prob double, n bigint, value double", rows
    )


def percentile_thresholds(
    df: DataFrame, columns: Sequence[str], prob: float = 0.7, rank_error: float = 0.0001
) -> DataFrame:
    """Return ``column_name, n, threshold``, where the threshold is the column's quantile at ``prob``."""
    return quantiles(df, columns, [prob], rank_error).selectExpr(
        "column_name", "n", "value AS threshold"
    )
