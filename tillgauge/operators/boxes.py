"""Box plot statistics: interpolated quartiles, interquartile range (IQR) fences, whiskers and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillgauge.functions.sql import finite, literal, quoted, row_weight
from tillgauge.operators.group_quantiles import group_quantiles
from tillgauge.operators.lookups import Lookup
from tillgauge.operators.profiling import summarise
from tillgauge.operators.quantiles import QUARTILES, find_quantiles
from tillgauge.storage import checkpoint

# Tukey's rule: the fences are this many IQRs below Q1 and above Q3.
WHISKER_LENGTH = 1.5


def _fences_sql(q1: str, q3: str, iqr_factor: float) -> tuple[str, str]:
    margin = f"{literal(float(iqr_factor))} * ({q3} - {q1})"
    return f"({q1} - {margin})", f"({q3} + {margin})"


def _filter_outliers(df: DataFrame, column: str, lo: str, hi: str) -> DataFrame:
    value = finite(column)
    return df.filter(f"{value} < {lo} OR {value} > {hi}").selectExpr(
        "*", f"if({value} < {lo}, 'low', 'high') AS side"
    )


class BoxPlot:
    """Box plot statistics for one column. Quartiles are computed once and reused for the summary and outliers.

    For pre-aggregated data, ``weight`` names the column holding each value's frequency.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        iqr_factor: float = WHISKER_LENGTH,
        weight: str | None = None,
    ):
        quartiles = find_quantiles(
            df, [column], QUARTILES, interpolate=True, weight=weight
        )[column]
        self._df = df
        self._column = column
        self._weight = weight
        self._n = quartiles.n
        self._quartiles = [literal(value) for value in quartiles.values]
        self._lo, self._hi = _fences_sql(
            self._quartiles[0], self._quartiles[2], iqr_factor
        )

    def summary(self) -> DataFrame:
        """Return a single row with ``n, q1, q2, q3, whisker_lo, whisker_hi, n_outliers``.

        The whiskers end at the most extreme values on or within the fences.
        """
        value = finite(self._column)
        within_fences = f"{value} >= {self._lo} AND {value} <= {self._hi}"
        whiskers = [
            f"{agg}({value}) FILTER (WHERE {within_fences})" for agg in ("min", "max")
        ]
        n_outliers = f"coalesce(sum({row_weight(self._weight)}) FILTER (WHERE NOT ({within_fences})), 0)"
        return summarise(
            self._df,
            "n bigint, q1 double, q2 double, q3 double, whisker_lo double, whisker_hi double, n_outliers bigint",
            [(literal(self._n), *self._quartiles, *whiskers, n_outliers)],
        )

    def outliers(self) -> DataFrame:
        """Return the rows strictly outside the fences, with ``side`` set to ``low`` or ``high``."""
        return _filter_outliers(self._df, self._column, self._lo, self._hi)


def group_outliers(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    iqr_factor: float = WHISKER_LENGTH,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the rows more than ``tolerance`` outside their group's fences, adding ``fence_lo, fence_hi, side``."""
    lo, hi = _fences_sql("quantiles[0]", "quantiles[1]", iqr_factor)
    quartiles_df = group_quantiles(df, by, column, (0.25, 0.75), interpolate=True)
    fences_df = quartiles_df.selectExpr(
        *map(quoted, by), f"{lo} AS fence_lo", f"{hi} AS fence_hi"
    )
    joined_df = Lookup.measure(checkpoint(fences_df), by).attach(df)
    return _filter_outliers(
        joined_df,
        column,
        f"fence_lo - {literal(tolerance)}",
        f"fence_hi + {literal(tolerance)}",
    )
