"""Aggregations for bar charts, histograms, density overlays and scatter plots.

Charts are computed without sampling and returned as DataFrames of cell counts that any plotting tool
can render. Each chart excludes rows with a null or non-finite value in a column it uses.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tillgauge.functions import sql
from tillgauge.functions.columns import all_finite
from tillgauge.functions.sql import literal, quoted
from tillgauge.operators.density import (
    GRID_POINTS,
    NEGLIGIBLE_DENSITY,
    KDE_PARAM_FIELDS,
    kde_params_sql,
    sum_kernels,
)
from tillgauge.operators.lookups import Lookup
from tillgauge.storage import checkpoint, small_table

# Placeholder values for charts that have no group column or do not use an axis.
NO_GROUP = "all"
NO_BIN = -1


@dataclass(frozen=True)
class Chart:
    """Specification of a chart that counts rows by up to two binned numeric columns and one category.

    ``group`` alone is a bar chart, ``x`` alone a histogram, and ``x`` with ``y`` a scatter plot.
    """

    name: str
    x: str | None = None
    y: str | None = None
    group: str | None = None
    bins: int = 30

    @property
    def axes(self) -> list[str]:
        """The names of the binned columns."""
        return [name for name in (self.x, self.y) if name]

    @property
    def is_histogram(self) -> bool:
        """Whether the chart shows a single numeric column and therefore supports a density curve."""
        return bool(self.x) and not self.y and not self.group

    @property
    def shows_row(self) -> str:
        """The SQL predicate that selects the rows included in the chart."""
        conditions = [sql.is_finite(name) for name in self.axes]
        return " AND ".join(
            [*conditions, f"{quoted(self.group)} IS NOT NULL"]
            if self.group
            else conditions
        )


def _axis_stats_sql(chart: Chart, name: str) -> str:
    value = f"if({chart.shows_row}, double({quoted(name)}), NULL)"
    return (
        kde_params_sql(value)
        if chart.is_histogram
        else f"struct(min({value}) AS lo, max({value}) AS hi)"
    )


class ChartSet:
    """Charts over one DataFrame that share scans: one each for axis statistics, cell counts and densities."""

    def __init__(self, df: DataFrame, charts: Sequence[Chart]):
        """Compute the axis statistics for every chart."""
        axes = [(chart, name) for chart in charts for name in chart.axes]
        axis_stats = (
            df.selectExpr(*[_axis_stats_sql(*axis) for axis in axes]).first()
            if axes
            else ()
        )
        self._df, self._charts = df, charts
        self._axes: dict[tuple[Chart, str], Row] = dict(zip(axes, axis_stats))

    def _range(self, chart: Chart, name: str | None) -> list[str]:
        axis = self._axes[chart, name] if name else Row(lo=None, hi=None)
        return [f"double({literal(bound)})" for bound in (axis.lo, axis.hi)]

    def _mark(self, chart_index: int, chart: Chart) -> str:
        """Build SQL that assigns a row to a chart cell, or yields null if the chart excludes the row."""
        x_bin, y_bin = (
            (
                sql.equal_width_bin(
                    f"double({quoted(name)})", *self._range(chart, name), chart.bins
                )
                if name
                else NO_BIN
            )
            for name in (chart.x, chart.y)
        )
        group = f"string({quoted(chart.group)})" if chart.group else literal(NO_GROUP)
        cell = f"struct({chart_index} AS number, {group} AS group_name, {x_bin} AS x_bin, {y_bin} AS y_bin)"
        return f"if({chart.shows_row}, {cell}, NULL)"

    def _empty_bins(self) -> list[tuple]:
        return [
            (chart_index, NO_GROUP, x_bin, NO_BIN, 0)
            for chart_index, chart in enumerate(self._charts)
            if chart.is_histogram and self._axes[chart, chart.x].n
            for x_bin in range(chart.bins)
        ]

    def cells(self) -> DataFrame:
        """Return cell counts as ``chart, group_name, x_bin, y_bin, n, x_lo, x_hi, y_lo, y_hi``.

        There is a row for every bin of a histogram, and for every non-empty cell of the other charts.
        """
        cells_sql = ", ".join(
            self._mark(chart_index, chart)
            for chart_index, chart in enumerate(self._charts)
        )
        layouts = sql.records(
            "chart string, bins int, x_min double, x_max double, y_min double, y_max double",
            [
                (
                    literal(c.name),
                    literal(c.bins),
                    *self._range(c, c.x),
                    *self._range(c, c.y),
                )
                for c in self._charts
            ],
        )
        edges = [
            sql.bin_edge(f"{axis}_bin + {offset}", f"{axis}_min", f"{axis}_max", "bins")
            + f" AS {axis}_{bound}"
            for axis in ("x", "y")
            for offset, bound in enumerate(["lo", "hi"])
        ]
        binned_df = self._df.selectExpr(
            f"inline(array({cells_sql}))", "1L AS n"
        ).filter("number IS NOT NULL")
        return (
            binned_df.union(
                small_table(self._df.sparkSession, binned_df.schema, self._empty_bins())
            )
            .groupBy("number", "group_name", "x_bin", "y_bin")
            .agg(expr("sum(n) AS n"))
            .selectExpr("*", f"{layouts}[number] AS layout")
            .selectExpr("*", "layout.*")
            .selectExpr("chart", "group_name", "x_bin", "y_bin", "n", *edges)
        )

    def densities(self, points: int = GRID_POINTS) -> DataFrame:
        """Return the exact KDE curve for each histogram as ``chart, point_no, x, density, scaled_count``.

        ``scaled_count`` is the density scaled to the bin counts. A histogram with fewer than two
        distinct values has no curve.
        """
        histograms = [chart for chart in self._charts if chart.is_histogram]
        curve_params = sql.records(
            f"chart string, bins int, {KDE_PARAM_FIELDS}",
            [
                list(
                    map(literal, (chart.name, chart.bins, *self._axes[chart, chart.x]))
                )
                for chart in histograms
            ],
        )
        values_sql = ", ".join(sql.finite(chart.x) for chart in histograms)
        weighted_df = (
            self._df.selectExpr(
                f"posexplode(CAST(array({values_sql}) AS array<double>)) AS (number, value)"
            )
            .filter("value IS NOT NULL")
            .groupBy("number", "value")
            .agg(expr("count(*) AS weight"))
            .selectExpr("*", f"{curve_params}[number] AS curve")
            .selectExpr(
                "number", "value", "weight", "curve.*", "value = curve.lo AS is_lowest"
            )
        )
        density_sql = f"if(density < {NEGLIGIBLE_DENSITY}, 0D, density)"
        return (
            sum_kernels(weighted_df, ["number"], points)
            .selectExpr("*", f"{curve_params}[number] AS curve")
            .selectExpr(
                "curve.chart",
                "point_no",
                "x",
                f"{density_sql} AS density",
                f"{density_sql} * n * (hi - lo) / curve.bins AS scaled_count",
            )
        )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Return ``bin_no, lo, hi, n`` for equal-width bins from minimum to maximum, including empty bins.

    A column without finite values has no bins.
    """
    cells_df = ChartSet(df, [Chart(column, x=column, bins=bins)]).cells()
    return cells_df.selectExpr("x_bin AS bin_no", "x_lo AS lo", "x_hi AS hi", "n")


def density_curve(
    df: DataFrame, column: str, points: int = GRID_POINTS, bins: int = 30
) -> DataFrame:
    """Return the exact KDE curve for the column's histogram as ``point_no, x, density, scaled_count``."""
    return (
        ChartSet(df, [Chart(column, x=column, bins=bins)])
        .densities(points)
        .drop("chart")
    )


def scatter_grid(
    df: DataFrame, x: str, y: str, hue: str | None = None, bins: int = 30
) -> DataFrame:
    """Return ``x_bin, y_bin, n`` for each non-empty cell, preceded by ``hue`` if given. All hues share the axes."""
    cells_df = ChartSet(df, [Chart("scatter", x, y, hue, bins)]).cells()
    return cells_df.selectExpr(
        *([f"group_name AS {quoted(hue)}"] if hue else []), "x_bin", "y_bin", "n"
    )


def scatter_panels(
    df: DataFrame, by: Sequence[str], x: str, y: str, bins: int = 30
) -> DataFrame:
    """Return one scatter grid per group as ``by, x_bin, y_bin, n``, with independent axis ranges."""
    keys = [quoted(key) for key in by]
    points_df = df.filter(all_finite(x, y)).selectExpr(
        *keys, f"double({quoted(x)}) AS _x", f"double({quoted(y)}) AS _y"
    )
    bounds = [
        expr(f"{func}({axis}) AS {axis}_{func}")
        for axis in ("_x", "_y")
        for func in ("min", "max")
    ]
    joined_df = Lookup.measure(
        checkpoint(points_df.groupBy(*keys).agg(*bounds)), by
    ).attach(points_df)
    x_bin, y_bin = (
        sql.equal_width_bin(axis, f"{axis}_min", f"{axis}_max", bins)
        for axis in ("_x", "_y")
    )
    return joined_df.groupBy(
        *keys, expr(f"{x_bin} AS x_bin"), expr(f"{y_bin} AS y_bin")
    ).agg(expr("count(*) AS n"))
