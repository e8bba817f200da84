"""Gaussian kernel density estimation (KDE) on an evenly spaced grid from the minimum to the maximum.

The bandwidth follows Scott's rule: the sample standard deviation times n^(-1/5). Duplicate values
are aggregated into weights first, and each contributes only to grid points within the kernel cutoff.
The bandwidth shrinks as the row count grows, which reduces the work per value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillgauge.functions.columns import finite_or_null
from tillgauge.functions.sql import quoted
from tillgauge.operators.lookups import Lookup
from tillgauge.storage import checkpoint

GRID_POINTS = 200

# At twelve bandwidths the kernel has decayed to 5e-32 of its peak, far below double precision.
KERNEL_CUTOFF_BANDWIDTHS = 12

# Replacing the values in a bin 1/40 of a bandwidth wide with their mean changes a kernel by under 0.6%
# within eight bandwidths, and the tails beyond that contribute less than 0.4% of the peak density.
BINS_PER_BANDWIDTH = 40

# Densities below this are reported as 0.
NEGLIGIBLE_DENSITY = 1e-12

KDE_PARAM_FIELDS = "n bigint, lo double, hi double, bandwidth double"


def kde_params_sql(value: str) -> str:
    """Build the SQL aggregate for the ``KDE_PARAM_FIELDS`` struct that defines a curve's grid and kernel."""
    bandwidth = f"stddev_samp({value}) * pow(count({value}), -0.2D)"
    return f"struct(count({value}) AS n, min({value}) AS lo, max({value}) AS hi, {bandwidth} AS bandwidth)"


def sum_kernels(weighted_df: DataFrame, by: Sequence[str], points: int) -> DataFrame:
    """Return ``by, point_no, x, density`` and the KDE parameters for each group with non-zero variance.

    ``weighted_df`` must have a ``weight`` for each ``value``, its group's KDE parameters and an ``is_lowest``
    flag. The lowest value is evaluated at every grid point so that no point is missing from the result.
    """
    keys = [quoted(key) for key in by]
    max_index = points - 1
    x = f"(lo + point_no * (hi - lo) / {max_index})"
    first_point = f"greatest(0, ceil((value - lo - {KERNEL_CUTOFF_BANDWIDTHS} * bandwidth) * {max_index} / (hi - lo)))"
    last_point = f"least({max_index}, floor((value - lo + {KERNEL_CUTOFF_BANDWIDTHS} * bandwidth) * {max_index} / (hi - lo)))"
    exploded_df = (
        weighted_df.filter("lo < hi AND bandwidth > 0")
        .selectExpr(
            "*",
            f"int({first_point}) AS first",
            f"int(if(is_lowest, {max_index}, {last_point})) AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS point_no")
        .selectExpr("*", f"({x} - value) / bandwidth AS z")
    )
    kde_params = [
        expr(f"min({name}) AS {name}") for name in ("n", "lo", "hi", "bandwidth")
    ]
    sums_df = exploded_df.groupBy(*keys, "point_no").agg(
        *kde_params, expr("sum(weight * exp(-0.5D * z * z)) AS total")
    )
    return sums_df.selectExpr(
        "*", f"{x} AS x", "total / (n * bandwidth * sqrt(2 * pi())) AS density"
    ).drop("total")


def group_density(
    df: DataFrame, by: Sequence[str], column: str, points: int = GRID_POINTS
) -> DataFrame:
    """Return an approximate KDE per group as ``by, point_no, n, x, density``, accurate to 1% of the true peak.

    Values are pre-aggregated into narrow bins, so the shuffle stays small even if all are distinct.
    A group with fewer than two distinct finite values has no curve.
    """
    keys = [f"key_{index}" for index in range(len(by))]
    values_df = (
        df.select(*map(quoted, by), finite_or_null(column))
        .toDF(*keys, "value")
        .filter("value IS NOT NULL")
    )
    params_df = (
        values_df.groupBy(*keys)
        .agg(expr(f"{kde_params_sql('value')} AS spread"))
        .select(*keys, "spread.*")
    )
    lookup = Lookup.measure(
        checkpoint(params_df.filter("lo < hi AND bandwidth > 0")), keys
    )
    bins_df = (
        lookup.attach(values_df)
        .groupBy(
            *keys,
            expr(f"floor((value - lo) / bandwidth * {BINS_PER_BANDWIDTH}) AS bin"),
        )
        .agg(expr("count(*) AS weight"), expr("avg(value - lo) AS offset"))
    )
    weighted_df = lookup.attach(bins_df).selectExpr(
        "*", "lo + offset AS value", "bin = 0 AS is_lowest"
    )
    curve_columns = ["point_no", "n", "x", "density"]
    return (
        sum_kernels(weighted_df, keys, points)
        .select(*keys, *curve_columns)
        .toDF(*by, *curve_columns)
    )
