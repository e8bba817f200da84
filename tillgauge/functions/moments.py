"""Variance and correlation aggregates that are exact for constant columns.

Merging partial variances introduces rounding error where the result should be zero, and dividing by
that error gives meaningless results. These aggregates detect constant columns by comparing the minimum
and maximum instead. Inputs must be doubles that are finite or null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillgauge.functions import sql
from tillgauge.functions.sql import quoted

# Count of rows with both values, the two means, and the centred sums of squares and cross products.
MOMENTS_SCHEMA = (
    "n bigint, x_mean double, y_mean double, xx double, yy double, xy double"
)


def sample_stddev(name: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 when all are equal."""
    return expr(sql.sample_stddev(quoted(name)))


def _mean_and_sum_of_squares(value: str, other: str) -> tuple[str, str]:
    paired_value = f"if({other} IS NULL, NULL, {value})"
    is_constant = f"min({paired_value}) = max({paired_value})"
    return (
        f"if({is_constant}, min({paired_value}), avg({paired_value}))",
        f"if({is_constant}, 0D, var_pop({paired_value}) * regr_count({other}, {value}))",
    )


def pair_moments(x: str, y: str) -> Column:
    """Aggregate the rows where both columns are non-null into a ``MOMENTS_SCHEMA`` struct."""
    x, y = quoted(x), quoted(y)
    (x_mean, xx), (y_mean, yy) = _mean_and_sum_of_squares(
        x, y
    ), _mean_and_sum_of_squares(y, x)
    return expr(
        f"""struct(regr_count({y}, {x}) AS n, {x_mean} AS x_mean, {y_mean} AS y_mean,
                   {xx} AS xx, {yy} AS yy, regr_sxy({y}, {x}) AS xy)"""
    )


def pearson(moments_col: str) -> Column:
    """Compute Pearson's r from a ``MOMENTS_SCHEMA`` struct; null if either column is constant or empty."""
    moments = quoted(moments_col)
    correlation = f"{moments}.xy / sqrt({moments}.xx) / sqrt({moments}.yy)"
    return expr(
        f"if({moments}.xx > 0 AND {moments}.yy > 0, greatest(-1D, least(1D, {correlation})), NULL)"
    )
