"""Impute or drop missing values. A value is missing if it is null or equals the sentinel, usually 0."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, when

from tillgauge.functions import sql
from tillgauge.functions.columns import all_present, column, is_missing
from tillgauge.functions.sql import literal, quoted
from tillgauge.operators.profiling import select_finite_columns, summarise
from tillgauge.operators.quantiles import find_thresholds

FillValues = Mapping[str, float | None]


def compute_median_fills(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 0.0,
    weight: str | None = None,
) -> FillValues:
    """Return each column's lower median, or None if it has no values.

    The median includes the sentinel values that will be replaced. MLlib's ``Imputer`` excludes
    them, so it imputes a higher value.
    """
    return find_thresholds(df, columns, 0.5, rank_error, weight)


def fill_missing(df: DataFrame, fills: FillValues, sentinel: float = 0) -> DataFrame:
    """Replace missing values with the column's fill value and cast it to double. Supports streaming."""
    return df.withColumns(
        {
            name: expr(
                f"coalesce(double(nullif({quoted(name)}, {literal(sentinel)})), {literal(fill_value)})"
            )
            for name, fill_value in fills.items()
        }
    )


def impute_median(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0, rank_error: float = 0.0
) -> DataFrame:
    """Replace missing values with their column's median, keeping every row."""
    return fill_missing(df, compute_median_fills(df, columns, rank_error), sentinel)


def drop_invalid(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Drop rows with a missing value in any of the columns. Negatives and NaN are kept. Supports streaming."""
    return df.filter(all_present(*columns, sentinel=sentinel))


def cleaning_audit(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Return a one-row summary of what ``drop_invalid`` would remove, computed in a single scan.

    The output has ``rows_before, rows_removed, rows_after``, then ``invalid_<column>`` for each column,
    then ``has_invalid``. A row with several invalid values counts once in ``rows_removed``.
    """
    removed_count = count_if(~all_present(*columns, sentinel=sentinel))
    return df.agg(
        count("*").alias("rows_before"),
        removed_count.alias("rows_removed"),
        (count("*") - removed_count).alias("rows_after"),
        *[
            count_if(is_missing(name, sentinel)).alias(f"invalid_{name}")
            for name in columns
        ],
        (removed_count > 0).alias("has_invalid"),
    )


def cleaning_impact(
    df: DataFrame,
    columns: Sequence[str],
    imputed_columns: Sequence[str],
    required_columns: Sequence[str],
) -> DataFrame:
    """Return each column's count, mean, standard deviation and median at the raw, imputed and clean stages.

    The stages are columns of one wide DataFrame, so they share scans.
    """
    stages = {
        "raw": {
            name: f"_raw_{name}" if name in imputed_columns else name
            for name in columns
        },
        "imputed": {name: name for name in columns},
        "clean": {name: f"_clean_{name}" for name in columns},
    }
    stage_columns = list(
        dict.fromkeys(alias for stage in stages.values() for alias in stage.values())
    )
    is_valid = all_present(*required_columns)
    wide_df = (
        df.withColumns({alias: column(name) for name, alias in stages["raw"].items()})
        .transform(fill_missing, compute_median_fills(df, imputed_columns))
        .withColumns(
            {
                alias: when(is_valid, column(name))
                for name, alias in stages["clean"].items()
            }
        )
    )
    medians = find_thresholds(wide_df, stage_columns, 0.5)

    def build_stat_exprs(stage_column: str) -> list[str]:
        value = quoted(stage_column)
        return [
            f"count({value})",
            f"avg({value})",
            sql.sample_stddev(value),
            literal(medians[stage_column]),
        ]

    return summarise(
        select_finite_columns(wide_df, stage_columns),
        "stage string, column_name string, n bigint, mean_value double, stddev_value double, median_value double",
        [
            (literal(stage), literal(name), *build_stat_exprs(stages[stage][name]))
            for stage in stages
            for name in columns
        ],
    )
