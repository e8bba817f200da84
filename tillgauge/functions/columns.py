"""Column expressions for handling missing and non-finite values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, floor, unix_seconds
from pyspark.sql.types import NumericType

from tillgauge.functions import sql
from tillgauge.functions.sql import quoted

SECONDS_PER_DAY = 86_400


def column(name: str) -> Column:
    """Return a column by its exact name, escaping any special characters."""
    return expr(quoted(name))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(sql.finite(name))


def _all_of(conditions: Iterable[str]) -> Column:
    return expr(" AND ".join(conditions) or "true")


def all_finite(*names: str) -> Column:
    """Return true where all the numeric columns are non-null and finite. The result is never null."""
    return _all_of(
        f"{quoted(name)} IS NOT NULL AND {sql.is_finite(name)}" for name in names
    )


def all_not_null(*names: str) -> Column:
    """Return true where all the columns are non-null."""
    return _all_of(f"{quoted(name)} IS NOT NULL" for name in names)


def all_present(*names: str, sentinel: float = 0) -> Column:
    """Return true where no column is null or equal to the missing-value sentinel. The result is never null."""
    return _all_of(
        f"{quoted(name)} IS NOT NULL AND {quoted(name)} <> {sql.literal(sentinel)}"
        for name in names
    )


def is_missing(name: str, sentinel: float = 0) -> Column:
    """Return true where the column is null or equal to the missing-value sentinel. The result is never null."""
    return expr(f"{quoted(name)} IS NULL OR {quoted(name)} = {sql.literal(sentinel)}")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
