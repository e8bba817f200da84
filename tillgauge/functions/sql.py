"""Spark SQL string builders for expressions that are repeated over many columns.

Every ``Column`` method call is a round trip to the JVM. Summarising a wide table would take
thousands of them, whereas the same expression as a SQL string takes one.
"""

from collections.abc import Iterable, Sequence

NULL = "NULL"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so that dots and spaces in CSV headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return NULL
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def records(schema: str, rows: Iterable[Sequence[str]]) -> str:
    """Return SQL for an array of structs with the given DDL schema, one per row of expressions."""
    structs = ", ".join(
        f"CAST(struct({', '.join(row)}) AS struct<{schema}>)" for row in rows
    )
    return (
        f"array({structs})" if structs else f"CAST(array() AS array<struct<{schema}>>)"
    )


def is_finite(name: str) -> str:
    """Return SQL that checks whether a numeric column is finite.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return f"abs(double({quoted(name)})) < double('inf')"


def finite(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinite values with null."""
    return f"if({is_finite(name)}, double({quoted(name)}), NULL)"


def row_weight(name: str | None) -> str:
    """Return SQL for a row's frequency weight: the named count column, or 1 if none is given."""
    return quoted(name) if name else "1L"


def sample_variance(value: str) -> str:
    """Return SQL for the sample variance: null for fewer than two values, exactly 0 when all are equal.

    Constant input is special-cased because merging partial variances introduces rounding error.
    """
    return (
        f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, var_samp({value}))"
    )


def sample_stddev(value: str) -> str:
    """Return SQL for the square root of ``sample_variance``."""
    return f"sqrt({sample_variance(value)})"


def equal_width_bin(value: str, lo: str, hi: str, n_bins: int) -> str:
    """Return SQL for the value's zero-based bin index among ``n_bins`` equal-width bins over [lo, hi].

    The maximum falls in the last bin. If ``lo`` equals ``hi``, all values fall in the middle bin.
    """
    return f"int(if({lo} < {hi}, least(floor(({value} - {lo}) * {n_bins} / ({hi} - {lo})), {n_bins - 1}), {n_bins // 2}))"


def bin_edge(bin_index: str, lo: str, hi: str, n_bins: str | int) -> str:
    """Return SQL for the lower edge of a bin. If ``lo`` equals ``hi``, the range is extended by 0.5 on each side."""
    return f"""CASE WHEN {lo} = {hi} THEN {lo} - 0.5D + ({bin_index}) / {n_bins}
                    WHEN {bin_index} < {n_bins} THEN {lo} + ({bin_index}) * ({hi} - {lo}) / {n_bins}
                    ELSE {hi} END"""
