"""Helpers for comparing Spark results with DuckDB, and naive reference implementations of the operators."""

import io
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "purchases",
    "purchases_wide",
    "export_lines",
    "purchase_feed",
    "class_scores",
    "amount_forecasts",
)

NAN = math.nan
INF = math.inf


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with a copy of each known table in the directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            connection.from_arrow(pq.read_table(path)).create(name)
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot misalign the compared rows."""
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    float32_cols = [column.cast(pa.float32(), safe=False) for column in float_cols]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_cols + float32_cols + float_cols)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance of 1e-9. Null and NaN are treated as distinct.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            scale = (
                min(
                    1.0, np.abs(np.nan_to_num(expected_col.to_numpy())).max(initial=0.0)
                )
                or 1.0
            )
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9 * scale,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that ``actual`` matches the result of running ``sql`` in DuckDB over the same tables."""
    assert_same_rows(actual, connect_duckdb(tables_dir).sql(sql).to_arrow_table())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def finite_values(values: Sequence[float | None]) -> np.ndarray:
    """Return the sorted values, excluding nulls, NaNs and infinities."""
    numbers = np.array(values, dtype=float)
    return np.sort(numbers[np.isfinite(numbers)])


def value_at_rank(values: Sequence[float | None], prob: float) -> float | None:
    """Return the finite value at rank ``ceil(prob * n)``, or None if there are no finite values."""
    sorted_values = finite_values(values)
    return (
        sorted_values[max(math.ceil(Fraction(str(prob)) * len(sorted_values)), 1) - 1]
        if len(sorted_values)
        else None
    )


def assert_near_rank(
    value: float, values: Sequence[float | None], prob: float, rank_error: float
) -> None:
    """Assert that ``value`` occurs in ``values`` at a rank within ``rank_error * n + 1`` of ``prob * n``."""
    sorted_values = finite_values(values)
    ranks = np.flatnonzero(sorted_values == value) + 1
    assert ranks.size, f"{value} is not an observed value"
    assert (
        np.abs(ranks - prob * len(sorted_values)).min()
        <= rank_error * len(sorted_values) + 1
    )


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    return float((positive > negative).mean() + (positive == negative).mean() / 2)


def kernel_density(
    values: Sequence[float | None], n_points: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Return an evenly spaced grid and the exact Gaussian kernel density estimate at each point."""
    samples = finite_values(values)
    grid = np.linspace(samples[0], samples[-1], n_points)
    bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - samples) / bandwidth) ** 2)
    return grid, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
