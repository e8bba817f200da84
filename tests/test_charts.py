"""Tests for histograms, scatter grids, densities and correlations, against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tests.support import INF, NAN, finite_values, kernel_density, rows
from tillgauge.operators.charts import (
    Chart,
    ChartSet,
    density_curve,
    histogram,
    scatter_grid,
)
from tillgauge.operators.correlation import corr_matrix, pearson_corr
from tillgauge.operators.density import group_density

SKEWED_VALUES = [
    *np.random.default_rng(2).lognormal(3, 1, 400).round(2).tolist(),
    -40.0,
    None,
    NAN,
    INF,
]


def test_histogram_matches_numpy(table):
    counts, edges = np.histogram(finite_values(SKEWED_VALUES), 30)
    actual = np.array(rows(histogram(table("x double", zip(SKEWED_VALUES)), "x")))
    np.testing.assert_allclose(
        actual, np.column_stack([range(30), edges[:-1], edges[1:], counts])
    )


def test_constant_column_falls_in_middle_bin_of_padded_range(table):
    df = table("x int", [(7,), (7,), (None,)])
    assert rows(histogram(df, "x", 4)) == [
        (0, 6.5, 6.75, 0),
        (1, 6.75, 7, 0),
        (2, 7, 7.25, 2),
        (3, 7.25, 7.5, 0),
    ]
    assert rows(density_curve(df, "x")) == []


def test_axis_ranges_are_computed_per_chart_from_valid_rows(table):
    df = table(
        "x int, y double, g string",
        [(0, 0.0, "a"), (10, 4.0, "b"), (20, NAN, "a"), (40, 8.0, None)],
    )
    assert rows(
        ChartSet(
            df, [Chart("both", "x", "y", "g", bins=2), Chart("bars", group="g")]
        ).cells()
    ) == [
        ("bars", "a", -1, -1, 2, None, None, None, None),
        ("bars", "b", -1, -1, 1, None, None, None, None),
        ("both", "a", 0, 0, 1, 0, 5, 0, 2),
        ("both", "b", 1, 1, 1, 5, 10, 2, 4),
    ]
    assert rows(scatter_grid(df, "x", "y", hue="g", bins=2)) == [
        ("a", 0, 0, 1),
        ("b", 1, 1, 1),
    ]


def test_full_int32_range_does_not_overflow(table):
    df = table("x int", [(-(2**31),), (2**31 - 1,)])
    assert rows(scatter_grid(df, "x", "x")) == [(0, 0, 1), (29, 29, 1)]


def test_density_curve_matches_exact_kde(table):
    grid, density = kernel_density(SKEWED_VALUES)
    density[density < 1e-12] = 0
    actual = np.array(rows(density_curve(table("x double", zip(SKEWED_VALUES)), "x")))
    scaled_density = density * len(finite_values(SKEWED_VALUES)) * np.ptp(grid) / 30
    np.testing.assert_allclose(
        actual, np.column_stack([range(200), grid, density, scaled_density]), rtol=1e-9
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_group_density_error_is_within_one_percent_of_peak(table, configure, limit):
    configure("spark.tillgauge.broadcastBytes", limit)
    rng = np.random.default_rng(3)
    valid_groups = {
        "skewed": SKEWED_VALUES,
        "two values": [1.0, 2.0],
        # The outliers widen the grid spacing so that the main cluster falls between two grid points.
        "peak between points": [*rng.normal(2500, 1, 5000).tolist(), -5e5, 5e5],
        None: (1e9 + rng.random(50)).tolist(),
    }
    degenerate_groups = {"constant": [3.0, 3.0], "single": [1.0], "gaps": [None, NAN]}
    df = table(
        "name string, x double",
        [
            (name, x)
            for name, values in (valid_groups | degenerate_groups).items()
            for x in values
        ],
    )
    actual = rows(group_density(df, ["name"], "x"))
    assert {row[0] for row in actual} == set(valid_groups)
    for name, values in valid_groups.items():
        grid, density = kernel_density(values)
        _, n, x, estimate = np.array([row[1:] for row in actual if row[0] == name]).T
        assert set(n) == {len(finite_values(values))}
        np.testing.assert_allclose(x, grid, rtol=1e-9)
        assert estimate.min() >= 0
        assert np.abs(estimate - density).max() <= 0.01 * density.max(), name


def test_correlation_matrix_matches_pandas_pairwise_deletion(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 1)) + rng.normal(size=(300, 4))
    values[np.arange(300), rng.integers(0, 4, 300)] = NAN
    expected = pd.DataFrame(values, columns=list("abcd"))
    # Every row has a missing value, and one column has a large offset, as customer IDs do.
    df = table(
        "a double, b double, c double, d double", (values + [6e9, 0, 0, 0]).tolist()
    )
    actual = rows(corr_matrix(df))
    assert len(actual) == 16
    for a, b, n, r in actual:
        assert n == (expected[a] + expected[b]).count()
        assert r == pytest.approx(expected.corr()[a][b], abs=1e-6)


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(
    table, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    df = table(
        "x double, y double",
        [(9.7, None), *[(0.1, float(y)) for y in range(100)], (3.3, INF)],
    )
    matrix = rows(corr_matrix(df))
    assert matrix == [
        ("x", "x", 102, 1),
        ("x", "y", 100, None),
        ("y", "x", 100, None),
        ("y", "y", 100, 1),
    ]
    assert rows(pearson_corr(df, "x", "y")) == [(100, None)]


def test_pearson_corr_drops_nulls_instead_of_zero_filling(table):
    n, r = pearson_corr(
        table("x int, y double", [(1, 2.0), (2, 4.0), (3, None), (4, 8.0)]), "x", "y"
    ).first()
    assert (n, r) == (3, pytest.approx(1))
