"""Compare quantiles computed by iterative refinement with a sort-based reference."""

import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tests.support import INF, NAN, assert_near_rank, finite_values, value_at_rank
from tillgauge.functions.grids import GRID_BITS, grid_cell
from tillgauge.operators.group_quantiles import group_quantiles
from tillgauge.operators.quantiles import find_thresholds, find_quantiles
from tillgauge.storage import small_table

PROBS = (0, 0.01, 0.25, 0.5, 0.7, 0.99, 1)


def make_edge_case_columns(n_rows: int = 600) -> dict[str, list]:
    """Generate columns whose quantiles are resolved by the first, second or third scan, or by none of them."""
    rng = random.Random(1)
    return {
        "whole": [float(rng.randint(-5, 40)) for _ in range(n_rows)],
        "crowded": [1000 + rng.random() / 1000 for _ in range(n_rows)],
        "neighbours": [
            1 + rng.randint(0, 500) * sys.float_info.epsilon for _ in range(n_rows)
        ],
        "any_size": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(n_rows)
        ],
        "one.hot value": [
            rng.choice([7.25, 7.25 + rng.gauss(0, 1e-7)]) for _ in range(n_rows)
        ],
        "gaps": [
            rng.choice([None, NAN, INF, -INF, 0.0, -0.0, rng.random()])
            for _ in range(n_rows)
        ],
        "nothing": [rng.choice([None, NAN]) for _ in range(n_rows)],
    }


@pytest.fixture
def awkward(table):
    columns = make_edge_case_columns()
    return columns, table(
        ", ".join(f"`{name}` double" for name in columns), zip(*columns.values())
    )


def test_exact_quantiles_match_values_at_rank(awkward):
    columns, df = awkward
    actual = find_quantiles(df, list(columns), PROBS)
    for name, values in columns.items():
        assert actual[name] == (
            len(finite_values(values)),
            tuple(value_at_rank(values, prob) for prob in PROBS),
        ), name


def test_interpolated_quantiles_match_numpy(awkward):
    columns, df = awkward
    del columns["nothing"]
    actual = find_quantiles(df, list(columns), PROBS, interpolate=True)
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name].values, np.quantile(finite_values(values), PROBS), rtol=1e-11
        )


def test_approximate_quantiles_are_monotonic_and_within_rank_error(awkward):
    columns, df = awkward
    del columns["nothing"]
    actual = find_quantiles(df, list(columns), PROBS, rank_error=0.05)
    for name, values in columns.items():
        assert list(actual[name].values) == sorted(actual[name].values)
        for prob, value in zip(PROBS, actual[name].values):
            assert_near_rank(value, values, prob, 0.05)


@pytest.mark.parametrize("interpolate", [False, True])
def test_weighted_quantiles_match_repeated_rows(awkward, interpolate):
    columns, df = awkward
    weighted_df = df.selectExpr("*", "1 + pmod(hash(crowded), 9) AS n")
    repeated_df = weighted_df.selectExpr("*", "explode(sequence(1, n))")
    actual = find_quantiles(
        weighted_df, list(columns), PROBS, interpolate=interpolate, weight="n"
    )
    assert actual == find_quantiles(
        repeated_df, list(columns), PROBS, interpolate=interpolate
    )


def test_ranks_are_unaffected_by_floating_point_error(spark):
    # In double precision, 0.07 * 100 is slightly greater than 7.
    assert find_thresholds(spark.range(1, 101), ["id"], 0.07) == {"id": 7}


def test_even_row_count_returns_lower_median(spark):
    assert find_thresholds(spark.range(1, 5), ["id"], 0.5) == {"id": 2}


def test_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        find_thresholds(spark.range(3), ["id"], 70)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=200
    )
)
def test_grid_cell_is_monotonic(spark, values):
    values = [
        *values,
        *np.nextafter(values, 0).tolist(),
        sys.float_info.max,
        -sys.float_info.max,
    ]
    df = small_table(spark, "value double", zip(sorted(values)))
    cells = np.array(
        df.select(*[grid_cell("value", bits) for bits in GRID_BITS]).collect()
    )
    assert np.isfinite(cells).all()
    assert (cells[1:] >= cells[:-1]).all()


@pytest.mark.parametrize("small_group_rows", [0, 100, 1000])
@pytest.mark.parametrize("interpolate", [False, True])
def test_group_quantiles_are_independent_of_group_size_threshold(
    table, configure, small_group_rows, interpolate
):
    configure("spark.tillgauge.smallGroupRows", small_group_rows)
    groups = {
        **make_edge_case_columns(),
        None: make_edge_case_columns(150)["crowded"],
        "single": [3.0],
        "pair": [4.0, 1.0],
    }
    df = table(
        "name string, value double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    actual = group_quantiles(
        df, ["name"], "value", PROBS, [count("*").alias("n")], interpolate
    ).collect()
    assert {row.name: row.n for row in actual} == {
        name: len(values) for name, values in groups.items()
    }
    for name, _, quantiles in actual:
        if interpolate and name != "nothing":
            np.testing.assert_allclose(
                quantiles, np.quantile(finite_values(groups[name]), PROBS), rtol=1e-11
            )
        else:
            assert quantiles == [value_at_rank(groups[name], prob) for prob in PROBS]
