"""Test cleaning, labelling, segmentation and box plots on a ten-row dataset that can be verified by hand."""

import pytest

from tests.support import NAN, rows
from tillgauge.operators.boxes import BoxPlot
from tillgauge.operators.cleaning import (
    drop_invalid,
    impute_median,
    compute_median_fills,
)
from tillgauge.operators.quantiles import find_quantiles
from tillgauge.operators.relational import segment_filter, segment_or_top
from tillgauge.plans.rules import IMPUTED_COLUMNS, SEGMENT_PREDICATE, clean, with_labels
from tillgauge.sources.tables import PURCHASE_SCHEMA


@pytest.fixture
def raw(table):
    # Synthetic customer data.
    return table(
        PURCHASE_SCHEMA,
        [
            (1, 25, "Female", 30000, 10, "Books", 1, 100.0),
            (2, 35, "Male", 40000, 20, "Toys", 2, 200.0),
            (3, 49, "Female", 50000, 101, "Books", 3, 300.0),
            (4, 50, "Male", 60000, 120, "Food", 4, 400.0),
            (5, 30, "Female", 70000, 100, "Toys", 0, 500.0),
            (6, 40, "Male", 80000, 0, "Food", None, 600.0),
            (7, 45, "Female", 90000, None, "Books", 40, 700.0),
            (8, 0, "Male", 35000, 0, "Toys", 5, 150.0),
            (9, 60, "Female", None, 30, "Food", 6, 250.0),
            (10, 28, "Male", 45000, 40, "Books", 7, 0.0),
        ],
    )


def ids(df):
    return sorted(row.customer_id for row in df.collect())


def test_median_fills_include_zeros_and_invalid_rows(raw):
    assert compute_median_fills(raw, IMPUTED_COLUMNS) == {
        "spending_score": 30,
        "total_purchases": 4,
    }


def test_clean_drops_rows_missing_required_values_and_is_idempotent(raw):
    cleaned_df = clean(raw)
    assert ids(cleaned_df) == [1, 2, 3, 4, 5, 6, 7]
    assert rows(clean(cleaned_df)) == rows(cleaned_df)


def test_segment_bounds_are_exclusive(raw):
    assert ids(segment_filter(clean(raw), SEGMENT_PREDICATE, ["customer_id"])) == [3]


def test_empty_segment_falls_back_to_global_top_k(raw):
    def get_segment_rows(predicate):
        return rows(
            segment_or_top(raw, predicate, ["customer_id"], by="spending_score", k=2)
        )

    assert get_segment_rows("age > 55") == [(9, False)]
    assert get_segment_rows("age > 99") == [(3, True), (4, True)]


def test_threshold_is_exclusive_for_outcome_and_inclusive_for_high_spender(raw):
    labelled = with_labels(clean(raw))
    assert labelled.thresholds == {
        "outcome": {"spending_score": 30},
        "high_spender": {"spending_score": 100, "purchase_amount": 500},
    }
    assert ids(labelled.rows.filter("outcome = 1")) == [3, 4, 5]
    assert ids(labelled.rows.filter("high_spender = 1")) == [5]


def test_box_plot_interpolates_quartiles_unlike_find_quantiles(raw):
    cleaned_df = clean(raw)
    assert find_quantiles(cleaned_df, ["total_purchases"], [0.25, 0.5, 0.75])[
        "total_purchases"
    ].values == (2, 4, 4)
    box_plot = BoxPlot(cleaned_df, "total_purchases")
    assert rows(box_plot.summary()) == [(7, 2.5, 4, 4, 1, 4, 1)]
    assert ids(box_plot.outliers()) == [7]


def test_value_on_iqr_fence_is_not_an_outlier(table):
    box_plot = BoxPlot(table("x int", zip([-2, -1, 2, 2, 3, 4, 4, 7, 8])), "x")
    assert rows(box_plot.outliers()) == [(-2, "low"), (8, "high")]


def test_drop_invalid_keeps_negatives_and_nan(table):
    df = table("id int, x double", [(1, -1.0), (2, NAN), (3, -0.0), (4, None)])
    assert rows(drop_invalid(df, ["x"]).select("id")) == [(1,), (2,)]


def test_impute_median_handles_custom_sentinel_and_all_null_column(table):
    df = table("x int, y int", [(-1, None), (0, None), (5, None), (None, None)])
    assert rows(impute_median(df, ["x", "y"], sentinel=-1)) == [
        (0, None),
        (0, None),
        (0, None),
        (5, None),
    ]
