"""Test ROC AUC, threshold sweeps and confusion matrices against reference calculations."""

import sys
from functools import partial

import numpy as np
import pytest

from tests.support import pairwise_auc, rows
from tillgauge.operators.evaluation import confusion_dense, regression_metrics
from tillgauge.operators.roc import roc_auc, roc_auc_approx, threshold_sweep


@pytest.fixture
def models(table):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 3000)
    signal = labels + rng.normal(size=3000)
    scores_by_model = {
        "any sign": signal,
        "crowded at one": 1 - np.exp(-signal - 25),
        "neighbouring doubles": 1 + np.round(signal * 300) * sys.float_info.epsilon,
        "huge range": np.exp(signal * 100),
        "three values": np.sign(np.round(signal)),
        "worse than chance": -signal,
        "constant": signal * 0,
    }
    records = [
        (name, *pair)
        for name, scores in scores_by_model.items()
        for pair in zip(labels.tolist(), scores.tolist())
    ]
    expected = {
        name: (labels.sum(), 3000 - labels.sum(), pairwise_auc(labels, scores))
        for name, scores in scores_by_model.items()
    }
    return table("model string, label int, probability double", records), expected


@pytest.mark.parametrize(
    ("area", "error"),
    [
        (roc_auc, 1e-12),
        (partial(roc_auc, most_rows=3000), 1e-12),
        (roc_auc_approx, 0.0014),
    ],
)
def test_auc_matches_pairwise_definition(models, area, error):
    df, expected = models
    actual = {
        name: tuple(metrics)
        for name, *metrics in area(df, "label", by=["model"]).collect()
    }
    assert actual == {
        name: pytest.approx(metrics, abs=error) for name, metrics in expected.items()
    }
    assert actual["constant"][2] == 0.5


def test_approx_auc_stays_within_tolerance_when_sketches_are_compressed_and_merged(
    spark,
):
    labels_df = spark.range(400_000, numPartitions=6).selectExpr(
        "int(id % 50 = 0) AS label"
    )
    df = labels_df.selectExpr("label", "exp(8 * randn(1) + 6 * label) AS s")
    exact = roc_auc(df, "label", "s").first()
    estimate = roc_auc_approx(df, "label", "s").first()
    assert tuple(estimate) == pytest.approx(tuple(exact), abs=0.0014)


def test_auc_counts_ties_as_half(table):
    df = table(
        "label int, probability double",
        [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.6), (1, 0.8), (1, 0.9)],
    )
    assert rows(roc_auc(df, "label")) == [(3, 3, 7.5 / 9)]


def test_threshold_sweep_counts_only_scores_strictly_above_threshold(table):
    thresholds = np.arange(101) / 100
    scores = np.concatenate(
        [thresholds, np.nextafter(thresholds, 2), np.nextafter(thresholds, -1)]
    )
    sweep_df = threshold_sweep(
        table(
            "label int, probability double", [(1, score) for score in scores.tolist()]
        ),
        "label",
    )
    assert [row[1] for row in rows(sweep_df)] == [
        (scores > threshold).sum() for threshold in thresholds
    ]


def test_confusion_matrix_is_square_over_label_and_prediction_classes(table):
    df = table("label string, prediction string", [("a", "b"), ("a", "b"), ("c", None)])
    assert rows(confusion_dense(df, "label")) == [
        ("a", "a", 0),
        ("a", "b", 2),
        ("b", "a", 0),
        ("b", "b", 0),
    ]


def test_r_squared_can_be_negative(table):
    df = table("label int, prediction int", [(1, 3), (3, 1), (None, 2)])
    assert rows(regression_metrics(df, "label")) == [(2, 2.0, -3.0)]
