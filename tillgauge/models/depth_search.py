"""Tune decision tree depth on a holdout set with a single fit and a single scan.

Trees are grown greedily, so any shallower tree is a truncation of the deepest one. One scan counts
the test rows per leaf and class in the deepest tree, and each shallower tree is evaluated by
aggregating those counts.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillgauge.functions.columns import all_not_null
from tillgauge.models.tree import fit_tree
from tillgauge.models.tree_nodes import Node
from tillgauge.operators.features import FeatureEncoder
from tillgauge.storage import small_table

# Limits the tree to 4,096 leaves, which bounds the number of counts collected to the driver.
DEPTH_LIMIT = 12

# Test row counts keyed by (leaf path, class label).
LeafCounts = Mapping[tuple[str, int], int]


class _Trial(NamedTuple):
    max_depth: int
    n_train: int
    n_test: int
    n_leaves: int
    train_accuracy: float | None
    test_accuracy: float | None
    test_auc: float | None


def _compute_auc(counts_by_score: Mapping[float, Counter]) -> float | None:
    u_statistic, cumulative = 0.0, Counter()
    for score in sorted(counts_by_score):
        class_counts = counts_by_score[score]
        u_statistic += class_counts[1] * (cumulative[0] + class_counts[0] / 2)
        cumulative += class_counts
    return (
        u_statistic / (cumulative[0] * cumulative[1])
        if cumulative[0] and cumulative[1]
        else None
    )


def _evaluate_depth(root: Node, depth: int, test_counts: LeafCounts) -> _Trial:
    leaves = root.cut(depth).leaves()
    counts_by_score = defaultdict(Counter)
    test_correct = 0
    for (path, actual), n in test_counts.items():
        leaf = next(
            leaves[path[:length]]
            for length in range(depth + 1)
            if path[:length] in leaves
        )
        counts_by_score[leaf.probability][actual] += n
        test_correct += n * (actual == leaf.prediction)
    n_train = root.negatives + root.positives
    n_test = sum(test_counts.values())
    train_correct = sum(max(leaf.negatives, leaf.positives) for leaf in leaves.values())
    test_acc = test_correct / n_test if n_test else None
    return _Trial(
        depth,
        n_train,
        n_test,
        len(leaves),
        train_correct / n_train,
        test_acc,
        _compute_auc(counts_by_score),
    )


def search_depth(
    train: DataFrame,
    test: DataFrame,
    label: str,
    encoder: FeatureEncoder,
    max_depth: int,
) -> DataFrame:
    """Evaluate trees of depth 1 through ``max_depth``.

    Returns ``max_depth, n_train, n_test, n_leaves, train_accuracy, test_accuracy, test_auc`` and
    ``is_best``, which flags the highest test ROC AUC. Ties go to the shallowest tree.
    """
    if not 1 <= max_depth <= DEPTH_LIMIT:
        raise ValueError(
            f"The depth must lie between 1 and {DEPTH_LIMIT}, not {max_depth}"
        )
    tree = fit_tree(train, label, encoder, max_depth)
    depths = range(1, max_depth + 1)
    test = test.filter(encoder.is_usable() & all_not_null(label))
    if tree.root:
        test_counts = tree.count_by_leaf(test, label)
        trials = [_evaluate_depth(tree.root, depth, test_counts) for depth in depths]
    else:
        n_test = test.count()
        trials = [_Trial(depth, 0, n_test, 0, None, None, None) for depth in depths]
    best = max(
        (trial for trial in trials if trial.test_auc is not None),
        key=lambda t: t.test_auc,
        default=None,
    )
    return small_table(
        train.sparkSession,
        "max_depth int, n_train bigint, n_test bigint, n_leaves int, "
        "train_accuracy double, test_accuracy double, test_auc double, is_best boolean",
        [(*trial, trial is best) for trial in trials],
    )
