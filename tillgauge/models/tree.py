"""Binary decision tree classifier using Gini impurity, with support for unordered categorical features.

The tree is trained with MLlib and scored as a nested SQL expression, so inference needs no feature vectors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from math import inf, isqrt, nextafter

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillgauge.functions import sql
from tillgauge.functions.columns import all_finite, column
from tillgauge.functions.sql import literal, quoted
from tillgauge.models.training import (
    repartition_for_training,
    training_examples,
    with_prediction,
)
from tillgauge.models.tree_nodes import Node
from tillgauge.operators.encoding import CategoryCodes
from tillgauge.operators.features import FeatureEncoder
from tillgauge.operators.quantiles import find_quantiles
from tillgauge.operators.splits import SEED
from tillgauge.parallel import run_concurrently
from tillgauge.reports import Report
from tillgauge.storage import cached, small_table

MAX_DEPTH = 5

# Number of training quantiles used as split candidates per numeric feature, each accurate to half a quantile step.
N_THRESHOLDS = 32

# MLlib squares the bin count as a 32-bit integer, so larger values overflow.
MAX_SQUARED_BINS = isqrt(2**31 - 1)

# Floating-point error can produce a spurious information gain of this magnitude.
MIN_GAIN = 1e-14


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted tree with its feature encoder and importances. ``root`` is None if the training set was empty."""

    encoder: FeatureEncoder
    root: Node | None
    importances: Mapping[str, float]

    def with_leaf(self, df: DataFrame, known_only: bool = False) -> DataFrame:
        """Add a ``leaf`` column with each row's leaf index, or null for invalid rows.

        An unseen category goes right at every split on that feature. With ``known_only``, it gets a null leaf instead.
        """
        leaf_index = expr(self.root.leaf_number_sql() if self.root else "int(NULL)")
        is_valid = (
            all_finite(*self.encoder.inputs) if known_only else self.encoder.is_usable()
        )
        return self.encoder.encode(df).select(
            *map(quoted, df.columns), when(is_valid, leaf_index).alias("leaf")
        )

    def count_by_leaf(self, df: DataFrame, label: str) -> dict[tuple[str, int], int]:
        """Count valid rows by leaf path and class label."""
        paths = list(self.root.leaves())
        counts = self.with_leaf(df).groupBy("leaf", column(label)).count().collect()
        return {
            (paths[leaf], int(actual)): n
            for leaf, actual, n in counts
            if leaf is not None
        }

    def score(self, df: DataFrame, known_only: bool = False) -> DataFrame:
        """Add ``raw_score, probability, prediction`` columns.

        ``probability`` is the fraction of positive training rows in the assigned leaf, and
        ``raw_score`` is their count. Both are null for rows with no leaf.
        """
        leaves = self.root.leaves().values() if self.root else ()
        rows = [(literal(leaf.positives), literal(leaf.probability)) for leaf in leaves]
        scores = sql.records("raw_score double, probability double", rows)
        scored_df = self.with_leaf(df, known_only).selectExpr(
            "*", f"get({scores}, leaf) AS _scores"
        )
        return with_prediction(
            scored_df.selectExpr(*map(quoted, df.columns), "_scores.*")
        )

    def save(self, report: Report) -> None:
        """Save the tree with its feature layout and category codes."""
        self.encoder.save(report)
        report.note(
            "tree",
            {"importances": self.importances, "root": self.root and asdict(self.root)},
        )

    @classmethod
    def load(cls, report: Report) -> "TreeClassifier":
        """Load a tree written by ``save``."""
        saved = report.figures("tree")
        return cls(
            FeatureEncoder.load(report),
            saved["root"] and Node.from_dict(saved["root"]),
            saved["importances"],
        )


def _with_ml_metadata(examples_df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Attach MLlib metadata that marks the label as binary and identifies the categorical features."""
    numeric = [{"idx": index} for index in range(len(encoder.numeric))]
    nominal = [
        {"idx": index, "num_vals": n}
        for index, n in enumerate(encoder.codes.sizes.values(), len(numeric))
    ]
    attrs = {
        attr_type: entries
        for attr_type, entries in (("numeric", numeric), ("nominal", nominal))
        if entries
    }
    features_metadata = {"ml_attr": {"attrs": attrs, "num_attrs": len(encoder.names)}}
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return examples_df.withMetadata("features", features_metadata).withMetadata(
        "label", label_metadata
    )


def _bucketize(df: DataFrame, bin_edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``bin_edges`` with its bin index: the number of edges strictly below the value."""
    if not bin_edges:
        return df
    # Bucketizer intervals are left-closed but our bins are right-closed, so place each split just above its edge.
    splits = [
        sorted({-inf, *(nextafter(edge, inf) for edge in edges), inf})
        for edges in bin_edges.values()
    ]
    value_cols, bin_cols = (
        [f"_{prefix}_{index}" for index in range(len(bin_edges))]
        for prefix in ("value", "bin")
    )
    renamed_df = df.withColumnsRenamed(dict(zip(bin_edges, value_cols)))
    bucketed_df = Bucketizer(
        splitsArray=splits, inputCols=value_cols, outputCols=bin_cols
    ).transform(renamed_df)
    return bucketed_df.drop(*value_cols).withColumnsRenamed(
        dict(zip(bin_cols, bin_edges))
    )


def _required_max_bins(n: int, codes: CategoryCodes) -> int:
    """Return a ``maxBins`` that covers every threshold and category and makes MLlib find splits on all ``n`` rows.

    MLlib samples ``maxBins**2`` rows. With a partial sample, finding a sparse bin would depend on the partitioning.
    """
    return max(
        N_THRESHOLDS + 1, min(isqrt(n) + 1, MAX_SQUARED_BINS), *codes.sizes.values()
    )


def fit_tree(
    train: DataFrame,
    label: str,
    encoder: FeatureEncoder,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> TreeClassifier:
    """Fit a decision tree on the valid rows, using the encoder's features and refitting category codes on those rows.

    Categories are never merged, regardless of cardinality. Numeric features are quantile-binned before being
    passed to MLlib, so the thresholds are independent of category cardinality and file layout.
    """
    valid_df = train.filter(encoder.is_usable() & all_finite(label))
    probabilities = [step / N_THRESHOLDS for step in range(N_THRESHOLDS)]
    with cached(
        repartition_for_training(valid_df.select(*map(quoted, [label, *encoder.names])))
    ) as cached_df:
        quantiles, codes = run_concurrently(
            train.sparkSession,
            lambda: find_quantiles(
                cached_df, encoder.numeric, probabilities, rank_error=0.5 / N_THRESHOLDS
            ),
            lambda: CategoryCodes.fit(cached_df, encoder.categorical),
        )
        encoder = replace(encoder, codes=codes)
        bin_edges = {
            name: sorted(set(result.values))
            for name, result in quantiles.items()
            if result.n
        }
        encoded_df = encoder.encode(_bucketize(cached_df, bin_edges))
        with training_examples(
            encoded_df, label, encoder.inputs, is_spread=codes.is_small
        ) as (examples_df, n):
            if not n:
                return TreeClassifier(encoder, None, dict.fromkeys(encoder.names, 0.0))
            max_bins = _required_max_bins(n, codes)
            estimator = DecisionTreeClassifier(
                maxDepth=max_depth, maxBins=max_bins, minInfoGain=MIN_GAIN, seed=seed
            )
            model = estimator.fit(_with_ml_metadata(examples_df, encoder))
    importances = dict(zip(encoder.names, model.featureImportances.toArray().tolist()))
    return TreeClassifier(
        encoder, Node.from_mllib(model, encoder.inputs).in_units(bin_edges), importances
    )


def tree_predict(
    train: DataFrame,
    test: DataFrame,
    label: str,
    encoder: FeatureEncoder,
    max_depth: int = MAX_DEPTH,
) -> tuple[TreeClassifier, DataFrame]:
    """Fit on ``train`` and return the tree with the scored valid rows of ``test``."""
    tree = fit_tree(train, label, encoder, max_depth)
    return tree, tree.score(test.filter(encoder.is_usable()))


def tree_importances(spark: SparkSession, tree: TreeClassifier) -> DataFrame:
    """Return ``feature, importance, importance_rank``, sorted by descending importance, then by name.

    A feature's importance is its fraction of the total row-weighted decrease in Gini impurity.
    All importances are 0 if the tree has no splits.
    """
    ranked = sorted(tree.importances.items(), key=lambda row: (-row[1], row[0]))
    rows = [(*row, rank) for rank, row in enumerate(ranked, 1)]
    return small_table(
        spark, "feature string, importance double, importance_rank int", rows
    )


def tree_rules(tree: TreeClassifier, test: DataFrame, label: str) -> DataFrame:
    """Return one row per node with its split rule and train/test counts, or no rows if the tree has no root.

    The root has ``node_id`` 1, and node k has children 2k and 2k + 1. A row goes to 2k if its ``feature`` is
    at most ``threshold`` or is in ``left_values``. The remaining columns are ``n_train, train_positive, n_test,
    test_positive`` and ``probability``, the fraction of the node's training rows that are positive.
    """
    nodes, test_counts = (
        (tree.root.nodes(), tree.count_by_leaf(test, label)) if tree.root else ({}, {})
    )
    names = dict(zip(tree.encoder.inputs, tree.encoder.names))

    def build_row(path: str, node: Node) -> tuple:
        node_id = int("1" + path.replace("L", "0").replace("R", "1"), 2)
        subtree_counts = [
            (actual, n)
            for (leaf_path, actual), n in test_counts.items()
            if leaf_path.startswith(path)
        ]
        train_stats = node.negatives + node.positives, node.positives
        test_stats = sum(n for _, n in subtree_counts), sum(
            actual * n for actual, n in subtree_counts
        )
        return (
            node_id,
            names.get(node.feature),
            node.threshold,
            node.levels,
            *train_stats,
            *test_stats,
            node.probability,
        )

    rules_df = small_table(
        test.sparkSession,
        "node_id int, feature string, threshold double, left_values array<double>, "
        "n_train bigint, train_positive bigint, n_test bigint, test_positive bigint, probability double",
        [build_row(path, node) for path, node in nodes.items()],
    )
    if not tree.encoder.categorical:
        return rules_df.withColumn(
            "left_values", col("left_values").cast("array<string>")
        )
    left_codes_df = rules_df.selectExpr(
        "node_id", "feature AS column_name", "explode(left_values) AS code"
    )
    by_node = left_codes_df.join(
        tree.encoder.codes.to_table(), ["column_name", "code"]
    ).groupBy("node_id")
    decoded_df = rules_df.join(
        by_node.agg(expr("sort_array(collect_list(string(value))) AS texts")),
        "node_id",
        "left",
    )
    return decoded_df.withColumn("left_values", col("texts")).drop("texts")
