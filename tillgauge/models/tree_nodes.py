"""JSON-serialisable representation of a fitted decision tree that can be evaluated as a single SQL expression."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import SparkSession

from tillgauge.functions.sql import literal, quoted

# Generated code for larger trees is too long for the JVM to JIT-compile, which slows down the whole stage.
MAX_COMPILED_LEAVES = 32


@dataclass(frozen=True)
class Node:
    """A tree node with per-class training counts and, for internal nodes, a split.

    A row goes left if its ``feature`` is at most ``threshold`` (numeric) or is in ``levels`` (categorical).
    """

    negatives: int
    positives: int
    feature: str | None = None
    threshold: float | None = None
    levels: Sequence[float] | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    @classmethod
    def from_mllib(
        cls, model: DecisionTreeClassificationModel, features: Sequence[str]
    ) -> "Node":
        """Convert an MLlib tree by reading its nodes from the JVM, as the Python API doesn't expose them.

        Arrays are transferred as strings, which takes one Py4J call instead of one per element.
        """
        array_to_string = SparkSession.active()._jvm.java.util.Arrays.toString

        def convert_node(java_node) -> Node:
            negatives, positives = map(
                int, json.loads(array_to_string(java_node.impurityStats().stats()))
            )
            if not java_node.numDescendants():
                return cls(negatives, positives)
            split = java_node.split()
            if split.getClass().getSimpleName() == "ContinuousSplit":
                split_fields = {"threshold": split.threshold()}
            else:
                split_fields = {
                    "levels": json.loads(array_to_string(split.leftCategories()))
                }
            children = {
                "left": convert_node(java_node.leftChild()),
                "right": convert_node(java_node.rightChild()),
            }
            return cls(
                negatives,
                positives,
                features[split.featureIndex()],
                **split_fields,
                **children,
            )

        return convert_node(model._java_obj.rootNode())

    @classmethod
    def from_dict(cls, fields: dict) -> "Node":
        """Rebuild a tree from the output of ``dataclasses.asdict``."""
        return cls(
            **fields
            | {
                side: cls.from_dict(fields[side])
                for side in ("left", "right")
                if fields[side]
            }
        )

    @property
    def probability(self) -> float:
        """The fraction of the node's training rows that belong to class 1."""
        return self.positives / (self.negatives + self.positives)

    @property
    def prediction(self) -> int:
        """The majority class; 0 on a tie."""
        return int(self.positives > self.negatives)

    def leaves(self, path: str = "") -> dict[str, "Node"]:
        """Return the leaves from left to right, keyed by path from the root, such as ``LRL``."""
        return (
            self.left.leaves(path + "L") | self.right.leaves(path + "R")
            if self.left
            else {path: self}
        )

    def nodes(self, path: str = "") -> dict[str, "Node"]:
        """Return all nodes in pre-order, keyed by path from the root."""
        return {path: self} | (
            self.left.nodes(path + "L") | self.right.nodes(path + "R")
            if self.left
            else {}
        )

    def in_units(self, edges: Mapping[str, Sequence[float]]) -> "Node":
        """Convert thresholds from bin indices to original units, using the upper edge of the last bin routed left."""
        if not self.left:
            return self
        threshold = None if self.levels else edges[self.feature][int(self.threshold)]
        return replace(
            self,
            threshold=threshold,
            left=self.left.in_units(edges),
            right=self.right.in_units(edges),
        )

    def _goes_left_sql(self) -> str:
        if not self.levels:
            return f"{quoted(self.feature)} <= {literal(self.threshold)}"
        # A single binary literal with one byte per code keeps query planning time independent of cardinality.
        flags = bytearray(int(max(self.levels)) + 1)
        for level in self.levels:
            flags[int(level)] = 1
        return (
            f"substring(X'{flags.hex()}', int({quoted(self.feature)}) + 1, 1) = X'01'"
        )

    def cut(self, depth: int) -> "Node":
        """Prune the tree to ``depth``. As in MLlib, subtrees whose leaves all predict the same class are collapsed."""
        if self.left and depth:
            pruned = replace(
                self, left=self.left.cut(depth - 1), right=self.right.cut(depth - 1)
            )
            if len({leaf.prediction for leaf in pruned.leaves().values()}) > 1:
                return pruned
        return Node(self.negatives, self.positives)

    def leaf_number_sql(self) -> str:
        """Build a SQL expression for a row's 0-based leaf index, in ``leaves`` order."""
        leaf_indices = count()

        def build_sql(node: Node) -> str:
            if not node.left:
                return str(next(leaf_indices))
            return f"if({node._goes_left_sql()}, {build_sql(node.left)}, {build_sql(node.right)})"

        if len(self.leaves()) <= MAX_COMPILED_LEAVES:
            return build_sql(self)
        # Wrap the expression in a lambda so that Spark interprets it and skips codegen.
        return f"transform(array(0), unused -> {build_sql(self)})[0]"
