"""Toxicity scoring with a classifier chain (Read et al., 2011): a linear model per category, fed earlier predictions.

At inference time the earlier models predict on unseen text, so later models are trained on their out-of-fold
probabilities. Training on in-sample probabilities would give those inputs too much weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    first,
    lit,
    lower,
    size,
    when,
    xxhash64,
)

from tillgauge.llm.arrays import to_list_array, records
from tillgauge.llm.frames import column, unique_column_name, text_or_empty
from tillgauge.llm.sparse_logistic import Bags, LinearModel
from tillgauge.llm.tasks import map_text_chunks
from tillgauge.storage import checkpoint

MAX_EXAMPLES = 20_000
MAX_ENTRIES = 6_000_000
EXAMPLES_PER_BLOCK = 2_000


def _lowercase_text(text_col: str) -> Column:
    return lower(text_or_empty(text_col))


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in evaluation order."""

    categories: Sequence[str]
    models: Sequence[LinearModel]

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        predictions = np.zeros((len(bags.sizes), 0))
        for model in self.models:
            predictions = np.column_stack(
                (predictions, model.probabilities([bags], predictions))
            )
        return predictions


def predict_out_of_fold(
    blocks: Sequence[Bags], inputs: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with its fold held out from both feature selection and training."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = LinearModel.fit(blocks, inputs, np.where(held_out, np.nan, labels))
        probabilities[held_out] = model.probabilities(blocks, inputs)[held_out]
    return probabilities


def _examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str,
    text_col: str,
    max_examples: int,
) -> DataFrame:
    """Return a bounded sample of distinct labelled texts as ``draw, labels, features, values``; ``draw`` is the text hash."""

    def featurise(texts: pa.Array) -> pa.StructArray:
        bags = Bags.of(texts)
        return records(
            features=to_list_array(bags.sizes, bags.features),
            values=to_list_array(bags.sizes, bags.values),
        )

    def merge_labels(label_cols: Sequence[Column]) -> Column:
        return F.array(
            *[F.max(when(label.isin(0, 1), label)) for label in label_cols]
        ).alias("labels")

    texts = docs.select(column(key).alias("id"), text_or_empty(text_col).alias("text"))
    label_cols = [column(category).try_cast("double") for category in categories]
    labelled = (
        labels.groupBy(column(key).alias("id"))
        .agg(merge_labels(label_cols))
        .filter("array_max(labels) IS NOT NULL")
    )
    sampled = (
        labelled.join(texts, "id", "semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    featurised = texts.join(broadcast(sampled), "id").select(
        xxhash64("text").alias("draw"),
        "labels",
        map_text_chunks(
            featurise,
            "features array<int>, values array<float>",
            _lowercase_text("text"),
        ).alias("bag"),
    )
    merged_labels = merge_labels(
        [col("labels")[index] for index in range(len(categories))]
    )
    return (
        featurised.groupBy("draw")
        .agg(merged_labels, first("bag").alias("bag"))
        .select("draw", "labels", "bag.*")
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str = "doc_id",
    text_col: str = "text",
    n_folds: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ClassifierChain:
    """Train a classifier chain from ``labels``, which has the key column and a 0/1 column for each category.

    Spark samples by hash and featurises the sample, and the models are fitted on the driver. The sample has at
    most ``max_examples`` labelled texts and ``max_entries`` sparse feature entries in total, at 8 bytes each.

    A label that is null or not 0/1 excludes the text from training for that category only. Labels with a null
    key or no matching document are ignored. Duplicate texts become one example to prevent leakage across folds,
    and conflicting labels resolve to 1. A category with no positive examples has probability 0 for every text.
    """
    if not categories or n_folds < 2:
        raise ValueError("A chain needs at least one category and two folds.")
    examples = checkpoint(
        _examples(docs, labels, categories, key, text_col, max_examples)
    )
    sizes = (
        examples.select("draw", size("features").alias("size"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    text_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_entries
    ]
    sample = (
        examples.filter(
            col("draw") <= int(text_hashes[-1]) if len(text_hashes) else lit(False)
        )
        .orderBy("draw")
        .toArrow()
    )

    blocks = []
    # Use fixed-size blocks instead of the incoming batch boundaries, so that floating-point sums are reproducible.
    for start in range(0, len(sample), EXAMPLES_PER_BLOCK):
        [batch] = sample.slice(start, EXAMPLES_PER_BLOCK).combine_chunks().to_batches()
        arrays = (
            batch["features"].value_lengths(),
            batch["features"].flatten(),
            batch["values"].flatten(),
        )
        blocks.append(Bags(*[array.to_numpy() for array in arrays]))
    targets = (
        sample["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    inputs = np.zeros((len(sample), 0))
    folds = sample["draw"].to_numpy() % n_folds
    models = []
    for target in targets.T:
        models.append(LinearModel.fit(blocks, inputs, target))
        if len(models) < len(categories):
            inputs = np.column_stack(
                (inputs, predict_out_of_fold(blocks, inputs, target, folds))
            )
    return ClassifierChain(tuple(categories), models)


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score each row's full text, adding ``p_<category>`` for each category in the chain and a ``rejected`` flag.

    A row is rejected if any category in ``reject`` (default: all) reaches the threshold. A text that is null or
    has no words scores 0 in every category. No shuffle is needed, and duplicate rows get identical scores.
    """

    def score(texts: pa.Array) -> pa.StructArray:
        bags = Bags.of(texts)
        probabilities = chain.probabilities(bags) * (bags.sizes > 0)[:, None]
        return records(
            scores=to_list_array(
                np.full(len(texts), len(chain.models)), probabilities.ravel()
            )
        )

    temp_col = unique_column_name(docs)
    scored = docs.withColumn(
        temp_col,
        map_text_chunks(score, "scores array<double>", _lowercase_text(text_col))[
            "scores"
        ],
    )
    score_cols = {
        f"p_{category}": col(temp_col)[index]
        for index, category in enumerate(chain.categories)
    }
    max_score = array_max(
        F.array(
            *[score_cols[f"p_{category}"] for category in reject or chain.categories]
        )
    )
    return scored.withColumns({**score_cols, "rejected": max_score >= threshold}).drop(
        temp_col
    )
