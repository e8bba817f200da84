"""Tests for the toxicity classifier chain on held-out texts. The toxic words are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_physical_plan,
    generate_text,
)
from tillgauge.llm.sparse_logistic import Bags, LinearModel
from tillgauge.llm.toxicity import fit_chain, predict_out_of_fold, score_toxicity

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def marks(key):
    insult = int(key % 5 == 0)
    threat = int(key % 7 == 0)
    return key, insult, threat, max(insult, threat)


def document(key):
    _, insult, threat, _ = marks(key)
    return key, " ".join(
        [
            generate_text(key, 40, 300),
            *[f"GRÖB{key % 3}!"] * insult,
            *[f"smite{key % 2}"] * threat,
        ]
    )


@pytest.fixture
def docs(table):
    return table(DOCS_SCHEMA, map(document, range(900)))


def test_classifies_held_out_texts_correctly_in_every_category(table, docs):
    chain = fit_chain(docs, table(LABELS_SCHEMA, map(marks, range(600))), CATEGORIES)
    scored_df = score_toxicity(docs.filter("doc_id >= 600"), chain)
    for doc_id, row in collect_by_id(scored_df).items():
        assert (
            doc_id,
            *[round(row[f"p_{category}"]) for category in CATEGORIES],
        ) == marks(doc_id)
        assert row.rejected == marks(doc_id)[3]
    assert [len(model.input_weights) for model in chain.models] == [0, 1, 2]
    assert chain.models[2].input_weights.min() > 3
    assert "Exchange" not in get_physical_plan(scored_df)


def test_fit_is_independent_of_partitioning_and_batch_size(table, docs, configure):
    labels = table(LABELS_SCHEMA, map(marks, range(600)))
    [baseline_model] = fit_chain(docs, labels, ["toxic"]).models
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    [repartitioned_model] = fit_chain(docs.repartition(5), labels, ["toxic"]).models
    assert np.array_equal(baseline_model.word_weights, repartitioned_model.word_weights)


def test_out_of_fold_predictions_have_no_label_leakage():
    blocks = [Bags.of(pa.array([document(doc_id)[1] for doc_id in range(300)]))]
    inputs = np.zeros((300, 0))
    labels = np.array([marks(doc_id)[1] for doc_id in range(300)], float)
    folds = np.arange(300) % 4
    before = predict_out_of_fold(blocks, inputs, labels, folds)
    after = predict_out_of_fold(
        blocks, inputs, np.where(folds == 0, 1 - labels, labels), folds
    )
    assert np.array_equal(before[folds == 0], after[folds == 0])
    assert not np.allclose(before[folds == 1], after[folds == 1])


def test_predicts_base_rate_when_features_are_uninformative():
    blocks = [Bags.of(pa.array(["same words"] * 1_000))]
    inputs = np.zeros((1_000, 0))
    model = LinearModel.fit(blocks, inputs, (np.arange(1_000) % 4 == 0).astype(float))
    assert model.probabilities(blocks, inputs) == pytest.approx(0.25, abs=0.005)


def test_handles_edge_case_inputs_and_column_name_collisions(table, docs):
    labels = [
        *map(marks, range(300)),
        marks(5),
        (None, 1, 1, 1),
        (301, None, 7, 1),
        (10**9, 1, 1, 1),
        (-1, 0, 0, 0),
    ]
    text_with_toxic_suffix = (
        f"{generate_text(0, 20_000, 300)} {'gröb0 gröb1 gröb2 ' * 400}"
    )
    edge_case_df = table(
        DOCS_SCHEMA,
        [
            *[(-1, text) for text in EDGE_CASE_TEXTS],
            (None, text_with_toxic_suffix),
            (None, text_with_toxic_suffix),
        ],
    )
    chain = fit_chain(
        docs.union(edge_case_df), table(LABELS_SCHEMA, labels), CATEGORIES
    )
    actual = score_toxicity(
        edge_case_df.selectExpr("*", "1 AS work", "2 AS rejected"),
        chain,
        reject=["toxic"],
    ).collect()
    assert [(row.rejected, row.work) for row in actual] == [(False, 1)] * len(
        EDGE_CASE_TEXTS
    ) + [(True, 1)] * 2
    assert [row.p_toxic for row in actual[:3]] == [0, 0, 0]


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_entries": 45}])
def test_training_sample_respects_size_limits(table, docs, bound):
    chain = fit_chain(
        docs, table(LABELS_SCHEMA, map(marks, range(600))), CATEGORIES, **bound
    )
    assert all(np.isinf(model.intercept) for model in chain.models)


def test_empty_tables(table, docs):
    chain = fit_chain(table(DOCS_SCHEMA), table(LABELS_SCHEMA), CATEGORIES)
    assert score_toxicity(docs, chain).filter("rejected OR p_toxic <> 0").count() == 0
    assert score_toxicity(table(DOCS_SCHEMA), chain).collect() == []
