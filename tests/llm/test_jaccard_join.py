"""Test Bayesian candidate pruning and the similarity join against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    lower_ascii,
    generate_text,
    split_words,
)
from tillgauge.llm import jaccard_join
from tillgauge.llm.jaccard_join import drop_near_duplicates, assign_similarity_classes
from tillgauge.llm.minhash import MinHashConfig


def shingles(text):
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def jaccard(left, right):
    return len(left & right) / max(len(left | right), 1)


def exact_similar_pairs(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if shingle_sets[a] & shingle_sets[b]
        and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert MinHashConfig().posterior(22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-5
    )


def test_signatures_estimate_similarity_and_pruning_drops_only_dissimilar_pairs():
    config = MinHashConfig()
    originals = [generate_text(seed, 204, 10**6).split() for seed in range(300)]
    texts = [
        " ".join(words[:length]) for length in (204, 164, 84) for words in originals
    ]
    signatures = config.signatures(*config.shingles(pa.array(texts)))
    indices = np.arange(300)
    match_rates = (signatures[:300] == signatures[300:600]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.8 * 0.2 / config.n_values) ** 0.5, rel=0.2
    )
    assert len(config.prune(signatures, indices, indices + 300)[0]) == 300
    assert len(config.prune(signatures, indices, indices + 600)[0]) == 0


def test_rejects_bands_too_wide_for_threshold():
    with pytest.raises(ValueError, match="bands"):
        MinHashConfig(threshold=0.5)


@pytest.mark.parametrize("part_texts", [2048, 16])
def test_classes_and_degrees_match_brute_force(table, configure, part_texts):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    rng = random.Random(5)
    source_words = generate_text(1, 400).split()
    texts = [
        apply_random_edits(generate_text(0, 150), rng.randrange(4), rng)
        for _ in range(90)
    ]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        apply_random_edits(generate_text(seed, 80), n_edits, rng)
        for seed in range(10, 40)
        for n_edits in (0, seed % 4)
    ]
    texts += [
        generate_text(2, 104),
        generate_text(2, 84),
        generate_text(3, 104),
        generate_text(3, 83),
    ]
    texts += ["Two  Words", "two words", "a b " * 9, "a b " * 90]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(4, 30_000),
        generate_text(4, 29_000),
        generate_text(4, 20_000) + " " + generate_text(5, 10_000),
    ]
    rng.shuffle(texts)
    actual = collect_by_id(
        assign_similarity_classes(
            table(DOCS_SCHEMA, enumerate(texts)), part_texts=part_texts
        )
    )
    edges = exact_similar_pairs(texts)
    degrees = Counter(node for edge in edges for node in edge)
    assert {doc_id: row.n_links for doc_id, row in actual.items()} == {
        doc_id: degrees[doc_id] for doc_id in actual
    }
    assert {
        doc_id: row.class_id for doc_id, row in actual.items()
    } == reference_components(actual, edges)


def test_large_cluster_dedup_keeps_one_document_per_class(table):
    rng = random.Random(6)
    source_words = generate_text(1, 300).split()
    # A dense cluster with outliers, two groups that share LSH buckets but fall below the threshold, and a chain.
    texts = [
        apply_random_edits(generate_text(0, 150), rng.choice([1, 1, 1, 2, 3, 4]), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(f"{generate_text(2, 160)} {generate_text(seed, 40)}", 1, rng)
        for seed in (3, 4)
        for _ in range(40)
    ]
    texts += [" ".join(source_words[start : start + 150]) for start in range(0, 150, 2)]
    texts += [
        generate_text(0, 150),
        generate_text(5, 50),
        generate_text(5, 51),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    deduplicated = collect_by_id(
        drop_near_duplicates(table(DOCS_SCHEMA, enumerate(texts)), part_texts=3)
    )
    assert set(deduplicated) == set(
        reference_components(range(len(texts)), exact_similar_pairs(texts)).values()
    )


def test_large_cluster_dedup_shuffles_bounded_signatures_per_document(
    table, monkeypatch
):
    shuffle_counts = []
    original_survivors = jaccard_join._survivors

    def survivors_spy(tiled_df, config):
        shuffle_counts.append(tiled_df.count())
        return original_survivors(tiled_df, config)

    monkeypatch.setattr(jaccard_join, "_survivors", survivors_spy)
    texts = [f"{generate_text(0, 100)} visitor{i}" for i in range(1_000)]
    assert list(
        collect_by_id(
            drop_near_duplicates(table(DOCS_SCHEMA, enumerate(texts)), part_texts=20)
        )
    ) == [0]
    assert sum(shuffle_counts) <= 3 * MinHashConfig().bands * len(texts)


def test_handles_duplicate_rows_null_keys_and_column_collisions(table):
    rows = [
        (2, generate_text(0, 50)),
        (2, generate_text(0, 50)),
        (None, generate_text(0, 51)),
        (2, generate_text(1, 9)),
        (None, "alone"),
        (5, None),
    ]
    docs_df = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS node", "2 AS work", "3 AS n_links", "4 AS row"
    )
    actual = (
        assign_similarity_classes(docs_df)
        .select("doc_id", "class_id", "n_links", "node", "work")
        .collect()
    )
    expected = [
        (2, 2, 2),
        (2, 2, 2),
        (None, 2, 2),
        (2, 2, 0),
        (None, None, 0),
        (5, 5, 0),
    ]
    assert Counter(map(tuple, actual)) == Counter((*row, 1, 2) for row in expected)
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        (*row, 1, 2, 3, 4) for row in [rows[0], *rows[3:]]
    )


def test_dedup_keeps_smallest_id_per_class(table):
    rows = [
        (3, generate_text(0, 50)),
        (2, generate_text(0, 51)),
        (None, generate_text(0, 50)),
        (4, generate_text(1, 50)),
        (5, None),
        (6, None),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(table(DOCS_SCHEMA, rows)).collect()
    ) == [2, 4, 5, 6]


def test_empty_table(table):
    assert assign_similarity_classes(table(DOCS_SCHEMA)).collect() == []
