"""Tests for substring deduplication, against a brute-force reference that tracks every window seen."""

import random

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    split_words,
)
from tillgauge.llm.substring_dedup import remove_repeats


def reference_kept_words(rows, window):
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        words_by_id[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return words_by_id


@pytest.mark.parametrize("window, partitions", [(20, 5), (4, 1), (1, 3)])
def test_deduplication_matches_brute_force(table, window, partitions):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(seed, seed)}\n{passage[: seed * 12]}\t{generate_text(-seed - 99, seed % 3)}"
        for seed in range(1, 40)
    ]
    texts += [generate_text(seed, 300, vocabulary=3) for seed in range(5)] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage.upper(),
    ]
    texts += [
        "la " * 5_000,
        f"{generate_text(50, 25)} x {generate_text(50, 25)}",
        f"{generate_text(51, 60_000)} {passage}",
    ]
    rows = list(zip(random.Random(2).sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += [(-(2**63), passage[40:]), (2**63 - 1, passage)]
    actual = collect_by_id(
        remove_repeats(
            table(DOCS_SCHEMA, rows).repartition(partitions), window, bucket_bytes=5_000
        )
    )
    assert {
        doc_id: split_words(row.kept_text) for doc_id, row in actual.items()
    } == reference_kept_words(rows, window)
    for row in actual.values():
        assert (
            row.n_words
            == len(split_words(row.text))
            == row.n_removed + len(split_words(row.kept_text))
        )
        assert row.n_removed == sum(span.end - span.start for span in row.removed_spans)
        assert row.n_removed or row.kept_text == row.text


def test_handles_whitespace_duplicate_ids_null_ids_and_column_name_collisions(table):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, " x\n\na  b c\ty\n"),
        (2, "short"),
    ]
    docs = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS work", "3 AS n_words"
    )
    actual = (
        remove_repeats(docs, 3).select("kept_text", "n_words", "id", "work").collect()
    )
    assert sorted(actual) == [
        (" x\n\ny\n", 5, 1, 2),
        *[("a b c", 3, 1, 2)] * 3,
        ("short", 1, 1, 2),
    ]


def test_empty_table(table):
    assert remove_repeats(table(DOCS_SCHEMA)).collect() == []
