"""Test Wu-Manber search and the benchmark overlap report against brute-force matching."""

import re

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    get_physical_plan,
    generate_text,
)
from tillgauge.llm.decontamination import PART_BYTES, find_contamination
from tillgauge.llm.wu_manber import Matcher

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_overlaps(texts, items):
    """Yield the word count, matched word positions and matching benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [
            range(start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        matches = [
            (span, item_ids)
            for span in spans
            if (item_ids := ngram_index.get(tuple(words[span.start : span.stop])))
        ]
        matched_ids = sorted(
            {
                str(item_id)
                for _, item_ids in matches
                for item_id in item_ids
                if item_id is not None
            }
        )
        yield len(words), sorted(
            {pos for span, _ in matches for pos in span}
        ), matched_ids


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_matcher_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 2, 3_000)
    patterns = np.unique(rng.integers(0, 2, (9, length)), axis=0)
    matches = sorted(
        pair for batch in Matcher.build(patterns).find(symbols) for pair in zip(*batch)
    )
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    assert matches == list(
        map(tuple, np.argwhere((windows[:, None] == patterns).all(axis=2)))
    )


def test_shift_table_skips_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = Matcher.build(rng.integers(0, 999, (500, 10)))
    assert matcher.shifts.mean() > 7.5
    assert len(matcher.stops(rng.integers(0, 999, 100_000))) < 200


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 12_000])
def test_overlap_matches_brute_force(table, part_bytes):
    items = [(item_id, generate_text(item_id, 3 * item_id)) for item_id in range(1, 16)]
    items += [
        (9, generate_text(9, 27)),
        (100, generate_text(9, 12)),
        (None, generate_text(77, 10)),
        (20, None),
        (21, "?!"),
        (22, "É😀"),
    ]
    texts = [
        f"{generate_text(-item_id - 200, 20)}, {text.upper().replace(' ', ' - ')}. end"
        for item_id, text in items[:15]
    ]
    texts += [
        generate_text(12, 9),
        generate_text(12, 10),
        generate_text(77, 30),
        "é😀 É😀",
        *EDGE_CASE_TEXTS,
        f"{generate_text(99, 40_000)} {generate_text(5, 15)}",
    ]
    texts += generate_text(4, 12).split(" ", 4)[:4] + [
        generate_text(4, 12).split(" ", 4)[4]
    ]
    docs_df = table(DOCS_SCHEMA, enumerate(texts)).coalesce(1)
    actual = collect_by_id(
        find_contamination(docs_df, table(ITEMS_SCHEMA, items), part_bytes=part_bytes)
    )
    for doc_id, (n_words, positions, matched_ids) in enumerate(
        reference_overlaps(texts, items)
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(positions),
            matched_ids,
            bool(positions),
        )
        assert [pos for span in row.hit_spans for pos in range(*span)] == positions


def test_handles_duplicate_rows_and_column_collisions_without_shuffle(table):
    docs_df = table(DOCS_SCHEMA, [(None, "a b"), (1, "a b"), (1, "a b")]).selectExpr(
        "*", "1 AS work", "2 AS other", "3 AS n_hit"
    )
    result_df = find_contamination(docs_df, table(ITEMS_SCHEMA, [(7, "B")]))
    assert (
        result_df.select("work", "other", "n_hit", "item_ids").collect()
        == [(1, 2, 1, ["7"])] * 3
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_tables(table):
    assert (
        find_contamination(
            table(DOCS_SCHEMA), table(ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert find_contamination(
        table(DOCS_SCHEMA, [(1, "a")]), table(ITEMS_SCHEMA)
    ).collect() == [(1, "a", 1, 0, [], [], False)]
