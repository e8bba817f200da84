"""Test PII detection against Python regexes, and identifier bootstrapping on known context patterns.

All addresses, numbers and handles in this module are synthetic.
"""

import random
import re

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
)
from tillgauge.llm.pii import bootstrap_identifiers, find_mentions, find_pii, redact_pii
from tillgauge.storage import checkpoint


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def format_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_bootstrap_corpus():
    """Build a corpus where emails seed the "write to" pattern, its handles seed "ping", and "ping" matches one more."""
    texts = [f"Please write to user{i}@mail.example soon." for i in range(60)]
    texts += [
        f"You may {verb} handle_{i} today."
        for i in range(12)
        for verb in ("write to", "ping")
    ]
    texts += ["Or ping zed_77x now.", "Seen with zed_77x yesterday."]
    return (
        texts
        + [f"Spare part PN-{i:05d} is sold out." for i in range(30)]
        + ["Spare part a@b.example is."]
    )


def test_detected_spans_match_reference_regexes(table):
    rng = random.Random(4)
    fragments = [
        "a@b.co",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) 010-9999",
        "10.0.0.255",
        "256",
        "007",
        "😀",
        "é",
    ]
    fragments += [
        "x",
        "_",
        "\n",
        "4111 1111 1111 1111",
        "4111111111111112",
        "1.2",
        "(",
        "%",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS[:-1]
    texts += [
        "a@b.co+c@d.org",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
    ]
    result_df = find_pii(table(DOCS_SCHEMA, enumerate(texts)), iterations=1)
    actual = {
        doc_id: [span[:3] for span in spans if span.kind != "identifier"]
        for doc_id, _, spans in result_df.collect()
    }
    assert actual == dict(enumerate(map(format_spans, texts)))
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_FORMATS
    )
    assert_native_plan(result_df)


def test_long_repetitive_inputs_do_not_overflow_or_hang(table):
    texts = [
        "1" * 200_000,
        "1 " * 100_000 + "1a",
        "a" * 200_000 + "@",
        "a." * 100_000 + "1",
        "a@b" + ".c" * 100_000,
    ]
    texts.append("x 10.0.0.1 " * 10_000)
    actual = collect_by_id(find_pii(table(DOCS_SCHEMA, enumerate(texts)), iterations=1))
    assert [len(actual[doc_id].pii_spans) for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        0,
        1,
        10_000,
    ]


def test_confidence_propagates_one_pattern_per_iteration(table):
    mentions_df = checkpoint(
        find_mentions(table(DOCS_SCHEMA, enumerate(make_bootstrap_corpus() * 2)))
    )
    first_iter, second_iter = (
        dict(
            bootstrap_identifiers(mentions_df, iterations=n)
            .filter("confidence < 1")
            .collect()
        )
        for n in (1, 2)
    )
    assert first_iter == pytest.approx({f"handle_{i}": 60 / 73 for i in range(12)})
    assert set(second_iter) == {*first_iter, "zed_77x"}
    assert second_iter["zed_77x"] == pytest.approx(12 * 60 / 73 / 14)
    seeds_df = table("value string", [(f"PN-{i:05d}",) for i in range(25)])
    assert "PN-00029" in dict(
        bootstrap_identifiers(mentions_df, seeds_df, iterations=1).collect()
    )


def test_redacts_only_regex_matches_and_bootstrapped_identifiers(table):
    edge_cases = {
        None: None,
        "": "",
        "﻿😀 a@10.0.0.1﻿, +1 555 010 9999": "﻿😀 [PII]﻿, [PII]",
    }
    rows = [
        (None, text) for text in [*make_bootstrap_corpus(), *edge_cases, *edge_cases]
    ]
    docs_df = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "text AS work", "1 AS digest", "2 AS kind"
    )
    actual = redact_pii(docs_df).collect()
    assert len(actual) == len(rows) and {(row.digest, row.kind) for row in actual} == {
        (1, 2)
    }
    redacted = {row.work: row.text for row in actual}
    assert {text: redacted[text] for text in edge_cases} == edge_cases
    assert redacted["Seen with zed_77x yesterday."] == "Seen with [PII] yesterday."
    assert (
        redacted["Spare part PN-00003 is sold out."]
        == "Spare part PN-00003 is sold out."
    )


def test_empty_table(table):
    assert find_pii(table(DOCS_SCHEMA)).collect() == []
