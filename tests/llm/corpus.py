"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00 nul\x00 é É 😀 中文 x",
    "x" * 20_000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate a reproducible string of random alphabetic words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "w" + "".join(chr(ord("a") + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
