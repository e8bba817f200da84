"""DuckDB reference queries for the exact corpus jobs. They compare words directly instead of hashes."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _build_words_subquery(
    table: str, key: str, text_expr: str, pattern: str, ngram_size: int
) -> str:
    """Build a subquery with one row per word, its position (``place``) and the n-gram it starts (``passage``).

    Each n-gram has up to ``ngram_size`` words.
    """
    return f"""(
        SELECT *, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS passage
        FROM (SELECT {key}, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT {key}, row_number() OVER () AS row_no, regexp_extract_all({text_expr}, '{pattern}') AS words
                    FROM {table})))"""


BENCHMARK_OVERLAP = f"""
WITH words AS MATERIALIZED {_build_words_subquery("documents", "doc_id", _LOWERCASE_TEXT, _ALPHANUMERIC, 10)},
windows AS (FROM {_build_words_subquery("benchmark", "item_id", _LOWERCASE_TEXT, _ALPHANUMERIC, 10)} WHERE place = 1 OR len(passage) = 10),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(d.place, d.place + len(w.passage))) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM windows)) AS width FROM words) d
    JOIN windows w ON d.passage[:width] = w.passage),
summed AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT}, '{_ALPHANUMERIC}')) AS n_words,
       coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       summed.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN summed USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH starts AS (
    SELECT *, len(passage) = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM {_build_words_subquery("documents", "doc_id", _TEXT, _NON_SPACE, 20)}),
marked AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, array_to_string(passage, ' ') AS shingle
          FROM {_build_words_subquery("documents", "doc_id", _LOWERCASE_TEXT, _NON_SPACE, 5)} WHERE place = 1 OR len(passage) = 5)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id"""
