"""Benchmark contamination detection using Wu-Manber search for word windows (n-grams).

The benchmark windows are broadcast, so searching the corpus needs no shuffle. A benchmark too large for
one broadcast is split into parts of bounded size, and the corpus is scanned once per part.
"""

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillgauge.llm.arrays import (
    merge_intervals,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    records,
)
from tillgauge.llm.frames import (
    SPANS_TYPE,
    column,
    digest,
    let,
    lookup_join,
    merge_spans,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from tillgauge.llm.tasks import map_text_chunks
from tillgauge.llm.words import ALPHANUMERIC, Words
from tillgauge.llm.wu_manber import Matcher
from tillgauge.storage import checkpoint

PART_BYTES = 32 << 20

# Memory overhead per window in the search tables, excluding its text and item id.
WINDOW_OVERHEAD_BYTES = 64

_MATCH_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"


class _WindowMatcher:
    """Matches text chunks against one broadcast part of the windows. Search tables are built once per task."""

    def __init__(self, part: Broadcast) -> None:
        self.part = part

    @cached_property
    def windows(self) -> pa.DictionaryArray:
        return self.part.value["window"].combine_chunks().dictionary_encode()

    @cached_property
    def items(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct item ids, their dictionary indices grouped by window, and the offset of each group."""
        encoded_items = (
            self.part.value["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        window_indices = self.windows.indices.to_numpy()
        return (
            encoded_items.dictionary,
            encoded_items.indices.to_numpy()[np.argsort(window_indices)],
            lengths_to_offsets(np.bincount(window_indices)),
        )

    @cached_property
    def tables(self) -> tuple[pa.Array, list[tuple[np.ndarray, Matcher]]]:
        """The window vocabulary and one (window indices, matcher) pair per window length."""
        words = Words.of(self.windows.dictionary)
        encoded_words = words.values.dictionary_encode()
        matchers = []
        for length in np.unique(words.counts):
            window_indices = np.flatnonzero(words.counts == length)
            patterns = encoded_words.indices.to_numpy()[
                words.offsets[window_indices, None] + np.arange(length)
            ]
            matchers.append((window_indices, Matcher.build(patterns)))
        return encoded_words.dictionary, matchers

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return a (4, n_matches) array with the text index, start, end and window index of each match."""
        vocabulary, matchers = self.tables
        word_ids = pc.fill_null(
            pc.index_in(words.values, vocabulary), len(vocabulary)
        ).to_numpy()
        matches = [np.zeros((4, 0), np.int64)]
        for window_indices, matcher in matchers:
            for starts, pattern_indices in matcher.find(word_ids):
                rows = np.searchsorted(words.offsets, starts, "right") - 1
                starts = starts - words.offsets[rows]
                ends = starts + matcher.patterns.shape[1]
                matches.append(
                    np.array([rows, starts, ends, window_indices[pattern_indices]])[
                        :, ends <= words.counts[rows]
                    ]
                )
        return np.hstack(matches)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        rows, starts, ends, window_indices = self._occurrences(words)
        item_ids, item_indices, offsets = self.items
        row_window_keys = np.unique(rows << 32 | window_indices)
        matched_rows = row_window_keys >> 32
        window_indices = row_window_keys.astype(np.int32)
        n_items = offsets[window_indices + 1] - offsets[window_indices]
        row_item_keys = np.unique(
            np.repeat(matched_rows, n_items) << 32
            | item_indices[concat_ranges(offsets[window_indices], n_items)]
        )
        return records(
            n_words=words.counts,
            hit_spans=merge_intervals(len(texts), rows, starts, ends),
            item_ids=to_list_array(
                np.bincount(row_item_keys >> 32, minlength=len(texts)),
                item_ids.take(row_item_keys.astype(np.int32)),
            ),
        )


def extract_benchmark_windows(
    benchmark_df: DataFrame,
    window_size: int,
    key_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the distinct pairs of ``item_id`` (cast to string) and ``window`` (space-separated words)."""
    if window_size < 1:
        raise ValueError("A window holds at least one word.")

    def extract_windows(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        widths = np.minimum(words.counts, window_size)
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        widths = np.repeat(widths, n_windows)
        window_words = words.values.take(
            concat_ranges(concat_ranges(words.offsets[:-1], n_windows), widths)
        ).cast(pa.binary())
        return records(
            windows=to_list_array(
                n_windows, pc.binary_join(to_list_array(widths, window_words), b" ")
            )
        )

    items_df = benchmark_df.select(
        column(key_col).cast("string"),
        map_text_chunks(
            extract_windows, "windows array<binary>", text_or_empty(text_col)
        ),
    )
    return (
        items_df.toDF("item_id", "item")
        .select("item_id", explode("item.windows").alias("window"))
        .distinct()
    )


def _summarize_matches(matches: Column) -> Column:
    def build_summary(spans: Column) -> Column:
        n_hit = aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return struct(
            matches["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            spans.alias("hit_spans"),
            sort_array(array_distinct(array_compact(matches["item_ids"]))).alias(
                "item_ids"
            ),
            (size(spans) > 0).alias("contaminated"),
        )

    return let(merge_spans(matches["hit_spans"]), build_summary)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. Every sequence of ``window_size`` consecutive words in an item is a search
    pattern; shorter items must match in full. ``hit_spans`` holds the merged match intervals as zero-based,
    end-exclusive word offsets, and ``item_ids`` holds the ids of the matched items as sorted strings.

    Null and empty texts have no words in either input. Duplicate items are listed once. An item with a null id
    contributes to ``hit_spans`` but not to ``item_ids``. Each document's result depends only on its own text.
    """
    windows_df = checkpoint(extract_benchmark_windows(benchmark_df, window_size))
    total_bytes = expr(
        f"sum(length(window) + coalesce(octet_length(item_id), 0) + {WINDOW_OVERHEAD_BYTES})"
    )
    n_parts = (windows_df.agg(total_bytes).first()[0] or 0) // part_bytes + 1

    def broadcast_part(part_index: int) -> Broadcast:
        part_df = windows_df.filter(
            pmod(xxhash64("item_id", "window"), n_parts) == part_index
        )
        return docs_df.sparkSession.sparkContext.broadcast(part_df.toArrow())

    def find_part_matches(part_index: int) -> DataFrame:
        part = broadcast_part(part_index)
        searched_df = docs_df.select(
            digest(text_or_empty(text_col)),
            map_text_chunks(
                _WindowMatcher(part), _MATCH_SCHEMA, text_or_empty(text_col)
            ),
        )
        matches_df = checkpoint(
            searched_df.toDF("digest", "found")
            .filter("size(found.hit_spans) > 0")
            .dropDuplicates(["digest"])
        )
        part.destroy()
        return matches_df

    matches_col = unique_column_name(docs_df)
    other_matches_col = unique_column_name(docs_df, "other")
    searched_df, matches = docs_df.withColumn(
        matches_col,
        map_text_chunks(
            _WindowMatcher(broadcast_part(0)), _MATCH_SCHEMA, text_or_empty(text_col)
        ),
    ), col(matches_col)
    if n_parts > 1:
        array_fields = ("hit_spans", "item_ids")
        agg_exprs = [
            flatten(collect_list(f"found.{name}")).alias(name) for name in array_fields
        ]
        other_matches_df = (
            reduce(DataFrame.union, map(find_part_matches, range(1, n_parts)))
            .groupBy("digest")
            .agg(*agg_exprs)
        )
        searched_df = lookup_join(
            searched_df,
            [digest(text_or_empty(text_col))],
            other_matches_df,
            other_matches_col,
        )
        for name in array_fields:
            matches = matches.withField(
                name,
                concat(
                    col(matches_col)[name],
                    coalesce(col(other_matches_col)[name], array()),
                ),
            )
    return expand_struct(searched_df, _summarize_matches(matches)).drop(
        matches_col, other_matches_col
    )
