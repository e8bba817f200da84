"""Substring deduplication: remove passages seen earlier in the corpus, using Rabin-Karp hashes of word windows.

Windows are hashed and bucketed by hash. Within each bucket, all occurrences after the first are flagged as
duplicates. These are then regrouped by document and merged into maximal intervals.

A corpus has about as many windows as words, so they are packed into one row per task chunk and bucket for the
shuffle. Each chunk is deduplicated locally first, so even the most common window reaches its bucket once per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tillgauge import settings
from tillgauge.llm.arrays import (
    merge_intervals,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    records,
    run_offsets,
    run_starts,
)
from tillgauge.llm.frames import (
    SPANS_TYPE,
    column,
    repartition_by_bucket,
    lookup_join,
    unique_column_name,
    expand_struct,
)
from tillgauge.llm.tasks import iter_chunks, coalesce_batches, map_text_chunks
from tillgauge.llm.words import Words, get_bytes_and_offsets, cut, window_hashes
from tillgauge.storage import checkpoint

# Approximate bytes of text per bucket, which amounts to at most two million windows.
BUCKET_BYTES = 4 << 20
WINDOW_BATCH_SIZE = 750_000

# A second hash selects the bucket, so the primary hash only has to distinguish windows within a bucket.
# A collision is expected about once per hundred terabytes.
BUCKET_HASH_BASE = 0xD1342543DE82EF95

# The shuffled windows are larger than the text and are no longer needed once the intervals are checkpointed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_LOCATION_DTYPE = np.dtype([("id_step", "<i8"), ("position", "<i4")])
_PACKED_SCHEMA = "bucket int, places binary, hashes binary"
_PACKED_ARROW_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("places", pa.binary()), ("hashes", pa.binary())]
)


def _iter_byte_planes(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each byte plane and its buffer index per window. A row stores all first bytes, then all second, etc."""
    indices = concat_ranges(
        lengths_to_offsets(sizes)[:-1] * _LOCATION_DTYPE.itemsize, sizes
    )
    strides = np.repeat(sizes, sizes)
    for plane in range(_LOCATION_DTYPE.itemsize):
        yield plane, indices
        indices += strides


def _pack_windows(
    buckets: np.ndarray,
    ids: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray | None,
) -> pa.RecordBatch:
    """Pack windows into one row per bucket, using delta-encoded ids and byte planes for better shuffle compression."""
    sort_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(ids)))
    buckets = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    offsets = run_offsets(buckets)
    locations = np.empty(len(ids), _LOCATION_DTYPE)
    locations["id_step"], locations["position"] = (
        np.diff(ids[order], prepend=0),
        positions[order],
    )
    locations["id_step"][offsets[:-1]] = ids[order[offsets[:-1]]]
    by_window = locations.view(np.uint8).reshape(-1, _LOCATION_DTYPE.itemsize)
    by_plane = np.empty(locations.nbytes, np.uint8)
    for plane, indices in _iter_byte_planes(np.diff(offsets)):
        by_plane[indices] = by_window[:, plane]
    packed_hashes = (
        pa.nulls(len(offsets) - 1)
        if hashes is None
        else cut(hashes[order], offsets * hashes.itemsize)
    )
    return pa.record_batch(
        [
            buckets[offsets[:-1]],
            cut(by_plane, offsets * _LOCATION_DTYPE.itemsize),
            packed_hashes,
        ],
        _PACKED_ARROW_SCHEMA,
    )


def _unpack_locations(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode document ids and word positions from packed rows."""
    by_plane, offsets = get_bytes_and_offsets(packed["places"].combine_chunks())
    sizes = np.diff(offsets) // _LOCATION_DTYPE.itemsize
    by_window = np.empty((sizes.sum(), _LOCATION_DTYPE.itemsize), np.uint8)
    for plane, indices in _iter_byte_planes(sizes):
        by_window[:, plane] = by_plane[indices]
    locations = by_window.ravel().view(_LOCATION_DTYPE)
    cumulative_deltas = lengths_to_offsets(locations["id_step"])
    return (
        cumulative_deltas[1:]
        - np.repeat(cumulative_deltas[lengths_to_offsets(sizes)[:-1]], sizes),
        locations["position"],
    )


def _flag_occurrences(
    hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: a single first occurrence of each hash, and its occurrences at a later ``(id, position)``."""
    order = np.argsort(hashes)
    counts = np.diff(run_offsets(hashes[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    repeated = repeated[
        np.lexsort((positions[repeated], ids[repeated], hashes[repeated]))
    ]
    is_run_start = run_starts(hashes[repeated])
    first_indices = repeated[is_run_start][np.cumsum(is_run_start) - 1]
    is_first = np.ones(len(hashes), bool)
    is_duplicate = np.zeros(len(hashes), bool)
    is_first[repeated] = is_run_start
    is_duplicate[repeated] = (ids[repeated] != ids[first_indices]) | (
        positions[repeated] != positions[first_indices]
    )
    return is_first, is_duplicate


def _hash_windows(
    texts: pa.Array, ids: pa.Array, window_size: int, n_buckets: int
) -> pa.RecordBatch:
    words = Words.of(texts)
    counts = np.maximum(words.counts - window_size + 1, 0)
    hashes = words.hashes()
    starts = concat_ranges(words.offsets[:-1], counts)
    return pa.record_batch(
        {
            "bucket": (
                mix64(window_hashes(hashes, starts, window_size, BUCKET_HASH_BASE))
                % n_buckets
            ).astype(np.int32),
            "id": np.repeat(ids.to_numpy(), counts),
            "position": (starts - np.repeat(words.offsets[:-1], counts)).astype(
                np.int32
            ),
            "hash": window_hashes(hashes, starts, window_size),
        }
    )


def find_repeated_spans(
    docs: DataFrame,
    window_size: int,
    key: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``id, spans`` for each document with repeats, as maximal half-open intervals of zero-based word indices."""
    if window_size < 1:
        raise ValueError("A window holds at least one word.")
    texts = (
        docs.select(column(text_col).cast("string"), column(key).cast("bigint"))
        .toDF("text", "id")
        .dropna()
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // bucket_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )

    def pack_by_document(ids: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
        return _pack_windows(mix64(ids) % n_buckets, ids, positions, None)

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = (
            _hash_windows(*chunk, window_size, n_buckets)
            for batch in batches
            for chunk in iter_chunks(batch.columns)
        )
        for windows in coalesce_batches(hashed, WINDOW_BATCH_SIZE):
            buckets, ids, positions, hashes = (
                values.to_numpy() for values in windows.columns
            )
            is_first, is_duplicate = _flag_occurrences(hashes, ids, positions)
            yield _pack_windows(
                buckets[is_first], ids[is_first], positions[is_first], hashes[is_first]
            )
            yield pack_by_document(ids[is_duplicate], positions[is_duplicate])

    def find_duplicates(packed: pa.Table) -> pa.Table:
        known_duplicates = packed.filter(packed["hashes"].is_null())
        candidates = packed.drop_null()
        ids, positions = _unpack_locations(candidates)
        _, is_duplicate = _flag_occurrences(
            get_bytes_and_offsets(candidates["hashes"].combine_chunks())[0].view(
                np.uint64
            ),
            ids,
            positions,
        )
        return pa.Table.from_batches(
            [
                *known_duplicates.cast(_PACKED_ARROW_SCHEMA).to_batches(),
                pack_by_document(ids[is_duplicate], positions[is_duplicate]),
            ]
        )

    def merge_spans(packed: pa.Table) -> pa.Table:
        ids, positions = _unpack_locations(packed)
        ids, doc_indices = np.unique(ids, return_inverse=True)
        return pa.table(
            {
                "id": ids,
                "spans": merge_intervals(
                    len(ids), doc_indices, positions, positions + window_size
                ),
            }
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return repartition_by_bucket(df, n_buckets).groupBy("bucket")

    with settings.defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicates = group_by_bucket(
            texts.mapInArrow(emit_windows, _PACKED_SCHEMA)
        ).applyInArrow(find_duplicates, _PACKED_SCHEMA)
        return checkpoint(
            group_by_bucket(duplicates).applyInArrow(
                merge_spans, f"id bigint, spans {SPANS_TYPE}"
            )
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each span of words along with its trailing whitespace."""
    words, (data, text_offsets) = Words.of(texts), get_bytes_and_offsets(texts)
    rows = parent_indices(pc.fill_null(spans.value_lengths(), 0).to_numpy())
    starts, ends = (
        np.minimum(bound.to_numpy(), words.counts[rows])
        for bound in spans.flatten().flatten()
    )
    rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
    word_starts = np.append(words.byte_starts, len(data))
    start_byte = word_starts[words.offsets[rows] + starts]
    end_byte = np.minimum(
        word_starts[words.offsets[rows] + ends], text_offsets[rows + 1]
    )

    run_lengths = np.diff(
        np.column_stack((start_byte, end_byte)).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    lengths = np.diff(text_offsets) - np.bincount(
        rows, end_byte - start_byte, len(texts)
    ).astype(np.int64)
    return records(
        n_words=words.counts,
        n_removed=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        removed_spans=merge_intervals(len(texts), rows, starts, ends),
        kept_text=pc.if_else(
            texts.is_null(),
            None,
            cut(data[keep_mask], lengths_to_offsets(lengths)).view(pa.large_string()),
        ),
    )


def remove_repeats(
    docs: DataFrame,
    window_size: int = 20,
    key: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``, the deduplicated text with its layout intact.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it lies in a
    window that also occurs earlier: in a document with a smaller integer key, or earlier in the same document.
    Windows are matched against the input, so a passage's first occurrence counts even if it is partly removed.

    A null text has no words and stays null. Texts shorter than the window are unchanged, as are rows with a
    null key, which cannot be ordered. Rows that share a key are treated as one document: none precedes
    another, and the word positions flagged in any of them are removed from all of them.
    """
    temp_col = unique_column_name(docs)
    with_spans = lookup_join(
        docs,
        [column(key).cast("bigint")],
        find_repeated_spans(docs, window_size, key, text_col, bucket_bytes),
        temp_col,
    )
    result_schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
    return expand_struct(
        with_spans,
        map_text_chunks(
            _remove_spans,
            result_schema,
            column(text_col).cast("string"),
            col(temp_col)["spans"],
        ),
    ).drop(temp_col)
