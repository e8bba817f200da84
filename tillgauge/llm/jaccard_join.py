"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Deduplicate identical texts and compute a MinHash signature for each distinct text.
2. Group texts with a matching band into LSH buckets, shuffling signatures rather than texts. Prune candidate
   pairs by their posterior probability of reaching the threshold.
3. Fetch texts only for the remaining pairs, and compare their shingle sets exactly.
4. Compute connected components over the links to obtain similarity classes.

Steps 2 and 3 operate on *tiles*. A group of texts is split into parts of bounded size, and a tile holds one or
two parts, so that each pair is compared in exactly one tile. Pairs are materialised only inside a task, which
returns one row per text.

Counting links requires every tile. If only classes are needed, a first pass over large buckets uses a few tiles
per part, and a second pass compares only the pairs that could still merge two classes.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tillgauge.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    records,
    find_component_roots,
    run_starts,
    slice_by_weight,
)
from tillgauge.llm.components import connected_components
from tillgauge.llm.frames import (
    column,
    digest,
    lookup_join,
    skew_join,
    unique_column_name,
    text_or_empty,
)
from tillgauge.llm.minhash import VALUE_BYTES, MinHashConfig
from tillgauge.llm.tasks import (
    CHUNK_BYTES,
    byte_lengths,
    group_offsets,
    map_text_chunks,
    rebatch_by_group,
)
from tillgauge.llm.words import get_bytes_and_offsets, cut
from tillgauge.storage import checkpoint

# Target number of texts per part. For exact comparison, every 256 shingles count as one additional text.
TEXTS_PER_PART = 2048
SHINGLES_PER_TEXT = 256

# Up to this many parts, comparing all tiles of a bucket costs no more than the two-pass approach.
SMALL_BUCKET_PARTS = 4

PAIR_BATCH_SIZE = 1 << 17
MAX_MATRIX_CELLS = 1 << 22


def _compute_distinct_signatures(
    texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return ``node, first_id, copies, n_shingles, signature`` for each distinct text that has words."""

    def compute_sketch(chunk: pa.Array) -> pa.StructArray:
        shingles, counts = similarity.shingles(chunk)
        offsets = np.arange(len(chunk) + 1) * similarity.n_values * VALUE_BYTES
        return records(
            n_shingles=counts,
            signature=cut(similarity.signatures(shingles, counts), offsets),
        )

    sketches = texts.withColumn(
        "sketch",
        map_text_chunks(
            compute_sketch, "n_shingles bigint, signature binary", col("text")
        ),
    )
    return (
        sketches.select("node", "id", "sketch.*")
        .filter("n_shingles > 0")
        .groupBy("node", "n_shingles", "signature")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )


def _find_bucket_members(
    signatures: DataFrame, similarity: MinHashConfig, part_texts: int
) -> DataFrame:
    """Return the texts that share an LSH bucket, with those ``buckets`` and their verification partition, ``cell``.

    A text's anchor is the minimum node hash across its buckets. Near-duplicates usually share an anchor, so
    partitioning each anchor's texts into cells co-locates them, and each text is fetched for few tiles. An
    anchor's cells form a ring, and ``neighbours`` lists the text's own cell and the two adjacent ones.
    """
    band_bytes = similarity.band_values * VALUE_BYTES
    hashed = signatures.withColumn("tag", xxhash64("node"))
    bands = hashed.withColumn(
        "band", expr(f"explode(sequence(0, {similarity.bands - 1}))")
    ).selectExpr(
        "tag",
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = (
        bands.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("tag").alias("anchor"))
        .filter("size > 1")
    )
    memberships = (
        skew_join(bands, buckets, ["bucket"])
        .groupBy("tag")
        .agg(
            F.min("anchor").alias("anchor"),
            expr(
                f"collect_list(struct(bucket, band, ceil(size / {part_texts}) AS n_parts)) AS buckets"
            ),
        )
    )
    members = checkpoint(
        hashed.join(memberships, "tag").select(
            "node", "signature", "n_shingles", "anchor", "buckets"
        )
    )
    n_cells = ceil(
        F.sum(col("n_shingles") + SHINGLES_PER_TEXT) / (part_texts * SHINGLES_PER_TEXT)
    )
    with_cell_counts = skew_join(
        members, members.groupBy("anchor").agg(n_cells.alias("n_cells")), ["anchor"]
    )
    cell_ids = [
        expr(f"xxhash64(anchor, pmod(xxhash64(node) % n_cells + {step}, n_cells))")
        for step in (0, -1, 1)
    ]
    cell_columns = {"cell": cell_ids[0], "neighbours": array_distinct(array(*cell_ids))}
    return with_cell_counts.withColumns(cell_columns).select(
        "node", "signature", "buckets", *cell_columns
    )


def _explode_buckets(members: DataFrame, root: str = "node") -> DataFrame:
    """Return one row per text and bucket. ``clan`` identifies the text's connected component as known so far."""
    return members.selectExpr(
        "node",
        "signature",
        "cell",
        "neighbours",
        f"xxhash64({root}) AS clan",
        "inline(buckets)",
    )


def _assign_tiles(
    bucket_rows: DataFrame,
    part: str = "pmod(xxhash64(node), n_parts)",
    partners: str = "sequence(0, n_parts - 1)",
) -> DataFrame:
    """Replicate each row to the ``low, high`` tiles that pair its part with each partner (all parts by default)."""
    base_columns = ["node", "signature", "cell", "clan", "bucket", "band"]
    paired = bucket_rows.selectExpr(
        *base_columns, f"{part} AS part", f"explode({partners}) AS partner"
    )
    return paired.selectExpr(
        *base_columns,
        "part",
        "least(part, partner) AS low",
        "greatest(part, partner) AS high",
    )


def _build_unresolved_tiles(bucket_rows: DataFrame, part_texts: int) -> DataFrame:
    """Build tiles that cover all pairs in a bucket except those within its largest known component."""
    component_sizes = bucket_rows.groupBy("bucket", "clan").agg(
        count("*").alias("size")
    )
    layouts = component_sizes.groupBy("bucket").agg(
        expr("max(struct(size, clan)).clan AS largest"),
        expr(f"ceil(max(size) / {part_texts}) AS n_settled"),
        expr(f"ceil((sum(size) - max(size)) / {part_texts}) AS n_open"),
    )
    return _assign_tiles(
        skew_join(bucket_rows, layouts.filter("n_open > 0"), ["bucket"]),
        part="if(clan = largest, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open))",
        partners="sequence(0, n_open - 1 + if(clan = largest, 0, n_settled))",
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, signatures: np.ndarray, n_bands: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs from sorted bucket tiles, skipping pairs that matched in an earlier band."""
    tile_offsets = group_offsets(tiles, ["bucket", "band", "low", "high"])
    part_offsets = group_offsets(tiles, ["bucket", "band", "low", "high", "part"])
    tile_end, part_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (tile_offsets, part_offsets)
    )
    first_partner = np.where(
        tiles["low"].to_numpy() == tiles["high"].to_numpy(),
        np.arange(len(tiles)) + 1,
        part_end,
    )
    n_partners = tile_end - first_partner
    band = tiles["band"].to_numpy()
    band_bytes = signatures[0].nbytes // n_bands
    band_codes = (
        cut(signatures, np.arange(len(tiles) * n_bands + 1) * band_bytes)
        .dictionary_encode()
        .indices
    )
    band_codes = band_codes.to_numpy().reshape(len(tiles), n_bands).T.copy()
    for rows in slice_by_weight(n_partners, PAIR_BATCH_SIZE):
        left = parent_indices(n_partners[rows]) + rows.start
        right = concat_ranges(first_partner[rows], n_partners[rows])
        for prior_band in range(band[rows].max()):
            is_new = (band_codes[prior_band][left] != band_codes[prior_band][right]) | (
                band[left] <= prior_band
            )
            left, right = left[is_new], right[is_new]
        yield left, right


def _survivors(tiled: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Prune candidate pairs and return ``node, low, high, part`` for the texts that need exact verification.

    A text gets one row per cell pair ``low, high`` in which it still has a candidate. ``part`` is its own cell.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, ["bucket", "band", "low", "high"]):
            signatures = (
                get_bytes_and_offsets(tiles["signature"])[0]
                .view(np.uint16)
                .reshape(len(tiles), -1)
            )
            cells, cell_idx = np.unique(tiles["cell"].to_numpy(), return_inverse=True)
            component_ids = tiles["clan"].to_numpy()
            row_cells = np.zeros(0, np.int64)
            for left, right in _iter_candidate_pairs(
                tiles, signatures, similarity.bands
            ):
                is_cross_component = component_ids[left] != component_ids[right]
                left, right = similarity.prune(
                    signatures, left[is_cross_component], right[is_cross_component]
                )
                row_cells = np.sort(
                    np.concatenate(
                        (
                            row_cells,
                            left << 32 | cell_idx[right],
                            right << 32 | cell_idx[left],
                        )
                    )
                )
                row_cells = row_cells[run_starts(row_cells)]
            rows = row_cells >> 32
            own_cell = cells[cell_idx[rows]]
            other_cell = cells[row_cells.astype(np.int32)]
            low = np.minimum(own_cell, other_cell)
            high = np.maximum(own_cell, other_cell)
            yield pa.record_batch(
                {
                    "node": tiles["node"].take(rows),
                    "low": low,
                    "high": high,
                    "part": own_cell,
                }
            )

    ordered = tiled.repartition("bucket", "low", "high").sortWithinPartitions(
        "bucket", "band", "low", "high", "part"
    )
    return ordered.mapInArrow(
        prune_batches, "node binary, low bigint, high bigint, part bigint"
    ).distinct()


def _compute_jaccard(
    shingles: np.ndarray, counts: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute exact Jaccard similarities between two ranges of a tile's texts by multiplying incidence matrices."""
    _, columns = np.unique(shingles, return_inverse=True)
    entries = np.sort(columns << 32 | parent_indices(counts))
    entries = entries[run_starts(entries)]
    columns = entries >> 32
    rows = entries.astype(np.int32)
    set_sizes = np.bincount(rows, minlength=len(counts)).astype(np.int32)
    is_shared = np.bincount(columns)[columns] > 1
    columns = np.cumsum(run_starts(columns[is_shared])) - 1
    rows = rows[is_shared]

    intersection_sizes = np.zeros(
        (len(set_sizes[left]), len(set_sizes[right])), np.int32
    )
    n_columns = columns.max(initial=-1) + 1
    block_width = MAX_MATRIX_CELLS // len(counts)
    for start in range(0, n_columns, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros(
            (len(counts), min(block_width, n_columns - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int32)
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )


def _verify_candidates(
    tiles: pa.RecordBatch, similarity: MinHashConfig
) -> pa.RecordBatch:
    shingles, counts = similarity.shingles(tiles["text"])
    offsets = lengths_to_offsets(counts)
    part = tiles["part"].to_numpy()
    copies = tiles["copies"].to_numpy()
    n_links = np.zeros(len(tiles), np.int64)
    root = np.arange(len(tiles))
    for start, stop in pairwise(group_offsets(tiles, ["low", "high"])):
        n_texts = stop - start
        n_low = np.count_nonzero(part[start:stop] == part[start])
        low = slice(0, n_low)
        high = slice(n_low % n_texts, n_texts)
        jaccard = _compute_jaccard(
            shingles[offsets[start] : offsets[stop]], counts[start:stop], low, high
        )
        is_linked = np.triu(jaccard >= similarity.threshold, 1 - high.start)
        local_root = np.arange(n_texts)
        for rows in slice_by_weight(is_linked.sum(axis=1), PAIR_BATCH_SIZE):
            left, right = np.nonzero(is_linked[rows])
            left = left + rows.start
            right = right + high.start
            np.add.at(n_links, start + left, copies[start + right])
            np.add.at(n_links, start + right, copies[start + left])
            local_root = find_component_roots(
                n_texts, local_root[left], local_root[right]
            )[local_root]
        root[start:stop] = start + local_root
    edges = pa.record_batch(
        {"node": tiles["node"], "other": tiles["node"].take(root), "n_links": n_links}
    )
    return edges.filter(n_links > 0)


def _build_verified_edges(
    candidates: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Return ``node, other, n_links`` per tile: each linked text, its component root in the tile and its link count."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["low", "high"]):
            offsets = group_offsets(batch, ["low", "high"])
            for tiles in slice_by_weight(
                np.diff(lengths_to_offsets(byte_lengths(batch["text"]))[offsets]),
                CHUNK_BYTES,
            ):
                yield _verify_candidates(
                    batch[offsets[tiles.start] : offsets[tiles.stop]], similarity
                )

    candidate_ids = candidates.join(
        signatures.selectExpr("node", "first_id AS id", "copies"), "node"
    )
    # Including the id in the join key spreads exact duplicates across tasks and fetches only the first copy.
    candidate_texts = (
        skew_join(texts, candidate_ids, ["node", "id"])
        .drop("id")
        .dropDuplicates(["node", "low", "high"])
    )
    ordered = candidate_texts.repartition("low", "high").sortWithinPartitions(
        "low", "high", "part", "node"
    )
    return ordered.mapInArrow(
        verify_batches, "node binary, other binary, n_links bigint"
    )


def _find_spanning_edges(
    members: DataFrame, find_edges: Callable[[DataFrame], DataFrame], part_texts: int
) -> DataFrame:
    """Find enough edges to preserve the connected components, with work linear in a near-duplicate group's size."""
    is_large_bucket = col("n_parts") > SMALL_BUCKET_PARTS
    rows = _explode_buckets(members)
    if rows.filter(is_large_bucket).isEmpty():
        return find_edges(_assign_tiles(rows))
    initial_edges = find_edges(
        _assign_tiles(rows.filter(is_large_bucket), part="cell", partners="neighbours")
    )
    with_roots = checkpoint(
        members.join(
            connected_components(initial_edges.select("node", "other")), "node", "left"
        )
    )
    rows = _explode_buckets(with_roots, root="coalesce(root, node)")
    remaining_tiles = _assign_tiles(rows.filter(~is_large_bucket)).union(
        _build_unresolved_tiles(rows.filter(is_large_bucket), part_texts)
    )
    return initial_edges.union(find_edges(remaining_tiles))


def _with_similarity_class(
    docs: DataFrame,
    similarity: MinHashConfig,
    key: str,
    text: str,
    part_texts: int,
    output_col: str,
    every_link: bool,
) -> DataFrame:
    """Add ``output_col``, a struct of ``root, class_id, n_links`` that is null for documents without links.

    If ``every_link`` is false, the classes are the same, but ``n_links`` is only a lower bound.
    """
    texts = docs.select(
        digest(text_or_empty(text)), column(key), text_or_empty(text)
    ).toDF("node", "id", "text")
    signatures = checkpoint(_compute_distinct_signatures(texts, similarity))
    members = _find_bucket_members(signatures, similarity, part_texts)

    def find_edges(tiled: DataFrame) -> DataFrame:
        return checkpoint(
            _build_verified_edges(
                _survivors(tiled, similarity), signatures, texts, similarity
            )
        )

    edges = (
        find_edges(_assign_tiles(_explode_buckets(members)))
        if every_link
        else _find_spanning_edges(members, find_edges, part_texts)
    )
    linked_nodes = checkpoint(
        signatures.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_near")), "node", "left"
        )
        .join(connected_components(edges.select("node", "other")), "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "coalesce(root, node) AS root",
            "coalesce(n_near, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    classes = skew_join(
        linked_nodes,
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("class_id")),
        ["root"],
    )
    node_col = unique_column_name(docs, "node")
    return lookup_join(
        docs.withColumn(node_col, digest(text_or_empty(text))),
        [col(node_col)],
        classes,
        output_col,
    ).drop(node_col)


def assign_similarity_classes(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
    part_texts: int = TEXTS_PER_PART,
) -> DataFrame:
    """Add ``class_id``, the smallest key in the row's connected component, and ``n_links``, its direct link count.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold. Text is
    split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size forms one
    shingle. Null, empty and blank texts are never linked. Duplicate rows are linked to each other. Rows with a
    null key are linked as usual; ``class_id`` is null if every key in the class is null.
    """
    temp_col = unique_column_name(docs)
    class_info = col(temp_col)
    new_columns = {
        "class_id": coalesce(class_info["class_id"], column(key)),
        "n_links": coalesce(class_info["n_links"], lit(0)),
    }
    return (
        _with_similarity_class(
            docs, similarity, key, text, part_texts, temp_col, every_link=True
        )
        .withColumns(new_columns)
        .drop(temp_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
    part_texts: int = TEXTS_PER_PART,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest key, per class of ``assign_similarity_classes``.

    Ties on the key are broken by row content. The columns are unchanged. Links are not counted,
    so texts that are already connected are not compared.
    """
    temp_col = unique_column_name(docs)
    with_class = _with_similarity_class(
        docs, similarity, key, text, part_texts, temp_col, every_link=False
    )
    class_info = col(temp_col)
    has_min_key = class_info.isNotNull() & class_info["class_id"].eqNullSafe(
        column(key)
    )
    # Tie-breaking costs two more shuffles of the rows, so check for duplicate keys first.
    if not docs.groupBy(column(key).alias("id")).count().filter("count > 1").count():
        return with_class.filter(class_info.isNull() | has_min_key).drop(temp_col)
    row = struct(*map(column, docs.columns))
    min_key_rows = with_class.filter(has_min_key)
    deduped = (
        min_key_rows.groupBy(class_info["root"])
        .agg(min_by(row, to_json(row)).alias("row"))
        .select("row.*")
    )
    return with_class.filter(class_info.isNull()).drop(temp_col).union(deduped)
