"""Encode whole documents as their N-best SentencePiece segmentations, and decode ids back to text.

A path's score is the sum of its pieces' log probabilities. A unigram model stores these directly, so its best
paths match SentencePiece's. A BPE model stores merge ranks, from which the probabilities are estimated. Its
best path is about as short as the standard merge-based BPE encoding, but not always identical.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    get,
    make_valid_utf8,
    reverse,
    size,
)

from tillgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    records,
)
from tillgauge.llm.frames import column, text_or_empty, expand_struct
from tillgauge.llm.piece_lattice import Lattice
from tillgauge.llm.tasks import map_text_chunks
from tillgauge.llm.words import get_bytes_and_offsets, cut

SPACE_MARK = "▁"

# Segments are deduplicated within each chunk before encoding, so larger chunks save work.
CHUNK_BYTES = 4 << 20

# Estimated scores are quantised to this step so that their sums are exact and order-independent.
SCORE_STEP = 2.0**-16

_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODED_SCHEMA = (
    "ids array<int>, n_pieces bigint, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>, "
    "round_trips boolean"
)


def _ranks_to_log_probs(
    pieces: Mapping[str, tuple[int, float]],
) -> dict[str, tuple[int, float]]:
    """Return the pieces with merge ranks replaced by log probabilities estimated from Zipf's law.

    Raw ranks cannot be summed: two early merges would outscore the later merge that combines them.
    """
    ranked = sorted(pieces, key=lambda piece: (-pieces[piece][1], pieces[piece][0]))
    weights = 1 / np.arange(1, len(ranked) + 1)
    scores = np.round(np.log(weights / weights.sum()) / SCORE_STEP) * SCORE_STEP
    return {
        piece: (pieces[piece][0], score)
        for piece, score in zip(ranked, scores.tolist())
    }


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: its lattice, the bytes each id decodes to, and whether it prepends a space to texts."""

    lattice: Lattice
    surfaces: pa.Array
    unknown_id: int
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file on the driver. The model must be lossless: byte fallback and no normalisation.

        If all scores are integers, they are treated as BPE merge ranks.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    pieces[piece] = (piece_id, processor.get_score(piece_id))
        probe = "A  ﬁ\tＡ "
        normalised = processor.normalize(probe).replace(SPACE_MARK, " ")
        if len(byte_ids) != 256 or normalised.removeprefix(" ") != probe:
            raise ValueError(
                f"{path} cannot give every text back: it normalises, or has no byte fallback."
            )
        if all(score.is_integer() for _, score in pieces.values()):
            pieces = _ranks_to_log_probs(pieces)
        lattice = Lattice(pieces, [byte_ids[byte] for byte in range(256)])
        return cls(
            lattice,
            pa.array(surfaces, pa.large_binary()),
            processor.unk_id(),
            normalised != probe,
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes."""
        flat_ids = pc.fill_null(ids.flatten(), self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        data, offsets = get_bytes_and_offsets(self.surfaces.take(flat_ids))
        texts = cut(
            data,
            offsets[
                lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
            ],
        )
        if self.adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(ids.is_null(), None, texts)


def _find_alternative_paths(
    lattice: Lattice,
    segments: list[str],
    ids: np.ndarray,
    spans: list,
    best_score: float,
    n: int,
) -> list:
    """Return one text's next-best paths as edits to its best ``ids``. ``spans`` gives each segment's range in ``ids``."""
    best_path = [ids[start:end].tolist() for start, end in spans]
    alternatives = []
    for cost, path in lattice.n_best(segments, n):
        edits = [
            (*span, new) for span, old, new in zip(spans, best_path, path) if new != old
        ]
        if edits:
            alternatives.append((best_score - cost, edits))
    return alternatives[: n - 1]


def _encode(model: PieceModel, n: int, texts: pa.Array) -> pa.StructArray:
    data, byte_offsets = get_bytes_and_offsets(texts)
    if model.adds_space:
        is_non_empty = np.diff(byte_offsets) > 0
        data = np.insert(data, byte_offsets[:-1][is_non_empty], ord(" "))
        byte_offsets = byte_offsets + lengths_to_offsets(is_non_empty)
    segment_offsets = model.lattice.segment_offsets(data, byte_offsets)
    dict_encoded = (
        cut(data, segment_offsets).view(pa.large_string()).dictionary_encode()
    )
    paths, scores, margins = model.lattice.best_paths(dict_encoded.dictionary)

    segment_ids = dict_encoded.indices.to_numpy()
    text_offsets = np.searchsorted(segment_offsets, byte_offsets)
    paths = paths.take(segment_ids)
    margins = margins[segment_ids]
    ids = paths.flatten().to_numpy()
    id_offsets = paths.offsets.to_numpy()
    text_scores = np.bincount(
        parent_indices(np.diff(text_offsets)), scores[segment_ids], len(texts)
    )
    alternatives = []
    for (start, stop), text_score in zip(
        pairwise(text_offsets.tolist()), text_scores.tolist()
    ):
        # The n - 1 segments with the smallest margins already yield n paths, and changing any other
        # segment cannot score higher than those, so the search can keep the other segments fixed.
        selected = np.arange(start, stop)
        if len(selected) >= n:
            selected = start + np.sort(
                np.argpartition(margins[start:stop], n - 1)[: n - 1]
            )
        base_offset = id_offsets[start]
        spans = list(
            zip(
                (id_offsets[selected] - base_offset).tolist(),
                (id_offsets[selected + 1] - base_offset).tolist(),
            )
        )
        selected_segments = [
            dict_encoded.dictionary[segment_id].as_py()
            for segment_id in segment_ids[selected].tolist()
        ]
        alternatives.append(
            _find_alternative_paths(
                model.lattice,
                selected_segments,
                ids[base_offset:],
                spans,
                text_score,
                n,
            )
        )

    n_pieces = np.diff(id_offsets[text_offsets])
    best_ids = to_list_array(n_pieces, ids)
    return records(
        ids=best_ids,
        n_pieces=n_pieces,
        score=text_scores,
        alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
        round_trips=pc.equal(model.spell(best_ids), texts.cast(pa.large_binary())),
    )


def encode(
    docs: DataFrame, model: PieceModel, n_best: int = 4, text: str = "text"
) -> DataFrame:
    """Add the best segmentation's ``ids``, ``n_pieces`` and ``score``, plus ``alternatives`` and ``round_trips``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations of the whole text, by descending score.
    They differ from the best in only a few words, so each is stored as ``edits`` that replace ranges of
    ``ids``; use ``nth_best_ids`` to reconstruct one. ``round_trips`` is true if ``ids`` decode to exactly the text.

    A null or empty text has no ids and score 0. Out-of-vocabulary characters and literal U+2581 use byte fallback;
    invalid UTF-8 is replaced first. Tie-breaking depends only on the text, so duplicate rows encode identically.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    valid_text = make_valid_utf8(text_or_empty(text))
    encoded = map_text_chunks(
        partial(_encode, model, n_best),
        _ENCODED_SCHEMA,
        valid_text,
        chunk_bytes=CHUNK_BYTES,
    )
    return expand_struct(docs, encoded)


def nth_best_ids(rank: int) -> Column:
    """Return the ids of the segmentation at the 1-based ``rank`` in the output of ``encode``, or null if there is none."""

    def apply_edit(path: Column, edit: Column) -> Column:
        return concat(
            F.slice(path, 1, edit["start"]),
            edit["ids"],
            F.slice(path, edit["end"] + 1, size(path)),
        )

    if rank == 1:
        return col("ids")
    # Apply edits in reverse order so the offsets of the remaining edits stay valid.
    return aggregate(
        reverse(get("alternatives", rank - 2)["edits"]), col("ids"), apply_edit
    )


def decode(
    encoded: DataFrame,
    model: PieceModel,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each row's ids, or null for a null list.

    Control ids decode to an empty string. Null or out-of-range ids decode to the unknown piece, and invalid
    UTF-8 sequences are replaced.
    """
    decode_udf = arrow_udf(lambda batch: model.spell(batch).cast(pa.binary()), "binary")
    return encoded.withColumn(
        output_col,
        make_valid_utf8(
            decode_udf(column(ids_col).cast("array<bigint>")).cast("string")
        ),
    )
