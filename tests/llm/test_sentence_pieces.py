"""Test n-best segmentation against exact reference scores, and round trips through the SentencePiece decoder."""

import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tillgauge.llm.jobs import PIECE_MODEL, load_piece_model
from tillgauge.llm.piece_lattice import Lattice
from tillgauge.llm.sentence_pieces import PieceModel, decode, encode, nth_best_ids


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def serialize_unigram_model(piece_scores):
    """Serialize a lossless unigram model with the given piece scores to SentencePiece's protobuf format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *[encode_piece(f"<0x{byte:02X}>", 0, byte_type) for byte in range(256)],
    ]
    pieces += [
        encode_piece(text, score, normal_type) for text, score in piece_scores.items()
    ]
    enable_byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, enable_byte_fallback)
        + encode_field(3, encode_field(1, b"identity") + preserve_whitespace)
    )


def reference_nbest_scores(lattice, text, n):
    """Return the top n segmentation scores for the text, using dynamic programming to keep the top n at each offset."""
    scores = [[0.0]]
    for end in range(1, len(text) + 1):
        candidates = (
            []
            if text[end - 1] in lattice.pieces
            else [score + lattice.unknown_score for score in scores[-1]]
        )
        for start in range(max(end - 16, 0), end):
            if text[start:end] in lattice.pieces:
                candidates += [
                    score + lattice.pieces[text[start:end]][1]
                    for score in scores[start]
                ]
        scores.append(sorted(candidates, reverse=True)[:n])
    return scores[-1]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.text("abé", min_size=1, max_size=9),
)
def test_nbest_and_best_path_searches_match_reference_with_tied_scores(
    piece_scores, text
):
    pieces = {
        piece: (piece_id, float(score))
        for piece_id, (piece, score) in enumerate(piece_scores.items(), 256)
    }
    lattice = Lattice(pieces, range(256))
    expected = reference_nbest_scores(lattice, text, 6)
    paths = list(lattice.n_best([text], 6))
    assert [expected[0] - loss for loss, _ in paths] == expected
    assert len({tuple(path[0]) for _, path in paths}) == len(paths)
    _, [score], [margin] = lattice.best_paths(pa.array([text]))
    assert (score, score - margin) == (*expected, float("-inf"))[:2]


def test_nbest_encodings_match_reference_and_round_trip(table, model, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("the  rain\n.,é中😀͸<s>", k=rng.randrange(40)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ",
        "a▁b ▁",
        " " * 70,
        "Internationalisation's hard.",
        generate_text(0, 8_000),
    ]
    rank_cols = [nth_best_ids(rank).alias(f"rank_{rank}") for rank in range(1, 7)]
    actual = (
        decode(
            encode(table(DOCS_SCHEMA, enumerate(texts)).coalesce(2), model, 5), model
        )
        .select("*", *rank_cols)
        .collect()
    )
    scores_by_id = dict.fromkeys(model.lattice.byte_ids, 0.0) | dict(
        model.lattice.pieces.values()
    )
    assert len(actual) == len(texts)
    for row in actual:
        text, paths = row.text or "", [
            path for rank in range(1, 7) if (path := row[f"rank_{rank}"]) is not None
        ]
        scores = [row.score, *[alternative.score for alternative in row.alternatives]]
        assert scores == reference_nbest_scores(
            model.lattice, f" {text}" if text else "", 5
        )
        assert len(set(map(tuple, paths))) == len(scores)
        assert (
            len(
                {
                    score - sum(map(scores_by_id.get, path))
                    for score, path in zip(scores, paths)
                }
            )
            == 1
        )
        assert all(library.decode(path) == text for path in paths)
        assert row.round_trips and row.decoded == text and row.n_pieces == len(row.ids)


def test_unigram_nbest_matches_sentencepiece(table, tmp_path):
    # The vocabulary and its scores are synthetic.
    rng = random.Random(1)
    model_path = tmp_path / "unigram.model"
    pieces = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("▁abcdeé", repeat=length)
    ]
    model_path.write_bytes(
        serialize_unigram_model(
            {piece: -rng.randrange(2 << 12, 9 << 12) / 4096 for piece in pieces}
        )
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    texts = [
        "".join(rng.choices(" abcdeé", k=rng.randrange(4, 60))) for _ in range(200)
    ]
    encoded_df = encode(
        table(DOCS_SCHEMA, enumerate(texts)).coalesce(2),
        PieceModel.load(str(model_path)),
        5,
    )
    actual = encoded_df.select("text", *map(nth_best_ids, range(1, 6))).collect()

    def score_path(ids):
        return sum(map(processor.get_score, ids))

    assert len(actual) == len(texts)
    for text, *paths in actual:
        # Tied paths can appear in any order, so request extra candidates to cover all ties at the last rank.
        expected = processor.nbest_encode_as_ids(text, 20)
        assert list(map(score_path, paths)) == list(map(score_path, expected[:5]))
        assert all(ids in expected for ids in paths)


def test_bpe_piece_count_is_close_to_sentencepiece(table, model, library):
    text = (
        "The committee published its recommendations in 2019, although several members remained unconvinced.\n"
        "    International shipping accounts for roughly 3% of emissions, and regulation is difficult to enforce."
    )
    actual = encode(table(DOCS_SCHEMA, [(1, text)]), model).first()
    bpe_ids = library.encode(text)
    assert actual.n_pieces <= 1.05 * len(bpe_ids)
    assert len(set(actual.ids) & set(bpe_ids)) >= 0.85 * len(set(bpe_ids))
    assert -15 * actual.n_pieces < actual.score < 0


def test_handles_duplicate_rows_and_column_collisions(table, model):
    docs_df = table(DOCS_SCHEMA, [(None, "aaaaaaa tie")] * 2 + [(1, "")]).selectExpr(
        "*", "1 AS work", "2 AS ids"
    )
    first, second, empty = encode(docs_df, model, 1).collect()
    assert (
        first == second
        and first.work == 1
        and first.alternatives == []
        and empty.ids == []
    )


def test_decode_handles_edge_case_ids(table, model):
    rows = [
        (None,),
        ([],),
        ([1, 2],),
        ([None, -1, 10**6],),
        ([model.lattice.byte_ids[0xFF]],),
    ]
    decoded = decode(table("ids array<int>", rows).coalesce(1), model).collect()
    assert [row.decoded for row in decoded] == [None, "", "", "⁇  ⁇  ⁇ ", "�"]


def test_empty_table(table, model):
    assert decode(encode(table(DOCS_SCHEMA), model), model).collect() == []
