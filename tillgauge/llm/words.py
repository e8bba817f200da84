"""Vectorized tokenization of text batches, with word hashing and rolling n-gram hashing."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillgauge.llm.arrays import mix64


def build_word_byte_table(byte_class: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the bytes matching the ``byte_class`` regex."""
    return bytes(bool(re.fullmatch(byte_class, bytes([byte]))) for byte in range(256))


# Both tables match all non-ASCII bytes, so multi-byte UTF-8 characters are never split.
NON_SPACE = build_word_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_word_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

# The multiplier must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

# Longer words are rare and are hashed individually.
MAX_VECTORIZED_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``get_bytes_and_offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges into concatenated texts. The words of text ``i`` start at index ``offsets[i]``."""

    content: bytes
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_table: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes flagged in ``byte_table``. ``lower`` lowercases ASCII first."""
        data, text_offsets = get_bytes_and_offsets(texts)
        content = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(content.translate(byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(content, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def values(self) -> pa.Array:
        """The words as a flat Arrow binary array."""
        boundaries = np.append(
            np.column_stack((self.byte_starts, self.byte_ends)), len(self.content)
        )
        return cut(np.frombuffer(self.content, np.uint8), boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorized across words in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.content), "<u8", self.content + bytes(7), strides=(1,)
        )
        starts = self.byte_starts
        lengths = self.byte_ends - self.byte_starts
        hashes = lengths.view(np.uint64) * np.uint64(HASH_BASE)
        pending = slice(None)
        for offset in range(0, MAX_VECTORIZED_WORD_BYTES, 8):
            mask = _PREFIX_BYTE_MASKS.take(lengths[pending] - offset, mode="clip")
            hashes[pending] = mix64(
                hashes[pending] ^ (uint64_view[starts[pending] + offset] & mask)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        spans = zip(starts[pending].tolist(), self.byte_ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.content[a:b]) for a, b in spans), np.uint64
        )
        return hashes


def window_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = HASH_BASE,
) -> np.ndarray:
    """Compute Rabin-Karp hashes: the sum of ``hashes[start + i] * base**i`` over each window, modulo 2**64.

    All windows are hashed at once by subtracting two prefix sums and rescaling for the window's start position.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
