"""Vectorized word, character and n-gram tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import Lists, splitmix64, lengths_to_offsets, concat_ranges

SPACE = 0x20
_RADIX = np.uint64(0xD6E8FEB86659FD93)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte translation table mapping separators to spaces, optionally lowercasing A-Z."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(SPACE if byte in separators else byte for byte in table)


_WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Translation tables for split_words. All non-ASCII characters are treated as letters.
CASE_SENSITIVE = _build_translation_table(_WHITE_SPACE, lower=False)
LOWER_CASE = _build_translation_table(_WHITE_SPACE, lower=True)
ALPHANUMERIC = _build_translation_table(_PUNCTUATION, lower=True)


class Tokens(NamedTuple):
    """A dictionary-encoded batch: its distinct tokens and each text's vocabulary indices."""

    vocabulary: pa.Array
    codes: Lists

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Tokens":
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            Lists(encoded.indices.to_numpy().astype(np.int64), offsets),
        )

    def hashed(self) -> Lists:
        """Return the 64-bit token hashes of each text. Hashes are stable across batches."""
        return Lists(
            hash_strings(self.vocabulary)[self.codes.values], self.codes.offsets
        )


def to_utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return Lists(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def split_words(texts: pa.Array, folding: bytes) -> Tokens:
    """Apply the ``folding`` translation table and split each text into words, as bytes."""
    data, offsets = to_utf8_bytes(texts)
    normalized = data.tobytes().translate(folding)
    in_word = np.frombuffer(normalized, np.uint8) != SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    word_offsets = lengths_to_offsets(ends - starts + 1).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(word_offsets),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return Tokens.of(words, np.searchsorted(starts, offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by tabulation, summing a pseudorandom value per (position, byte) pair."""
    utf8 = to_utf8_bytes(strings)
    prefix_sums = np.zeros(len(utf8.values) + 1, np.uint64)
    np.cumsum(splitmix64(utf8.positions() << 8 | utf8.values), out=prefix_sums[1:])
    return splitmix64(np.diff(prefix_sums[utf8.offsets]))


def encode_characters(words: pa.Array) -> Lists:
    """Pad each word with a space on both sides and encode each character as an integer."""
    data, offsets = to_utf8_bytes(words)
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], SPACE)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    widths = np.minimum(np.diff(char_starts, append=len(data)), 4)
    char_codes = byte_windows(data)[char_starts] & (1 << 8 * widths) - 1
    offsets = np.searchsorted(char_starts, offsets + 2 * np.arange(len(offsets)))
    return Lists(char_codes.view(np.uint64), offsets)


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<i8", padded, strides=(1,))


def hash_ngrams(tokens: Lists, n: int, keep_short: bool = False) -> Lists:
    """Hash every n-gram of each token list.

    With ``keep_short``, a non-empty list of fewer than ``n`` tokens yields one shorter n-gram.
    """
    lengths = tokens.lengths
    counts = np.maximum(lengths - n + 1, (lengths > 0) & keep_short)
    offsets = lengths_to_offsets(counts)
    starts = concat_ranges(tokens.offsets[:-1], counts)
    hashes = tokens.values[starts]
    for step in range(1, n):
        short_indices = offsets[:-1][(counts > 0) & (lengths <= step)]
        short_hashes = hashes[short_indices]
        hashes *= _RADIX
        hashes += tokens.values.take(starts + step, mode="clip")
        hashes[short_indices] = short_hashes
    return Lists(splitmix64(hashes), offsets)
