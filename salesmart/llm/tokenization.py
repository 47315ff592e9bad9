"""Encode batches of texts as token ids, using a ``tokenizers`` vocabulary file."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmart.llm.arrays import Lists, to_list_array, lengths_to_offsets
from salesmart.llm.batches import iter_slices
from salesmart.llm.texts import (
    CASE_SENSITIVE,
    SPACE,
    Tokens,
    to_utf8_bytes,
    split_words,
)

_CACHE_BYTES = 48_000_000
_WORDS_PER_CALL = 200
_PROBE_TEXT = " It's  2 o'clock,\tsaid\nÉloïse.\r\n\n(Quite\vso!)\f— e.g., x... a,b "


class Encoder:
    """A tokenizer that can be broadcast. It adds no special tokens and never truncates.

    If a probe text shows that the tokenizer drops whitespace and encodes words independently, each
    distinct word is encoded once and stored in a bounded cache. This produces the same ids several
    times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = _concat_lists([])

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        entries = self._tokenizer.get_vocab().items()
        self._word_ends = np.array(
            [id_ for token, id_ in entries if token.endswith(suffix)], int
        )

        special_tokens = map(str, self._tokenizer.get_added_tokens_decoder().values())
        probe = pa.array([" ".join([_PROBE_TEXT, *special_tokens])])
        full_text_ids = self._encode_each(probe)
        per_word_ids = self._encode_by_word(probe)
        self._by_word = np.array_equal(full_text_ids.values, per_word_ids.values)

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Encoder":
        """Load a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array) -> Lists:
        """Return the uint32 token ids of each text, treating nulls as empty."""
        return (self._encode_by_word if self._by_word else self._encode_each)(
            texts.fill_null("")
        )

    def _encode_by_word(self, texts: pa.Array) -> Lists:
        vocabulary, words = _pretokenize(texts)
        matches = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches[cache_hits]] = cache_hits

        strings = vocabulary.cast(pa.string())
        is_alpha = pc.utf8_is_alpha(strings).to_numpy(zero_copy_only=False)
        alpha_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        cache_misses = np.concatenate([alpha_misses, other_misses])
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_ids = self._encode_plain(strings.take(alpha_misses)), self._encode_each(
            strings.take(other_misses)
        )
        self._words = pa.concat_arrays([self._words, vocabulary.take(cache_misses)])
        self._ids = _concat_lists([self._ids, *new_ids])

        ids = self._ids.take(cache_indices).take(words.values).merge(words.offsets)
        if self._words.nbytes + self._ids.values.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            midpoint = (
                np.searchsorted(self._ids.offsets, self._ids.offsets[-1] // 2, "right")
                - 1
            )
            self._words, self._ids = self._words[:midpoint], self._ids.take(
                np.arange(midpoint)
            )
        return ids

    def _encode_plain(self, words: pa.Array) -> Lists:
        """Encode alphabetic words in bulk, or individually if the ids do not mark word boundaries."""
        chunk_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        ids = self._encode_each(
            pc.binary_join(to_list_array(words, chunk_offsets), " ")
        ).values
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(ends) != len(words):
            return self._encode_each(words)
        return Lists(ids, np.append(0, ends))

    def _encode_each(self, texts: pa.Array) -> Lists:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        parts = []
        for batch in iter_slices(texts, 2**16):
            encoded = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            encoded = [encoding.ids for encoding in encoded]
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            parts.append(Lists(ids, lengths_to_offsets(list(map(len, encoded)))))
        return _concat_lists(parts)


def _pretokenize(texts: pa.Array) -> Tokens:
    """Split on whitespace and between a letter and a period or comma, to increase cache hits."""
    data, offsets = to_utf8_bytes(texts)
    punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    previous_bytes = data[punctuation_indices - 1] | 0x20
    split_points = punctuation_indices[
        (previous_bytes >= ord("a")) & (previous_bytes <= ord("z"))
    ]
    buffers = offsets + np.searchsorted(split_points, offsets), np.insert(
        data, split_points, SPACE
    )
    texts = pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
    return split_words(texts, CASE_SENSITIVE)


def _concat_lists(parts: list[Lists]) -> Lists:
    values = np.concatenate([np.zeros(0, np.uint32), *(part.values for part in parts)])
    return Lists(
        values, np.concatenate([[0], *(part.lengths for part in parts)]).cumsum()
    )
