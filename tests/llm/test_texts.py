"""Tests for the batch kernels against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from salesmart.llm.arrays import Lists
from salesmart.llm.batches import iter_slices
from salesmart.llm.texts import (
    ALPHANUMERIC,
    LOWER_CASE,
    encode_characters,
    hash_ngrams,
    split_words,
)

BATCHES = some.lists(
    some.none() | some.text("aAbZ09 \t\n\v\x1c\0.[`{éÉ😀 ", max_size=12)
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def as_lists(lists: Lists) -> list[list]:
    return [
        lists.values[start:end].tolist()
        for start, end in zip(lists.offsets, lists.offsets[1:])
    ]


@pytest.mark.parametrize(
    ("folding", "word"),
    [(LOWER_CASE, rb"\S+"), (ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+")],
    ids="ab",
)
@HYPOTHESIS_SETTINGS
@given(BATCHES)
def test_split_words_matches_regex(folding, word, texts):
    vocabulary, codes = split_words(
        pa.array(["before", *texts], pa.string())[1:], folding
    )
    actual = [
        [vocabulary[code].as_py() for code in text_codes]
        for text_codes in as_lists(codes)
    ]
    assert actual == [re.findall(word, (text or "").encode().lower()) for text in texts]


@HYPOTHESIS_SETTINGS
@given(BATCHES, some.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    hashes, ngrams = [], []
    for batch in (texts, *([text] for text in texts)):
        word_hashes = split_words(pa.array(batch, pa.string()), LOWER_CASE).hashed()
        hashes += hash_ngrams(word_hashes, n, keep_short=True).values.tolist()
        for words in filter(
            None, ((text or "").encode().lower().split() for text in batch)
        ):
            ngrams += [
                tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))
            ]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_encodes_code_points_between_word_boundaries():
    char_codes = as_lists(encode_characters(pa.array(["a", "é😀€"])))
    assert char_codes == [
        [int.from_bytes(c.encode(), "little") for c in w] for w in (" a ", " é😀€ ")
    ]


def test_sums_and_counts_handle_empty_lists():
    lists = Lists(np.array([2, 0, 2, 1]), np.array([0, 0, 3, 3, 4, 4]))
    assert lists.sums_of(np.array([1, 10, 100])).tolist() == [0, 201, 0, 10, 0]
    distinct, counts = lists.counted()
    assert (as_lists(distinct), counts.tolist()) == (
        [[], [0, 2], [], [1], []],
        [1, 2, 1],
    )


def test_slices_keep_texts_intact_and_in_order():
    texts = ["x" * 5_000, None, *["y" * 300] * 10]
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 1_000)]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 4
    assert list(iter_slices(pa.array([], pa.string()))) == []
