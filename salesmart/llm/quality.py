"""A quality classifier based on learned subword embeddings.

The model follows "Bag of Tricks for Efficient Text Classification" (Joulin et al., 2017): a text
is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a
softmax layer maps that mean to the probabilities of poor and good quality.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.arrays import Lists, hash_to_bucket
from salesmart.llm.batches import map_texts, iter_slices
from salesmart.llm.samples import SampleLimits, sample_labelled_texts
from salesmart.llm.texts import (
    CASE_SENSITIVE,
    Tokens,
    encode_characters,
    hash_ngrams,
    split_words,
)

_CHARACTER_NGRAMS = (2, 3, 4)
_OUTPUT_LEARNING_RATE = 0.02
# Words never contain whitespace, so this token cannot collide with a real word.
_REPEAT_TOKEN = b"\tditto"


@dataclass(frozen=True)
class QualityModel:
    """``embeddings`` has one row per hash bucket; ``output`` and ``bias`` map to two classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the probability that the full ``text`` is of good quality.

        Rows are scored independently, with no shuffle. A null or blank text maps to the zero
        vector, so its score depends only on the bias.
        """
        # The output layer is linear, so applying it before mean pooling is equivalent and cheaper.
        bucket_logits = documents.sparkSession.sparkContext.broadcast(
            self.embeddings @ self.output
        )
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            mean_logits = _Features(texts, len(bucket_logits.value)).means(
                bucket_logits.value.astype(np.float64)
            )
            return pa.array(_softmax(mean_logits + bias)[:, 1])

        return documents.withColumn(column, map_texts(predict_proba, "text", "double"))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    buckets: int = 2**18,
    dimensions: int = 16,
    steps: int = 20_000,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Fit by stochastic gradient descent on a bounded ``sample`` of ``labels (doc_id, label)``.

    Label 1 means good quality. Each of the ``steps`` samples one text, with both classes equally
    likely, and the learning rate decays linearly to zero. Without labelled texts, all scores are 0.5.
    """
    texts, classes = sample_labelled_texts(documents, labels, sample)
    bags = [
        bag
        for batch in iter_slices(texts, 2**19)
        for bag in _Features(batch, buckets).bags()
    ]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((buckets, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)

    sample_weights = 1 / np.bincount(classes)[classes]
    sample_indices = (
        rng.choice(len(bags), steps, p=sample_weights / sample_weights.sum())
        if bags
        else []
    )
    for step, index in enumerate(sample_indices):
        features, frequencies = bags[index]
        vectors = embeddings.take(features, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ output + bias)
        error[classes[index]] -= 1
        error *= learning_rate * (1 - step / steps)
        # Divide by the squared norm so the update to the mean is independent of text length.
        vectors -= np.outer(frequencies / (frequencies @ frequencies), output @ error)
        embeddings[features] = vectors
        output -= _OUTPUT_LEARNING_RATE * np.outer(mean, error)
        bias -= _OUTPUT_LEARNING_RATE * error
    return QualityModel(embeddings, output, bias)


class _Features:
    """Hashed features of a batch: word unigrams and bigrams by text, character n-grams by word."""

    def __init__(self, texts: pa.Array, buckets: int):
        tokens = _mark_repeated_words(split_words(texts, CASE_SENSITIVE))
        words = tokens.hashed()
        characters = encode_characters(tokens.vocabulary)

        def to_buckets(hashes: Lists) -> Lists:
            return Lists(hash_to_bucket(hashes.values, buckets), hashes.offsets)

        self._words = tokens.codes
        self._by_text = [to_buckets(words), to_buckets(hash_ngrams(words, 2))]
        self._by_word = [
            to_buckets(hash_ngrams(characters, n)) for n in _CHARACTER_NGRAMS
        ]

    def means(self, table: np.ndarray) -> np.ndarray:
        """Average ``table`` rows over each text's features, summing each distinct word once."""
        totals = sum(group.sums_of(table) for group in self._by_text)
        totals += self._words.sums_of(
            sum(group.sums_of(table) for group in self._by_word)
        )
        counts = sum(group.lengths for group in self._by_text)
        counts += self._words.sums_of(sum(group.lengths for group in self._by_word))
        return totals / np.maximum(counts, 1)[:, None]

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct features and their relative frequencies."""
        codes, offsets = self._words
        feature_groups = self._by_text + [
            group.take(codes).merge(offsets) for group in self._by_word
        ]
        bags = []
        for text_features in zip(
            *(np.split(group.values, group.offsets[1:-1]) for group in feature_groups)
        ):
            features, counts = np.unique(
                np.concatenate(text_features).astype(np.int32), return_counts=True
            )
            bags.append((features, (counts / counts.sum()).astype(np.float32)))
        return bags


def _mark_repeated_words(tokens: Tokens) -> Tokens:
    """Replace consecutive repeats with a special token so repetition generalizes across words."""
    vocabulary, codes = tokens
    is_repeat = (codes.values == np.roll(codes.values, 1)) & (codes.positions() > 0)
    marked_codes = Lists(
        np.where(is_repeat, len(vocabulary), codes.values), codes.offsets
    )
    return Tokens(
        pa.concat_arrays([vocabulary, pa.array([_REPEAT_TOKEN])]), marked_codes
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
