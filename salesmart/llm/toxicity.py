"""A toxicity classifier that runs a GRU with attention over overlapping windows of words.

Each word's input concatenates its hashed embedding with an embedding of its character n-grams, so
the model generalizes to unseen spellings of known insults. Labels are document-level; the network
learns from them which windows, and which words within a window, are toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm import gru
from salesmart.llm.arrays import (
    Lists,
    hash_to_bucket,
    lengths_to_offsets,
    concat_ranges,
    sum_by_group,
)
from salesmart.llm.batches import map_texts, share
from salesmart.llm.optimizers import Adam, SparseAdagrad
from salesmart.llm.samples import SampleLimits, sample_labelled_texts
from salesmart.llm.texts import (
    ALPHANUMERIC,
    encode_characters,
    hash_ngrams,
    split_words,
    hash_strings,
)

_CHARACTER_NGRAMS = (4, 6)
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Each step samples ``per_label`` texts from each class."""

    buckets: int = 2**18
    dimensions: int = 8
    units: int = 12
    window: int = 32
    stride: int = 24
    steps: int = 400
    per_label: int = 6
    rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed embedding tables, network weights, and the window size and stride in words."""

    words: np.ndarray
    spellings: np.ndarray
    network: gru.Weights
    window: int
    stride: int

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the probability that any part of ``text`` is toxic.

        Window scores are pooled with a smooth maximum, so one toxic passage flags a long document.
        Rows are scored independently, with no shuffle. A null text, or one without words, is
        treated as a single window of padding.
        """
        shared_model = share(documents.sparkSession, self)
        scores = map_texts(
            lambda texts: pa.array(shared_model.value.predict(texts)), "text", "double"
        )
        return documents.withColumn(column, scores)

    def predict(self, texts: pa.Array) -> np.ndarray:
        batch = _Batch(texts, self)
        num_windows = batch.offsets[-1]
        # Fixed-size chunks keep rounding consistent, so a score does not depend on other texts.
        chunks = np.resize(
            np.arange(num_windows),
            (-(-num_windows // _WINDOWS_PER_BATCH), _WINDOWS_PER_BATCH),
        )
        inputs = (batch.inputs(batch.windows(chunk)) for chunk in chunks)
        logits = [
            gru.forward(self.network, vectors, mask)[0] for vectors, mask in inputs
        ]
        return _pool_windows(np.concatenate(logits)[:num_windows], batch.offsets)[0]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on a bounded ``sample`` of ``labels (doc_id, label)``, where 1 is toxic."""
    return train(*sample_labelled_texts(documents, labels, sample), config)


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    """Minimize cross-entropy by backpropagation through time. With no texts, all scores are 0.5."""
    if not 0 < config.stride < config.window:
        raise ValueError(
            "Windows must overlap: choose a stride between 0 and the window size."
        )
    rng = np.random.default_rng(config.seed)
    network = gru.init_weights(2 * config.dimensions, config.units, rng)
    embedding_tables = np.zeros((2, config.buckets, config.dimensions), np.float32)
    model = ToxicityModel(*embedding_tables, network, config.window, config.stride)
    network_optimizer, word_optimizer, ngram_optimizer = Adam(network), *map(
        SparseAdagrad, embedding_tables
    )

    indices_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for step in range(config.steps if indices_by_label else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, config.per_label) for indices in indices_by_label]
        )
        batch = _Batch(texts.take(batch_indices), model)
        codes = batch.windows(slice(None))
        logits, backward = gru.forward(network, *batch.inputs(codes))
        scores, window_weights = _pool_windows(logits, batch.offsets)
        errors = np.repeat(scores - labels[batch_indices], np.diff(batch.offsets))
        d_network, d_inputs = backward((errors * window_weights).astype(np.float32))
        d_words, d_ngrams = batch.embedding_gradients(codes, d_inputs)
        network_optimizer.step(
            d_network, config.rate * min(1, 2 - 2 * step / config.steps)
        )
        word_optimizer.step(*d_words)
        ngram_optimizer.step(*d_ngrams)
    return model


class _Batch:
    """A batch of texts, stored as one input vector per distinct word plus the window positions."""

    def __init__(self, texts: pa.Array, model: ToxicityModel):
        vocabulary, words = split_words(texts, ALPHANUMERIC)
        characters = encode_characters(vocabulary)
        self._words = hash_to_bucket(hash_strings(vocabulary), len(model.words))
        self._grams = [
            Lists(hash_to_bucket(hashes, len(model.spellings)), offsets)
            for hashes, offsets in (
                hash_ngrams(characters, n, keep_short=True) for n in _CHARACTER_NGRAMS
            )
        ]
        self._scale = (
            sum(ngrams.lengths for ngrams in self._grams).astype(np.float32)[:, None]
            ** -0.5
        )
        ngram_vectors = (
            sum(ngrams.sums_of(model.spellings) for ngrams in self._grams) * self._scale
        )
        # The last vector pads windows that extend past the end of their text.
        self._vectors = np.pad(
            np.hstack([model.words[self._words], ngram_vectors]), ((0, 1), (0, 0))
        )
        self._blank = len(vocabulary)
        self._codes = np.append(words.values, self._blank)

        window_counts = 1 - np.minimum(model.window - words.lengths, 0) // model.stride
        self.offsets = lengths_to_offsets(window_counts)
        self._starts = (
            np.repeat(words.offsets[:-1], window_counts)
            + concat_ranges(0, window_counts) * model.stride
        )
        self._ends = np.repeat(words.offsets[1:], window_counts)
        self._steps = np.arange(model.window)[:, None]

    def windows(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the word codes of the selected windows, with shape ``(step, window)``."""
        positions = self._starts[indices] + self._steps
        return self._codes[np.where(positions < self._ends[indices], positions, -1)]

    def inputs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = (codes != self._blank) | (self._steps == 0)
        return np.ascontiguousarray(self._vectors.take(codes, axis=0).mT), mask

    def embedding_gradients(
        self, codes: np.ndarray, d_inputs: np.ndarray
    ) -> tuple[tuple, tuple]:
        """Return ``(buckets, gradients)`` for the word and character n-gram embedding tables."""
        d_steps = d_inputs.transpose(1, 0, 2).reshape(-1, codes.size).T
        d_vectors = sum_by_group(codes.ravel(), d_steps, len(self._vectors))[:-1]
        d_words, d_ngram_vectors = np.hsplit(d_vectors, 2)
        ngram_buckets = np.concatenate([ngrams.values for ngrams in self._grams])
        word_indices = np.concatenate([ngrams.owners() for ngrams in self._grams])
        return (self._words, d_words), (
            ngram_buckets,
            (d_ngram_vectors * self._scale)[word_indices],
        )


def _pool_windows(
    logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool window logits, returning each text's probability and each window's softmax weight.

    Window odds are summed and divided by the square root of the window count. One high-scoring
    window still flags a long text, while low scores over thousands of clean windows do not
    accumulate into a false positive.
    """
    logits = logits.astype(np.float64)
    counts = np.diff(offsets)
    log_sum_exp = np.logaddexp.reduceat(logits, offsets[:-1])
    pooled = log_sum_exp - 0.5 * np.log(counts)
    return 0.5 + 0.5 * np.tanh(pooled / 2), np.exp(
        logits - np.repeat(log_sum_exp, counts)
    )
