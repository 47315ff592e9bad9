"""Document likelihood scoring with a byte-level language model and a word unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import Lists
from salesmart.llm.context_tree import extract_byte_ngrams, compute_code_lengths
from salesmart.llm.texts import LOWER_CASE, SPACE, Tokens, to_utf8_bytes, split_words
from salesmart.llm.token_tables import TokenTable, count_tokens, sum_token_values
from salesmart.sources.scratch import materialize


def score_documents(
    documents: DataFrame,
    training: DataFrame,
    depth: int = 4,
    head_size: int = 1_000_000,
) -> DataFrame:
    """Score each ``(doc_id, text)`` row with models fitted on every ``text`` in ``training``.

    A text is split into words on ASCII whitespace, with A-Z lowercased, and followed by an end
    token. A null or empty text consists of the end token only. Duplicate rows are counted and
    scored once per occurrence. Other columns are ignored.

    ``score`` is the log10 probability of those words, joined by single spaces, under context-tree
    weighting with ``depth`` bytes of context; ``bits_per_byte`` is its code length divided by
    ``n_bytes``, or 8 without training data. ``base_score`` is the log10 probability under a unigram
    model with add-one smoothing. ``n_known`` counts how many of the document's ``n_tokens`` occur
    in the training data, which has ``train_tokens`` tokens.

    Both models are Spark tables holding the full corpus counts. The result does not depend on
    ``head_size``, which limits how many entries of each table are broadcast.
    """
    tokenize_words = partial(split_words, folding=LOWER_CASE)

    def tokenize_ngrams(texts: pa.Array) -> Tokens:
        return extract_byte_ngrams(_normalize_texts(texts), depth)

    word_counts = materialize(count_tokens(training, tokenize_words, "binary"))
    vocabulary = word_counts.selectExpr(
        "*", "log10(uses + 1) AS evidence", "1 AS known"
    )
    train_ngrams, query_ngrams = (
        count_tokens(df, tokenize_ngrams, "long") for df in (training, documents)
    )
    code_lengths = materialize(compute_code_lengths(train_ngrams, query_ngrams, depth))
    sums = sum_token_values(
        documents,
        head_size,
        n_words=TokenTable(tokenize_words, vocabulary),
        n_bytes=TokenTable(tokenize_ngrams, code_lengths),
    )

    n_end_tokens = training.count()
    n_train_words, vocab_size = word_counts.agg(F.sum("uses"), F.count("*")).first()
    n_train_tokens = (n_train_words or 0) + n_end_tokens
    vocab_size = vocab_size + (n_end_tokens > 0)
    n_tokens = F.col("n_words") + 1
    base_score = (
        F.col("evidence")
        + math.log10(n_end_tokens + 1)
        - n_tokens * math.log10(n_train_tokens + vocab_size + 1)
    )
    return sums.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _normalize_texts(texts: pa.Array) -> Lists:
    """Return the bytes of each text's lowercased words, joined by single spaces."""
    data, offsets = to_utf8_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(LOWER_CASE), np.uint8)
    after_space = np.append(True, data == SPACE)
    after_space[offsets] = True
    data, offsets = _delete_positions(
        data, offsets, np.flatnonzero((data == SPACE) & after_space[:-1])
    )
    last_positions = offsets[1:][np.diff(offsets) > 0] - 1
    return _delete_positions(
        data, offsets, last_positions[data[last_positions] == SPACE]
    )


def _delete_positions(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> Lists:
    return Lists(
        np.delete(data, positions), offsets - np.searchsorted(positions, offsets)
    )
