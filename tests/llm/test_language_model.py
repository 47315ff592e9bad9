import math
from collections import Counter

import pytest

from salesmart.llm.language_model import score_documents
from salesmart.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    build_edge_case_corpus,
    generate_prose,
    write_corpus,
)
from tests.support import assert_rows_equal, query

NOISE_ID = 5_003


def extract_bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, str]]:
    """Return ``(prefix, context, bit)`` for each bit of the normalized text.

    ``prefix`` holds the earlier bits of the same byte. ``context`` holds the preceding ``depth``
    bytes, most recent first.
    """
    data = b"\xff" * depth + b" ".join((text or "").encode().lower().split()) + b"\xff"
    return [
        (
            f"{data[i]:08b}"[:bit_index],
            data[i - depth : i][::-1],
            f"{data[i]:08b}"[bit_index],
        )
        for i in range(depth, len(data))
        for bit_index in range(8)
    ]


def log_weighted_probability(events: Counter, level: int, depth: int) -> float:
    """Return the log probability of all ``(context, bit)`` events under a node.

    Uses the standard context tree weighting (CTW) recursion.
    """
    zeros, ones = (
        sum(n for (_, bit), n in events.items() if bit == value) for value in "01"
    )
    log_kt_prob = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
    )
    log_kt_prob -= math.log(math.pi)
    if level == depth:
        return log_kt_prob
    children = {}
    for event, count in events.items():
        children.setdefault(event[0][level], Counter())[event] = count
    log_children_prob = sum(
        log_weighted_probability(child, level + 1, depth) for child in children.values()
    )
    return max(log_kt_prob, log_children_prob) + math.log(
        (1 + math.exp(-abs(log_kt_prob - log_children_prob))) / 2
    )


def brute_force_score(
    text: str | None, train_texts: list[str | None], depth: int
) -> float:
    """Return the log10 probability of ``text``.

    Each bit's probability is the ratio of the tree's weighted probability with and without it.
    """
    trees = {}
    for prefix, *event in (
        entry
        for train_text in train_texts
        for entry in extract_bit_contexts(train_text, depth)
    ):
        trees.setdefault(prefix, Counter())[tuple(event)] += 1
    log_prob = 0
    for prefix, *event in extract_bit_contexts(text, depth):
        counts = trees.get(prefix, Counter())
        updated_counts = counts + Counter([tuple(event)])
        log_prob += log_weighted_probability(
            updated_counts, 0, depth
        ) - log_weighted_probability(counts, 0, depth)
    return log_prob / math.log(10)


@pytest.mark.parametrize(("depth", "head_size"), [(0, 1_000), (2, 30), (6, 0)])
def test_scores_match_reference_ctw_regardless_of_broadcast_size(
    spark, depth, head_size
):
    train_texts = [
        generate_prose(1, 25),
        "abc abc  ABD abc\n",
        "abc abc  ABD abc\n",
        None,
    ]
    texts = [generate_prose(1, 4), generate_prose(2, 4), " abc abd ", *EDGE_CASE_TEXTS]
    scores_df = score_documents(
        *(create_documents_df(spark, t) for t in (texts, train_texts)), depth, head_size
    )
    rows = scores_df.orderBy("doc_id").collect()
    expected = [brute_force_score(text, train_texts, depth) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-7)
    assert (rows[2].n_tokens, rows[2].n_known, rows[2].n_bytes) == (3, 3, 8)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    [row] = score_documents(
        create_documents_df(spark, ["any text"]), create_documents_df(spark, []), 1
    ).collect()
    assert (row.bits_per_byte, row.n_known, row.train_tokens, row.base_score) == (
        8,
        0,
        0,
        0,
    )


def test_word_counts_match_sql_and_held_out_noise_has_higher_bits_per_byte(
    spark, tmp_path
):
    corpus = build_edge_case_corpus()
    # This ID falls in the held-out split, and its text is deliberate noise.
    corpus["documents"].append(
        (NOISE_ID, "xq7#zzj wv0k$ yyhq 9fj3@ qqpw", None, None, None)
    )
    data_dir = write_corpus(tmp_path, corpus)
    scores_df = language_model_scores(spark, data_dir)
    scores_df.where("NOT held_out").toPandas().to_parquet(tmp_path / "training.parquet")
    expected = query(data_dir, "FROM word_count_scores")
    assert_rows_equal(scores_df.select(expected.column_names), expected)

    held_out_df = scores_df.where("held_out AND n_bytes > 25")
    bits_per_byte = dict(held_out_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte.pop(NOISE_ID) > 2 * max(bits_per_byte.values())
