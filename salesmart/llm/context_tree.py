"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, as Spark aggregations.

Each byte is decomposed into eight binary decisions. A decision is identified by the preceding bits
of its byte and has its own context tree over the preceding bytes. Every node has a
Krichevsky-Trofimov (KT) estimate from the zero and one counts observed in its context, and a
weighted probability: the mean of its KT block probability and the product of its children's
weighted probabilities. The ratio of these two terms sets the node's mixing weight relative to
deeper contexts, and a prediction is the weighted mixture of the estimates at all depths.

An n-gram is a byte and its context, packed into an integer with the oldest byte in the least
significant position. Node IDs use the same layout, with the decision in place of the predicted
byte. Shifting a node ID right by one byte gives its parent's ID.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import Lists, lengths_to_offsets, concat_ranges
from salesmart.llm.texts import Tokens, byte_windows
from salesmart.sources.scratch import materialize

# This byte never occurs in UTF-8. It terminates each text and pads the initial context.
END_OF_TEXT = 0xFF
MAX_DEPTH = 6


def extract_byte_ngrams(texts: Lists, depth: int) -> Tokens:
    """Return one n-gram per byte of each text, plus one for its end-of-text marker."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes.")
    padded = np.insert(texts.values, np.repeat(texts.offsets, depth + 1), END_OF_TEXT)
    counts = texts.lengths + 1
    # Mask out the padding n-grams between one text's end-of-text n-gram and the next text's first.
    pad_starts = texts.offsets + (depth + 1) * np.arange(len(texts.offsets))
    is_valid = np.ones(len(padded), bool)
    is_valid[0] = is_valid[pad_starts[-1] + 1 :] = False
    is_valid[concat_ranges(pad_starts[1:] - depth + 1, np.full(len(counts), depth))] = (
        False
    )
    ngrams = byte_windows(padded)[is_valid]
    ngrams &= 256 ** (depth + 1) - 1
    return Tokens.of(pa.array(ngrams), lengths_to_offsets(counts))


def compute_code_lengths(
    train_counts: DataFrame, query_counts: DataFrame, depth: int
) -> DataFrame:
    """Return ``query_counts (token, uses)`` with each n-gram's code length in ``bits``.

    The model is fitted on ``train_counts``. Query n-grams are added to the tree with zero counts,
    so they do not affect any probability. Each level takes one aggregation in the bottom-up pass
    and one join in the top-down pass. A node has at most 256 children, so there are no hot keys
    and the tree can be arbitrarily large.
    """
    ngram_counts = (
        train_counts.select("token", F.col("uses").alias("seen"))
        .unionByName(query_counts, allowMissingColumns=True)
        .groupBy("token")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("seen", "uses")
            )
        )
    )
    decisions = _explode_bit_decisions(materialize(ngram_counts), depth)
    levels = _compute_weighted_levels(decisions, depth)

    mixture = levels[0].select(
        "node", F.col("one").alias("p_one"), F.col("deeper").alias("rest")
    )
    for level in levels[1:]:
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = level.join(
            parents, F.shiftright("node", 8) == F.col("parent")
        ).selectExpr("node", "p_one + rest * one AS p_one", "rest * deeper AS rest")

    probability = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(
        1 - F.col("p_one")
    )
    query_decisions = decisions.filter("uses > 0").join(mixture, "node")
    return query_decisions.groupBy("token", "uses").agg(
        F.sum(-F.log2(probability)).alias("bits")
    )


def _explode_bit_decisions(ngrams: DataFrame, depth: int) -> DataFrame:
    """Explode each n-gram into eight rows, each with a ``bit`` and the leaf ``node`` predicting it."""
    byte_expr = f"shiftright(token, {8 * depth})"
    decision_expr = f"shiftright(256 + {byte_expr}, place + 1)"
    return ngrams.withColumn("place", F.explode(F.lit(list(range(8))))).selectExpr(
        "*",
        f"shiftleft({decision_expr}, {8 * depth}) + token % {256**depth} AS node",
        f"getbit({byte_expr}, place) AS bit",
    )


def _compute_weighted_levels(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return one DataFrame of nodes per tree level, ordered from the roots to the leaves.

    ``one`` is the node's weighted probability of a 1 bit, and ``deeper`` is the mixing weight
    assigned to deeper contexts.
    """
    children = decisions.selectExpr(
        "node", "seen * (1 - bit) AS zeros", "seen * bit AS ones"
    )
    levels = []
    for _ in range(depth + 1):
        nodes = children.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in children.columns[1:])
        )
        nodes = nodes.withColumn(
            "own", _log_kt_probability(F.col("zeros"), F.col("ones"))
        )
        if levels:
            log_odds = F.col("own") - F.col("weighted")
            log_weighted = (
                F.greatest("own", "weighted")
                + F.log1p(F.exp(-F.abs(log_odds)))
                - math.log(2)
            )
            weight_columns = {
                "weighted": log_weighted,
                "deeper": 1 / (1 + F.exp(log_odds)),
            }
        else:
            weight_columns = {"weighted": F.col("own"), "deeper": F.lit(0.0)}
        nodes = materialize(nodes.withColumns(weight_columns).drop("own"))
        p_one_expr = "(1 - deeper) * (ones + 0.5D) / (zeros + ones + 1) AS one"
        levels.insert(0, nodes.selectExpr("node", "deeper", p_one_expr))
        children = nodes.select(
            F.shiftright("node", 8).alias("node"), "zeros", "ones", "weighted"
        )
    return levels


def _log_kt_probability(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    log_ratio = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return F.when(zeros + ones > 0, log_ratio - math.log(math.pi)).otherwise(0.0)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at x + 6 for ten-decimal accuracy."""
    y = x + 6.0
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (y * y)) / (y * y)) / (y * y)
    ) / y
    rising_factorial = math.prod((x + float(step) for step in range(1, 6)), start=x)
    return (
        (y - 0.5) * F.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
