"""Connected components by graph contraction, in a number of iterations logarithmic in their size.

The method follows "In-database connected component analysis" (Bögeholz, Brand and Todor, 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_safe_join
from salesmart.sources.scratch import materialize_narrow

_PASSES_BY_LABEL = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of each ``node`` connected by the edges ``(a, b)``.

    Each iteration maps every node to the label with the smallest hash among itself and its
    neighbours, then relabels the edges. Rehashing each time shrinks any graph by a constant factor,
    so a chain of a million edges takes about twenty iterations instead of a million. Neighbours are
    aggregated, never collected, so node degree is not limited. The first iterations use the
    smallest label instead, which immediately resolves the common cases of stars and cliques.
    """
    edges = materialize_narrow(_normalize_edges(edges))
    mappings = []
    for salt in count():
        if mappings and edges.isEmpty():
            break
        mapping = materialize_narrow(_select_neighbour_labels(edges, salt))
        mappings.append(mapping)
        edges = materialize_narrow(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )

    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _select_neighbour_labels(edges: DataFrame, salt: int) -> DataFrame:
    ranks = [
        F.xxhash64(F.lit(salt), column) if salt >= _PASSES_BY_LABEL else F.lit(0)
        for column in "ab"
    ]
    ranked_labels = [
        F.struct(rank, F.col(column).alias("name")) for rank, column in zip(ranks, "ab")
    ]
    endpoints = F.explode(F.array("a", "b")).alias("node")
    candidates = edges.select(endpoints, F.least(*ranked_labels).alias("best"))
    return candidates.groupBy("node").agg(F.min("best")["name"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply ``mapping`` to the labels in ``column``, leaving unmapped labels unchanged."""
    joined = skew_safe_join(df, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
