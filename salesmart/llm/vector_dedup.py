"""Find groups of near-duplicate embeddings using a sharded nearest-neighbour graph.

1. Deduplicate identical vectors into nodes, and assign each node to its nearest cluster shards.
2. Build a robust-pruned graph per shard, and merge each node's adjacency lists across shards.
3. Run a range search for every node in each of its shards, starting from the shard's medoid.
   Verify the candidates in double precision.
4. Measure recall by comparing a sample of nodes against all nodes. If it is too low, rebuild the
   graph with more overlap and a wider beam.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import coalesce_zero
from salesmart.llm import graph_index
from salesmart.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from salesmart.llm.rows import with_row_id
from salesmart.llm.tiles import partition_groups, into_tiles
from salesmart.llm.vector_shards import assign_shards, to_unit_vectors
from salesmart.operators.components import connected_components
from salesmart.operators.joins import skew_safe_join
from salesmart.sources.scratch import materialize

log = logging.getLogger(__name__)

_AUDIT_BLOCK_SIZE = 2_048


@dataclass(frozen=True)
class IndexConfig:
    """Settings for the graph index and the recall check it must pass within ``attempts`` builds."""

    shard_size: int = 2_048
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audit_vectors: int = 2_000
    min_recall: float = 0.9
    attempts: int = 3


class LowRecallError(RuntimeError):
    """Raised when recall is still below ``min_recall`` after the last attempt."""


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Rows are linked when their cosine similarity is at least ``threshold``, which must be between
    0 and 1. There are no false positives, and ``recall`` is the fraction of true links found,
    measured on a sample. A component's id is its smallest non-null ``vec_id``, and rows with that
    id are marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other, and
    other columns are ignored. Links are counted and merged locally, so the full edge list is never
    materialized.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must be between 0 and 1.")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    key = F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in (0, 1)))
    rows = embeddings.select("vec_id", "embedding", F.when(is_valid, key).alias("key"))
    nodes = rows.filter(F.isnotnull("key")).groupBy(
        "key", F.col("embedding").alias("vector")
    )
    nodes = with_row_id(
        nodes.agg(F.count("*").alias("copies"), F.min("vec_id").alias("id")), "node"
    )

    matches, recall = _search_with_recall_check(nodes, threshold, index)
    components = connected_components(matches.selectExpr("root AS a", "node AS b"))
    node_stats = materialize(
        nodes.join(_count_links(matches), "node", "left")
        .join(components, "node", "left")
        .select(
            "key",
            "id",
            (coalesce_zero("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids = node_stats.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_safe_join(
        rows, skew_safe_join(node_stats, component_ids, "component"), "key", "left"
    ).select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def _search_with_recall_check(
    nodes: DataFrame, threshold: float, index: IndexConfig
) -> tuple[DataFrame, float]:
    ground_truth = materialize(
        _count_exact_links(nodes, threshold, index.audit_vectors)
    )
    for _ in range(index.attempts):
        matches = materialize(_search_shards(nodes, threshold, index))
        comparison = ground_truth.join(_count_links(matches), "node", "left").fillna(0)
        # Use the lower of per-link and per-vector recall, so a dense cluster cannot mask misses.
        recall_df = comparison.selectExpr(
            "least(sum(links) / sum(due), avg(links / due), 1.0D)"
        )
        recall = recall_df.first()[0]
        log.info("The neighbour graph has a recall of %.3f with %s", recall, index)
        if recall >= index.min_recall:
            return matches, recall
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    raise LowRecallError(f"The recall is {recall:.3f} after {index.attempts} attempts.")


def _count_links(matches: DataFrame) -> DataFrame:
    return matches.groupBy("node").agg(F.sum("links").alias("links"))


def _search_shards(nodes: DataFrame, threshold: float, index: IndexConfig) -> DataFrame:
    """Return partial link counts and local component roots as ``(node, root, links)`` rows.

    Shards that are still oversized are searched in tiles. Their central nodes are marked
    ``settled``: they are all linked to each other, so their links are counted without comparison.
    """
    assignments = assign_shards(nodes, threshold, index.shard_size, index.overlap)
    dense_shards = assignments.filter("central").groupBy("shard").count()
    dense_shards = dense_shards.filter(F.col("count") > index.shard_size)
    members = materialize(
        skew_safe_join(assignments, dense_shards, "shard", "left").select(
            "node",
            "shard",
            F.collect_list("shard").over(Window.partitionBy("node")).alias("shards"),
            (F.col("central") & F.isnotnull("count")).alias("settled"),
            F.lit(1).alias("weight"),
        )
    )

    def build_subgraph(part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        vectors = to_unit_vectors(part["vector"]).astype(np.float32)
        graph = graph_index.build_graph(vectors, index.degree, index.beam, index.alpha)
        node_ids = part["node"].to_numpy()
        neighbours = to_list_array(
            node_ids[graph[graph >= 0]], lengths_to_offsets((graph >= 0).sum(axis=1))
        )
        return pa.table({"node": node_ids, "neighbours": neighbours})

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("node"), threshold, index.beam)

    parts = partition_groups(members, "shard", index.shard_size).select(
        "node", "shard", "part"
    )
    graph = (
        parts.join(nodes.select("node", "vector"), "node")
        .groupBy("shard", "part")
        .applyInArrow(build_subgraph, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            )
        )
    )
    indexed_nodes = nodes.select("node", "vector", "copies").join(graph, "node")
    tile_matches = (
        skew_safe_join(
            into_tiles(members, "shard", index.shard_size), indexed_nodes, "node"
        )
        .groupBy("shard", "low", "high")
        .applyInArrow(search, "node long, root long, links long")
    )

    settled_nodes = members.filter("settled").join(
        nodes.select("node", "copies"), "node"
    )
    totals = settled_nodes.groupBy("shard").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    settled_matches = skew_safe_join(settled_nodes, totals, "shard").selectExpr(
        "node", "root", "`all` - copies AS links"
    )
    return tile_matches.unionByName(settled_matches)


def _search_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Search the graph of the tile's ``high`` part, using the nodes of its ``low`` part as queries."""
    node_ids, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    query_rows, target_rows = (
        np.flatnonzero(parts == tile[side][0].as_py()) for side in ("low", "high")
    )
    vectors = to_unit_vectors(tile["vector"])
    adjacency = np.zeros((len(tile), len(tile)), bool)
    if len(target_rows):
        neighbours = -np.sort(
            -_to_padded_indices(tile["neighbours"], node_ids[target_rows])
        )
        vectors_f32 = vectors.astype(np.float32)
        adjacency[np.ix_(query_rows, target_rows)] = graph_index.range_search(
            vectors_f32[target_rows],
            neighbours[target_rows],
            vectors_f32[query_rows],
            neighbours[query_rows],
            beam_width,
            threshold,
        )
    np.fill_diagonal(adjacency, False)
    matched_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    adjacency, vectors = (
        adjacency[np.ix_(matched_rows, matched_rows)],
        vectors[matched_rows],
    )

    # A pair may share several shards. Count it only in the lowest to avoid double counting.
    shards = np.unique(tile["shards"].combine_chunks().flatten())
    lower_shards = _to_padded_indices(
        tile["shards"], shards[shards < tile["shard"][0].as_py()]
    )[matched_rows]
    for row, row_shards in enumerate(lower_shards):
        candidates = np.flatnonzero(adjacency[row])
        shares_lower_shard = (
            lower_shards[candidates, :, None] == row_shards[row_shards >= 0]
        ).any(axis=(1, 2))
        adjacency[row, candidates] = ~shares_lower_shard & (
            vectors[candidates] @ vectors[row] >= threshold
        )
    adjacency |= adjacency.T

    link_counts = np.array(
        [copies[matched_rows[row]].sum() for row in adjacency], np.int64
    )
    return pa.table(
        {
            "node": node_ids[matched_rows],
            "root": node_ids[matched_rows[_find_component_roots(adjacency)]],
            "links": link_counts,
        }
    )


def _to_padded_indices(lists: pa.ChunkedArray, value_set: np.ndarray) -> np.ndarray:
    """Convert lists to rows of indices into ``value_set``, with -1 for missing values and padding."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    indices = np.full((len(lists), max(lengths.max(), 1)), -1)
    cells = np.repeat(np.arange(len(lists)), lengths), concat_ranges(0, lengths)
    indices[cells] = (
        pc.index_in(lists.flatten(), pa.array(value_set)).fill_null(-1).to_numpy()
    )
    return indices


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _count_exact_links(
    nodes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Return brute-force link counts as ``(node, due)`` for sampled nodes with at least one link."""
    sampled_nodes = nodes.filter(
        F.pmod(F.xxhash64("key"), max(nodes.count(), 1)) < sample_size
    )
    sample = (
        sampled_nodes.orderBy("key")
        .limit(sample_size)
        .select("node", "vector")
        .toArrow()
    )
    queries = {
        dimension: (rows["node"].to_numpy(), to_unit_vectors(rows["vector"]))
        for dimension, rows in _group_by_dimension(sample)
    }
    queries = nodes.sparkSession.sparkContext.broadcast(queries)

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for block in pa.table(batch).to_batches(_AUDIT_BLOCK_SIZE)
        )
        for dimension, rows in (
            group for block in blocks for group in _group_by_dimension(pa.table(block))
        ):
            if dimension in queries.value:
                node_ids, vectors = queries.value[dimension]
                is_match = vectors @ to_unit_vectors(rows["vector"]).T >= threshold
                is_match &= node_ids[:, None] != rows["node"].to_numpy()
                has_match = is_match.any(axis=1)
                link_counts = is_match[has_match] @ rows["copies"].to_numpy()
                yield pa.record_batch({"node": node_ids[has_match], "due": link_counts})

    counts = nodes.select("node", "vector", "copies").mapInArrow(
        count_partition_links, "node long, due long"
    )
    return counts.groupBy("node").agg(F.sum("due").alias("due"))


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dimensions = pc.list_value_length(rows["vector"])
    for dimension in dimensions.unique().to_pylist():
        yield dimension, rows.filter(pc.equal(dimensions, dimension))
