"""A single-layer nearest-neighbour graph over unit vectors, with batched construction and search.

The graph follows "DiskANN" (Subramanya et al., 2019). It is stored as an array with one adjacency
list per vector, padded with -1.
"""

import numpy as np

from salesmart.llm.arrays import concat_ranges

_BATCH_SIZE = 256
# The search relaxes the similarity threshold by this much to allow for float32 rounding error.
_ROUNDING_TOLERANCE = 1e-4


def find_medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.sum(axis=0)).argmax())


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build a graph with at most ``degree`` neighbours per node, inserting in growing batches.

    For each new vector, search from the medoid, prune the visited nodes to select its neighbours,
    and add reverse edges. Adjacency lists may grow to twice the degree before being pruned.
    """
    size, medoid = len(vectors), find_medoid(vectors)
    graph = np.full((size, 2 * degree), -1)
    order = np.random.default_rng(size).permutation(np.delete(np.arange(size), medoid))
    n_inserted = 0
    while n_inserted < len(order):
        batch = order[n_inserted : n_inserted + min(n_inserted // 2 + 4, _BATCH_SIZE)]
        n_inserted += len(batch)
        scores = greedy_search(
            vectors, graph, vectors[batch], np.full((len(batch), 1), medoid), beam
        )
        # Nodes in this batch are not yet reachable in the graph, so compare them directly.
        scores[:, batch] = vectors[batch] @ vectors[batch].T
        nearest = np.argpartition(-scores, min(3 * degree, size), axis=1)[
            :, : 3 * degree
        ]
        candidates = np.where(np.take_along_axis(scores, nearest, 1) > -2, nearest, -1)
        graph[batch, :degree] = robust_prune(vectors, batch, candidates, degree, alpha)
        _add_reverse_edges(vectors, graph, batch, degree, alpha)
    return robust_prune(vectors, np.arange(size), graph, degree, alpha)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates.

    Repeatedly select the nearest remaining candidate, then drop the candidates that are at least
    ``alpha`` times closer to it than to the node.
    """
    neighbours = np.full((len(nodes), degree), -1)
    for offset in range(0, len(nodes), _BATCH_SIZE):
        node_ids = nodes[offset : offset + _BATCH_SIZE]
        candidate_ids = candidates[offset : offset + _BATCH_SIZE]
        rows = np.arange(len(node_ids))
        points = vectors[candidate_ids]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        dist_to_node = 1 - (points @ vectors[node_ids, :, None])[..., 0]
        eligible = (candidate_ids >= 0) & (candidate_ids != node_ids[:, None])
        for slot in range(degree):
            best = np.where(eligible, dist_to_node, np.inf).argmin(axis=1)
            neighbours[offset + rows, slot] = selected = np.where(
                eligible[rows, best], candidate_ids[rows, best], -1
            )
            dist_to_selected = 1 - (points @ points[rows, best, :, None])[..., 0]
            eligible &= (alpha**2 * dist_to_selected > dist_to_node) & (
                candidate_ids != selected[:, None]
            )
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return each query's cosine similarity to every visited node, with -inf for unvisited nodes.

    Each query tracks its ``beam`` nearest nodes so far and visits the neighbours of the nearest
    unexpanded one. The result has an extra column for the padding index -1.
    """
    scores = np.full((len(queries), len(vectors) + 1), -np.inf, np.float32)
    active = np.arange(len(queries))
    candidates = entry_points
    beam_nodes = np.full((len(queries), beam), -1)
    beam_scores = np.full(beam_nodes.shape, -np.inf, np.float32)
    while len(active):
        row, column = np.nonzero(
            (candidates >= 0) & (scores[active[:, None], candidates] == -np.inf)
        )
        query, node = active[row], candidates[row, column]
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        scores[query, node] = new_scores[row, column] = np.einsum(
            "ij,ij->i", queries[query], vectors[node]
        )

        beam_scores = np.hstack([beam_scores, new_scores])
        top_k = np.argpartition(-beam_scores, beam, axis=1)[:, :beam]
        beam_scores = np.take_along_axis(beam_scores, top_k, 1)
        beam_nodes = np.take_along_axis(np.hstack([beam_nodes, candidates]), top_k, 1)
        # Expanded nodes stay in the beam, with their IDs set to -1 to prevent re-expansion.
        frontier_scores = np.where(beam_nodes >= 0, beam_scores, -np.inf)
        has_frontier = frontier_scores.max(axis=1) > -np.inf
        active = active[has_frontier]
        beam_nodes = beam_nodes[has_frontier]
        beam_scores = beam_scores[has_frontier]
        to_expand = np.arange(len(active)), frontier_scores[has_frontier].argmax(axis=1)
        candidates, beam_nodes[to_expand] = graph[beam_nodes[to_expand]], -1
    return scores


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seed_nodes: np.ndarray,
    beam: int,
    threshold: float,
) -> np.ndarray:
    """Return a (query, node) mask of the nodes found with cosine similarity at least ``threshold``.

    A greedy search starts from the medoid and ``seed_nodes``. The result is then expanded
    breadth-first along the incoming and outgoing edges of every node in range, with no limit on
    the number of nodes. The threshold is relaxed slightly to allow for rounding error.
    """
    adjacency = np.zeros((len(vectors), len(vectors) + 1), bool)
    adjacency[np.arange(len(vectors))[:, None], graph] = True
    adjacency = adjacency[:, :-1] | adjacency[:, :-1].T
    entry_points = np.insert(seed_nodes, 0, find_medoid(vectors), axis=1)

    in_range = np.zeros((len(queries), len(vectors)), bool)
    for offset in range(0, len(queries), _BATCH_SIZE):
        rows = np.arange(offset, min(offset + _BATCH_SIZE, len(queries)))
        scores = greedy_search(vectors, graph, queries[rows], entry_points[rows], beam)
        frontier = scores[:, :-1] >= threshold - _ROUNDING_TOLERANCE
        while (has_frontier := frontier.any(axis=1)).any():
            rows = rows[has_frontier]
            frontier = frontier[has_frontier]
            in_range[rows] |= frontier
            sources = frontier.any(axis=0)
            frontier = frontier[:, sources].astype(np.float32) @ adjacency[sources] > 0
            frontier &= ~in_range[rows]
            targets = frontier.any(axis=0)
            frontier[:, targets] &= (
                queries[rows] @ vectors[targets].T >= threshold - _ROUNDING_TOLERANCE
            )
    return in_range


def _add_reverse_edges(
    vectors: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Link each node back to the nearest new nodes pointing to it, and prune overflowing lists."""
    row, column = np.nonzero(graph[new_nodes] >= 0)
    sources = new_nodes[row]
    destinations = graph[new_nodes][row, column]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", vectors[sources], vectors[destinations]), destinations)
    )
    targets, target_indices, counts = np.unique(
        destinations[order], return_inverse=True, return_counts=True
    )
    incoming = np.full((len(targets), counts.max()), -1)
    incoming[target_indices, concat_ranges(0, counts)] = sources[order]

    merged = -np.sort(-np.hstack([graph[targets], incoming[:, :degree]]))
    overflow = merged[:, 2 * degree] >= 0
    merged[overflow, :degree] = robust_prune(
        vectors, targets[overflow], merged[overflow], degree, alpha
    )
    merged[overflow, degree:] = -1
    graph[targets] = merged[:, : 2 * degree]
