"""Near-duplicate text detection using an exact Jaccard join on parity sketches of word shingles.

Two similar sets differ in at most k shingles, so their sketches differ in at most k segments. By
the pigeonhole principle they then agree on one of the k + 1 rarest segments of each. The steps:

1. Pre-filtering counts the segments unique to each text and prunes texts with more than k.
2. The remaining texts are joined on their rarest segments. Each bucket selects a pivot, and all
   buckets of one pivot form its neighbourhood. Every similar pair lies within some neighbourhood.
3. Neighbourhoods are verified in partitions of bounded size, each including the pivot. Members
   linked to the pivot are marked as settled, and members with too many unique shingles are pruned.
   Only the rest are compared across partitions.
4. The resulting edges, which span each group without enumerating its pairs, are merged into
   connected components.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import parity
from salesmart.llm.arrays import to_list_array, to_struct_array
from salesmart.llm.batches import map_texts
from salesmart.llm.rows import broadcast_if_small, digest, with_row_id
from salesmart.llm.tiles import partition_groups, into_tiles
from salesmart.operators.components import connected_components
from salesmart.operators.joins import skew_safe_join
from salesmart.sources.scratch import materialize, materialize_narrow

# Fixed overhead added to each text's shingle count, which caps the number of texts per partition.
_BASE_TEXT_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``threshold``) for texts to match.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    is a single shingle. A null or blank text has no shingles and never matches.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_shingles: int = 500_000,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``group_size`` for each ``(doc_id, text)`` row.

    A group is a connected component of matching rows, identified by its smallest non-null
    ``doc_id``. Duplicate rows count like any other copies. Other columns are ignored. The result is
    exact and does not depend on ``part_shingles``, which only limits memory per task.
    """
    assignments = _assign_groups(documents, similarity, part_shingles)
    groups = (
        assignments.filter("n_shingles > 0")
        .groupBy("group")
        .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("group_size"))
    )
    return skew_safe_join(assignments, groups, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_shingles: int = 500_000,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last. Ties between rows with the same id are broken by content hash.
    """
    assignments = _assign_groups(documents, similarity, part_shingles).filter(
        "n_shingles > 0"
    )
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    groups = (
        assignments.groupBy("group")
        .agg(first, F.count("*").alias("size"))
        .filter("size > 1")
    )
    survivor_hash = F.when(
        F.col("digest") == F.col("first.digest"), F.xxhash64("first.doc_id")
    )
    duplicates = (
        skew_safe_join(assignments, groups, "group")
        .select("digest", survivor_hash.alias("winner"))
        .distinct()
    )
    duplicates = broadcast_if_small(duplicates)

    keyed = documents.select(F.struct("*").alias("row"), digest("text").alias("digest"))
    flagged = skew_safe_join(
        keyed, duplicates.withColumn("contested", F.lit(True)), "digest", "left"
    )
    tie_break = F.struct("row.doc_id", F.xxhash64(F.to_json("row")))
    survivors = (
        flagged.filter(F.col("winner") == F.xxhash64("row.doc_id"))
        .groupBy("digest")
        .agg(F.min_by("row", tie_break).alias("row"))
    )
    return (
        flagged.filter(F.isnull("contested"))
        .select("row.*")
        .union(survivors.select("row.*"))
    )


def _assign_groups(
    documents: DataFrame, similarity: SimilarityConfig, max_weight: int
) -> DataFrame:
    """Return ``(doc_id, digest, n_shingles, group)`` for every row."""
    texts = documents.select("doc_id", digest("text").alias("digest"), "text")
    profiles = texts.select(
        "doc_id", "digest", _build_profile(similarity, keys=False).alias("it")
    )
    profiles = materialize(profiles.select("doc_id", "digest", "it.*"))

    candidates = broadcast_if_small(_find_candidate_texts(texts, profiles, similarity))
    nodes = (
        skew_safe_join(texts, candidates, "digest")
        .select("digest", "weight", "text")
        .distinct()
    )
    nodes = with_row_id(nodes, "node")
    edges = _verify_candidates(
        _build_neighbourhoods(nodes, similarity), nodes, similarity, max_weight
    )
    components = nodes.select("node", "digest").join(
        connected_components(edges), "node"
    )

    rows = skew_safe_join(profiles, components, "digest", "left")
    unmatched_digest = F.when(F.isnull("component"), F.col("digest")).alias("digest")
    group = F.struct("component", unmatched_digest).alias("group")
    return materialize_narrow(rows.select("doc_id", "digest", "n_shingles", group))


def _build_profile(similarity: SimilarityConfig, keys: bool) -> Column:
    """Return the shingle count and sketches of ``text``, with segment keys if ``keys`` is true."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingle_sets = parity.build_shingle_sets(texts, similarity.words)
        plan = parity.plan_sketches(shingle_sets.lengths, similarity.ratio)
        segments = (
            {"keys": to_list_array(*parity.compute_segment_keys(shingle_sets, plan))}
            if keys
            else {}
        )
        sketches = to_struct_array(
            band=plan.bands, allowance=plan.allowances, **segments
        )
        return to_struct_array(
            n_shingles=shingle_sets.lengths,
            sketches=to_list_array(sketches, plan.offsets),
        )

    sketch_schema = "band: long, allowance: long" + (
        ", keys: array<long>" if keys else ""
    )
    return map_texts(
        compute_profiles,
        "text",
        f"struct<n_shingles: long, sketches: array<struct<{sketch_schema}>>>",
    )


def _find_candidate_texts(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(digest, weight)`` for the texts that may be similar to a different text."""
    sketch_id = F.xxhash64("digest", "band").alias("sketch")
    segments = (
        texts.select("digest", _build_profile(similarity, keys=True).alias("it"))
        .select("digest", F.inline("it.sketches"))
        .select(sketch_id, "keys")
    )
    weight = (F.col("n_shingles") + _BASE_TEXT_WEIGHT).alias("weight")
    sketches = (
        profiles.select("digest", weight, F.inline("sketches"))
        .distinct()
        .select("*", sketch_id)
    )
    # If two 64-bit sketch ids collide, their counts are unreliable and cannot be used for pruning.
    sketches = sketches.withColumn(
        "namesakes", F.count("*").over(Window.partitionBy("sketch"))
    )
    with_counts = sketches.join(
        _count_exclusive_keys(segments, "sketch"), "sketch", "left"
    )
    candidates = with_counts.filter(
        "coalesce(private, 0) <= allowance OR namesakes > 1"
    )
    return candidates.select("digest", "weight").distinct()


def _count_exclusive_keys(rows: DataFrame, id_col: str) -> DataFrame:
    """Count the ``keys`` exclusive to each ``id_col`` value. Ids without any are omitted."""
    return (
        rows.select(id_col, F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min(id_col).alias(id_col), F.max(id_col).alias("last"))
        .filter(F.col(id_col) == F.col("last"))
        .groupBy(id_col)
        .agg(F.count("*").alias("private"))
    )


def _build_neighbourhoods(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(pivot, node, weight)`` for texts sharing a rare segment with a different pivot."""
    segments = materialize(
        nodes.select("node", _build_profile(similarity, keys=True).alias("it")).select(
            "node", F.inline("it.sketches")
        )
    ).select("node", "band", "allowance", F.explode("keys").alias("key"))
    key_counts = segments.groupBy("key").agg(F.count("*").alias("uses"))
    sketch_window = Window.partitionBy("node", "band")
    rare_segments = materialize_narrow(
        skew_safe_join(segments, key_counts, "key")
        .withColumn("rank", F.row_number().over(sketch_window.orderBy("uses", "key")))
        .withColumn("typical", F.avg("uses").over(sketch_window))
        .filter("rank <= allowance + 1 AND uses > 1")
        .select("key", "node", "typical")
    )
    # The text with the highest mean segment frequency is the most likely to match all the others.
    pivots = rare_segments.groupBy("key").agg(
        F.max(F.struct("typical", "node"))["node"].alias("pivot")
    )
    members = (
        skew_safe_join(rare_segments, pivots, "key")
        .filter("pivot != node")
        .select("pivot", "node")
    )
    return materialize_narrow(
        skew_safe_join(members.distinct(), nodes.select("node", "weight"), "node")
    )


def _verify_candidates(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, max_weight: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all matches within neighbourhoods."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks()
        node_ids, pivots, sides = (
            tile[name].to_numpy() for name in ("node", "pivot", "part")
        )
        texts = tile["text"].chunk(0)
        roots = parity.cluster_similar_texts(
            texts, sides, similarity.words, similarity.ratio
        )
        linked_to_pivot = np.isin(roots, roots[node_ids == pivots])
        columns = [pivots, node_ids, tile["weight"], node_ids[roots], linked_to_pivot]
        return pa.table(columns, ["pivot", "node", "weight", "root", "settled"])

    def verify_tiles(tiles: DataFrame, *tile_cols: str) -> DataFrame:
        with_texts = skew_safe_join(
            tiles, nodes.select("node", "weight", "text"), "node"
        )
        schema = "pivot long, node long, weight long, root long, settled boolean"
        return with_texts.groupBy("pivot", *tile_cols).applyInArrow(
            cluster_tile, schema
        )

    partitions = partition_groups(
        members.withColumn("settled", F.lit(False)), "pivot", max_weight
    )
    partitions = partitions.select(
        "pivot", "part", F.explode(F.array("node", "pivot")).alias("node")
    )
    local_clusters = materialize_narrow(verify_tiles(partitions.distinct(), "part"))

    # A pivot appears once in each of its partitions.
    is_unresolved = (F.count_if(F.col("node") == F.col("pivot")) > 1) & ~F.bool_and(
        "settled"
    )
    unresolved_pivots = (
        local_clusters.groupBy("pivot").agg(is_unresolved.alias("open")).filter("open")
    )
    pending_members = skew_safe_join(
        local_clusters.filter("node != pivot"), unresolved_pivots, "pivot", "semi"
    )
    pending_members = materialize_narrow(pending_members)
    clusters = local_clusters
    if not pending_members.isEmpty():
        pending_nodes = nodes.join(
            pending_members.select("node").distinct(), "node", "semi"
        )
        isolated_nodes = materialize_narrow(
            _find_isolated_nodes(pending_nodes, similarity)
        )
        candidates = skew_safe_join(pending_members, isolated_nodes, "node", "anti")
        tiles = into_tiles(candidates, "pivot", max_weight).select(
            "pivot", "node", "part", "low", "high"
        )
        clusters = local_clusters.unionByName(verify_tiles(tiles, "low", "high"))
    return clusters.select(F.col("root").alias("a"), F.col("node").alias("b"))


def _find_isolated_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that share too few shingles with all others combined to match any of them.

    This filters on individual bits, the sketch's finest granularity. It avoids comparing the many
    texts that have a long passage in common but otherwise differ.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = parity.build_shingle_sets(texts, similarity.words)
        return to_list_array(hashes.view(np.int64), offsets)

    shingle_sets = nodes.select(
        "node", map_texts(hash_shingles, "text", "array<long>").alias("keys")
    )
    with_counts = nodes.select("node", "weight").join(
        _count_exclusive_keys(shingle_sets, "node"), "node"
    )
    size, (numerator, denominator) = (
        F.col("weight") - _BASE_TEXT_WEIGHT,
        similarity.ratio.as_integer_ratio(),
    )
    return with_counts.filter(
        (size - F.col("private")) * denominator < size * numerator
    ).select("node")
