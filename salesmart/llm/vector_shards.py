"""Cluster vectors into overlapping shards, each small enough to index in one task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import sum_by_group
from salesmart.operators.joins import skew_safe_join
from salesmart.sources.scratch import materialize

# Approximate number of vectors sampled per shard to fit centroids. All vectors are then assigned.
SAMPLE_SIZE = 16_384
_FAN_OUT = 256
_ITERATIONS = 10


def to_unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    vectors = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = vectors.reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_shards(
    nodes: DataFrame, threshold: float, shard_size: int, overlap: int
) -> DataFrame:
    """Return ``(node, shard, central)`` for up to ``overlap`` nearest shards per ``(node, vector)``.

    Vectors of the same dimension start in one shard. Shards larger than ``shard_size`` are split by
    hierarchical k-means, so no global centroid list is needed. Centroid similarity is kept below
    ``threshold``, so a dense cluster of near-duplicates is not split, whatever its size. A vector
    within half the threshold angle of its centroid is ``central``: it belongs to that shard only,
    and is guaranteed to meet the threshold with every other central vector in the shard.
    """
    threshold_angle = math.acos(threshold)
    root_shard = F.size("vector").cast("long").alias("shard")
    assignments = nodes.select(
        "node", root_shard, F.pi().alias("angle"), F.lit(False).alias("central")
    )
    for level in range(
        math.ceil(math.log(nodes.count() * overlap / shard_size + 1, _FAN_OUT)) + 1
    ):
        counts = F.count_if(~F.col("central")).alias("loose"), F.count_if(
            "central"
        ).alias("tight")
        oversized = materialize(
            assignments.groupBy("shard")
            .agg(*counts)
            .filter(F.col("loose") > shard_size)
        )
        if oversized.isEmpty():
            break
        members = skew_safe_join(assignments, oversized, "shard").join(
            nodes.select("node", "vector"), "node"
        )
        num_clusters = F.ceil(
            F.col("loose") * (overlap if level == 0 else 1) * 2 / shard_size
        )
        children = _split_shards(
            members.withColumn("wanted", num_clusters), threshold, overlap
        )
        unchanged = skew_safe_join(assignments, oversized, "shard", "anti").drop(
            "central"
        )

        angle_window = Window.partitionBy("node").orderBy("angle", "shard")
        min_angle = F.first("angle").over(angle_window)
        assignments = materialize(
            unchanged.unionByName(children)
            .withColumns(
                {"rank": F.row_number().over(angle_window), "least": min_angle}
            )
            .withColumn("central", F.col("least") < threshold_angle / 2 - 1e-7)
            .filter((F.col("rank") == 1) | ~F.col("central"))
            # By the triangle inequality, no near-duplicate has its nearest centroid beyond this.
            .filter(
                (F.col("rank") <= overlap)
                & (F.col("angle") <= F.col("least") + 2 * threshold_angle)
            )
            .select("node", "shard", "angle", "central")
        )
    return assignments.drop("angle")


def _split_shards(members: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """Split shards and return ``(node, shard, angle)`` for each member's nearest child shards."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(sample.sort_by("node")["vector"])
        centroids = _k_means(
            vectors, min(sample["wanted"][0].as_py(), _FAN_OUT), threshold
        )
        return sample.select(["shard", "blocks"])[:1].append_column(
            "all", [[centroids.tobytes()]]
        )

    def assign_to_centroids(block: pa.Table, shard_centroids: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(block["vector"])
        cosines = (
            vectors
            @ np.frombuffer(shard_centroids["all"][0].as_py())
            .reshape(-1, vectors.shape[1])
            .T
        )
        nearest = np.argsort(-cosines, axis=1)[:, :overlap]
        angles = np.arccos(np.take_along_axis(cosines, nearest, 1).clip(-1, 1))
        rows = block.select(["node", "shard"]).take(
            np.repeat(np.arange(len(nearest)), nearest.shape[1])
        )
        return rows.append_column("child", [nearest.ravel()]).append_column(
            "angle", [angles.ravel()]
        )

    members = members.withColumn(
        "blocks", F.ceil((F.col("loose") + F.col("tight")) / SAMPLE_SIZE)
    )
    # Stratify the sample so that a dense cluster of central vectors cannot dominate it.
    stratum_size = F.when(F.col("central"), F.col("tight")).otherwise(F.col("loose"))
    sample = members.filter(
        F.pmod(F.xxhash64("node", "shard"), stratum_size) < SAMPLE_SIZE
    )
    shard_centroids = sample.groupBy("shard").applyInArrow(
        fit_centroids, "shard long, blocks long, all binary"
    )
    shard_centroids = materialize(shard_centroids).withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )

    blocks = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    cogrouped = blocks.groupBy("shard", "block").cogroup(
        shard_centroids.groupBy("shard", "block")
    )
    children = cogrouped.applyInArrow(
        assign_to_centroids, "node long, shard long, child long, angle double"
    )
    return children.select("node", F.xxhash64("shard", "child").alias("shard"), "angle")


def _k_means(vectors: np.ndarray, max_clusters: int, threshold: float) -> np.ndarray:
    """Fit up to ``max_clusters`` unit centroids with spherical k-means.

    A centroid is dropped when its cosine similarity to an earlier one reaches ``threshold``.
    """
    centroids = np.random.default_rng(0).permutation(vectors)[:max_clusters]
    for _ in range(_ITERATIONS):
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
        ]
        cluster_sums = sum_by_group(
            (vectors @ centroids.T).argmax(axis=1), vectors, len(centroids)
        )
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        centroids = np.divide(cluster_sums, norms, out=centroids, where=norms > 1e-9)
    return centroids
