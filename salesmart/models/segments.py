"""Segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import safe_log1p, ratio
from salesmart.models.store import ModelStore
from salesmart.plans.star import from_exports
from salesmart.reports.buyers import compute_buyer_rfm
from salesmart.sources.frames import create_local_df

MEASURES = ("recency_days", "orders", "spent")
CENTROIDS_SCHEMA = (
    "segment int, measure string, log_mean double, log_deviation double, centre double"
)

Point = list[float]


def assign_segments(
    buyers: DataFrame, store: ModelStore, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer a ``segment`` using k-means on log-transformed, standardised RFM values.

    The scaling parameters and centroids are saved to the ``centres`` table, which is sufficient
    to assign new buyers to segments.
    """
    scaling_stats = buyers.agg(
        *(
            F.struct(F.avg(safe_log1p(name)), F.stddev_pop(safe_log1p(name)))
            for name in MEASURES
        )
    ).first()
    if scaling_stats[0][0] is None:
        return buyers.withColumn("segment", F.lit(0))
    scaled_features = [
        (safe_log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, scaling_stats)
    ]
    points = buyers.withColumn("point", F.array(*scaled_features))

    vectors = points.select(array_to_vector("point").alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=1, tol=0.01, solver="row").fit(vectors)
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    centroid_rows = [
        (segment, name, *stats, value)
        for segment, centroid in enumerate(centroids)
        for name, stats, value in zip(MEASURES, scaling_stats, centroid)
    ]
    store.save_table(
        create_local_df(store.spark, centroid_rows, CENTROIDS_SCHEMA), "centres"
    )

    assignments = points.withColumn("nearest", _nearest_centroid(centroids))
    total_sum_squares = F.sum(_squared_distance([0.0] * len(MEASURES)))
    store.publish(
        assignments.agg(
            ratio(F.sum("nearest.distance"), total_sum_squares).alias(
                "unexplained_share"
            )
        )
    )
    return assignments.select(*buyers.columns, "nearest.segment")


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Add the farthest points as centroids if k-means yields fewer than ``k`` clusters."""
    while True:
        clusters = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.segment"
        )
        farthest_points = dict(
            clusters.agg(F.max(F.struct("nearest.distance", "point"))).collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_points)]
        distance, point = max(farthest_points.values())
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(point)


def _squared_distance(centroid: Point) -> Column:
    squared_diffs = (
        f"pow(point[{i}] - ({value!r}D), 2)" for i, value in enumerate(centroid)
    )
    return F.expr(" + ".join(squared_diffs))


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = [
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def segment_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the buyers in an export directory into five segments."""
    store = ModelStore(spark, out_dir, "buyer_segments")
    return assign_segments(compute_buyer_rfm(from_exports(spark, data_dir)), store)
