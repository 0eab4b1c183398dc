"""Audience segmentation: k-means on each device's click distribution over categories (``mix``)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.operators.lookups import Lookup
from feedlens.operators.ranking import number_rows
from feedlens.workspace import materialize

# Type tag that Spark ML's VectorUDT uses for sparse vectors.
_SPARSE_VECTOR_TYPE = 0
_MAX_ITERATIONS = 50
# Training converges once no centroid moves further than this. For scale, each mix sums to 1.
_CENTROID_TOLERANCE = 0.005


def build_mix_vectors(shares: DataFrame) -> DataFrame:
    """Build each device's ``mix`` and its sparse ``features`` vector, one dimension per category."""
    indexed = number_rows(shares.select("feature").distinct(), ["feature"], "place")
    feature_index = Lookup(indexed, ["feature"], "dimensions")
    entry = F.struct((F.col("place") - 1).alias("dimension"), "feature", "share")
    fields = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
        F.lit(feature_index.rows.count()).alias("size"),
        F.col("mix.dimension").alias("indices"),
        F.col("mix.share").alias("values"),
    )
    # Spark has no built-in function to construct a sparse vector, so round-trip through JSON.
    vector = F.from_json(
        F.to_json(F.struct(fields.alias("v"))), StructType().add("v", VectorUDT())
    )
    return (
        feature_index.join(shares, spread_by=["device_id"])
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("mix"))
        .withColumn("features", vector["v"])
    )


def _assign_segments(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Fit k-means and label each row of ``shares`` with its device's ``segment``."""
    if shares.isEmpty():
        return shares.withColumn("segment", F.lit(0))
    vectors = materialize(build_mix_vectors(shares), "mix-vectors")
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CENTROID_TOLERANCE,
        predictionCol="segment",
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select("device_id", "segment", F.inline("mix"))
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each centroid's ``mean`` share per feature and squared norm (``squared_length``)."""
    segment_window = Window.partitionBy("segment")
    # Each device's shares sum to 1, so a segment's shares sum to its device count.
    mean = F.col("shares") / F.sum("shares").over(segment_window)
    return (
        assignments.groupBy("segment", "feature")
        .agg(F.sum("share").alias("shares"))
        .select("segment", "feature", mean.alias("mean"))
        .withColumn("squared_length", F.sum(F.col("mean") ** 2).over(segment_window))
    )


def device_segments(
    weights: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Return each device's ``segment``, number of ``categories`` and ``distance`` to the centroid.

    ``weights`` has a ``click_weight`` and ``device_click_weight`` per device and clicked category
    (``feature``). Distances are Euclidean and exact, regardless of the number of categories.
    """
    share = F.col("click_weight") / F.col("device_click_weight")
    shares = materialize(
        weights.select("device_id", "feature", share.alias("share")), "mixes"
    )
    assignments = _assign_segments(shares, num_segments, seed)
    centroids = Lookup(
        _compute_centroids(assignments), ["segment", "feature"], "segment-means"
    )
    clicked_sq_dist = F.sum((F.col("share") - F.col("mean")) ** 2)
    unclicked_sq_dist = F.greatest(
        F.max("squared_length") - F.sum(F.col("mean") ** 2), F.lit(0.0)
    )
    return (
        centroids.join(assignments, spread_by=["device_id"])
        .groupBy("device_id")
        .agg(
            F.count("*").alias("categories"),
            F.max("segment").alias("segment"),
            F.sqrt(clicked_sq_dist + unclicked_sq_dist).alias("distance"),
        )
    )
