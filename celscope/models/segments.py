"""Cluster similar titles into segments with k-means on their standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, lit, sqrt

from celscope import rules
from celscope.operators.scaling import scale_features, compute_scaling_stats
from celscope.operators.skew import skew_aware_join
from celscope.schema import KEY
from celscope.sources.publication import Publication
from celscope.sources.workspace import cached, materialize

SCALING = "scaling"
SEGMENT_MEANS = "segment_means"
SEGMENTS = "segments"
SEGMENT_COUNT = 8

# K-means has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01
_MIN_PARTITIONS = 8
_TITLES_PER_PARTITION = 1_000_000


def segment_titles(
    df: DataFrame,
    output: str,
    features: Sequence[str] = rules.SCALING_FEATURES,
    num_segments: int = SEGMENT_COUNT,
    seed: int = rules.SEED,
) -> DataFrame:
    """Return each title's ``segment`` and ``distance`` to its centroid. The features must have no missing values.

    Also publishes the centroids and scaling statistics, which are sufficient to assign a new title to a segment.
    """
    df = materialize(df.select(KEY, *features))
    zscore_cols = [f"{name}_zscore" for name in features]
    store = Publication(df.sparkSession, output)
    with store.release():
        scaled_df = scale_features(
            df, features, store.replace(SCALING, compute_scaling_stats(df, features))
        )
        assigned_df = _assign_segments(
            scaled_df.select(KEY, array(*zscore_cols).alias("point")),
            num_segments,
            seed,
        )
        centroid_exprs = (
            avg(col("point")[index]).alias(name)
            for index, name in enumerate(zscore_cols)
        )
        centroids_df = store.replace(
            SEGMENT_MEANS,
            assigned_df.groupBy("segment").agg(
                F.count("*").alias("titles"), *centroid_exprs
            ),
        )
        squared_diffs = (
            F.pow(col("point")[index] - col(name), 2)
            for index, name in enumerate(zscore_cols)
        )
        joined_df = skew_aware_join(
            assigned_df, centroids_df, ["segment"], "inner", [KEY]
        )
        return store.replace(
            SEGMENTS,
            joined_df.select(
                KEY, "segment", sqrt(sum(squared_diffs)).alias("distance")
            ),
        )


def _assign_segments(points: DataFrame, num_segments: int, seed: int) -> DataFrame:
    count, max_zscore = points.agg(F.count("*"), F.max(array_max("point"))).first()
    # If no z-score is positive, there are fewer than two distinct points, which makes KMeans fail.
    if not max_zscore:
        return points.withColumn("segment", lit(0))
    # Initialisation samples by row position, so partition and sort deterministically to make reruns reproducible.
    partitioned_df = points.repartition(
        max(count // _TITLES_PER_PARTITION, _MIN_PARTITIONS), KEY
    ).sortWithinPartitions(KEY)
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=200,
        tol=_CONVERGENCE_TOLERANCE,
    )
    with cached(partitioned_df):
        return k_means.fit(partitioned_df).transform(points)
