"""K-means segmentation of local markets by complaint category mix. A market is a three-digit ZIP prefix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, sqrt, substring

from plaintmart.functions.categories import CATEGORIES, counts_by_category
from plaintmart.session import checkpoint

SHARE_COLUMNS = [category.lower() for category in CATEGORIES]

_MAX_INIT_ATTEMPTS = 20
_MAX_ITERATIONS = 300


def build_market_profiles(enriched: DataFrame, min_complaints: int = 10) -> DataFrame:
    """Compute the complaint count and category shares for each market with at least ``min_complaints``."""
    complaint_count = F.count("*")
    shares = (
        (count / complaint_count).alias(name)
        for name, count in counts_by_category().items()
    )
    return (
        enriched.filter(col("zip_code").rlike("^[0-9]{3}"))
        .groupBy(substring("zip_code", 1, 3).alias("zip3"))
        .agg(complaint_count.alias("complaint_count"), *shares)
        .filter(col("complaint_count") >= min_complaints)
    )


def segment_markets(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add each market's ``segment``, numbered by descending size, and its ``distance`` from the segment centroid.

    Segments are never empty, so there are fewer than ``k`` if there are too few distinct profiles.
    The result is deterministic for the same profiles and ``seed``.
    """
    # There are at most 1,000 markets. Two sorted partitions keep floating-point sums independent of input order.
    profiles = checkpoint(profiles.repartition(2, "zip3").sortWithinPartitions("zip3"))
    k = min(k, profiles.select(*SHARE_COLUMNS).distinct().count())
    clustered = (
        _run_k_means(profiles, k, seed)
        if k > 1
        else profiles.withColumn("segment", lit(1))
    )

    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    segment_window = (
        Window.partitionBy("segment").orderBy("zip3").rowsBetween(*unbounded_frame)
    )
    squared_distance = sum(
        (col(share) - avg(share).over(segment_window)) ** 2 for share in SHARE_COLUMNS
    )
    return clustered.withColumn("distance", sqrt(squared_distance))


def _run_k_means(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``segment`` using k-means, retrying with the next seed if an initialization leaves a cluster empty."""
    points = profiles.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(k=k, seed=seed + attempt, maxIter=_MAX_ITERATIONS, tol=0.0).fit(
            points
        )
        cluster_sizes = model.summary.clusterSizes
        if all(cluster_sizes):
            clusters_by_size = sorted(
                range(k), key=lambda cluster: -cluster_sizes[cluster]
            )
            segment_id = array_position(lit(clusters_by_size), col("prediction")).cast(
                "int"
            )
            return model.transform(points).select(
                *profiles.columns, segment_id.alias("segment")
            )
    raise RuntimeError(f"None of {_MAX_INIT_ATTEMPTS} starts gave {k} segments.")
