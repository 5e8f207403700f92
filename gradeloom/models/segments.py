"""Student segmentation using k-means on each student's exam average and absence."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    element_at,
    hypot,
    lit,
    sqrt,
    var_pop,
)

from gradeloom.functions.attendance import absence_pct
from gradeloom.functions.exact import sum_columns
from gradeloom.functions.scoring import has_valid_marks, mean_score
from gradeloom.operators.totals import aggregate_student_totals
from gradeloom.sources.folders import staged

FEATURE_COLUMNS = ("exam_average", "absence_pct")

Centroid = tuple[float, float]


def build_student_features(grades: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS``, both from 0 to 100, for students with valid grades and valid attendance."""
    exam_totals = aggregate_student_totals(grades.filter(has_valid_marks()))
    is_valid_attendance = (col("total_sessions") > 0) & col("attended").between(
        0, col("total_sessions")
    )
    session_totals = (
        attendance.filter(is_valid_attendance)
        .groupBy("student_id")
        .agg(*sum_columns("attended", "total_sessions"))
    )
    return exam_totals.join(session_totals, "student_id").select(
        "student_id",
        mean_score().alias("exam_average"),
        absence_pct().alias("absence_pct"),
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of the centroid closest to the row's features."""
    if not centroids:
        return lit(None).cast("int")
    average, absence = (col(name) for name in FEATURE_COLUMNS)
    distances = array(*(hypot(average - x, absence - y) for x, y in centroids))
    return array_position(distances, array_min(distances)).cast("int")


def _fit_kmeans(features: DataFrame, num_clusters: int, seed: int) -> list[Centroid]:
    """Cluster all students. Identical feature vectors are merged into one weighted point, purely for performance."""
    # Sort so that the seeded initialization does not depend on input row order.
    points = staged(
        features.groupBy(*FEATURE_COLUMNS).count().orderBy(*FEATURE_COLUMNS)
    )
    total_stddev = points.agg(
        sqrt(sum(var_pop(name) for name in FEATURE_COLUMNS))
    ).first()[0]
    if not total_stddev or num_clusters == 1:
        return [tuple(point) for point in points.select(*FEATURE_COLUMNS).head(1)]
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(points)
    model = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=total_stddev / 200,
        solver="row",
    ).fit(vectors)
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def fit_centroids(
    features: DataFrame,
    num_clusters: int,
    seed: int,
    tolerance: float = 0.2,
    max_iterations: int = 100,
) -> list[Centroid]:
    """Return up to ``num_clusters`` centroids, highest average first, each within ``tolerance`` of its cluster mean.

    Fewer are returned only if there are fewer distinct feature vectors. An extra pass checks the fitted
    centroids for convergence and refines them if needed.
    """
    centroids = _fit_kmeans(features, num_clusters, seed)
    for _ in range(max_iterations):
        centroids = sorted(centroids, reverse=True)
        cluster_means = (
            features.groupBy(_nearest_centroid(centroids))
            .agg(*(avg(name) for name in FEATURE_COLUMNS))
            .collect()
        )
        if all(
            math.dist(centroids[cluster_id - 1], mean) <= tolerance
            for cluster_id, *mean in cluster_means
        ):
            return centroids
        centroids = [tuple(mean) for _, *mean in cluster_means]
    raise RuntimeError(f"The centres were still moving after {max_iterations} passes")


def assign_segments(features: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add each student's ``segment`` and the coordinates of its centroid."""
    centroid_columns = {
        name: element_at(
            lit([centroid[axis] for centroid in centroids]).cast("array<double>"),
            col("segment"),
        )
        for axis, name in enumerate(["centre_average", "centre_absence"])
    }
    return features.withColumn("segment", _nearest_centroid(centroids)).withColumns(
        centroid_columns
    )
