"""Cluster projects by the shape of their overrun curve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.models import fitting
from costline.operators.stages import NUM_STAGES
from costline.workspace import materialize


def cluster_curves(
    curves: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each ``curve`` to a k-means cluster and compute its distance to the centroid.

    Cluster IDs are ordered by mean final overrun, so cluster 0 has the lowest.
    """
    features_df = materialize(curves).withColumn("features", array_to_vector("curve"))
    if features_df.isEmpty():
        assignments = features_df.withColumn("prediction", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct curves than clusters.
        max_iter = fitting.SAFETY_ITERATIONS
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=max_iter, tol=2e-3, solver="row"
        ).fit(features_df)
        fitting.warn_if_not_converged(model.summary.numIter, max_iter)
        assignments = model.transform(features_df)

    mean_curve = F.array(*[F.avg(F.col("curve")[stage]) for stage in range(NUM_STAGES)])
    cluster_stats = assignments.groupBy("prediction").agg(
        mean_curve.alias("mean_curve"), F.count("*").alias("cluster_size")
    )
    cluster_struct = F.struct(
        F.element_at("mean_curve", NUM_STAGES), *cluster_stats.columns
    )
    # There is one row per cluster, so both the collected list and the broadcast stay small.
    ranked_clusters = (
        cluster_stats.agg(
            F.sort_array(F.collect_list(cluster_struct)).alias("clusters")
        )
        .select(F.posexplode("clusters").alias("cluster_id", "cluster"))
        .select("cluster_id", "cluster.*")
    )
    squared_diffs = F.zip_with(
        "curve", "mean_curve", lambda x, mean: (x - mean) * (x - mean)
    )
    return assignments.join(F.broadcast(ranked_clusters), "prediction").select(
        "project_id",
        F.element_at("curve", NUM_STAGES).alias("final_overrun"),
        F.col("cluster_id").cast("long"),
        "cluster_size",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
