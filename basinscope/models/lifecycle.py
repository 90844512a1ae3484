"""Clustering of series by the shape of their early years, such as early booms, late booms and steady producers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.operators.series import series_window
from basinscope.sources.scratch import materialize


def early_shapes(
    volumes: DataFrame, catalog: DataFrame, num_years: int = 12
) -> DataFrame:
    """Return each catalogued series' first `num_years` volumes divided by their maximum, if none is missing."""
    ordered_volumes = F.sort_array(F.collect_list(F.struct("year", "vol")))["vol"]
    return (
        volumes.join(catalog.select("series_id"), "series_id")
        .withColumn("first_year", F.min("year").over(series_window()))
        .filter(F.col("year") < F.col("first_year") + num_years)
        .groupBy("series_id", "first_year")
        .agg(ordered_volumes.alias("volumes"), F.max("vol").alias("largest"))
        .filter((F.size("volumes") == num_years) & (F.col("largest") > 0))
        .select(
            "series_id",
            "first_year",
            F.transform("volumes", lambda vol: vol / F.col("largest")).alias("shape"),
        )
    )


def cluster_lifecycles(
    volumes: DataFrame,
    catalog: DataFrame,
    num_clusters: int = 6,
    num_years: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each series' k-means `cluster` and the Euclidean `distance` from its shape to the cluster centroid."""
    shapes = materialize(early_shapes(volumes, catalog, num_years), "shapes")
    if shapes.isEmpty():
        return shapes.selectExpr(
            "series_id", "first_year", "0 AS cluster", "0d AS distance"
        )

    features = shapes.withColumn("features", array_to_vector("shape"))
    # Unlike the block solver, the row solver handles having fewer distinct shapes than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, tol=1e-2, solver="row", predictionCol="cluster"
    ).fit(features)
    labelled = model.transform(features)
    # The model's centroids lag one iteration behind its labels, so recompute them (one row per cluster).
    mean_shape = F.array(*(F.avg(F.col("shape")[year]) for year in range(num_years)))
    centroids = F.broadcast(labelled.groupBy("cluster").agg(mean_shape.alias("centre")))
    squared_diffs = F.zip_with(
        "shape", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return labelled.join(centroids, "cluster").select(
        "series_id", "first_year", "cluster", distance.alias("distance")
    )
