"""Similarity search and clustering of provinces by their normalised weekly case curves."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.columns import with_evaluated
from casetide.operators.curves import build_curves
from casetide.operators.neighbours import TREES, nearest_neighbours
from casetide.period import DAYS_PER_WEEK, Period
from casetide.plans.inputs import Inputs
from casetide.presets import OUTBREAK_PERIOD
from casetide.workspace import run_concurrently, materialise


def similar_province_curves(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    min_cases: int = 50,
    neighbours: int = 5,
    trees: int = TREES,
) -> DataFrame:
    """Find each province's nearest neighbours by cosine similarity of their weekly curves.

    Similarities are exact, but the search may miss a few true neighbours. More ``trees`` improve recall.
    """
    provinces = with_evaluated(
        _load_weekly_curves(spark, data_dir, period, min_cases),
        "length",
        _l2_norm("curve"),
    )
    unit_vector = F.transform("curve", lambda count: count / F.col("length"))
    points = provinces.select(
        F.col("province").alias("id"), unit_vector.alias("vector")
    )
    similarity = 1 - F.col("distance") ** 2 / 2
    nearest = nearest_neighbours(points, neighbours, trees)
    return nearest.select(
        F.col("id").alias("province"),
        "place",
        "neighbour",
        similarity.alias("similarity"),
    )


def curve_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    min_cases: int = 50,
    clusters: int = 4,
    restarts: int = 3,
) -> DataFrame:
    """Cluster provinces with k-means on each week's share of their total cases.

    The lowest-cost model across restarts is used. ``distance`` is the distance to the cluster centroid.
    """
    shape = F.transform("curve", lambda count: count / F.col("total"))
    provinces = _load_weekly_curves(spark, data_dir, period, min_cases)
    shapes = materialise(provinces.select("province", "total", shape.alias("shape")))
    clustered = (
        _with_cluster(shapes, clusters, restarts)
        if shapes.count()
        else shapes.withColumn("cluster", F.lit(0))
    )

    weeks = range(period.steps(DAYS_PER_WEEK))
    mean_shape = F.array(*(F.avg(F.col("shape")[week]) for week in weeks))
    centroids = clustered.groupBy("cluster").agg(mean_shape.alias("mean"))
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "province",
        F.col("total").alias("cases"),
        F.col("cluster").cast("long"),
        _l2_norm(F.zip_with("shape", "mean", lambda share, mean: share - mean)).alias(
            "distance"
        ),
    )


def _with_cluster(shapes: DataFrame, clusters: int, restarts: int) -> DataFrame:
    points = shapes.withColumn("features", array_to_vector("shape"))
    # Unlike the block solver, the row solver handles fewer distinct shapes than clusters.
    k_means = partial(
        KMeans, predictionCol="cluster", k=clusters, maxIter=100, tol=1e-6, solver="row"
    )
    models = run_concurrently(
        shapes.sparkSession,
        *(partial(k_means(seed=seed).fit, points) for seed in range(restarts))
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def _load_weekly_curves(
    spark: SparkSession, data_dir: str, period: Period, min_cases: int
) -> DataFrame:
    weekly_curves = build_curves(
        Inputs(spark, data_dir).daily_cases(), period, step_days=DAYS_PER_WEEK
    )
    return weekly_curves.filter(F.col("total") >= min_cases)


def _l2_norm(vector: Column | str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x**2))
