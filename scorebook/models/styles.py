"""Build batter scoring profiles and cluster them into batting styles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from scorebook.concurrency import run_concurrently

# Each feature is the fraction of a batter's balls that scored this many runs off the bat.
PROFILE_FEATURES = {"dot_share": 0, "single_share": 1, "four_share": 4, "six_share": 6}

# k-means only finds a local optimum, so keep the best of several initialisations.
NUM_INITIALISATIONS = 2

# A centroid has converged once it moves by less than 0.1 percentage points.
TOLERANCE = 1e-3


def build_batter_profiles(deliveries: DataFrame, more_balls_than: int) -> DataFrame:
    """Return the ``balls`` faced and profile features of each batter above the ball threshold."""
    runs = col("runs_batter")
    shares = (
        (count_if(runs == n) / count("*")).alias(name)
        for name, n in PROFILE_FEATURES.items()
    )
    return (
        deliveries.filter(col("batter").isNotNull() & runs.isNotNull())
        .groupBy(col("batter").alias("player"))
        .agg(count("*").alias("balls"), *shares)
        .filter(col("balls") > more_balls_than)
    )


def with_style_cluster(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add each batter's k-means cluster as ``style``. ``profiles`` is scanned many times."""
    if profiles.isEmpty():
        return profiles.withColumn("style", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*PROFILE_FEATURES))
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    params = {
        "solver": "row",
        "maxIter": 100,
        "tol": TOLERANCE,
        "predictionCol": "style",
    }
    estimators = (
        KMeans(k=num_clusters, seed=seed + i, **params)
        for i in range(NUM_INITIALISATIONS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def style_centres(clustered_profiles: DataFrame) -> DataFrame:
    """Return the player count and mean profile of each style."""
    return clustered_profiles.groupBy("style").agg(
        count("*").alias("players"),
        *(avg(name).alias(name) for name in PROFILE_FEATURES)
    )
