"""Cluster shops by hourly demand profile, so that each cluster can share a staffing plan."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    zip_with,
)

from tallyhouse.functions.dates import hour_of_day
from tallyhouse.models.forecast import hourly_shares
from tallyhouse.plans.orders.measures import units
from tallyhouse.sources.workspace import materialize

# k-means can converge to a poor local optimum, so keep the best of several initializations. Runs
# that leave a cluster empty are discarded and do not count.
_NUM_STARTS = 3
_MAX_ATTEMPTS = 30


def cluster_shops(lines: DataFrame, k: int = 4) -> DataFrame:
    """Return each shop's units, peak_hour, cluster_id and distance from its cluster centroid.

    A shop's profile is its share of pizzas in each of the 24 hours. There are ``k`` clusters, or
    one per distinct profile if there are fewer. Each cluster_id is the cluster's lowest shop_id.
    """
    keys = ["shop_id", "order_hour"]
    sold_lines = lines.filter(col("quantity") > 0).withColumn(
        "order_hour", hour_of_day("order_time")
    )
    hourly = sold_lines.dropna(subset=keys).groupBy(*keys).agg(units())
    profiles = hourly.groupBy("shop_id").agg(
        F.sum("units").alias("units"), hourly_shares().alias("shares")
    )
    shops = _assign_clusters(materialize(profiles, "shop-profiles"), k)

    mean_profile = array(*[avg(col("shares")[hour]) for hour in range(24)])
    centroids = shops.groupBy("cluster").agg(
        F.min("shop_id").alias("cluster_id"), mean_profile.alias("centre")
    )
    squared_diffs = zip_with(
        "shares", "centre", lambda share, mean_share: (share - mean_share) ** 2
    )
    return shops.join(broadcast(centroids), "cluster").select(
        "shop_id",
        "units",
        (array_position("shares", array_max("shares")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add a ``cluster`` column with at most ``k`` distinct values."""
    if profiles.select("shares").distinct().count() <= k:
        return profiles.withColumn("cluster", col("shares"))

    features_df = profiles.withColumn("features", array_to_vector("shares"))
    models = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, tol=1e-6, maxIter=300, predictionCol="cluster"
        ).fit(features_df)
        if min(model.summary.clusterSizes) > 0:
            models.append(model)
        if len(models) == _NUM_STARTS:
            break
    if not models:
        raise RuntimeError(
            f"k-means found no {k} non-empty clusters in {_MAX_ATTEMPTS} attempts"
        )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
