"""Cluster markets by the mean and volatility of their funding rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrydesk.functions.measures import clipped_daily_pct
from carrydesk.models.kmeans import fit_centroids, nearest_centroid
from carrydesk.plans.markets import lookup_by_market_id
from carrydesk.session import checkpoint

MIN_VERSIONS = 3
_FEATURE_COLUMNS = ("mean_pct", "stddev_pct")


def cluster_by_funding(
    markets: DataFrame, rates: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each market's daily funding mean, standard deviation and cluster assignment."""
    daily_pct = clipped_daily_pct(F.col("rate_value"), F.col("funding_interval"))
    market_stats = checkpoint(
        lookup_by_market_id(markets, "funding_interval")
        .join(rates)
        .groupBy("market_id")
        .agg(
            F.avg(daily_pct).alias("mean_pct"),
            F.stddev_pop(daily_pct).alias("stddev_pct"),
            F.count("*").alias("versions"),
        )
        .filter(F.col("versions") >= MIN_VERSIONS)
        .drop("versions")
    )
    centroids = fit_centroids(market_stats, _FEATURE_COLUMNS, num_clusters)
    return market_stats.withColumn(
        "cluster_id", nearest_centroid(centroids, _FEATURE_COLUMNS)
    )
