"""Clustering of instruments by the shape of their daily returns.

Each ticker's daily returns are standardised (mean 0, standard deviation 1
over its own history), so Euclidean distance between two tickers' vectors
tracks how differently they move (1 - correlation), not how volatile they
are.  Spark ML's k-means groups the vectors.  Vector length is the number of
days in the span, which does not grow with the number of accounts.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTERS = 4
SEED = 7


def return_clusters(prices: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """(ticker, cluster, returns) for every ticker: its k-means cluster and its number of returns.

    ``k`` is the number of clusters.  The cluster is NULL for a ticker whose
    returns never vary, as with none or one, since they have no shape.
    """
    by_ticker = prices.groupBy("ticker").agg(
        F.count("daily_return").cast("int").alias("returns"),
        F.avg("daily_return").alias("mean"),
        F.stddev_pop("daily_return").alias("spread"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("daily_return").isNotNull(), F.struct("ingested_date", "daily_return")))
        ).alias("by_day"),
    )
    # One row per calendar day of the span reaches the driver.
    days = [r[0] for r in prices.where("daily_return IS NOT NULL").select("ingested_date").distinct().orderBy("ingested_date").collect()]
    varied = by_ticker.where("spread > 0")
    score = lambda day: F.coalesce((F.try_element_at("by_day", day) - F.col("mean")) / F.col("spread"), F.lit(0.0))
    features = varied.select("ticker", array_to_vector(F.transform(F.lit(days), score)).alias("features")) if days else None
    if features is None or features.isEmpty():
        return by_ticker.select("ticker", F.lit(None).cast("int").alias("cluster"), "returns")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features).select(F.col("ticker").alias("known"), F.col("cluster").cast("int"))
    return by_ticker.join(clustered, F.col("ticker").eqNullSafe(F.col("known")), "left").select("ticker", "cluster", "returns")
