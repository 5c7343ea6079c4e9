"""Customers in segments of similar recency, order count and spending."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.plans.analytics import customer_order_summary
from quarry.sources.tables import stored

FIGURES = ["recency_days", "order_count", "total_spend"]


def customer_figures(t) -> DataFrame:
    """Per known customer with orders: days since the last order (up to the newest order of all), orders and spending."""
    newest = t["orders"].agg(F.max("o_orderdate").alias("newest"))
    return (customer_order_summary(t).join(t["customer"].select("c_custkey"), F.col("o_custkey") == F.col("c_custkey"), "left_semi")
            .join(F.broadcast(newest))
            .select("o_custkey", F.date_diff("newest", "last_order").alias("recency_days"), "order_count", "total_spend"))


def _scaled(customers: DataFrame) -> Column:
    """The figures as an array, each with mean 0 and standard deviation 1; a constant figure becomes 0."""
    stats = customers.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in FIGURES
                            for name, f in (("mean", F.avg), ("spread", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    return F.array(*[F.lit(0.0) if stats[f"least_{c}"] == stats[f"most_{c}"]
                     else (F.col(c).cast("double") - stats[f"mean_{c}"]) / stats[f"spread_{c}"] for c in FIGURES])


def _distances(centres: list[list[float]]) -> Column:
    """Straight-line distances from ``scaled`` to each centre."""
    return F.array(*[F.sqrt(sum((F.col("scaled")[i] - x) ** 2 for i, x in enumerate(centre))) for centre in centres])


def segment_customers(t, scratch: str, k: int = 5, tolerance: float = 0.01, seed: int = 11) -> DataFrame:
    """Each ordering customer's figures and ``segment``, 1 to ``k`` by mean spending, highest first.

    K-means gives the first centres. Then every customer goes to the nearest centre and the centres move to their members'
    means, until no customer is more than ``tolerance`` further from their own segment's mean than from another's. A segment
    that runs empty starts again at the customer furthest from their centre, so there are ``k`` segments unless fewer
    different customers exist. Only centres reach the driver. The figures are stored below ``scratch``, a new folder.
    """
    customers = stored(customer_figures(t), f"{scratch}/figures")
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    customers = customers.withColumn("scaled", _scaled(customers))
    model = KMeans(k=k, seed=seed, tol=1e-3, maxIter=100).fit(customers.select(array_to_vector("scaled").alias("features")))
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        distances = _distances(centres)
        placed = customers.withColumn("nearest", F.array_position(distances, F.array_min(distances)).cast("int"))
        segments = (placed.withColumn("distance", F.array_min(distances)).groupBy("nearest")
                    .agg(F.array(*[F.avg(F.col("scaled")[i]) for i in range(len(FIGURES))]).alias("centre"),
                         F.avg("total_spend").alias("spend"), F.max(F.struct("distance", "scaled")).alias("furthest"))
                    .orderBy(F.desc("spend"), "nearest").collect())
        means = [list(row.centre) for row in segments]
        furthest = max(row.furthest for row in segments)
        # A mean of equal figures can be off by a rounding error.
        if len(means) < k and furthest.distance > 1e-9:
            centres = means + [list(furthest.scaled)]
            continue
        number = F.array_position(F.array(*[F.lit(row.nearest) for row in segments]), F.col("nearest")).cast("int")
        placed = placed.withColumn("segment", number)
        to_means = _distances(means)
        excess = placed.agg(F.max(F.element_at(to_means, F.col("segment")) - F.array_min(to_means))).first()[0]
        if excess <= tolerance:
            return placed.select("o_custkey", *FIGURES, "segment")
        centres = means
