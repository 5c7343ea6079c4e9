"""Trip reports over the cleaned trips table.

Every report takes the cleaned trips (see :func:`quarry.operators.cleaning.cleaned_trips`)
and returns a lazy DataFrame. Sums and counts are partial aggregates, so the hot licence
that holds a large share of trips is combined on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.decimals import count_ratio
from quarry.operators.topk import top_k_per_group


def _wide(c: str):
    # Widen decimal(10,2) before averaging: Spark averages narrow decimals in floating point.
    return F.col(c).cast("decimal(15,2)")


def avg_fare(trips: DataFrame) -> DataFrame:
    """Mean total amount per trip (not the fare), NULL totals left out."""
    return trips.agg(F.avg(_wide("total_amount")).alias("avg_fare"))


def fare_range(trips: DataFrame) -> DataFrame:
    """Largest and smallest total amount."""
    return trips.agg(F.max("total_amount").alias("max_total_amount"),
                     F.min("total_amount").alias("min_total_amount"))


def top_driver(trips: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` licences with the most trips, ties broken by licence."""
    return (trips.groupBy("hack_license").agg(F.count(F.lit(1)).alias("total_rides"))
            .orderBy(F.desc("total_rides"), "hack_license")
            .limit(n))


def tips_by_payment(trips: DataFrame) -> DataFrame:
    """Mean tip for every payment type as stored, including ``UNK``."""
    return trips.groupBy("payment_type").agg(F.avg(_wide("tip_amount")).alias("avg_tip"))


def hour_start(c: str = "pickup_datetime"):
    """A wall-clock timestamp truncated to its hour, kept as ``timestamp_ntz`` (no time zone
    enters the computation)."""
    t = F.col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup hour."""
    return (trips.groupBy(hour_start().alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.avg(_wide("trip_distance")).cast("decimal(14,6)").alias("avg_distance")))


def driver_daily_summary(trips: DataFrame) -> DataFrame:
    """Per licence and pickup day: rides, takings, tips and distance."""
    return (trips.groupBy("hack_license", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.sum("total_amount").alias("total_amount"),
                 F.sum("tip_amount").alias("tip_amount"),
                 F.sum("trip_distance").alias("trip_distance")))


def top_drivers_per_day(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest licences of each pickup day, ranked by rides then licence."""
    rides = (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "hack_license")
             .agg(F.count(F.lit(1)).alias("rides")))
    ranked = top_k_per_group(rides, ["pickup_date"], [F.desc("rides"), F.asc("hack_license")], k)
    return ranked.select("pickup_date", "rank", "hack_license", "rides")


def medallion_driver_counts(trips: DataFrame) -> DataFrame:
    """Per medallion: distinct licences that drove it and rides made."""
    return (trips.groupBy("medallion")
            .agg(F.count_distinct("hack_license").alias("drivers"), F.count(F.lit(1)).alias("rides")))


def fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total amount per payment type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a huge payment
    type costs bounded memory; with the default accuracy the rank error is at most
    n / accuracy.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (trips.filter(F.col("total_amount").isNotNull())
            .groupBy("payment_type").agg(q.alias("q"))
            .select("payment_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def driver_count_approx(trips: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct licences per pickup day from a mergeable HLL sketch."""
    sketch = F.hll_sketch_agg("hack_license", lg_config_k)
    return (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(sketch.alias("sketch"))
            .select("pickup_date", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("drivers")))


__all__ = [
    "avg_fare", "fare_range", "top_driver", "tips_by_payment", "hourly_demand",
    "driver_daily_summary", "top_drivers_per_day", "medallion_driver_counts",
    "fare_quantiles", "driver_count_approx",
]


def payment_daily_mix(trips: DataFrame) -> DataFrame:
    """Per pickup day and payment type: trips, takings and tips, and the type's share of the
    day's trips (rounded half up to 6 places).

    The share divides by the day's total, taken from a window over the already aggregated
    rows of one day (one row per payment type), never over the trips themselves.
    """
    daily = (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "payment_type")
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.sum("total_amount").alias("total_amount"),
                  F.sum("tip_amount").alias("tip_amount")))
    day_total = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return (daily.withColumn("day_trips", day_total)
            .select("pickup_date", "payment_type", "trips", "total_amount", "tip_amount",
                    count_ratio("trips", "day_trips").alias("trip_share")))
