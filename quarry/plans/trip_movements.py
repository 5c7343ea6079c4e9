"""Reports on how taxis move, over the cleaned trips: drivers' shifts, flows between map cells, waits for the next
passenger, taxis on two trips at once, impossible speeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import wall_seconds
from quarry.functions.decimals import decimal_ratio
from quarry.functions.geo import LATITUDE_LIMIT, LONGITUDE_LIMIT, map_cell
from quarry.functions.parsing import DEFAULT_TRIP_TIME


def driver_shifts(trips: DataFrame, gap_hours: int = 4) -> DataFrame:
    """Each licence's trips in shifts; a pickup more than ``gap_hours`` after the previous one starts a new shift.

    Time is cut into slots as long as the gap. Two pickups in one slot are always in one shift, so a slot's trips are
    first combined into one row, on each executor before the shuffle. Only these rows are put in order: a licence with a
    third of all trips has no more of them than any other that works around the clock.
    """
    pickup = F.col("pickup_datetime")
    slots = (trips.groupBy("hack_license", F.floor(wall_seconds(pickup) / (gap_hours * 3600)).alias("slot"))
             .agg(F.min(pickup).alias("first"), F.max(pickup).alias("last"), F.count(F.lit(1)).alias("trips"),
                  F.sum("trip_time_in_secs").alias("secs"), F.sum("trip_distance").alias("distance"),
                  F.sum("total_amount").alias("amount")))
    in_order = Window.partitionBy("hack_license").orderBy("slot")
    before = F.lag("last").over(in_order)
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    starts = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    shift = F.last(F.col("starts"), ignorenulls=True).over(in_order)
    return (slots.withColumn("starts", starts).withColumn("shift_start", shift)
            .groupBy("hack_license", "shift_start")
            .agg(F.max("last").alias("last_pickup"), F.sum("trips").alias("trips"), F.sum("secs").alias("driving_secs"),
                 F.sum("distance").cast("decimal(20,2)").alias("trip_distance"),
                 F.sum("amount").cast("decimal(20,2)").alias("total_amount")))


def cell_flows(trips: DataFrame) -> DataFrame:
    """Trips, takings and mean duration between each pair of map cells; trips with an unusable coordinate are left out."""
    cells = {f"{end}_{short}": map_cell(F.col(f"{end}_{name}"), limit) for end in ("pickup", "dropoff")
             for short, name, limit in (("lon", "longitude", LONGITUDE_LIMIT), ("lat", "latitude", LATITUDE_LIMIT))}
    placed = trips.select("trip_time_in_secs", "total_amount", *[cell.alias(name) for name, cell in cells.items()])
    secs = decimal_ratio(F.sum("trip_time_in_secs").cast("decimal(20,0)"), F.count("trip_time_in_secs").cast("decimal(20,0)"))
    # Spark would work out every cell twice for a filter before the grouping. So the trips left out form one group, which counts none.
    usable = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in cells])
    return (placed.groupBy(*[F.when(usable, F.col(name)).alias(name) for name in cells])
            .agg(F.count_if(usable).alias("trips"), F.sum("total_amount").alias("total_amount"),
                 secs.cast("decimal(19,6)").alias("avg_secs"))
            .where("trips > 0"))


def _timed_taxi_trips(trips: DataFrame) -> DataFrame:
    """Trips of taxis with a known medallion, without those that have a default time."""
    default = F.lit(DEFAULT_TRIP_TIME).cast("timestamp_ntz")
    return trips.where((F.col("medallion") != "UNKNOWN") & (F.col("pickup_datetime") != default) & (F.col("dropoff_datetime") != default))


def dropoff_waits(trips: DataFrame, max_wait_hours: int = 4) -> DataFrame:
    """Per map cell: dropoffs, how many of them the taxi's next pickup follows within ``max_wait_hours``, and the mean wait.

    Taxis without a known medallion and trips with a default time are left out. Equal trips are first combined, on each executor
    before the shuffle. Time is cut into slots as long as the longest wait, so a dropoff's next pickup lies in its own slot or the
    one after. Every pickup is put into both of its possible slots, and each slot is searched on its own: no task holds all trips
    of a taxi.
    """
    pickup, dropoff, longest = F.col("pickup"), F.col("dropoff"), max_wait_hours * 3600
    rides = (_timed_taxi_trips(trips)
             .groupBy("medallion", wall_seconds("pickup_datetime").alias("pickup"), wall_seconds("dropoff_datetime").alias("dropoff"),
                      map_cell(F.col("dropoff_longitude"), LONGITUDE_LIMIT).alias("dropoff_lon"),
                      map_cell(F.col("dropoff_latitude"), LATITUDE_LIMIT).alias("dropoff_lat"))
             .agg(F.count(F.lit(1)).alias("dropoffs")))

    # The next pickup is later than the trip's own, even where the dropoff isn't.
    free = F.greatest(dropoff, pickup + 1)
    ends = F.struct(free.alias("at"), F.floor(free / longest).alias("slot"), dropoff, "dropoff_lon", "dropoff_lat", "dropoffs")
    starts = [F.struct(pickup.alias("at"), (F.floor(pickup / longest) - back).alias("slot"),
                       *[F.lit(None).alias(c) for c in ("dropoff", "dropoff_lon", "dropoff_lat", "dropoffs")]) for back in (0, 1)]
    events = (rides.select("medallion", F.explode(F.array(ends, *starts)).alias("event")).select("medallion", "event.*")
              .where("dropoff IS NULL OR (dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL)"))
    # Latest first, so that the least pickup so far is the next one.
    from_the_end = Window.partitionBy("medallion", "slot").orderBy(F.desc("at"))
    following = F.min(F.when(dropoff.isNull(), F.col("at"))).over(from_the_end)
    found = (events.withColumn("wait", following - dropoff).where("dropoff IS NOT NULL")
             .withColumn("fares", F.when(F.col("wait") <= longest, F.col("dropoffs")).otherwise(0)))
    mean = decimal_ratio(F.sum(F.col("wait") * F.col("fares")).cast("decimal(20,0)"), F.sum("fares").cast("decimal(20,0)"))
    return (found.groupBy("dropoff_lon", "dropoff_lat")
            .agg(F.sum("dropoffs").alias("dropoffs"), F.sum("fares").alias("next_fares"), mean.cast("decimal(19,6)").alias("avg_wait_secs")))


def double_bookings(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips, and those that begin while the same taxi is still on a trip begun earlier, which points to a wrong
    clock or medallion. Trips that begin in the same second don't count against each other: most are lines sent twice.

    Taxis without a known medallion and trips with a default time are left out. Trips are first combined by taxi and second, on
    each executor before the shuffle. Only these rows are put in order: their number is bounded by time, not by a taxi's trips.
    """
    pickup = wall_seconds("pickup_datetime")
    rides = (_timed_taxi_trips(trips).groupBy("medallion", pickup.alias("pickup"))
             .agg(F.count(F.lit(1)).alias("trips"), F.max(wall_seconds("dropoff_datetime")).alias("dropoff")))
    earlier = Window.partitionBy("medallion").orderBy("pickup").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.max("dropoff").over(earlier) > F.col("pickup")
    return (rides.withColumn("double_booked", F.when(taken, F.col("trips")).otherwise(0))
            .groupBy(F.date_from_unix_date(F.floor(F.col("pickup") / 86400).cast("int")).alias("pickup_date"))
            .agg(F.sum("trips").alias("trips"), F.sum("double_booked").alias("double_booked")))


def speed_outliers(trips: DataFrame, max_speed: int = 100) -> DataFrame:
    """Per pickup day: all trips, those with a distance but no duration, and those faster than ``max_speed`` distance
    units an hour. Both sides of the comparison are multiplied out, so that it is exact."""
    secs, distance = F.col("trip_time_in_secs"), F.col("trip_distance")
    too_far = distance * 3600 > secs.cast("decimal(10,0)") * max_speed
    return (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if((distance > 0) & (secs <= 0)).alias("no_duration"),
                 F.count_if((secs > 0) & too_far).alias("too_fast")))
