"""How many trips could have shared a taxi: another taxi took nearly the same way at nearly the same time."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import wall_seconds
from quarry.functions.geo import LATITUDE_LIMIT, LONGITUDE_LIMIT, exact_coordinate, map_cell
from quarry.functions.parsing import DEFAULT_TRIP_TIME
from quarry.plans.trips import hour_start
from quarry.sources.tables import stored

PLACES = {"pickup_longitude": LONGITUDE_LIMIT, "pickup_latitude": LATITUDE_LIMIT,
          "dropoff_longitude": LONGITUDE_LIMIT, "dropoff_latitude": LATITUDE_LIMIT}


# Side of the cells in which trips look for a match, in limits. Larger cells need fewer copies of a trip, but hold more trips to compare.
CELL_LIMITS = 4


def _cell(value: Column, width: float) -> Column:
    return F.floor(value / width)


def _position(name: str) -> Column:
    """A trip's place or time as a double."""
    value = F.col(name).cast("double")
    return F.coalesce(F.col(f"finer.{name}").cast("double"), value) if name in PLACES else value


def _has_places() -> Column:
    """Whether all four coordinates are usable. Told by functions over arrays, since written out for each coordinate, the test is too
    long for the JVM to compile and takes more than twice the time."""
    def usable(limit: int) -> Column:
        return F.forall(F.array(*[p for p in PLACES if PLACES[p] == limit]), lambda c: map_cell(c, limit).isNotNull())

    return usable(LONGITUDE_LIMIT) & usable(LATITUDE_LIMIT)


def _compact(trips: DataFrame) -> DataFrame:
    """Coordinates rounded to nine decimals, which take a third of the space. Only trips for which this changes a value keep
    the exact ones, in ``finer``."""
    rounded = {place: F.col(place).cast("decimal(12,9)") for place in PLACES}
    changed = reduce(lambda a, b: a | b, [F.col(place) != value for place, value in rounded.items()])
    return trips.withColumns({"finer": F.when(changed, F.struct(*PLACES)), **rounded})


def _matches(max_minutes: int, max_degrees: str) -> Column:
    """Whether a trip and the one in the columns ``other_`` are of two medallions and within the limits."""
    def close(value: Callable[[str, str], Column]) -> Column:
        return reduce(lambda a, b: a & b, [F.abs(value("", p) - value("other_", p)) <= F.lit(Decimal(max_degrees)) for p in PLACES])

    rounded = close(lambda side, place: F.col(side + place))
    exact = close(lambda side, place: F.coalesce(F.col(f"{side}finer.{place}"), F.col(side + place)))
    return ((F.col("medallion") != F.col("other_medallion")) & (F.abs(F.col("at") - F.col("other_at")) <= max_minutes * 60)
            & F.when(F.col("finer").isNull() & F.col("other_finer").isNull(), rounded).otherwise(exact))


def sharing_potential(trips: DataFrame, scratch: str, max_minutes: int = 10, max_degrees: str = "0.01") -> DataFrame:
    """Per pickup hour: trips, and those with a match: a trip of another medallion picked up at most ``max_minutes``
    earlier or later, with each of the four coordinates at most ``max_degrees`` away. Both limits are inclusive.

    Trips without four usable coordinates or with the default pickup time are left out. Distinct trips are stored below
    ``scratch``, a new folder.

    Space and time are cut into cells a little smaller than the limits, so all trips in one cell are close enough, and two
    medallions there settle the whole cell without comparing trips. The others look for a match in their own larger cell
    first, and stop at the first. Where trips are dense, nearly all have found one by then. Only those still alone are
    copied to the neighbouring cells that their limits reach into.
    """
    reach = {"at": max_minutes * 60, **{place: float(max_degrees) for place in PLACES}}
    rides = (_compact(trips.where(F.col("pickup_datetime") != F.lit(DEFAULT_TRIP_TIME).cast("timestamp_ntz")).where(_has_places())
                      .select("medallion", hour_start().alias("hour_start"), wall_seconds("pickup_datetime").alias("at"),
                              *[exact_coordinate(F.col(place)).alias(place) for place in PLACES]))
             .groupBy("medallion", "hour_start", *reach, "finer").agg(F.count(F.lit(1)).alias("trips")))
    together = Window.partitionBy(*[_cell(_position(c), r * 0.999) for c, r in reach.items()])
    rides = stored(rides.withColumn("settled", F.min("medallion").over(together) != F.max("medallion").over(together)),
                   f"{scratch}/rides")

    # Cells are joined by a hash. Where two have the same one, the limits still keep their trips apart.
    own = {c: _cell(_position(c), CELL_LIMITS * r) for c, r in reach.items()}
    others = rides.select(F.xxhash64(*own.values()).alias("other_cell"),
                          *[F.col(c).alias(f"other_{c}") for c in ("medallion", *reach, "finer")])
    match = (F.col("cell") == F.col("other_cell")) & _matches(max_minutes, max_degrees)
    seekers = rides.where("NOT settled").drop("settled")
    alone = stored(seekers.withColumn("cell", F.xxhash64(*own.values())).join(others, match, "left_anti").drop("cell"),
                   f"{scratch}/alone")

    copies = alone
    for c, r in reach.items():
        # A hair more than the limit, since cells are found in floating point. The limits themselves are checked exactly.
        first, last = (_cell(_position(c) + side * r * 1.000001, CELL_LIMITS * r) for side in (-1, 1))
        copies = copies.withColumn(f"{c}_cell", F.explode(F.sequence(first, last)))
    elsewhere = reduce(lambda a, b: a | b, [F.col(f"{c}_cell") != cell for c, cell in own.items()])
    copies = copies.where(elsewhere).select(*alone.columns, F.xxhash64(*[f"{c}_cell" for c in reach]).alias("cell"))
    matched = copies.join(others, match, "left_semi").select(*alone.columns).distinct()

    none = F.lit(0).cast("bigint")
    counted = (rides.select("hour_start", "trips", F.col("trips").alias("shareable"))
               .unionByName(alone.select("hour_start", none.alias("trips"), (-F.col("trips")).alias("shareable")))
               .unionByName(matched.select("hour_start", none.alias("trips"), F.col("trips").alias("shareable"))))
    return counted.groupBy("hour_start").agg(F.sum("trips").alias("trips"), F.sum("shareable").alias("shareable"))
