"""Quotes what a ride will cost in all, from its zones and planned distance.

Trips of like distance cost alike, except where zones have fares of their own, such
as airports. So zones are put in classes by how far their trips lie above or below
the median of like distance; a quote is the median of like distance and classes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import exact_sum
from kerbside.operators.joins import bounded_broadcast
from kerbside.plans.store import TableStore

#: Distances outside this range, in miles, count as its ends.
SHORTEST, LONGEST = 0.1, 40.0
#: So many bands for each factor of e in distance, which makes each 22 % wide.
BANDS = 5
#: Zones in one class differ by at most so many dollars a trip.
CLASS_DOLLARS = 10
#: A zone with few trips is drawn to the common fare as if it had so many ordinary ones ...
ORDINARY_TRIPS = 20
#: ... and a single trip counts as at most so many dollars off.
MOST_OFF = 50


def distance_band(miles="trip_distance_miles"):
    """Number of the band that a distance lies in; an unknown distance counts as the shortest."""
    within = F.greatest(F.least(F.coalesce(miles, F.lit(SHORTEST)), F.lit(LONGEST)), F.lit(SHORTEST))
    return F.floor(F.ln(within) * BANDS).cast("int")


@dataclass
class FareModel:
    """``bands`` has the median of each distance band, ``zones`` the class of zones with fares
    of their own (``end`` is pickup or dropoff), and ``levels`` the median of each band and pair of classes."""

    bands: DataFrame
    zones: DataFrame
    levels: DataFrame

    def store(self, store: TableStore) -> FareModel:
        """The same model, kept in the store's tables ``fare_bands``, ``fare_zones`` and ``fare_levels``."""
        for name in ("bands", "zones", "levels"):
            store.overwrite(f"fare_{name}", getattr(self, name))
        return stored_fares(store)


def stored_fares(store: TableStore) -> FareModel:
    """The model that was last stored."""
    return FareModel(*[store.read(f"fare_{name}") for name in ("bands", "zones", "levels")])


def with_classes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds the fare class of both zones of a trip, 0 for those without fares of their own."""
    for end in ("pickup", "dropoff"):
        own = zones.where(F.col("end") == end).select(F.col("location_id").alias(f"{end}_location_id"), F.col("fare_class").alias(f"{end}_class"))
        trips = trips.join(bounded_broadcast(own), f"{end}_location_id", "left").fillna(0, [f"{end}_class"])
    return trips


def learn_fares(trips: DataFrame) -> FareModel:
    """Learn from past trips, as filtered by :func:`kerbside.operators.clean.filter_trips`; repeated trips count each time."""
    median = F.percentile_approx("total_amount", 0.5, 10000).alias("amount")
    banded = trips.select("pickup_location_id", "dropoff_location_id", "total_amount", distance_band().alias("band"))
    # A band without trips takes the fare of the next shorter one, or else of the next longer one.
    every = trips.sparkSession.range(1).select(F.explode(F.sequence(distance_band(F.lit(SHORTEST)), distance_band(F.lit(LONGEST)))).alias("band"))
    shorter, longer = (Window.partitionBy(F.lit(1)).orderBy(order) for order in (F.asc("band"), F.desc("band")))
    bands = every.join(banded.groupBy("band").agg(median), "band", "left").select("band", F.coalesce(
        F.last("amount", True).over(shorter), F.last("amount", True).over(longer), F.lit(0.0)).alias("amount"))
    off = F.col("total_amount") - F.col("amount")
    apart = banded.join(F.broadcast(bands), "band").withColumn("off", F.greatest(F.least(off, F.lit(MOST_OFF)), F.lit(-MOST_OFF)))
    typical = F.round(exact_sum("off") / (F.count(F.lit(1)) + ORDINARY_TRIPS) / CLASS_DOLLARS).cast("int")
    ends = [apart.groupBy(F.lit(end).alias("end"), F.col(f"{end}_location_id").alias("location_id")).agg(typical.alias("fare_class")) for end in ("pickup", "dropoff")]
    zones = ends[0].unionByName(ends[1]).where("fare_class <> 0")
    return FareModel(bands, zones, with_classes(banded, zones).groupBy("band", "pickup_class", "dropoff_class").agg(median))


def quote_fares(rides: DataFrame, model: FareModel) -> DataFrame:
    """Adds ``quoted_amount`` to rides with pickup_location_id, dropoff_location_id and trip_distance_miles.

    Every ride gets a quote, also with unknown zones or distance: then that of ordinary
    zones or the shortest distance.
    """
    rides = with_classes(rides.withColumn("band", distance_band()), model.zones)
    rides = rides.join(F.broadcast(model.bands.withColumnRenamed("amount", "usual")), "band")
    rides = rides.join(bounded_broadcast(model.levels), ["band", "pickup_class", "dropoff_class"], "left")
    return rides.withColumn("quoted_amount", F.coalesce("amount", "usual")).drop("band", "pickup_class", "dropoff_class", "usual", "amount")
