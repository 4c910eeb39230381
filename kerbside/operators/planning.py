"""Planning from past trips: next month's demand per zone, and vehicles to stage each morning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside import config
from kerbside.operators.joins import ntz

#: The forecast learns weekly demand from so many weeks before the month ...
WEEKS = 12
#: ... and the city's weekly pattern, scaled to the zone, weighs as much as so many of them.
PATTERN_WEEKS = 6


def forecast_zone_demand(trips: DataFrame, month: dt.datetime) -> DataFrame:
    """Expected and actual pickups for every zone and hour of the month that starts at ``month``.

    ``trips`` are filtered trips without zone attributes.  Only pickups before
    the month shape the forecast and its zones.  A zone's hour of the week is
    its mean over recent weeks, drawn towards the zone's share of the city's
    demand in that hour, so that quiet zones aren't ruled by single trips.
    """
    end = config.first_of_next_month(month)
    since = month - dt.timedelta(weeks=WEEKS)
    zone, day, hour = F.col("pickup_location_id"), F.col("pickup_date"), F.col("pickup_hour")
    # Everything below works on sums per zone, date and hour, whatever the number of trips.
    hours = trips.where(F.col("pickup_ts") < ntz(end)).groupBy(zone, day, hour).agg(F.count(F.lit(1)).alias("trips"))
    past = hours.where(day < F.lit(month.date()))
    recent = F.when(day >= F.lit(since.date()), F.col("trips")).otherwise(0)
    slots = past.groupBy(zone, F.dayofweek(day).alias("weekday"), hour).agg(F.sum(recent).alias("slot"))
    # The city's week has 168 hours.
    city = slots.groupBy("weekday", "pickup_hour").agg(F.sum("slot").alias("city_slot"))
    city = city.withColumn("city", F.sum("city_slot").over(Window.partitionBy(F.lit(1))))
    clock = F.explode(F.sequence(ntz(month), ntz(end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR")))
    grid = slots.groupBy("pickup_location_id").agg(F.sum("slot").alias("level")).select("*", clock.alias("hour_start_ts"))
    grid = grid.select("*", F.to_date("hour_start_ts").alias("pickup_date"), F.hour("hour_start_ts").alias("pickup_hour"),
                       F.dayofweek("hour_start_ts").alias("weekday"))
    share = F.coalesce(F.col("level") * F.col("city_slot") / F.nullif("city", F.lit(0)), F.lit(0.0))
    expected = (F.coalesce("slot", F.lit(0)) + share * PATTERN_WEEKS / WEEKS) / (WEEKS + PATTERN_WEEKS)
    return (grid.join(city, ["weekday", "pickup_hour"], "left")
            .join(slots, ["pickup_location_id", "weekday", "pickup_hour"], "left")
            .join(hours.where(day >= F.lit(month.date())), ["pickup_location_id", "pickup_date", "pickup_hour"], "left")
            .select("pickup_location_id", "hour_start_ts", F.coalesce("trips", F.lit(0)).cast("long").alias("trip_count"),
                    expected.cast("double").alias("predicted_trip_count")))


def fleet_staging_plan(trips: DataFrame) -> DataFrame:
    """Vehicles that each zone needs at midnight so that it never runs out that day.

    ``trips`` are filtered, keyed trips without zone attributes; a repeated
    record is one trip.  A pickup takes a vehicle from its zone, a dropoff
    brings one, in time for a pickup in the same second.
    """
    once = trips.dropDuplicates(["trip_id"])
    events = once.select(F.explode(F.array(*[
        F.struct(F.col(f"{end}_ts").alias("ts"), F.col(f"{end}_location_id").alias("location_id"), F.lit(end == "pickup").alias("leaves"))
        for end in ("pickup", "dropoff")])).alias("event")).select("event.*")
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    # Summed by second first, so a zone's day has at most 86,400 rows to order.
    seconds = events.groupBy(F.to_date("ts").alias("service_date"), "location_id", second.alias("second")).agg(
        F.count_if("leaves").alias("pickups"), F.count_if(~F.col("leaves")).alias("dropoffs"))
    so_far = Window.partitionBy("service_date", "location_id").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    missing = seconds.withColumn("missing", F.sum(F.col("pickups") - F.col("dropoffs")).over(so_far))
    return missing.groupBy("service_date", "location_id").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
        F.greatest(F.max("missing"), F.lit(0)).cast("long").alias("vehicles_needed"),
        F.sum(F.col("dropoffs") - F.col("pickups")).alias("closing_surplus"))
