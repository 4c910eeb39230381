"""Zone-hour demand, the "normal demand" baseline and the weather impact.

Scale notes: the trip table is reduced by a partial (map-side) aggregate to
one row per date, hour and zone before anything is joined to it, so a hot
zone costs one partial row per task rather than a skewed shuffle.  The
baseline is bounded by zones x 12 months x 7 weekdays x 24 hours whatever
the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import day_type, exact_avg, lift_pct, time_of_day, weather_lift_band
from kerbside.operators.clean import add_trip_key, main_station_weather, name_both_ends, zone_names
from kerbside.operators.joins import is_bounded

SLOT_KEYS = ("pickup_month", "pickup_day_of_week", "pickup_hour", "pickup_location_id")
ZONE_ATTRS = ("pickup_borough", "pickup_zone")
FULL_ZONE_ATTRS = ("pickup_borough", "pickup_zone", "pickup_service_zone", "pickup_is_airport", "pickup_is_manhattan")

# Relative accuracy of the approximate percentiles: exact for groups of up
# to this many hours, and within n / accuracy positions beyond.
PERCENTILE_ACCURACY = 10000


MEASURES = (
    ("fare_amount", "avg_fare_amount"),
    ("total_amount", "avg_total_amount"),
    ("trip_distance_miles", "avg_trip_distance_miles"),
    ("trip_duration_minutes", "avg_trip_duration_minutes"),
    ("avg_speed_mph", "avg_speed_mph"),
)
HOURLY_KEYS = ("pickup_date", "pickup_month", "pickup_day_of_week", "pickup_hour", "pickup_location_id")


def hourly_sums(trips_clean: DataFrame) -> DataFrame:
    """One partial-aggregated pass over trips: per date, hour and zone listing,
    the trip count and, per measure, the sum and the number of non-null values.

    Both the zone-hour table and the baseline are derived from this frame,
    so a plan that needs both scans and shuffles the trips once (Spark
    reuses the identical exchange).
    """
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    for src, _ in MEASURES:
        aggs += [F.sum(src).alias(f"_s_{src}"), F.count(src).alias(f"_n_{src}")]
    return trips_clean.groupBy(*HOURLY_KEYS, *FULL_ZONE_ATTRS).agg(*aggs)


def hourly_sums_before_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`hourly_sums` of the curated trips, aggregated before the zone lookup.

    ``trips`` are quality-filtered standardized trips (no zone columns).
    They are first reduced on integer keys (date, hour, pickup id); each
    trip is weighted by the number of listings of its dropoff id (at
    least 1), which is how often the curated table repeats it, and the
    small result is then expanded to the pickup zone's listings.  The
    figures equal :func:`hourly_sums` over the curated table, while the
    per-trip work is one integer lookup instead of two zone joins.
    """
    # One size check covers both lookups: each has at most one row per zone row.
    small = is_bounded(zones)

    def side(df):
        return F.broadcast(df) if small else df

    listings = side(zones.groupBy(F.col("location_id").alias("_do_id"))
                    .agg(F.count(F.lit(1)).alias("_listings")))
    weighted = (trips.join(listings, trips["dropoff_location_id"] == listings["_do_id"], "left")
                .withColumn("_w", F.coalesce(F.col("_listings"), F.lit(1)).cast("bigint")))
    w = F.col("_w")
    aggs = [F.sum(w).alias("trip_count")]
    for src, _ in MEASURES:
        aggs += [F.sum(w * F.col(src)).alias(f"_s_{src}"),
                 F.sum(F.when(F.col(src).isNotNull(), w).otherwise(F.lit(0))).alias(f"_n_{src}")]
    per_id = weighted.groupBy(*HOURLY_KEYS).agg(*aggs)
    return per_id.join(side(zone_names(zones, "pickup")), "pickup_location_id", "left")


def _means(frame: DataFrame, keys, rollup: bool) -> DataFrame:
    """Hourly means (sum / non-null count) per ``keys``; ``rollup`` merges listings first."""
    if rollup:
        aggs = [F.sum("trip_count").alias("trip_count")]
        for src, _ in MEASURES:
            aggs += [F.sum(f"_s_{src}").alias(f"_s_{src}"), F.sum(f"_n_{src}").alias(f"_n_{src}")]
        frame = frame.groupBy(*keys).agg(*aggs)
    cols = [F.col("trip_count").cast("bigint").alias("trip_count")]
    cols += [F.try_divide(F.col(f"_s_{src}"), F.col(f"_n_{src}")).alias(out) for src, out in MEASURES]
    cols.append(F.col("_s_total_amount").alias("total_revenue_amount"))
    return frame.select(*keys, *cols)


HOURLY_COLUMNS = (
    "pickup_date", "pickup_month", "pickup_day_of_week", "pickup_hour", "pickup_location_id",
    "pickup_borough", "pickup_zone", "trip_count", "avg_fare_amount", "avg_total_amount",
    "avg_trip_distance_miles", "avg_trip_duration_minutes", "avg_speed_mph", "total_revenue_amount",
)


def hourly_zone_demand(trips_clean: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Per pickup date, hour and zone (id, borough, name): count, means and revenue.

    Only hours with at least one trip appear; repeated trips count each time.
    ``sums`` may pass a shared :func:`hourly_sums` of the same trips.
    """
    sums = hourly_sums(trips_clean) if sums is None else sums
    return _means(sums, HOURLY_KEYS + ZONE_ATTRS, rollup=True).select(*HOURLY_COLUMNS)


HOUR_OF_ZONE = ("pickup_date", "pickup_hour", "pickup_location_id", "pickup_borough", "pickup_zone")


def changed_hours(old: DataFrame, new: DataFrame) -> DataFrame:
    """Zone-hours that differ between two states of :func:`hourly_zone_demand`, with both figures.

    ``change`` is ``added``, ``removed`` or ``changed``; amounts count as equal up to half a cent.
    """
    figures = (("trip_count", "trip_count"), ("total_revenue_amount", "revenue_amount"))
    sides = [df.select(*HOUR_OF_ZONE, *[F.col(c).alias(f"{side}_{name}") for c, name in figures]).alias(side) for side, df in (("old", old), ("new", new))]
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in HOUR_OF_ZONE]
    both = sides[0].join(sides[1], same, "full")
    was, now = F.col("old_trip_count").isNotNull(), F.col("new_trip_count").isNotNull()
    differs = (F.col("old_trip_count") != F.col("new_trip_count")) | ~(F.abs(F.col("new_revenue_amount") - F.col("old_revenue_amount")) <= 0.005)
    change = F.when(~was, "added").when(~now, "removed").when(differs, "changed")
    return both.select(
        *[F.when(now, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in HOUR_OF_ZONE], change.alias("change"),
        "old_trip_count", "new_trip_count", "old_revenue_amount", "new_revenue_amount").where("change IS NOT NULL")


def zone_hour_demand_baseline(trips_clean: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Normal demand per slot (month, weekday, hour, zone) from hourly counts.

    Hours without trips are not zero-filled, every year is pooled and the
    day being scored is included.  Median and p90 are observed counts.
    The means of hourly means are accumulated as decimals: the baseline is
    small (bounded by zones and slots), and exact sums make its figures
    independent of how hourly rows were partitioned.
    """
    sums = hourly_sums(trips_clean) if sums is None else sums
    hourly = _means(sums, HOURLY_KEYS + FULL_ZONE_ATTRS, rollup=False)
    acc = PERCENTILE_ACCURACY
    # Hourly rows are unique per date within a slot (the slot keys and the
    # zone attributes are all hourly keys), so counting rows counts distinct
    # dates without the row expansion a distinct aggregate needs.
    base = hourly.groupBy(*SLOT_KEYS, *FULL_ZONE_ATTRS).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.avg("trip_count").alias("avg_trip_count"),
        F.percentile_approx("trip_count", 0.5, acc).alias("median_trip_count"),
        F.percentile_approx("trip_count", 0.9, acc).alias("p90_trip_count"),
        F.min("trip_count").alias("min_trip_count"),
        F.max("trip_count").alias("max_trip_count"),
        *[exact_avg(c).cast("double").alias(out) for c, out in (
            ("avg_fare_amount", "avg_fare_amount"),
            ("avg_total_amount", "avg_total_amount"),
            ("avg_trip_distance_miles", "avg_trip_distance_miles"),
            ("avg_trip_duration_minutes", "avg_trip_duration_minutes"),
            ("avg_speed_mph", "avg_speed_mph"),
            ("total_revenue_amount", "avg_total_revenue_amount"))],
    )
    return base.withColumns({
        "day_type": day_type("pickup_day_of_week"),
        "time_of_day": time_of_day("pickup_hour"),
    }).select(*BASELINE_COLUMNS)


BASELINE_COLUMNS = (
    *SLOT_KEYS, *FULL_ZONE_ATTRS, "observed_days", "avg_trip_count", "median_trip_count",
    "p90_trip_count", "min_trip_count", "max_trip_count", "avg_fare_amount", "avg_total_amount",
    "avg_trip_distance_miles", "avg_trip_duration_minutes", "avg_speed_mph",
    "avg_total_revenue_amount", "day_type", "time_of_day",
)


def zone_pair_baseline(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Normal trips between two zones per month, weekday and hour, game days included.

    ``trips`` are quality-filtered trips without key or zone columns. Repeated
    records of a trip count once, and days without a trip count as 0 in
    avg_trip_count. Trips are counted per day on integer keys; only the pairs
    are named, once for each different listing of their zones.
    """
    slot = ("pickup_month", "pickup_day_of_week", "pickup_hour", "pickup_location_id", "dropoff_location_id")
    daily = add_trip_key(trips).groupBy("pickup_date", *slot).agg(F.countDistinct("trip_id").alias("trips"))
    pairs = daily.groupBy(*slot).agg(
        F.sum("trips").alias("trip_count"), F.count(F.lit(1)).alias("observed_days"), F.max("trips").alias("max_trip_count"))
    # At most 84 rows: a month and a weekday each.
    calendar = trips.groupBy("pickup_month", "pickup_day_of_week").agg(F.countDistinct("pickup_date").alias("calendar_days"))
    listings = zones.select("location_id", "borough", "zone_name").distinct()
    named = name_both_ends(pairs.join(F.broadcast(calendar), ["pickup_month", "pickup_day_of_week"]), listings, ("borough", "zone_name"))
    return named.select(
        "pickup_month", "pickup_day_of_week", "pickup_hour",
        *[F.col(f"{end}_{c}").alias(f"{role}_{c}") for end, role in (("pickup", "origin"), ("dropoff", "destination"))
          for c in ("location_id", "borough", "zone")],
        "trip_count", "observed_days", "calendar_days",
        (F.col("trip_count") / F.col("calendar_days")).alias("avg_trip_count"),
        (F.col("trip_count") / F.col("observed_days")).alias("avg_observed_trip_count"),
        "max_trip_count")


def baseline_lookup(baseline: DataFrame) -> DataFrame:
    """Slot keys with the baseline mean and p90, ready for a left join."""
    return baseline.select(
        *SLOT_KEYS,
        F.col("avg_trip_count").alias("baseline_avg_trip_count"),
        F.col("p90_trip_count").alias("baseline_p90_trip_count"),
    )


def weather_demand_impact(hourly: DataFrame, weather: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each zone-hour against its baseline slot, with the day's weather and a band.

    ``hourly`` is :func:`hourly_zone_demand`; ``weather`` is the curated
    weather table, from which the main station is used.  The baseline join
    is on the slot and zone id, so an id listed twice matches each listing.
    """
    days = (main_station_weather(weather).select(
        F.col("weather_date").alias("pickup_date"), "weather_condition",
        "precipitation_inches", "snowfall_inches", "temp_avg_f"))
    joined = (hourly
              .join(days, "pickup_date", "left")
              .join(baseline_lookup(baseline), list(SLOT_KEYS), "left"))
    lift = lift_pct("trip_count", "baseline_avg_trip_count")
    return joined.withColumns({
        "demand_lift_pct": lift,
        "demand_lift_band": weather_lift_band(lift),
    }).select(*IMPACT_COLUMNS)


IMPACT_COLUMNS = (
    "pickup_date", "pickup_month", "pickup_day_of_week", "pickup_hour", "pickup_location_id",
    "pickup_borough", "pickup_zone", "weather_condition", "precipitation_inches", "snowfall_inches",
    "temp_avg_f", "trip_count", "baseline_avg_trip_count", "baseline_p90_trip_count",
    "demand_lift_pct", "demand_lift_band", "avg_total_amount", "avg_trip_duration_minutes", "avg_speed_mph",
)
