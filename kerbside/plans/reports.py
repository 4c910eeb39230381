"""Data-quality and profile reports over the landed, curated and gold tables.

Each report returns a small DataFrame; sorted reports end in ``orderBy``
with explicit tie-breaks so their output is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import config
from kerbside.functions.columns import round_half_up as r
from kerbside.functions.columns import rounded_avg as ravg
from kerbside.operators.clean import trip_quality


def asc(*names):
    """Ascending sort keys with nulls last (the order the reports promise)."""
    return [F.col(c).asc_nulls_last() for c in names]


def schedule_by_team(raw_schedule: DataFrame) -> DataFrame:
    """Landed schedule records per league, team and venue (every row counted)."""
    return (raw_schedule.groupBy("league", "team_name", "venue_name")
            .agg(F.count(F.lit(1)).alias("game_count"))
            .orderBy(*asc("league", "team_name", "venue_name")))


def schedule_by_year(raw_schedule: DataFrame) -> DataFrame:
    """Landed schedule records per year of the local game date and league."""
    year = F.year(F.col("event_date_local").try_cast("date")).alias("event_year")
    return (raw_schedule.groupBy(year, "league")
            .agg(F.count(F.lit(1)).alias("game_count"))
            .orderBy(*asc("event_year", "league")))


def zone_key_check(zones: DataFrame) -> DataFrame:
    """Zone rows against distinct ids; they differ when an id is listed twice."""
    return zones.agg(F.count(F.lit(1)).alias("row_count"),
                     F.countDistinct("location_id").alias("distinct_location_ids"))


def zones_by_borough(zones: DataFrame) -> DataFrame:
    """Zones per borough and service zone."""
    return (zones.groupBy("borough", "service_zone").agg(F.count(F.lit(1)).alias("zone_count"))
            .orderBy(*asc("borough", "service_zone")))


def trips_per_month_file(standardized: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per landed month: rows, how many the quality filters keep and reject, and the kept trips' passengers and revenue."""
    kept = trip_quality(as_of)
    g = standardized.groupBy(F.col("_source_year").alias("year"), F.col("_source_month").alias("month")).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if(kept).alias("kept_rows"),
        F.sum(F.when(kept, F.col("passenger_count"))).alias("passengers"), F.sum(F.when(kept, F.col("total_amount"))).alias("revenue"))
    return g.select("year", "month", "landed_rows", "kept_rows", (F.col("landed_rows") - F.col("kept_rows")).alias("rejected_rows"),
                    "passengers", "revenue")


def trip_retention(standardized: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """How many standardized trips the quality filters keep and drop (one pass)."""
    g = standardized.agg(F.count(F.lit(1)).alias("raw_trip_count"),
                         F.count_if(trip_quality(as_of)).alias("filtered_trip_count"))
    raw, kept = F.col("raw_trip_count"), F.col("filtered_trip_count")
    return g.select(raw, kept, (raw - kept).alias("dropped_trip_count"),
                    F.when(raw > 0, kept / raw * F.lit(100.0)).alias("retained_pct"))


def out_of_range_dates(trips: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Curated trip dates outside the accepted pickup range; expected empty."""
    lo = F.lit(config.HISTORY_START.date().isoformat()).cast("date")
    hi = F.lit(config.first_of_next_month(as_of or config.now()).date().isoformat()).cast("date")
    d = F.col("pickup_date")
    return (trips.filter((d < lo) | (d >= hi)).groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("row_count")).orderBy(*asc("pickup_date")))


def trip_time_bounds(trips: DataFrame) -> DataFrame:
    """Earliest and latest pickup and dropoff among curated trips."""
    return trips.agg(F.min("pickup_ts").alias("min_pickup_ts"), F.max("pickup_ts").alias("max_pickup_ts"),
                     F.min("dropoff_ts").alias("min_dropoff_ts"), F.max("dropoff_ts").alias("max_dropoff_ts"))


def trips_by_borough(trips: DataFrame) -> DataFrame:
    """Curated trips per pickup borough, largest first."""
    return (trips.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.col("trip_count").desc(), F.col("pickup_borough").asc_nulls_last()))


def busiest_zones(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k pickup zones with the most curated trips."""
    return (trips.groupBy("pickup_zone", "pickup_borough").agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.col("trip_count").desc(), F.col("pickup_zone").asc_nulls_last(),
                     F.col("pickup_borough").asc_nulls_last())
            .limit(k))


def unmatched_zones(trips: DataFrame) -> DataFrame:
    """Curated trips lacking pickup or dropoff zone attributes."""
    return trips.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("pickup_borough").isNull()).alias("missing_pickup_zone_rows"),
                     F.count_if(F.col("dropoff_borough").isNull()).alias("missing_dropoff_zone_rows"))


def weather_profile(weather: DataFrame) -> DataFrame:
    """Per weather condition: days, mean rain and snow (inches), mean temperature (F)."""
    return (weather.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("day_count"),
        ravg("precipitation_inches", 3).alias("avg_precipitation_inches"),
        ravg("snowfall_inches", 3).alias("avg_snowfall_inches"),
        ravg("temp_avg_f", 1).alias("avg_temp_f"))
        .orderBy(F.col("day_count").desc(), F.col("weather_condition").asc_nulls_last()))


def event_coverage(events: DataFrame) -> DataFrame:
    """Per league, team and venue of curated games: count, first and last start."""
    return (events.groupBy("league", "team_name", "venue_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_start_ts_local").alias("first_event"),
        F.max("event_start_ts_local").alias("last_event"))
        .orderBy(*asc("league", "team_name", "venue_name")))


def event_window_listing(events: DataFrame) -> DataFrame:
    """Curated games with their analysis windows, in start order."""
    return (events.select("event_id", "league", "team_name", "opponent_name", "venue_name",
                          "event_start_ts_local", "estimated_event_end_ts_local",
                          "analysis_window_start_ts", "analysis_window_end_ts")
            .orderBy(*asc("event_start_ts_local", "event_id")))


def catchment_coverage(catchment: DataFrame) -> DataFrame:
    """Per venue: catchment rows and rows whose zone could not be resolved."""
    missing = F.col("location_id").isNull() | F.col("zone_name").isNull()
    return (catchment.groupBy("venue_name").agg(
        F.count(F.lit(1)).alias("mapped_zone_count"),
        F.count_if(missing).alias("missing_zone_rows"))
        .orderBy(*asc("venue_name")))


def baseline_by_borough(baseline: DataFrame) -> DataFrame:
    """Per pickup borough: baseline slots, mean slot demand and largest p90."""
    return (baseline.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("baseline_rows"),
        ravg("avg_trip_count", 2).alias("avg_hourly_trip_count"),
        F.max("p90_trip_count").alias("max_p90_trip_count"))
        .orderBy(F.col("avg_hourly_trip_count").desc(), F.col("pickup_borough").asc_nulls_last()))


def peak_slots(baseline: DataFrame, borough: str = "Manhattan", k: int = 20) -> DataFrame:
    """The k busiest baseline slots of one borough."""
    top = (baseline.filter(F.col("pickup_borough") == F.lit(borough))
           .orderBy(F.col("avg_trip_count").desc(), "pickup_location_id", "pickup_month",
                    "pickup_day_of_week", "pickup_hour")
           .limit(k))
    return top.select(
        "pickup_borough", "pickup_zone", "pickup_location_id", "pickup_month", "pickup_day_of_week",
        "pickup_hour", "observed_days", r("avg_trip_count", 2).alias("avg_trip_count"),
        "median_trip_count", "p90_trip_count", r("avg_total_amount", 2).alias("avg_total_amount"),
        F.col("avg_trip_count").alias("_order"),
    ).orderBy(F.col("_order").desc(), *[F.col(c).asc_nulls_last() for c in (
        "pickup_location_id", "pickup_month", "pickup_day_of_week", "pickup_hour")]).drop("_order")


def baseline_by_daypart(baseline: DataFrame) -> DataFrame:
    """Mean slot demand per time of day and day type."""
    return (baseline.groupBy("time_of_day", "day_type")
            .agg(ravg("avg_trip_count", 2).alias("avg_trip_count"))
            .orderBy(*asc("time_of_day", "day_type")))


def impact_by_condition(impact: DataFrame) -> DataFrame:
    """Weather impact per condition across all boroughs."""
    return (impact.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("zone_hour_rows"),
        ravg("trip_count", 2).alias("avg_observed_trip_count"),
        ravg("baseline_avg_trip_count", 2).alias("avg_baseline_trip_count"),
        ravg("demand_lift_pct", 2).alias("avg_demand_lift_pct"),
        ravg("avg_trip_duration_minutes", 2).alias("avg_trip_duration_minutes"),
        ravg("avg_speed_mph", 2).alias("avg_speed_mph"))
        .orderBy(F.col("zone_hour_rows").desc(), F.col("weather_condition").asc_nulls_last()))


def trend_by_phase(trend: DataFrame) -> DataFrame:
    """Per venue and game phase: rows, mean pickups, baseline and both lifts."""
    return (trend.groupBy("venue_name", "event_phase").agg(
        F.count(F.lit(1)).alias("rows"),
        ravg("pickup_trip_count", 2).alias("avg_pickup_trips"),
        ravg("baseline_avg_trip_count", 2).alias("avg_baseline_trips"),
        ravg("demand_lift_pct", 2).alias("avg_demand_lift_pct"),
        ravg("event_day_lift_vs_avg_hour_pct", 2).alias("avg_event_day_lift_pct"))
        .orderBy(*asc("venue_name", "event_phase")))


def trend_curve(trend: DataFrame) -> DataFrame:
    """Mean demand curve per league, team and venue by hour relative to the start."""
    keys = ("league", "team_name", "venue_name", "relative_hour_from_start", "event_phase")
    return (trend.groupBy(*keys).agg(
        ravg("pickup_trip_count", 2).alias("avg_pickup_trips"),
        ravg("demand_lift_pct", 2).alias("avg_demand_lift_pct"))
        .orderBy(*asc("venue_name", "relative_hour_from_start", "league", "team_name", "event_phase")))


def flow_totals(flows: DataFrame) -> DataFrame:
    """Per venue and flow window: total trips and origin-destination rows."""
    return (flows.groupBy("venue_name", "flow_window").agg(
        F.sum("trip_count").alias("total_trips"), F.count(F.lit(1)).alias("od_pairs"))
        .orderBy(*asc("venue_name", "flow_window")))


def borough_flow_matrix(flows: DataFrame, k: int = 50) -> DataFrame:
    """The k largest borough-to-borough flows per venue and flow window."""
    keys = ("venue_name", "flow_window", "origin_borough", "destination_borough")
    return (flows.groupBy(*keys).agg(F.sum("trip_count").alias("total_trips"))
            .orderBy(F.col("total_trips").desc(), *[F.col(c).asc_nulls_last() for c in keys])
            .limit(k))


def top_flows(flows: DataFrame, k: int = 50) -> DataFrame:
    """The k largest single game origin-destination flows."""
    order = [F.col("trip_count").desc()] + [F.col(c).asc_nulls_last() for c in (
        "event_id", "venue_catchment_location_id", "flow_window", "origin_location_id",
        "destination_location_id")]
    return (flows.orderBy(*order).limit(k)
            .select("event_id", "event_name", "venue_name", "flow_window", "origin_zone",
                    "destination_zone", "trip_count",
                    r("avg_total_amount", 2).alias("avg_total_amount"),
                    r("avg_trip_duration_minutes", 2).alias("avg_trip_duration_minutes")))


def search_zones(zones: DataFrame, terms=config.VENUE_AREA_TERMS) -> DataFrame:
    """Zones whose lower-cased name contains any term, by borough and name."""
    name = F.lower(F.col("zone_name"))
    cond = None
    for t in terms:
        c = name.contains(t.lower())
        cond = c if cond is None else (cond | c)
    return (zones.filter(cond).select("location_id", "borough", "zone_name", "service_zone")
            .orderBy(*asc("borough", "zone_name", "location_id")))


def zones_in_boroughs(zones: DataFrame, boroughs=config.VENUE_BOROUGHS) -> DataFrame:
    """Zones in the given boroughs, by borough and name (null names last)."""
    return (zones.filter(F.col("borough").isin(*boroughs))
            .select("location_id", "borough", "zone_name", "service_zone")
            .orderBy(F.col("borough").asc_nulls_last(), F.col("zone_name").asc_nulls_last(),
                     F.col("location_id").asc_nulls_last()))


def row_counts(tables: dict) -> DataFrame:
    """Row count of each named table, as one small union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
