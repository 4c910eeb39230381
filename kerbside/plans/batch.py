"""Daily batch refresh and storage reports.

``ingest_landed`` and ``daily_batch_refresh`` run the daily tasks in order (ingest,
curate, baseline, then impact and game analyses), each task reading the stored
output of the one before it, so a failed task can be re-run alone and
downstream tasks never recompute upstream plans.  Stored tables also cut
the query lineage between tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import config
from kerbside.operators import clean, demand, games
from kerbside.plans.reports import row_counts, trips_per_month_file
from kerbside.plans.store import TableStore, publish_in_place
from kerbside.plans.trip_history import TripHistory
from kerbside.sources import feeds
from kerbside.streaming.ingest import ingest_table, snapshot_reload

COMMENTS = {
    "clean_zones": "Curated taxi zone dimension with airport and Manhattan flags.",
    "trips_clean": "Cleaned and zone-enriched trips.",
    "weather_daily": "Daily weather per station with units converted and a condition label.",
    "sports_events": "Analysable home games with local times and analysis windows.",
    "venue_zone_catchment": "Venue catchment zones with zone names.",
    "hourly_zone_demand": "Trips per pickup date, hour and zone.",
    "zone_hour_demand_baseline": "Normal demand per month, weekday, hour and pickup zone.",
    "weather_demand_impact": "Zone-hour demand against baseline with the day's weather.",
    "sports_event_demand_trend": "Hourly catchment demand around home games.",
    "sports_event_od_flows": "Origin-destination flows into and out of venue catchments around games.",
}


def ingest_landed(spark: SparkSession, landing: dict, store: TableStore) -> dict:
    """Task 1 of the daily run: land new files in the raw tables and return these.

    ``landing`` maps taxi_zones, weather_obs and game_schedule to their landing
    folders.  A schedule file is replaced as a whole, so its table is too:
    games that the file no longer has disappear.
    """
    raw = {name: ingest_table(spark, kind, landing[name], store, f"raw_{name}") for name, kind in (("taxi_zones", "zones"), ("weather_obs", "weather"))}
    return raw | {"game_schedule": snapshot_reload(spark, "schedule", landing["game_schedule"], store, "raw_game_schedule")}


def refresh_game_calendar(spark: SparkSession, payloads: DataFrame, published: str, store: TableStore,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Carry saved schedule responses through to the curated games; returns the calendar, a row for each game.

    The schedule file at the path ``published`` is replaced, the raw schedule table is
    loaded from it, and the curated games from that table, so none of them holds a
    game that the responses no longer have.  Responses without any game are refused:
    then the run fails, and file and tables stay as they were.
    """
    as_of = (as_of or config.now()).date()
    merged = feeds.merge_schedules(feeds.flatten_team_schedule(payloads, as_of), feeds.flatten_league_schedule(payloads, as_of))
    publish_in_place(feeds.schedule_records(spark, merged), published)
    raw = snapshot_reload(spark, "schedule", published, store, "raw_game_schedule")
    store.overwrite("sports_events", clean.sports_events(raw), COMMENTS["sports_events"])
    seasons = raw.select("event_id", "season")
    return store.read("sports_events").join(seasons, "event_id").select(
        "event_id", "league", "season", "team_name", "opponent_name", "event_name", "venue_name", "event_start_ts_local",
        "estimated_event_end_ts_local", "event_date_local", "event_hour_local", "analysis_window_start_ts", "analysis_window_end_ts")


def backfill_trip_history(spark: SparkSession, landing_dir: str, zones: DataFrame, store: TableStore,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Load every monthly trip file not yet loaded, curate the months that it touches, and account for each month's rows.

    ``zones`` is the curated zone dimension.
    """
    TripHistory(spark, landing_dir, store, zones).refresh(as_of)
    return trips_per_month_file(clean.standardize_trips(store.read("raw_taxi_trips"), keyed=False), as_of)


def quarantine_trips(raw_trips: DataFrame, store: TableStore, as_of: dt.datetime | None = None) -> DataFrame:
    """Store the raw trips that fail the quality checks, with their reasons, for inspection and reloading."""
    store.overwrite("quarantined_trips", clean.rejected_trips(raw_trips, as_of or config.now()),
                    "Raw trips that fail the quality checks, with their reasons.")
    return store.read("quarantined_trips")


def daily_batch_refresh(spark: SparkSession, raw: dict, trip_files: str, store: TableStore,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Bring every curated and gold table up to date; returns their row counts.

    ``raw`` maps taxi_zones, weather_obs, game_schedule and venue_catchment to
    the raw DataFrames.  ``trip_files`` is the landing folder of trips, of which only
    months that changed are read.  Pickups after the month of ``as_of``
    (now without it) are left out as clock faults.
    """

    def put(name, df):
        store.overwrite(name, df, COMMENTS.get(name))
        return store.read(name)

    # Task 2: curate.
    zones = put("clean_zones", clean.clean_zones(raw["taxi_zones"]))
    weather = put("weather_daily", clean.weather_daily(raw["weather_obs"]))
    events = put("sports_events", clean.sports_events(raw["game_schedule"]))
    catchment = put("venue_zone_catchment", clean.venue_zone_catchment(raw["venue_catchment"], zones))
    # Task 3: trips, curated and summed by hour, month by month; the baseline and the game trend read those sums.
    TripHistory(spark, trip_files, store, zones).refresh(as_of)
    trips, sums, hourly = (store.read(name) for name in ("trips_clean", "hourly_sums", "hourly_zone_demand"))
    baseline = put("zone_hour_demand_baseline", demand.zone_hour_demand_baseline(trips, sums))
    # Task 4: analyses over the stored tables.
    put("weather_demand_impact", demand.weather_demand_impact(hourly, weather, baseline))
    put("sports_event_demand_trend", games.sports_event_demand_trend(trips, events, catchment, baseline, sums=sums))
    put("sports_event_od_flows", games.sports_event_od_flows(trips, events, catchment))
    return row_counts({name: store.read(name) for name in COMMENTS})


def parquet_files(spark: SparkSession, location: str) -> DataFrame:
    """Path, length and partition columns of every Parquet file, empty ones too; no content is read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(location).drop("content", "modificationTime")


def table_footprint(spark: SparkSession, location: str) -> DataFrame:
    """Data files and total bytes of the Parquet table at ``location``."""
    return parquet_files(spark, location).agg(F.count(F.lit(1)).alias("num_files"), F.sum("length").alias("size_in_bytes")).select(
        F.lit(location).alias("location"), "num_files", F.coalesce("size_in_bytes", F.lit(0)).alias("size_in_bytes"))


def landing_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parquet landing files and megabytes per landing year, with a total row."""
    files = parquet_files(spark, landing_dir)
    per_year = files.groupBy("year").agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("bytes"))
    total = files.agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("bytes")).select(
        F.lit(None).cast("int").alias("year"), "file_count", "bytes")
    out = per_year.unionByName(total)
    return out.select(
        F.when(F.col("year").isNull(), F.lit("Total")).otherwise(F.col("year").cast("string")).alias("year"),
        "file_count", F.round(F.col("bytes") / F.lit(1024.0 * 1024.0), 2).alias("size_mb"),
    ).orderBy(F.col("year") == "Total", "year")
