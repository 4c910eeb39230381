"""Declared schemas of the landed files (nothing is inferred at read time)."""

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
NTZ = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


TRIPS = _schema(
    ("VendorID", I), ("tpep_pickup_datetime", NTZ), ("tpep_dropoff_datetime", NTZ), ("passenger_count", D),
    ("trip_distance", D), ("RatecodeID", D), ("store_and_fwd_flag", S), ("PULocationID", L), ("DOLocationID", L),
    ("payment_type", L), ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
    ("tolls_amount", D), ("improvement_surcharge", D), ("total_amount", D), ("congestion_surcharge", D),
    ("airport_fee", D), ("year", I), ("month", I))

ZONES = _schema(("LocationID", L), ("Borough", S), ("Zone", S), ("service_zone", S))

WEATHER = _schema(("date", S), ("station", S), ("datatype", S), ("value", D), ("attributes", S))

SCHEDULE = _schema(
    ("event_id", S), ("event_source", S), ("league", S), ("season", I), ("team_name", S), ("opponent_name", S),
    ("event_name", S), ("event_type", S), ("venue_name", S), ("venue_borough", S), ("venue_taxi_zone_hint", S),
    ("venue_pickup_location_id", I), ("venue_latitude", D), ("venue_longitude", D), ("event_start_ts_utc", S),
    ("event_start_ts_local", S), ("event_date_local", S), ("event_hour_local", I),
    ("estimated_event_end_ts_local", S), ("event_duration_hours", D), ("analysis_before_hours", I),
    ("analysis_after_hours", I), ("is_home_event", B), ("include_in_taxi_analysis", B), ("source_url", S))

REQUESTS = _schema(
    ("request_id", S), ("event_ts", S), ("pickup_location_id", L), ("dropoff_location_id", L),
    ("passenger_count", L), ("requested_vehicle_type", S), ("estimated_distance_miles", D),
    ("estimated_fare_amount", D), ("request_status", S), ("schema_version", S), ("_generator_scenario", S))
