"""Reference SQL (DuckDB dialect) for the named jobs, used as test oracles.

Each ``*_SQL`` constant is one self-contained query over the raw tables,
registered as views under their own names (taxi_trips, taxi_zones, ...).
It restates what a job computes in plain SQL, independently of the Spark
plan, so the two can be compared row for row.  Dialect differences are
handled here: Sunday is 0 in DuckDB, doubles are rounded half up through
their shortest decimal text, and "smallest observed value with at least p
of the values at or below it" is written out with a sorted list.
"""

from __future__ import annotations


def r(expr: str, places: int) -> str:
    """Round half up on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


def dec(col: str) -> str:
    """A double column as an exact decimal, for order-independent sums."""
    return f"CAST({col} AS DECIMAL(38, 10))"


def rdec(expr: str, places: int) -> str:
    """Half-up rounding of an exact decimal expression, as a double."""
    return f"CAST(round({expr}, {places}) AS DOUBLE)"


def _half_up_div(num: str, den: str) -> str:
    """Integer division rounded half up (away from zero)."""
    return f"(sign({num}) * ((abs({num}) * 2 + ({den})) // (2 * ({den}))))"


def exact_ratio(num: str, den: str, places: int, inner_scale: int = 10) -> str:
    """num / den rounded half up, computed in integers.

    ``num`` is a decimal sum with at most ``inner_scale`` places.  Like
    Spark's decimal division, the quotient is first rounded half up to
    ``inner_scale`` places (10 for a quotient of 10-place sums, 14 for
    ``avg``, 6 for 6-place weights), then to ``places``.  DuckDB would
    divide decimals in floating point, so the steps are spelled out.
    """
    units = f"CAST(({num}) * {10 ** inner_scale} AS HUGEINT)"
    inner = _half_up_div(units, f"CAST({den} AS HUGEINT)")
    outer = _half_up_div(inner, str(10 ** (inner_scale - places)))
    return f"CAST({outer} AS DOUBLE) / {10 ** places}"


def exact_avg(col: str, places: int) -> str:
    """Mean of a double column over its non-null values, rounded half up."""
    return (f"CASE WHEN count({col}) > 0 THEN "
            f"{exact_ratio(f'sum({dec(col)})', f'count({col})', places, 14)} END")


def pct(expr: str, p: float) -> str:
    """Smallest observed value with at least fraction p of the values <= it."""
    return (f"list_sort(list({expr}) FILTER (WHERE {expr} IS NOT NULL))"
            f"[CAST(greatest(1, ceil({p} * count({expr}))) AS BIGINT)]")


def local_wall_clock(col: str) -> str:
    """Wall-clock time of an ISO string with an offset: the text before it."""
    pat = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
    return (f"TRY_CAST(CASE WHEN regexp_matches({col}, '{pat}') THEN "
            f"regexp_extract({col}, '{pat}', 1) || ' ' || regexp_extract({col}, '{pat}', 2) || "
            f"CASE WHEN regexp_extract({col}, '{pat}', 3) = '' THEN ':00' "
            f"ELSE regexp_extract({col}, '{pat}', 3) END END AS TIMESTAMP)")


def with_ctes(names, body: str) -> str:
    """``WITH`` the named building blocks (in dependency order), then ``body``."""
    return "WITH " + ",\n".join(f"{n} AS (\n{BLOCKS[n]}\n)" for n in names) + "\n" + body


BLOCKS = {}

BLOCKS["clean_zones"] = """
SELECT TRY_CAST(LocationID AS INTEGER) AS location_id,
       trim(Borough) AS borough,
       trim(Zone) AS zone_name,
       trim(service_zone) AS service_zone,
       trim(Zone) IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport') AS is_airport,
       trim(Borough) = 'Manhattan' AS is_manhattan
FROM taxi_zones"""

BLOCKS["std_base"] = """
SELECT sha256(concat_ws('||',
         CAST(VendorID AS VARCHAR),
         strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
         strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
         CAST(PULocationID AS VARCHAR), CAST(DOLocationID AS VARCHAR),
         CAST(trip_distance AS VARCHAR), CAST(total_amount AS VARCHAR))) AS trip_id,
       TRY_CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       TRY_CAST(PULocationID AS INTEGER) AS pickup_location_id,
       TRY_CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance_miles,
       TRY_CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       fare_amount, extra AS extra_amount, mta_tax AS mta_tax_amount, tip_amount, tolls_amount,
       improvement_surcharge, total_amount,
       (floor(epoch_us(tpep_dropoff_datetime) / 1000000) - floor(epoch_us(tpep_pickup_datetime) / 1000000)) / 60.0
         AS trip_duration_minutes,
       CAST(year AS INTEGER) AS _source_year, CAST(month AS INTEGER) AS _source_month
FROM taxi_trips"""

BLOCKS["std"] = """
SELECT *, CASE WHEN trip_duration_minutes > 0 THEN trip_distance_miles / (trip_duration_minutes / 60.0) END
          AS avg_speed_mph
FROM std_base"""

TRIP_FILTER = """pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
  AND pickup_ts >= TIMESTAMP '2020-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2025-02-01 00:00:00'
  AND dropoff_ts > pickup_ts AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
  AND trip_distance_miles > 0 AND trip_duration_minutes BETWEEN 1 AND 240 AND total_amount >= 0"""

BLOCKS["trips_clean"] = f"""
SELECT t.trip_id, t.vendor_id, t.pickup_ts, t.dropoff_ts, t.pickup_date, t.pickup_hour,
       t.pickup_day_of_week, t.pickup_month, t.pickup_location_id, t.dropoff_location_id,
       t.passenger_count, t.trip_distance_miles, t.rate_code_id, t.payment_type, t.fare_amount,
       t.extra_amount, t.mta_tax_amount, t.tip_amount, t.tolls_amount, t.improvement_surcharge,
       t.total_amount, t.trip_duration_minutes, t.avg_speed_mph,
       pz.borough AS pickup_borough, pz.zone_name AS pickup_zone, pz.service_zone AS pickup_service_zone,
       pz.is_airport AS pickup_is_airport, pz.is_manhattan AS pickup_is_manhattan,
       dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
       dz.is_airport AS dropoff_is_airport, dz.is_manhattan AS dropoff_is_manhattan,
       t._source_year, t._source_month
FROM (SELECT * FROM std WHERE {TRIP_FILTER}) t
LEFT JOIN clean_zones pz ON t.pickup_location_id = pz.location_id
LEFT JOIN clean_zones dz ON t.dropoff_location_id = dz.location_id"""

TRIPS = ["clean_zones", "std_base", "std", "trips_clean"]

BLOCKS["hourly"] = """
SELECT pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
       pickup_borough, pickup_zone, CAST(count(*) AS BIGINT) AS trip_count,
       avg(fare_amount) AS avg_fare_amount, avg(total_amount) AS avg_total_amount,
       avg(trip_distance_miles) AS avg_trip_distance_miles,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes, avg(avg_speed_mph) AS avg_speed_mph,
       sum(total_amount) AS total_revenue_amount
FROM trips_clean
GROUP BY pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
         pickup_borough, pickup_zone"""

BLOCKS["hourly_full"] = """
SELECT pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
       pickup_borough, pickup_zone, pickup_service_zone, pickup_is_airport, pickup_is_manhattan,
       CAST(count(*) AS BIGINT) AS trip_count,
       avg(fare_amount) AS avg_fare_amount, avg(total_amount) AS avg_total_amount,
       avg(trip_distance_miles) AS avg_trip_distance_miles,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes, avg(avg_speed_mph) AS avg_speed_mph,
       sum(total_amount) AS total_revenue_amount
FROM trips_clean
GROUP BY ALL"""

BLOCKS["baseline"] = f"""
SELECT pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id, pickup_borough, pickup_zone,
       pickup_service_zone, pickup_is_airport, pickup_is_manhattan,
       CAST(count(DISTINCT pickup_date) AS BIGINT) AS observed_days,
       avg(trip_count) AS avg_trip_count,
       {pct('trip_count', 0.5)} AS median_trip_count,
       {pct('trip_count', 0.9)} AS p90_trip_count,
       min(trip_count) AS min_trip_count, max(trip_count) AS max_trip_count,
       CAST(avg({dec('avg_fare_amount')}) AS DOUBLE) AS avg_fare_amount,
       CAST(avg({dec('avg_total_amount')}) AS DOUBLE) AS avg_total_amount,
       CAST(avg({dec('avg_trip_distance_miles')}) AS DOUBLE) AS avg_trip_distance_miles,
       CAST(avg({dec('avg_trip_duration_minutes')}) AS DOUBLE) AS avg_trip_duration_minutes,
       CAST(avg({dec('avg_speed_mph')}) AS DOUBLE) AS avg_speed_mph,
       CAST(avg({dec('total_revenue_amount')}) AS DOUBLE) AS avg_total_revenue_amount,
       CASE WHEN pickup_day_of_week IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CASE WHEN pickup_hour BETWEEN 5 AND 10 THEN 'Morning' WHEN pickup_hour BETWEEN 11 AND 15 THEN 'Midday'
            WHEN pickup_hour BETWEEN 16 AND 20 THEN 'Evening' ELSE 'Late Night' END AS time_of_day
FROM hourly_full
GROUP BY pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id, pickup_borough, pickup_zone,
         pickup_service_zone, pickup_is_airport, pickup_is_manhattan"""

BASELINE = TRIPS + ["hourly_full", "baseline"]

BLOCKS["weather_wide"] = """
SELECT TRY_CAST(substr(date, 1, 10) AS DATE) AS weather_date, station AS station_id,
       max(value) FILTER (WHERE datatype = 'PRCP') AS prcp, max(value) FILTER (WHERE datatype = 'SNOW') AS snow,
       max(value) FILTER (WHERE datatype = 'TMAX') AS tmax, max(value) FILTER (WHERE datatype = 'TMIN') AS tmin
FROM weather_obs GROUP BY 1, 2"""

BLOCKS["weather_daily"] = """
SELECT weather_date, station_id, 'NY CITY CENTRAL PARK, NY US' AS station_name,
       coalesce(prcp, 0.0) AS precipitation_mm, coalesce(snow, 0.0) AS snowfall_mm,
       coalesce(prcp, 0.0) / 25.4 AS precipitation_inches, coalesce(snow, 0.0) / 25.4 AS snowfall_inches,
       tmax AS temp_max_c, tmin AS temp_min_c, (tmax + tmin) / 2.0 AS temp_avg_c,
       tmax * 1.8 + 32.0 AS temp_max_f, tmin * 1.8 + 32.0 AS temp_min_f, ((tmax + tmin) / 2.0) * 1.8 + 32.0 AS temp_avg_f,
       coalesce(prcp, 0.0) / 25.4 > 0 AS has_precipitation, coalesce(snow, 0.0) / 25.4 > 0 AS has_snow,
       CASE WHEN coalesce(snow, 0.0) / 25.4 > 0 THEN 'Snow' WHEN coalesce(prcp, 0.0) / 25.4 > 0 THEN 'Rain'
            WHEN ((tmax + tmin) / 2.0) * 1.8 + 32.0 < 32 THEN 'Cold'
            WHEN ((tmax + tmin) / 2.0) * 1.8 + 32.0 >= 85 THEN 'Hot' ELSE 'Clear/Other' END AS weather_condition
FROM weather_wide"""

BLOCKS["main_weather"] = """
SELECT * FROM weather_daily WHERE station_id = (
  SELECT station_id FROM weather_daily GROUP BY station_id
  ORDER BY count(DISTINCT weather_date) DESC, station_id LIMIT 1)"""

WEATHER = ["weather_wide", "weather_daily", "main_weather"]

BLOCKS["impact"] = """
SELECT h.pickup_date, h.pickup_month, h.pickup_day_of_week, h.pickup_hour, h.pickup_location_id,
       h.pickup_borough, h.pickup_zone, w.weather_condition, w.precipitation_inches, w.snowfall_inches,
       w.temp_avg_f, h.trip_count, b.avg_trip_count AS baseline_avg_trip_count,
       b.p90_trip_count AS baseline_p90_trip_count,
       CASE WHEN b.avg_trip_count > 0 THEN (h.trip_count - b.avg_trip_count) / b.avg_trip_count * 100.0 END
         AS demand_lift_pct,
       h.avg_total_amount, h.avg_trip_duration_minutes, h.avg_speed_mph
FROM hourly h
LEFT JOIN main_weather w ON h.pickup_date = w.weather_date
LEFT JOIN baseline b ON h.pickup_month = b.pickup_month AND h.pickup_day_of_week = b.pickup_day_of_week
  AND h.pickup_hour = b.pickup_hour AND h.pickup_location_id = b.pickup_location_id"""

BLOCKS["weather_demand_impact"] = """
SELECT pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id, pickup_borough,
       pickup_zone, weather_condition, precipitation_inches, snowfall_inches, temp_avg_f, trip_count,
       baseline_avg_trip_count, baseline_p90_trip_count, demand_lift_pct,
       CASE WHEN demand_lift_pct >= 50 THEN 'High Increase' WHEN demand_lift_pct >= 15 THEN 'Moderate Increase'
            WHEN demand_lift_pct <= -30 THEN 'Large Decrease' ELSE 'Normal' END AS demand_lift_band,
       avg_total_amount, avg_trip_duration_minutes, avg_speed_mph
FROM impact"""

IMPACT = BASELINE + ["hourly"] + WEATHER + ["impact", "weather_demand_impact"]

BLOCKS["sports_events"] = f"""
SELECT * FROM (
  SELECT CAST(event_id AS VARCHAR) AS event_id, league, team_name, opponent_name, event_name, venue_name,
         venue_borough,
         {local_wall_clock('event_start_ts_utc')} AS event_start_ts_utc,
         {local_wall_clock('event_start_ts_local')} AS event_start_ts_local,
         {local_wall_clock('estimated_event_end_ts_local')} AS estimated_event_end_ts_local,
         TRY_CAST(event_date_local AS DATE) AS event_date_local,
         TRY_CAST(event_hour_local AS INTEGER) AS event_hour_local,
         TRY_CAST(event_duration_hours AS DOUBLE) AS event_duration_hours,
         is_home_event, include_in_taxi_analysis
  FROM game_schedule) s
WHERE event_id IS NOT NULL AND event_start_ts_local IS NOT NULL AND estimated_event_end_ts_local IS NOT NULL
  AND is_home_event = TRUE AND include_in_taxi_analysis = TRUE"""

BLOCKS["events"] = """
SELECT *, CAST(event_start_ts_local AS DATE) AS event_start_date_local,
       CAST(hour(event_start_ts_local) AS INTEGER) AS event_start_hour_local,
       CAST(hour(estimated_event_end_ts_local) AS INTEGER) AS estimated_event_end_hour_local,
       event_start_ts_local - INTERVAL 4 HOUR AS analysis_window_start_ts,
       estimated_event_end_ts_local + INTERVAL 4 HOUR AS analysis_window_end_ts
FROM sports_events"""

BLOCKS["catchment"] = """
SELECT c.venue_name, CAST(c.location_id AS BIGINT) AS location_id, z.borough, z.zone_name, z.service_zone,
       c.catchment_type
FROM venue_catchment c LEFT JOIN clean_zones z ON c.location_id = z.location_id"""

EVENTS = ["sports_events", "events"]

BLOCKS["game_zones"] = """
SELECT e.*, c.location_id AS venue_catchment_location_id, c.borough AS venue_catchment_borough,
       c.zone_name AS venue_catchment_zone, c.catchment_type
FROM events e JOIN catchment c ON e.venue_name = c.venue_name"""

BLOCKS["buckets"] = """
SELECT *, bucket_start_ts + INTERVAL 1 HOUR AS bucket_end_ts,
       CAST(floor((epoch(bucket_start_ts) - epoch(event_start_ts_local)) / 3600) AS BIGINT) AS relative_hour_from_start,
       CASE WHEN bucket_start_ts + INTERVAL 1 HOUR <= event_start_ts_local THEN 'Pre-event'
            WHEN bucket_start_ts >= estimated_event_end_ts_local THEN 'Post-event' ELSE 'During-event' END AS event_phase,
       CAST(bucket_start_ts AS DATE) AS bucket_date, CAST(month(bucket_start_ts) AS INTEGER) AS bucket_month,
       CAST(dayofweek(bucket_start_ts) + 1 AS INTEGER) AS bucket_day_of_week,
       CAST(hour(bucket_start_ts) AS INTEGER) AS bucket_hour
FROM (SELECT *, unnest(generate_series(analysis_window_start_ts, analysis_window_end_ts - INTERVAL 1 HOUR,
                                       INTERVAL 1 HOUR)) AS bucket_start_ts
      FROM game_zones)"""

BLOCKS["zone_hour_by_id"] = """
SELECT pickup_location_id, pickup_date, pickup_hour, count(*) AS trip_count,
       avg(total_amount) AS avg_total_amount, avg(trip_duration_minutes) AS avg_trip_duration_minutes,
       avg(trip_distance_miles) AS avg_trip_distance_miles
FROM trips_clean GROUP BY 1, 2, 3"""

BLOCKS["matched"] = """
SELECT b.*, CAST(coalesce(d.trip_count, 0) AS BIGINT) AS pickup_trip_count, d.avg_total_amount,
       d.avg_trip_duration_minutes, d.avg_trip_distance_miles,
       avg(coalesce(d.trip_count, 0)) OVER (PARTITION BY b.event_id, b.venue_name, b.venue_catchment_location_id)
         AS event_day_avg_hourly_trip_count,
       CAST(max(coalesce(d.trip_count, 0)) OVER (PARTITION BY b.event_id, b.venue_name, b.venue_catchment_location_id)
         AS BIGINT) AS event_day_max_hourly_trip_count
FROM buckets b LEFT JOIN zone_hour_by_id d
  ON b.venue_catchment_location_id = d.pickup_location_id AND b.bucket_date = d.pickup_date
 AND b.bucket_hour = d.pickup_hour"""

BLOCKS["trend"] = """
SELECT m.event_id, m.league, m.team_name, m.opponent_name, m.event_name, m.venue_name, m.venue_borough,
       m.event_start_ts_local, m.estimated_event_end_ts_local, m.bucket_start_ts, m.bucket_end_ts,
       m.bucket_month, m.bucket_day_of_week, m.bucket_hour, m.relative_hour_from_start, m.event_phase,
       m.venue_catchment_location_id, m.venue_catchment_borough, m.venue_catchment_zone, m.catchment_type,
       m.pickup_trip_count, m.avg_total_amount, m.avg_trip_duration_minutes, m.avg_trip_distance_miles,
       b.avg_trip_count AS baseline_avg_trip_count, b.p90_trip_count AS baseline_p90_trip_count,
       CASE WHEN b.avg_trip_count > 0 THEN (m.pickup_trip_count - b.avg_trip_count) / b.avg_trip_count * 100.0 END
         AS demand_lift_pct,
       m.event_day_avg_hourly_trip_count, m.event_day_max_hourly_trip_count,
       CASE WHEN m.event_day_avg_hourly_trip_count > 0
            THEN (m.pickup_trip_count - m.event_day_avg_hourly_trip_count) / m.event_day_avg_hourly_trip_count * 100.0
       END AS event_day_lift_vs_avg_hour_pct
FROM matched m LEFT JOIN baseline b
  ON m.venue_catchment_location_id = b.pickup_location_id AND m.bucket_month = b.pickup_month
 AND m.bucket_day_of_week = b.pickup_day_of_week AND m.bucket_hour = b.pickup_hour"""

BLOCKS["sports_event_demand_trend"] = """
SELECT event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough,
       event_start_ts_local, estimated_event_end_ts_local, bucket_start_ts, bucket_end_ts, bucket_month,
       bucket_day_of_week, bucket_hour, relative_hour_from_start, event_phase, venue_catchment_location_id,
       venue_catchment_borough, venue_catchment_zone, catchment_type, pickup_trip_count, avg_total_amount,
       avg_trip_duration_minutes, avg_trip_distance_miles, baseline_avg_trip_count, baseline_p90_trip_count,
       demand_lift_pct,
       CASE WHEN demand_lift_pct >= 100 THEN 'Very High Increase' WHEN demand_lift_pct >= 50 THEN 'High Increase'
            WHEN demand_lift_pct >= 20 THEN 'Moderate Increase' WHEN demand_lift_pct <= -30 THEN 'Decrease'
            ELSE 'Normal' END AS demand_lift_band,
       event_day_avg_hourly_trip_count, event_day_max_hourly_trip_count, event_day_lift_vs_avg_hour_pct
FROM trend"""

TREND = BASELINE + EVENTS + ["catchment", "game_zones", "buckets", "zone_hour_by_id", "matched", "trend",
                             "sports_event_demand_trend"]

GAME_HEADER = """e.event_id, e.league, e.team_name, e.opponent_name, e.event_name, e.venue_name, e.venue_borough,
       e.event_start_ts_local, e.estimated_event_end_ts_local"""

BLOCKS["flow_detail"] = f"""
SELECT {GAME_HEADER}, 'Pre-event inbound' AS flow_window, e.venue_catchment_location_id, e.venue_catchment_zone,
       e.catchment_type, t.pickup_location_id AS origin_location_id, t.pickup_borough AS origin_borough,
       t.pickup_zone AS origin_zone, t.dropoff_location_id AS destination_location_id,
       t.dropoff_borough AS destination_borough, t.dropoff_zone AS destination_zone,
       t.trip_id, t.total_amount, t.trip_duration_minutes, t.trip_distance_miles
FROM game_zones e JOIN trips_clean t
  ON t.dropoff_location_id = e.venue_catchment_location_id
 AND t.pickup_ts >= e.event_start_ts_local - INTERVAL 4 HOUR AND t.pickup_ts < e.event_start_ts_local
UNION ALL
SELECT {GAME_HEADER}, 'Post-event outbound' AS flow_window, e.venue_catchment_location_id, e.venue_catchment_zone,
       e.catchment_type, t.pickup_location_id, t.pickup_borough, t.pickup_zone, t.dropoff_location_id,
       t.dropoff_borough, t.dropoff_zone, t.trip_id, t.total_amount, t.trip_duration_minutes, t.trip_distance_miles
FROM game_zones e JOIN trips_clean t
  ON t.pickup_location_id = e.venue_catchment_location_id
 AND t.pickup_ts >= e.estimated_event_end_ts_local AND t.pickup_ts < e.estimated_event_end_ts_local + INTERVAL 4 HOUR"""

BLOCKS["sports_event_od_flows"] = """
SELECT event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough, event_start_ts_local,
       estimated_event_end_ts_local, flow_window,
       CASE WHEN flow_window = 'Pre-event inbound' THEN 'Inbound to venue'
            WHEN flow_window = 'Post-event outbound' THEN 'Outbound from venue' ELSE 'Other' END AS flow_direction,
       venue_catchment_location_id, venue_catchment_zone, catchment_type, origin_location_id, origin_borough,
       origin_zone, destination_location_id, destination_borough, destination_zone,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS trip_count,
       CAST(avg(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS avg_total_amount,
       CAST(avg(CAST(trip_duration_minutes AS DECIMAL(38, 10))) AS DOUBLE) AS avg_trip_duration_minutes,
       CAST(avg(CAST(trip_distance_miles AS DECIMAL(38, 10))) AS DOUBLE) AS avg_trip_distance_miles
FROM flow_detail
GROUP BY event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough, event_start_ts_local,
         estimated_event_end_ts_local, flow_window, venue_catchment_location_id, venue_catchment_zone,
         catchment_type, origin_location_id, origin_borough, origin_zone, destination_location_id,
         destination_borough, destination_zone"""

FLOWS = TRIPS + EVENTS + ["catchment", "game_zones", "flow_detail", "sports_event_od_flows"]

REQ_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

BLOCKS["requests_clean"] = f"""
SELECT q.request_id, q.event_ts, CAST(q.event_ts AS DATE) AS event_date,
       CAST(hour(q.event_ts) AS INTEGER) AS event_hour, q.pickup_location_id,
       pz.borough AS pickup_borough, pz.zone_name AS pickup_zone, q.dropoff_location_id,
       dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone, q.passenger_count,
       q.requested_vehicle_type, q.estimated_distance_miles, q.estimated_fare_amount, q.request_status,
       q.schema_version
FROM (SELECT request_id,
             CASE WHEN regexp_matches(event_ts, '{REQ_TS}') THEN TRY_CAST(replace(event_ts, 'T', ' ') AS TIMESTAMP) END
               AS event_ts,
             TRY_CAST(pickup_location_id AS INTEGER) AS pickup_location_id,
             TRY_CAST(dropoff_location_id AS INTEGER) AS dropoff_location_id,
             TRY_CAST(passenger_count AS INTEGER) AS passenger_count, requested_vehicle_type,
             estimated_distance_miles, estimated_fare_amount, request_status, schema_version
      FROM ride_requests) q
LEFT JOIN clean_zones pz ON q.pickup_location_id = pz.location_id
LEFT JOIN clean_zones dz ON q.dropoff_location_id = dz.location_id"""

BLOCKS["live_windows"] = """
SELECT date_trunc('hour', event_ts) + to_minutes(CAST(floor(minute(event_ts) / 15) * 15 AS BIGINT)) AS window_start_ts,
       pickup_location_id, pickup_borough, pickup_zone, CAST(count(*) AS BIGINT) AS live_request_count
FROM requests_clean
WHERE event_ts >= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY 1, 2, 3, 4"""

BLOCKS["quarter_baseline"] = """
SELECT pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id, max(avg_trip_count) / 4.0 AS b
FROM baseline GROUP BY 1, 2, 3, 4"""

BLOCKS["demand_vs_baseline"] = f"""
SELECT w.window_start_ts, w.window_start_ts + INTERVAL 15 MINUTE AS window_end_ts, w.pickup_location_id,
       w.pickup_borough, w.pickup_zone, w.live_request_count, q.b AS baseline_avg_trip_count,
       CASE WHEN q.b > 0 THEN {r('w.live_request_count / q.b', 2)} END AS demand_ratio,
       CASE WHEN q.b > 0 THEN {r('(w.live_request_count - q.b) / q.b * 100.0', 1)} END AS demand_lift_pct,
       CASE WHEN {r('w.live_request_count / q.b', 2)} >= 2.0 AND q.b > 0 THEN 'Critical'
            WHEN {r('w.live_request_count / q.b', 2)} >= 1.5 AND q.b > 0 THEN 'High'
            WHEN {r('w.live_request_count / q.b', 2)} >= 1.2 AND q.b > 0 THEN 'Elevated'
            WHEN q.b IS NULL OR q.b <= 0 THEN 'No Baseline'
            WHEN {r('w.live_request_count / q.b', 2)} <= 0.5 THEN 'Low' ELSE 'Normal' END AS anomaly_band
FROM live_windows w LEFT JOIN quarter_baseline q
  ON w.pickup_location_id = q.pickup_location_id AND month(w.window_start_ts) = q.pickup_month
 AND dayofweek(w.window_start_ts) + 1 = q.pickup_day_of_week AND hour(w.window_start_ts) = q.pickup_hour"""

LIVE = BASELINE + ["requests_clean", "live_windows", "quarter_baseline", "demand_vs_baseline"]

BLOCKS["surge_alerts"] = """
SELECT s.window_start_ts, s.window_end_ts, s.pickup_location_id, s.pickup_borough, s.pickup_zone,
       s.live_request_count, s.baseline_avg_trip_count, s.demand_ratio, s.anomaly_band,
       g.event_id AS related_event_id, g.event_name AS related_event_name, g.venue_name AS related_venue_name,
       CASE WHEN g.event_id IS NULL THEN NULL
            WHEN s.window_end_ts <= g.event_start_ts_local THEN 'Pre-event'
            WHEN s.window_start_ts >= g.estimated_event_end_ts_local THEN 'Post-event'
            ELSE 'During-event' END AS event_phase,
       w.weather_condition,
       CASE WHEN g.event_id IS NOT NULL AND w.weather_condition IN ('Snow', 'Rain')
              THEN 'Surge near ' || g.venue_name || ' (' ||
                   CASE WHEN s.window_end_ts <= g.event_start_ts_local THEN 'Pre-event'
                        WHEN s.window_start_ts >= g.estimated_event_end_ts_local THEN 'Post-event'
                        ELSE 'During-event' END || ') + ' || w.weather_condition || ' weather'
            WHEN g.event_id IS NOT NULL
              THEN 'Surge near ' || g.venue_name || ' — ' || g.event_name || ' (' ||
                   CASE WHEN s.window_end_ts <= g.event_start_ts_local THEN 'Pre-event'
                        WHEN s.window_start_ts >= g.estimated_event_end_ts_local THEN 'Post-event'
                        ELSE 'During-event' END || ')'
            WHEN w.weather_condition IN ('Snow', 'Rain') THEN w.weather_condition || ' day demand surge'
            ELSE 'Unexplained demand anomaly' END AS alert_reason
FROM (SELECT * FROM demand_vs_baseline WHERE anomaly_band IN ('Elevated', 'High', 'Critical')) s
LEFT JOIN (SELECT e.*, CAST(c.location_id AS INTEGER) AS catch_loc
           FROM events e JOIN catchment c ON e.venue_name = c.venue_name) g
  ON s.pickup_location_id = g.catch_loc AND s.window_start_ts >= g.analysis_window_start_ts
 AND s.window_end_ts <= g.analysis_window_end_ts
LEFT JOIN main_weather w ON CAST(s.window_start_ts AS DATE) = w.weather_date"""

ALERTS = LIVE + WEATHER + EVENTS + ["catchment", "surge_alerts"]


def _impact_means(prefix=""):
    return (f"CAST(count(*) AS BIGINT) AS zone_hour_rows, {exact_avg('trip_count', 2)} AS avg_observed_trip_count, "
            f"{exact_avg('baseline_avg_trip_count', 2)} AS avg_baseline_trip_count, "
            f"{exact_avg('demand_lift_pct', 2)} AS avg_demand_lift_pct, "
            f"{exact_avg('avg_trip_duration_minutes', 2)} AS avg_trip_duration_minutes, "
            f"{exact_avg('avg_speed_mph', 2)} AS avg_speed_mph")


DAY_NAME = ("CASE pickup_day_of_week WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' "
            "WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END")
DAY_SORT = "CASE WHEN pickup_day_of_week = 1 THEN 7 ELSE pickup_day_of_week - 1 END"

# --- curated tables -------------------------------------------------------
CLEAN_ZONES_SQL = with_ctes(["clean_zones"], "SELECT * FROM clean_zones")
TRIPS_CLEAN_SQL = with_ctes(TRIPS, "SELECT * FROM trips_clean")
WEATHER_DAILY_SQL = with_ctes(["weather_wide", "weather_daily"], """
SELECT weather_date, station_id, station_name, precipitation_mm, snowfall_mm, precipitation_inches,
       snowfall_inches, temp_max_c, temp_min_c, temp_avg_c, temp_max_f, temp_min_f, temp_avg_f,
       has_precipitation, has_snow, weather_condition FROM weather_daily""")
SPORTS_EVENTS_SQL = with_ctes(EVENTS, "SELECT * FROM events")
VENUE_ZONE_CATCHMENT_SQL = with_ctes(["clean_zones", "catchment"], "SELECT * FROM catchment")

# --- gold tables ----------------------------------------------------------
HOURLY_ZONE_DEMAND_SQL = with_ctes(TRIPS + ["hourly"], "SELECT * FROM hourly")
ZONE_HOUR_DEMAND_BASELINE_SQL = with_ctes(BASELINE, "SELECT * FROM baseline")
ZONE_PAIR_BASELINE_SQL = with_ctes(TRIPS, """
    SELECT pickup_month, pickup_day_of_week, pickup_hour,
           pickup_location_id AS origin_location_id, pickup_borough AS origin_borough, pickup_zone AS origin_zone,
           dropoff_location_id AS destination_location_id, dropoff_borough AS destination_borough,
           dropoff_zone AS destination_zone, sum(trips)::BIGINT AS trip_count, count(*) AS observed_days, any_value(calendar_days) AS calendar_days,
           sum(trips)::DOUBLE / any_value(calendar_days) AS avg_trip_count, sum(trips)::DOUBLE / count(*) AS avg_observed_trip_count,
           max(trips) AS max_trip_count
    FROM (SELECT pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id, pickup_borough, pickup_zone,
                 dropoff_location_id, dropoff_borough, dropoff_zone, count(DISTINCT trip_id) AS trips
          FROM trips_clean GROUP BY ALL)
    JOIN (SELECT pickup_month, pickup_day_of_week, count(DISTINCT pickup_date) AS calendar_days
          FROM trips_clean GROUP BY ALL) USING (pickup_month, pickup_day_of_week)
    GROUP BY ALL""")
EVENT_FLOW_LIFT_SQL = with_ctes(FLOWS, f"""
    , games AS (SELECT DISTINCT event_id, team_name, venue_name, event_start_ts_local AS s, estimated_event_end_ts_local AS e FROM events),
    windows AS (SELECT *, 'Pre-event inbound' AS flow_window, s - INTERVAL 4 HOUR AS lo, s AS hi FROM games
                UNION ALL SELECT *, 'Post-event outbound', e, e + INTERVAL 4 HOUR FROM games),
    nearby AS (SELECT DISTINCT venue_name, location_id FROM venue_catchment),
    hours AS (SELECT *, unnest(generate_series(date_trunc('hour', lo), date_trunc('hour', hi), INTERVAL 1 HOUR)) AS h FROM windows),
    normal AS (
        SELECT team_name, venue_name, flow_window, origin_location_id, origin_borough, origin_zone, destination_location_id, destination_borough,
               destination_zone, sum(avg_trip_count * epoch(least(hi, h + INTERVAL 1 HOUR) - greatest(lo, h)) / 3600) AS expected
        FROM hours JOIN nearby USING (venue_name) JOIN ({ZONE_PAIR_BASELINE_SQL}) p
          ON p.pickup_month = month(h) AND p.pickup_day_of_week = dayofweek(h) + 1 AND p.pickup_hour = hour(h)
         AND nearby.location_id = CASE flow_window WHEN 'Pre-event inbound' THEN destination_location_id ELSE origin_location_id END
        GROUP BY ALL HAVING expected > 0),
    happened AS (
        SELECT team_name, w.venue_name, flow_window, pickup_location_id, pickup_borough, pickup_zone, dropoff_location_id, dropoff_borough, dropoff_zone,
               count(DISTINCT (event_id, s, e, trip_id)) AS trips
        FROM windows w JOIN nearby n ON n.venue_name = w.venue_name JOIN trips_clean t
          ON n.location_id = CASE flow_window WHEN 'Pre-event inbound' THEN dropoff_location_id ELSE pickup_location_id END
         AND pickup_ts >= lo AND pickup_ts < hi
        GROUP BY ALL)
    SELECT n.*  EXCLUDE (expected), (SELECT count(*) FROM games g WHERE g.team_name = n.team_name AND g.venue_name = n.venue_name) AS games,
           coalesce(trips, 0) AS trip_count, expected AS expected_trip_count, (coalesce(trips, 0) - expected) / expected * 100 AS demand_lift_pct
    FROM normal n LEFT JOIN happened h
      ON (n.team_name, n.venue_name, n.flow_window, origin_location_id, destination_location_id) = (h.team_name, h.venue_name, h.flow_window, pickup_location_id, dropoff_location_id)
     AND origin_borough IS NOT DISTINCT FROM pickup_borough AND origin_zone IS NOT DISTINCT FROM pickup_zone
     AND destination_borough IS NOT DISTINCT FROM dropoff_borough AND destination_zone IS NOT DISTINCT FROM dropoff_zone""")
FLEET_STAGING_PLAN_SQL = with_ctes(["std_base", "std"], f"""
    , trips AS (SELECT trip_id, any_value(date_trunc('second', pickup_ts)) AS pickup_ts, any_value(pickup_location_id) AS pickup_id,
                       any_value(date_trunc('second', dropoff_ts)) AS dropoff_ts, any_value(dropoff_location_id) AS dropoff_id
                FROM std WHERE {TRIP_FILTER} GROUP BY trip_id),
    events AS (SELECT pickup_ts AS ts, pickup_id AS location_id, 1 AS taken FROM trips
               UNION ALL SELECT dropoff_ts, dropoff_id, -1 FROM trips),
    running AS (SELECT *, sum(taken) OVER (PARTITION BY ts::DATE, location_id ORDER BY ts, taken
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS missing FROM events)
    SELECT ts::DATE AS service_date, location_id, count(*) FILTER (taken = 1) AS pickups, count(*) FILTER (taken = -1) AS dropoffs,
           greatest(max(missing), 0)::BIGINT AS vehicles_needed, (-sum(taken))::BIGINT AS closing_surplus
    FROM running GROUP BY ALL""")
QUARANTINE_TRIPS_SQL = """
    SELECT * FROM (
        SELECT *, concat_ws(',',
            CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time' END,
            CASE WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 'missing_zone' END,
            CASE WHEN tpep_pickup_datetime < '2020-01-01' OR tpep_pickup_datetime >= '2025-02-01' THEN 'pickup_out_of_range' END,
            CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'not_after_pickup' END,
            CASE WHEN date_trunc('second', tpep_dropoff_datetime) - date_trunc('second', tpep_pickup_datetime)
                      NOT BETWEEN INTERVAL 1 MINUTE AND INTERVAL 240 MINUTE THEN 'duration' END,
            CASE WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance' END,
            CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'amount' END) AS reject_reasons
        FROM taxi_trips) WHERE reject_reasons <> ''"""
BACKFILL_TRIP_HISTORY_SQL = with_ctes(["std_base", "std"], f"""
    SELECT _source_year AS year, _source_month AS month, count(*) AS landed_rows, count(*) FILTER ({TRIP_FILTER}) AS kept_rows,
           count(*) - count(*) FILTER ({TRIP_FILTER}) AS rejected_rows,
           (sum(passenger_count) FILTER ({TRIP_FILTER}))::BIGINT AS passengers, sum(total_amount) FILTER ({TRIP_FILTER}) AS revenue
    FROM std GROUP BY ALL""")
WEATHER_DEMAND_IMPACT_SQL = with_ctes(IMPACT, "SELECT * FROM weather_demand_impact")
SPORTS_EVENT_DEMAND_TREND_SQL = with_ctes(TREND, "SELECT * FROM sports_event_demand_trend")
SPORTS_EVENT_OD_FLOWS_SQL = with_ctes(FLOWS, "SELECT * FROM sports_event_od_flows")

# --- live tables ----------------------------------------------------------
RIDE_REQUESTS_CLEAN_SQL = with_ctes(["clean_zones", "requests_clean"], "SELECT * FROM requests_clean")
DEMAND_VS_BASELINE_SQL = with_ctes(LIVE, "SELECT * FROM demand_vs_baseline")
SURGE_ALERTS_SQL = with_ctes(ALERTS, "SELECT * FROM surge_alerts")

# --- serving views --------------------------------------------------------
EXECUTIVE_KPIS_SQL = with_ctes(TRIPS, f"""
SELECT 'Historical sample' AS metric_scope, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(count(DISTINCT pickup_date) AS BIGINT) AS active_days,
       {rdec(f"sum({dec('total_amount')})", 2)} AS total_revenue,
       {exact_avg('total_amount', 2)} AS avg_trip_amount,
       {exact_avg('trip_duration_minutes', 2)} AS avg_trip_duration_minutes,
       {exact_avg('trip_distance_miles', 2)} AS avg_trip_distance_miles
FROM trips_clean""")

EXEC_DAILY_BOROUGH_METRICS_SQL = with_ctes(TRIPS, f"""
SELECT pickup_date, strftime(pickup_date, '%Y-%m') AS year_month, CAST(year(pickup_date) AS INTEGER) AS pickup_year,
       CAST(month(pickup_date) AS INTEGER) AS pickup_month, pickup_borough, CAST(count(*) AS BIGINT) AS trip_count,
       {rdec(f"sum({dec('total_amount')})", 2)} AS total_revenue,
       {rdec(f"sum({dec('trip_distance_miles')})", 2)} AS total_distance_miles,
       {rdec(f"sum({dec('trip_duration_minutes')})", 2)} AS total_duration_minutes,
       {exact_ratio(f"sum({dec('total_amount')})", "count(*)", 2)} AS avg_trip_amount,
       {exact_ratio(f"sum({dec('trip_distance_miles')})", "count(*)", 2)} AS avg_trip_distance_miles,
       {exact_ratio(f"sum({dec('trip_duration_minutes')})", "count(*)", 2)} AS avg_trip_duration_minutes
FROM trips_clean GROUP BY pickup_date, pickup_borough""")

TOP_DEMAND_ZONES_SQL = with_ctes(TRIPS, f"""
SELECT year_month, pickup_borough, pickup_zone, pickup_location_id, {exact_avg('n', 2)} AS avg_hourly_demand,
       {pct('n', 0.9)} AS p90_hourly_demand, {exact_ratio('sum(amt)', 'count(amt)', 2, 14)} AS avg_trip_amount
FROM (SELECT strftime(pickup_date, '%Y-%m') AS year_month, pickup_borough, pickup_zone, pickup_location_id,
             pickup_date, pickup_hour, CAST(count(*) AS BIGINT) AS n,
             CAST({exact_ratio(f"sum({dec('total_amount')})", "count(total_amount)", 2, 14)} AS DECIMAL(38, 10)) AS amt
      FROM trips_clean GROUP BY ALL)
GROUP BY year_month, pickup_borough, pickup_zone, pickup_location_id""")


def _dow_sql(keys: str) -> str:
    return with_ctes(TRIPS, f"""
SELECT {keys}, {DAY_NAME} AS day_of_week_name, {DAY_SORT} AS day_of_week_sort,
       CAST(count(*) AS BIGINT) AS total_trip_count, CAST(count(DISTINCT pickup_date) AS BIGINT) AS observed_days,
       {r('count(*) / count(DISTINCT pickup_date)', 2)} AS avg_daily_trip_count,
       {exact_ratio(f"sum({dec('total_amount')})", "count(DISTINCT pickup_date)", 2)} AS avg_daily_revenue,
       {exact_avg('total_amount', 2)} AS avg_trip_amount
FROM (SELECT *, strftime(pickup_date, '%Y-%m') AS year_month FROM trips_clean)
GROUP BY {keys}""")


DOW_BOROUGH_DEMAND_SQL = _dow_sql("year_month, pickup_borough, pickup_day_of_week")
DOW_BOROUGH_DEMAND_ALL_TIME_SQL = _dow_sql("pickup_borough, pickup_day_of_week")

WEATHER_SUMMARY_SQL = with_ctes(IMPACT, f"""
SELECT weather_condition, pickup_borough, {_impact_means()}
FROM weather_demand_impact GROUP BY weather_condition, pickup_borough""")

WEATHER_LIFT_BOROUGH_SQL = with_ctes(IMPACT, f"""
SELECT strftime(pickup_date, '%Y-%m') AS year_month, pickup_borough, weather_condition, {_impact_means()}
FROM weather_demand_impact WHERE pickup_date IS NOT NULL GROUP BY 1, 2, 3""")

WEATHER_SENSITIVE_ZONES_SQL = with_ctes(IMPACT, f"""
SELECT weather_condition, pickup_borough, pickup_zone, CAST(count(*) AS BIGINT) AS observed_zone_hours,
       {exact_avg('demand_lift_pct', 2)} AS avg_demand_lift_pct, {exact_avg('trip_count', 2)} AS avg_observed_trip_count,
       {exact_avg('baseline_avg_trip_count', 2)} AS avg_baseline_trip_count
FROM weather_demand_impact WHERE baseline_avg_trip_count >= 20 GROUP BY 1, 2, 3""")

EVENT_DEMAND_TREND_VIEW_SQL = with_ctes(TREND, f"""
SELECT event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough, event_start_ts_local,
       estimated_event_end_ts_local, bucket_start_ts, bucket_end_ts, relative_hour_from_start, event_phase,
       venue_catchment_zone, catchment_type, pickup_trip_count,
       {r('baseline_avg_trip_count', 2)} AS baseline_avg_trip_count, {r('demand_lift_pct', 2)} AS demand_lift_pct,
       demand_lift_band, {r('event_day_avg_hourly_trip_count', 2)} AS event_day_avg_hourly_trip_count,
       {r('event_day_lift_vs_avg_hour_pct', 2)} AS event_day_lift_vs_avg_hour_pct
FROM sports_event_demand_trend""")

EVENT_OD_FLOWS_VIEW_SQL = with_ctes(FLOWS, f"""
SELECT event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough, event_start_ts_local,
       estimated_event_end_ts_local, flow_window, flow_direction, venue_catchment_zone, catchment_type,
       origin_borough, origin_zone, destination_borough, destination_zone, trip_count,
       {r('avg_total_amount', 2)} AS avg_total_amount, {r('avg_trip_duration_minutes', 2)} AS avg_trip_duration_minutes,
       {r('avg_trip_distance_miles', 2)} AS avg_trip_distance_miles
FROM sports_event_od_flows""")

EVENT_OPS_OPPORTUNITY_SQL = with_ctes(TREND + ["flow_detail", "sports_event_od_flows"], f"""
SELECT t.venue_name, t.league, t.team_name, t.post_event_pickups,
       {r('t.lift', 2)} AS avg_post_event_demand_lift_pct, {r('t.day_lift', 2)} AS avg_event_day_lift_pct,
       f.trips AS post_event_outbound_trips,
       CASE WHEN f.trips <> 0 THEN {exact_ratio('f.amt_w', 'f.trips', 2)} END AS weighted_avg_trip_amount,
       CASE WHEN f.trips <> 0 THEN {exact_ratio('f.dur_w', 'f.trips', 2)} END AS weighted_avg_duration_minutes,
       CASE WHEN f.trips <> 0 THEN {rdec('f.amt_w', 2)} END AS estimated_post_event_revenue,
       CASE WHEN t.lift >= 50 AND f.trips >= 100 THEN 'High Priority'
            WHEN t.lift >= 20 OR f.trips >= 100 THEN 'Medium Priority' ELSE 'Monitor' END AS ops_priority
FROM (SELECT venue_name, league, team_name, CAST(sum(pickup_trip_count) AS BIGINT) AS post_event_pickups,
             avg(demand_lift_pct) AS lift, avg(event_day_lift_vs_avg_hour_pct) AS day_lift
      FROM sports_event_demand_trend WHERE event_phase = 'Post-event' AND catchment_type = 'primary'
      GROUP BY 1, 2, 3) t
LEFT JOIN (SELECT venue_name, CAST(sum(trip_count) AS BIGINT) AS trips,
                  sum(CAST(trip_count AS DECIMAL(11, 0)) * CAST(avg_total_amount AS DECIMAL(26, 10))) AS amt_w,
                  sum(CAST(trip_count AS DECIMAL(11, 0)) * CAST(avg_trip_duration_minutes AS DECIMAL(26, 10))) AS dur_w
           FROM sports_event_od_flows WHERE flow_window = 'Post-event outbound' AND catchment_type = 'primary'
           GROUP BY 1) f ON t.venue_name = f.venue_name""")

LIVE_DEMAND_SQL = with_ctes(LIVE, f"""
SELECT window_start_ts, window_end_ts, pickup_location_id, pickup_borough, pickup_zone, live_request_count,
       baseline_avg_trip_count, demand_ratio, {r('(demand_ratio - 1) * 100', 2)} AS demand_lift_pct, anomaly_band
FROM demand_vs_baseline""")

LIVE_DEMAND_RAW_SQL = with_ctes(LIVE, "SELECT * FROM demand_vs_baseline")

_ZONE_RATIO = "sum(live_request_count) / nullif(sum(baseline_avg_trip_count), 0)"
LIVE_ZONE_SUMMARY_BODY = f"""
SELECT pickup_location_id, pickup_borough, pickup_zone, CAST(sum(live_request_count) AS BIGINT) AS live_request_count,
       sum(baseline_avg_trip_count) AS baseline_avg_trip_count, {r(_ZONE_RATIO, 2)} AS demand_ratio,
       {r(f'({_ZONE_RATIO} - 1) * 100', 2)} AS demand_lift_pct, max(demand_ratio) AS max_window_demand_ratio,
       CASE WHEN {_ZONE_RATIO} >= 2.0 THEN 'High' WHEN {_ZONE_RATIO} >= 1.3 THEN 'Medium' ELSE 'Normal' END
         AS anomaly_band
FROM demand_vs_baseline GROUP BY 1, 2, 3"""
LIVE_ZONE_SUMMARY_SQL = with_ctes(LIVE, LIVE_ZONE_SUMMARY_BODY)

LIVE_SURGE_ALERTS_SQL = with_ctes(ALERTS, f"""
SELECT window_start_ts, window_end_ts, pickup_location_id, pickup_borough, pickup_zone, live_request_count,
       baseline_avg_trip_count, demand_ratio, {r('(demand_ratio - 1) * 100', 2)} AS demand_lift_pct, anomaly_band,
       related_event_id, related_event_name, related_venue_name, event_phase, weather_condition, alert_reason
FROM surge_alerts""")

DIM_MONTH_SQL = with_ctes(TRIPS, """
SELECT DISTINCT strftime(pickup_date, '%Y-%m') AS year_month, CAST(year(pickup_date) AS INTEGER) AS pickup_year,
       CAST(month(pickup_date) AS INTEGER) AS pickup_month, strftime(pickup_date, '%b %Y') AS month_label
FROM trips_clean WHERE pickup_date IS NOT NULL""")

DIM_BOROUGH_SQL = with_ctes(TRIPS, """
SELECT DISTINCT pickup_borough FROM trips_clean WHERE pickup_borough IS NOT NULL""")

TOP_DEMAND_ZONES_ALL_TIME_SQL = with_ctes(BASELINE, f"""
SELECT pickup_borough, pickup_zone, {exact_avg('avg_trip_count', 2)} AS avg_hourly_demand,
       max(p90_trip_count) AS p90_hourly_demand, {exact_avg('avg_total_amount', 2)} AS avg_total_amount,
       {exact_avg('avg_trip_duration_minutes', 2)} AS avg_trip_duration_minutes
FROM baseline GROUP BY 1, 2""")

# --- profile and quality reports ----------------------------------------
SCHEDULE_BY_TEAM_SQL = """
SELECT league, team_name, venue_name, CAST(count(*) AS BIGINT) AS game_count
FROM game_schedule GROUP BY 1, 2, 3 ORDER BY league, team_name"""

SCHEDULE_BY_YEAR_SQL = """
SELECT CAST(year(TRY_CAST(event_date_local AS DATE)) AS INTEGER) AS event_year, league,
       CAST(count(*) AS BIGINT) AS game_count
FROM game_schedule GROUP BY 1, 2 ORDER BY event_year, league"""

ZONE_KEY_CHECK_SQL = with_ctes(["clean_zones"], """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT location_id) AS BIGINT) AS distinct_location_ids
FROM clean_zones""")

ZONES_BY_BOROUGH_SQL = with_ctes(["clean_zones"], """
SELECT borough, service_zone, CAST(count(*) AS BIGINT) AS zone_count FROM clean_zones GROUP BY 1, 2
ORDER BY borough, service_zone""")

TRIP_RETENTION_SQL = with_ctes(["std_base", "std"], f"""
SELECT CAST(count(*) AS BIGINT) AS raw_trip_count,
       CAST(count(*) FILTER (WHERE {TRIP_FILTER}) AS BIGINT) AS filtered_trip_count,
       CAST(count(*) - count(*) FILTER (WHERE {TRIP_FILTER}) AS BIGINT) AS dropped_trip_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {TRIP_FILTER}) / count(*) * 100.0 END AS retained_pct
FROM std""")

OUT_OF_RANGE_DATES_SQL = with_ctes(TRIPS, """
SELECT pickup_date, CAST(count(*) AS BIGINT) AS row_count FROM trips_clean
WHERE pickup_date < DATE '2020-01-01' OR pickup_date >= DATE '2025-02-01' GROUP BY 1 ORDER BY 1""")

TRIP_TIME_BOUNDS_SQL = with_ctes(TRIPS, """
SELECT min(pickup_ts) AS min_pickup_ts, max(pickup_ts) AS max_pickup_ts, min(dropoff_ts) AS min_dropoff_ts,
       max(dropoff_ts) AS max_dropoff_ts FROM trips_clean""")

TRIPS_BY_BOROUGH_SQL = with_ctes(TRIPS, """
SELECT pickup_borough, CAST(count(*) AS BIGINT) AS trip_count FROM trips_clean GROUP BY 1
ORDER BY trip_count DESC, pickup_borough""")

BUSIEST_ZONES_SQL = with_ctes(TRIPS, """
SELECT pickup_zone, pickup_borough, CAST(count(*) AS BIGINT) AS trip_count FROM trips_clean GROUP BY 1, 2
ORDER BY trip_count DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 20""")

UNMATCHED_ZONES_SQL = with_ctes(TRIPS, """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE pickup_borough IS NULL) AS BIGINT) AS missing_pickup_zone_rows,
       CAST(count(*) FILTER (WHERE dropoff_borough IS NULL) AS BIGINT) AS missing_dropoff_zone_rows
FROM trips_clean""")

WEATHER_PROFILE_SQL = with_ctes(["weather_wide", "weather_daily"], f"""
SELECT weather_condition, CAST(count(*) AS BIGINT) AS day_count,
       {exact_avg('precipitation_inches', 3)} AS avg_precipitation_inches,
       {exact_avg('snowfall_inches', 3)} AS avg_snowfall_inches, {exact_avg('temp_avg_f', 1)} AS avg_temp_f
FROM weather_daily GROUP BY 1 ORDER BY day_count DESC, weather_condition""")

EVENT_COVERAGE_SQL = with_ctes(EVENTS, """
SELECT league, team_name, venue_name, CAST(count(*) AS BIGINT) AS event_count,
       min(event_start_ts_local) AS first_event, max(event_start_ts_local) AS last_event
FROM events GROUP BY 1, 2, 3 ORDER BY league, team_name""")

EVENT_WINDOW_LISTING_SQL = with_ctes(EVENTS, """
SELECT event_id, league, team_name, opponent_name, venue_name, event_start_ts_local, estimated_event_end_ts_local,
       analysis_window_start_ts, analysis_window_end_ts FROM events ORDER BY event_start_ts_local""")

CATCHMENT_COVERAGE_SQL = with_ctes(["clean_zones", "catchment"], """
SELECT venue_name, CAST(count(*) AS BIGINT) AS mapped_zone_count,
       CAST(count(*) FILTER (WHERE location_id IS NULL OR zone_name IS NULL) AS BIGINT) AS missing_zone_rows
FROM catchment GROUP BY 1 ORDER BY 1""")

BASELINE_BY_BOROUGH_SQL = with_ctes(BASELINE, f"""
SELECT pickup_borough, CAST(count(*) AS BIGINT) AS baseline_rows,
       {exact_avg('avg_trip_count', 2)} AS avg_hourly_trip_count, max(p90_trip_count) AS max_p90_trip_count
FROM baseline GROUP BY 1 ORDER BY avg_hourly_trip_count DESC""")

PEAK_SLOTS_SQL = with_ctes(BASELINE, f"""
SELECT pickup_borough, pickup_zone, pickup_location_id, pickup_month, pickup_day_of_week, pickup_hour,
       observed_days, {r('avg_trip_count', 2)} AS avg_trip_count, median_trip_count, p90_trip_count,
       {r('avg_total_amount', 2)} AS avg_total_amount
FROM baseline WHERE pickup_borough = 'Manhattan'
ORDER BY baseline.avg_trip_count DESC, pickup_location_id, pickup_month, pickup_day_of_week, pickup_hour
LIMIT 20""")

BASELINE_BY_DAYPART_SQL = with_ctes(BASELINE, f"""
SELECT time_of_day, day_type, {exact_avg('avg_trip_count', 2)} AS avg_trip_count FROM baseline GROUP BY 1, 2
ORDER BY time_of_day, day_type""")

IMPACT_BY_CONDITION_SQL = with_ctes(IMPACT, f"""
SELECT weather_condition, {_impact_means()} FROM weather_demand_impact GROUP BY 1 ORDER BY zone_hour_rows DESC""")

TREND_BY_PHASE_SQL = with_ctes(TREND, f"""
SELECT venue_name, event_phase, CAST(count(*) AS BIGINT) AS rows, {exact_avg('pickup_trip_count', 2)} AS avg_pickup_trips,
       {exact_avg('baseline_avg_trip_count', 2)} AS avg_baseline_trips,
       {exact_avg('demand_lift_pct', 2)} AS avg_demand_lift_pct,
       {exact_avg('event_day_lift_vs_avg_hour_pct', 2)} AS avg_event_day_lift_pct
FROM sports_event_demand_trend GROUP BY 1, 2 ORDER BY 1, 2""")

TREND_CURVE_SQL = with_ctes(TREND, f"""
SELECT league, team_name, venue_name, relative_hour_from_start, event_phase,
       {exact_avg('pickup_trip_count', 2)} AS avg_pickup_trips, {exact_avg('demand_lift_pct', 2)} AS avg_demand_lift_pct
FROM sports_event_demand_trend GROUP BY 1, 2, 3, 4, 5 ORDER BY venue_name, relative_hour_from_start""")

FLOW_TOTALS_SQL = with_ctes(FLOWS, """
SELECT venue_name, flow_window, CAST(sum(trip_count) AS BIGINT) AS total_trips, CAST(count(*) AS BIGINT) AS od_pairs
FROM sports_event_od_flows GROUP BY 1, 2 ORDER BY 1, 2""")

BOROUGH_FLOW_MATRIX_SQL = with_ctes(FLOWS, """
SELECT venue_name, flow_window, origin_borough, destination_borough, CAST(sum(trip_count) AS BIGINT) AS total_trips
FROM sports_event_od_flows GROUP BY 1, 2, 3, 4
ORDER BY total_trips DESC, venue_name NULLS LAST, flow_window NULLS LAST, origin_borough NULLS LAST,
         destination_borough NULLS LAST LIMIT 50""")

TOP_FLOWS_SQL = with_ctes(FLOWS, f"""
SELECT event_id, event_name, venue_name, flow_window, origin_zone, destination_zone, trip_count,
       {r('avg_total_amount', 2)} AS avg_total_amount, {r('avg_trip_duration_minutes', 2)} AS avg_trip_duration_minutes
FROM sports_event_od_flows
ORDER BY trip_count DESC, event_id NULLS LAST, venue_catchment_location_id NULLS LAST, flow_window NULLS LAST,
         origin_location_id NULLS LAST, destination_location_id NULLS LAST LIMIT 50""")

SEARCH_ZONES_SQL = with_ctes(["clean_zones"], """
SELECT location_id, borough, zone_name, service_zone FROM clean_zones
WHERE """ + " OR ".join(f"lower(zone_name) LIKE '%{t}%'" for t in (
    "penn", "madison", "midtown", "chelsea", "prospect", "park slope", "downtown brooklyn", "yankee",
    "highbridge", "flushing", "corona", "willets", "queensboro")) + """
ORDER BY borough, zone_name""")

ZONES_IN_BOROUGHS_SQL = with_ctes(["clean_zones"], """
SELECT location_id, borough, zone_name, service_zone FROM clean_zones
WHERE borough IN ('Manhattan', 'Brooklyn', 'Bronx', 'Queens') ORDER BY borough, zone_name NULLS LAST""")

# --- questions ------------------------------------------------------------
FRIDAY_EVENING_TOP_ZONES_SQL = with_ctes(BASELINE, """
SELECT CAST(row_number() OVER (ORDER BY avg_hourly_demand DESC, pickup_location_id) AS INTEGER) AS rank, *
FROM (SELECT pickup_location_id, pickup_borough, pickup_zone, avg(avg_trip_count) AS avg_hourly_demand,
             CAST(count(*) AS BIGINT) AS slot_count
      FROM baseline WHERE pickup_day_of_week = 6 AND time_of_day = 'Evening' GROUP BY 1, 2, 3)
ORDER BY avg_hourly_demand DESC, pickup_location_id LIMIT 5""")

SNOW_DEMAND_BY_BOROUGH_SQL = with_ctes(IMPACT, """
SELECT pickup_borough, weather_condition = 'Snow' AS is_snow, CAST(count(*) AS BIGINT) AS zone_hour_rows,
       avg(trip_count) AS avg_trip_count, avg(baseline_avg_trip_count) AS avg_baseline_trip_count,
       avg(demand_lift_pct) AS avg_demand_lift_pct
FROM weather_demand_impact
WHERE pickup_borough IN ('Manhattan', 'Brooklyn') AND weather_condition IS NOT NULL GROUP BY 1, 2""")

YANKEES_GAME_SURGE_SQL = with_ctes(TREND, """
SELECT relative_hour_from_start, event_phase, catchment_type, CAST(count(DISTINCT event_id) AS BIGINT) AS games,
       avg(pickup_trip_count) AS avg_pickup_trip_count, avg(baseline_avg_trip_count) AS avg_baseline_trip_count,
       avg(demand_lift_pct) AS avg_demand_lift_pct
FROM sports_event_demand_trend WHERE team_name = 'New York Yankees' AND venue_name = 'Yankee Stadium'
GROUP BY 1, 2, 3 ORDER BY relative_hour_from_start""")

LIVE_DEMAND_IN_ZONE_SQL = with_ctes(LIVE, f"""
SELECT * FROM ({LIVE_ZONE_SUMMARY_BODY}) WHERE lower(pickup_zone) LIKE '%midtown%'""")

ZONES_ABOVE_NORMAL_NOW_SQL = with_ctes(ALERTS, """
SELECT pickup_location_id, pickup_borough, pickup_zone, CAST(count(DISTINCT window_start_ts) AS BIGINT) AS surge_windows,
       max(demand_ratio) AS max_demand_ratio,
       CASE WHEN bool_or(anomaly_band = 'Critical') THEN 'Critical' WHEN bool_or(anomaly_band = 'High') THEN 'High'
            ELSE 'Elevated' END AS worst_band,
       max(window_start_ts) AS latest_window_start_ts,
       CAST(count(DISTINCT window_start_ts) FILTER (WHERE related_event_id IS NOT NULL
            OR weather_condition IN ('Snow', 'Rain')) AS BIGINT) AS explained_windows
FROM surge_alerts GROUP BY 1, 2, 3""")

RAINY_VS_CLEAR_REVENUE_SQL = with_ctes(IMPACT, """
SELECT weather_condition, CAST(count(DISTINCT pickup_date) AS BIGINT) AS days, CAST(sum(trip_count) AS BIGINT) AS trips,
       sum(trip_count * avg_total_amount) / sum(trip_count) FILTER (WHERE avg_total_amount IS NOT NULL)
         AS avg_trip_amount,
       sum(trip_count * avg_total_amount) / count(DISTINCT pickup_date) AS revenue_per_day
FROM weather_demand_impact WHERE weather_condition IN ('Rain', 'Clear/Other') GROUP BY 1""")

KNICKS_GAME_DAY_OD_PAIRS_SQL = with_ctes(FLOWS, """
SELECT origin_location_id, origin_zone, destination_location_id, destination_zone,
       CAST(sum(trip_count) AS BIGINT) AS total_trips, CAST(count(DISTINCT event_id) AS BIGINT) AS games
FROM sports_event_od_flows WHERE team_name = 'New York Knicks' GROUP BY 1, 2, 3, 4
ORDER BY total_trips DESC, origin_location_id NULLS LAST, destination_location_id NULLS LAST,
         origin_zone NULLS LAST, destination_zone NULLS LAST LIMIT 10""")

RECORDS_PER_FILE_SQL = """
SELECT landing_file, regexp_extract(landing_file, '([^/]*)$', 1) AS file_name,
       CASE WHEN regexp_matches(landing_file, 'dt=([^/]*)') THEN regexp_extract(landing_file, 'dt=([^/]*)', 1) END
         AS dt,
       CAST(count(*) AS BIGINT) AS record_count
FROM ride_requests GROUP BY landing_file"""

ZONE_DEMAND_PERCENTILES_SQL = with_ctes(TRIPS + ["hourly"], f"""
SELECT pickup_location_id, pickup_borough, pickup_zone, CAST(count(*) AS BIGINT) AS hours,
       {pct('trip_count', 0.5)} AS p50_hourly_trip_count, {pct('trip_count', 0.9)} AS p90_hourly_trip_count,
       max(trip_count) AS max_hourly_trip_count
FROM hourly GROUP BY 1, 2, 3""")


SERVING_VIEWS = (
    "executive_kpis", "exec_daily_borough_metrics", "top_demand_zones", "dow_borough_demand", "weather_summary", "weather_sensitive_zones",
    "weather_lift_borough", "event_demand_trend_view", "event_od_flows_view", "event_ops_opportunity", "live_demand", "live_zone_summary",
    "live_surge_alerts", "dim_month", "dim_borough",
)
PUBLISH_SERVING_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({globals()[name.upper() + '_SQL']})" for name in SERVING_VIEWS)


def all_sql() -> dict:
    """Every reference SQL query of this module, keyed by job name."""
    return {name[:-4].lower(): value for name, value in globals().items()
            if name.endswith("_SQL") and isinstance(value, str) and name.isupper()}


# --- saved feeds ------------------------------------------------------------

_TEAM_VENUE = ("CASE t_team WHEN 'New York Knicks' THEN 'Madison Square Garden' "
               "WHEN 'Brooklyn Nets' THEN 'Barclays Center' WHEN 'New York Rangers' THEN 'Madison Square Garden' "
               "WHEN 'New York Yankees' THEN 'Yankee Stadium' WHEN 'New York Mets' THEN 'Citi Field' END")
_TEAM_FEED_ID = "CASE t_team WHEN 'New York Yankees' THEN 147 WHEN 'New York Mets' THEN 121 END"
_ISO = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def _utc_wall(text: str) -> str:
    """UTC wall-clock time of an ISO instant with 'Z' or an offset."""
    g = [f"regexp_extract({text}, '{_ISO}', {i})" for i in range(1, 6)]
    digits = f"regexp_replace({g[4]}, '[^0-9]', '', 'g')"
    offset = (f"CASE WHEN {g[4]} IN ('', 'Z') THEN 0 ELSE "
              f"(CASE WHEN substr({g[4]}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({digits}, 1, 2) AS INTEGER) * 60 + CAST(substr({digits}, 3, 2) AS INTEGER)) END")
    wall = f"TRY_CAST({g[0]} || ' ' || {g[1]} || CASE WHEN {g[2]} = '' THEN ':00' ELSE {g[2]} END || {g[3]} AS TIMESTAMP)"
    return f"CASE WHEN {g[0]} <> '' THEN {wall} - to_minutes(CAST({offset} AS BIGINT)) END"


def _offset(local: str) -> str:
    utc = f"timezone('UTC', timezone('America/New_York', {local}))"
    m = f"CAST(date_diff('minute', {utc}, {local}) AS BIGINT)"
    return (f"(CASE WHEN {m} < 0 THEN '-' ELSE '+' END || lpad(CAST(abs({m}) // 60 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST(abs({m}) % 60 AS VARCHAR), 2, '0'))")


def _iso_local(local: str) -> str:
    return f"(strftime({local}, '%Y-%m-%dT%H:%M:%S') || {_offset(local)})"


def _finish_games(source: str, minutes: str) -> str:
    """Shared tail: local times, date window, venue, names and keys (as a SELECT over ``source``)."""
    local = "timezone('America/New_York', timezone('UTC', _utc))"
    return f"""
SELECT coalesce(lower(league) || '_' || nullif(_id, ''), sha256(concat_ws('||', league, t_team, _away,
         strftime(_local, '%Y-%m-%d %H:%M:%S') || {_offset('_local')}))) AS event_id,
       league, CAST(season AS INTEGER) AS season, t_team AS team_name, _away AS opponent_name,
       t_team || ' vs ' || coalesce(_away, 'None') AS event_name,
       CASE WHEN contains(lower(coalesce(nullif(_venue, ''), t_venue)), lower(t_venue)) THEN t_venue
            ELSE coalesce(nullif(_venue, ''), t_venue) END AS venue_name,
       {_iso_local('_local')} AS event_start_ts_local, strftime(_local, '%Y-%m-%d') AS event_date_local,
       CAST(hour(_local) AS INTEGER) AS event_hour_local,
       {_iso_local(f'(_local + to_minutes(CAST({minutes} AS BIGINT)))')} AS estimated_event_end_ts_local,
       arrival
FROM (SELECT *, {local} AS _local FROM {source} WHERE _utc IS NOT NULL)
WHERE CAST(_local AS DATE) >= DATE '2020-01-01' AND CAST(_local AS DATE) < DATE '2026-01-01'"""


_TEAM_JSON = ('{"events": [{"id": "VARCHAR", "date": "VARCHAR", "competitions": [{"date": "VARCHAR", '
              '"venue": {"fullName": "VARCHAR"}, "competitors": [{"homeAway": "VARCHAR", '
              '"team": {"displayName": "VARCHAR"}}]}]}]}')
_LEAGUE_JSON = ('{"dates": [{"date": "VARCHAR", "games": [{"gamePk": "VARCHAR", "gameDate": "VARCHAR", '
                '"venue": {"name": "VARCHAR"}, "teams": {"home": {"team": {"id": "VARCHAR", "name": "VARCHAR"}}, '
                '"away": {"team": {"id": "VARCHAR", "name": "VARCHAR"}}}}]}]}')

BLOCKS["team_items"] = f"""
SELECT arrival, season, t_team, {_TEAM_VENUE} AS t_venue, league, item, item.competitions[1] AS comp
FROM (SELECT arrival, season, team AS t_team, upper(feed) AS league,
             unnest(from_json(payload, '{_TEAM_JSON}').events) AS item
      FROM feed_payloads
      WHERE feed IN ('nba', 'nhl') AND team IN ('New York Knicks', 'Brooklyn Nets', 'New York Rangers',
                                                 'New York Yankees', 'New York Mets'))"""

BLOCKS["team_games"] = f"""
SELECT arrival, season, t_team, t_venue, league, item.id AS _id,
       {_utc_wall("coalesce(nullif(item.date, ''), comp.date)")} AS _utc,
       list_filter(comp.competitors, lambda c: c.homeAway = 'away')[-1].team.displayName AS _away,
       comp.venue.fullName AS _venue
FROM team_items
WHERE comp IS NOT NULL
  AND list_filter(comp.competitors, lambda c: c.homeAway = 'home')[-1] IS NOT NULL
  AND list_filter(comp.competitors, lambda c: c.homeAway = 'home')[-1].team.displayName = t_team"""

# Basketball and hockey games are estimated at 2.5 hours (150 minutes).
BLOCKS["flatten_team_schedule"] = _finish_games("team_games", "150")

BLOCKS["league_games"] = f"""
SELECT arrival, season, t_team, {_TEAM_VENUE} AS t_venue, 'MLB' AS league, g.gamePk AS _id,
       {_utc_wall('g.gameDate')} AS _utc, g.teams.away.team.name AS _away, g.venue.name AS _venue
FROM (SELECT arrival, season, t_team, unnest(d.games) AS g
      FROM (SELECT arrival, season, team AS t_team, unnest(from_json(payload, '{_LEAGUE_JSON}').dates) AS d
            FROM feed_payloads WHERE feed = 'mlb' AND team IN ('New York Yankees', 'New York Mets')))
WHERE g.gameDate IS NOT NULL AND g.gameDate <> ''
  AND TRY_CAST(g.teams.home.team.id AS BIGINT) = {_TEAM_FEED_ID}"""

BLOCKS["flatten_league_schedule"] = _finish_games("league_games", "180")

BLOCKS["merged_schedule"] = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival DESC) AS rn
  FROM (SELECT * FROM flatten_team_schedule UNION ALL SELECT * FROM flatten_league_schedule))
WHERE rn = 1"""

FEEDS = ["team_items", "team_games", "flatten_team_schedule", "league_games", "flatten_league_schedule"]

FLATTEN_TEAM_SCHEDULE_SQL = with_ctes(FEEDS[:3], "SELECT * FROM flatten_team_schedule")
FLATTEN_LEAGUE_SCHEDULE_SQL = with_ctes(FEEDS[3:], "SELECT * FROM flatten_league_schedule")
MERGE_SCHEDULES_SQL = with_ctes(FEEDS + ["merged_schedule"], f"""
SELECT * FROM merged_schedule ORDER BY {_utc_wall('event_start_ts_local')}, event_id""")

_VENUE_ROWS = """(VALUES ('Madison Square Garden', 'Manhattan', 'Midtown / Penn Station / Madison Square Garden', 40.7505, -73.9934),
        ('Barclays Center', 'Brooklyn', 'Prospect Heights / Atlantic Avenue', 40.6826, -73.9754),
        ('Yankee Stadium', 'Bronx', 'Yankee Stadium', 40.8296, -73.9262),
        ('Citi Field', 'Queens', 'Flushing / Willets Point', 40.7571, -73.8458))
        AS v(v_name, v_borough, v_hint, v_lat, v_lon)"""

REFRESH_GAME_CALENDAR_SQL = f"""
SELECT event_id, league, season, team_name, opponent_name, event_name, venue_name, s AS event_start_ts_local, e AS estimated_event_end_ts_local,
       CAST(event_date_local AS DATE) AS event_date_local, event_hour_local, s - INTERVAL 4 HOUR AS analysis_window_start_ts,
       e + INTERVAL 4 HOUR AS analysis_window_end_ts
FROM (SELECT *, CAST(substr(event_start_ts_local, 1, 19) AS TIMESTAMP) AS s, CAST(substr(estimated_event_end_ts_local, 1, 19) AS TIMESTAMP) AS e
      FROM ({MERGE_SCHEDULES_SQL}))"""

PUBLISH_GAME_SCHEDULE_SQL = with_ctes(FEEDS + ["merged_schedule"], f"""
SELECT m.event_id,
       CASE WHEN m.league = 'MLB' THEN 'mlb_stats_api' ELSE 'espn_site_api' END AS event_source,
       m.league, m.season, m.team_name, m.opponent_name, m.event_name, 'Sports' AS event_type, m.venue_name,
       coalesce(o.v_borough, h.v_borough) AS venue_borough, coalesce(o.v_hint, h.v_hint) AS venue_taxi_zone_hint,
       CAST(NULL AS INTEGER) AS venue_pickup_location_id,
       CASE WHEN o.v_name IS NOT NULL THEN o.v_lat ELSE h.v_lat END AS venue_latitude,
       CASE WHEN o.v_name IS NOT NULL THEN o.v_lon ELSE h.v_lon END AS venue_longitude,
       strftime(timezone('UTC', timezone('America/New_York',
                CAST(substr(m.event_start_ts_local, 1, 19) AS TIMESTAMP))), '%Y-%m-%dT%H:%M:%S') || '+00:00'
         AS event_start_ts_utc,
       m.event_start_ts_local, m.event_date_local, m.event_hour_local, m.estimated_event_end_ts_local,
       CASE WHEN m.league = 'MLB' THEN 3.0 ELSE 2.5 END AS event_duration_hours,
       4 AS analysis_before_hours, 4 AS analysis_after_hours, TRUE AS is_home_event,
       TRUE AS include_in_taxi_analysis,
       CASE WHEN m.league = 'MLB' THEN 'https://statsapi.mlb.com/api/v1/schedule'
            ELSE 'https://site.api.espn.com/' END AS source_url
FROM (SELECT *, {_TEAM_VENUE.replace('t_team', 'team_name')} AS t_venue FROM merged_schedule) m
LEFT JOIN {_VENUE_ROWS.replace(' AS v(', ' AS o(')} ON m.venue_name = o.v_name
LEFT JOIN {_VENUE_ROWS.replace(' AS v(', ' AS h(')} ON m.t_venue = h.v_name""")

_WEATHER_JSON = ('{"results": [{"date": "VARCHAR", "datatype": "VARCHAR", "station": "VARCHAR", '
                 '"attributes": "VARCHAR", "value": "DOUBLE"}]}')

LAND_WEATHER_PAGES_SQL = f"""
SELECT CAST(season AS INTEGER) AS season, o.date AS date, o.station AS station, o.datatype AS datatype,
       o.value AS value, o.attributes AS attributes
FROM (SELECT season, unnest(from_json(payload, '{_WEATHER_JSON}').results) AS o
      FROM (SELECT season, arg_max(payload, arrival) AS payload FROM feed_payloads WHERE feed = 'weather'
            GROUP BY season, page))"""


# --- stored-table row counts -------------------------------------------------

_ALL = list(dict.fromkeys(TREND + FLOWS + IMPACT + ALERTS + ["requests_clean"]))


def _counts(names: dict) -> str:
    return with_ctes(_ALL, "\nUNION ALL\n".join(
        f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {block}"
        for label, block in names.items()))


_BATCH_TABLES = {
    "clean_zones": "clean_zones", "trips_clean": "trips_clean", "weather_daily": "weather_daily",
    "sports_events": "events", "venue_zone_catchment": "catchment", "hourly_zone_demand": "hourly",
    "zone_hour_demand_baseline": "baseline", "weather_demand_impact": "weather_demand_impact",
    "sports_event_demand_trend": "sports_event_demand_trend", "sports_event_od_flows": "sports_event_od_flows",
}
DAILY_BATCH_REFRESH_SQL = _counts(_BATCH_TABLES)
ROW_COUNTS_SQL = _counts({**{k: v for k, v in _BATCH_TABLES.items() if k != "hourly_zone_demand"},
                          "demand_vs_baseline": "demand_vs_baseline",
                          "surge_alerts": "surge_alerts"})
LIVE_SURGE_MONITOR_SQL = SURGE_ALERTS_SQL

# Surging windows of the whole request history, joined where one ends as the next starts.
TRACK_SURGES_SQL = with_ctes(LIVE, """
SELECT pickup_location_id, pickup_borough, pickup_zone, min(window_start_ts) AS episode_start_ts, max(window_end_ts) AS episode_end_ts,
       CAST(count(*) AS BIGINT) AS windows, CAST(sum(live_request_count) AS BIGINT) AS live_request_count,
       sum(baseline_avg_trip_count) AS baseline_trip_count,
       sum(live_request_count) - sum(baseline_avg_trip_count) AS excess_requests, max(demand_ratio) AS max_demand_ratio,
       (list(window_start_ts ORDER BY demand_ratio DESC, window_start_ts))[1] AS peak_start_ts
FROM (SELECT *, window_start_ts - INTERVAL 15 MINUTE * row_number() OVER (
               PARTITION BY pickup_location_id, pickup_borough, pickup_zone ORDER BY window_start_ts) AS island
      FROM demand_vs_baseline WHERE anomaly_band IN ('Elevated', 'High', 'Critical'))
GROUP BY pickup_location_id, pickup_borough, pickup_zone, island""").replace(
    "WHERE event_ts >= TIMESTAMP '2024-12-31 00:00:00'", "WHERE event_ts IS NOT NULL")


# --- further questions --------------------------------------------------------

_BOROUGH_RATIO = "sum(live_request_count) / nullif(sum(baseline_avg_trip_count), 0)"
LIVE_BOROUGH_SUMMARY_SQL = with_ctes(LIVE, f"""
SELECT pickup_borough, CAST(count(*) AS BIGINT) AS windows, CAST(count(DISTINCT pickup_location_id) AS BIGINT) AS zones,
       CAST(sum(live_request_count) AS BIGINT) AS live_request_count,
       sum(baseline_avg_trip_count) AS baseline_avg_trip_count, {r(_BOROUGH_RATIO, 2)} AS demand_ratio,
       CAST(count(*) FILTER (WHERE anomaly_band IN ('Elevated', 'High', 'Critical')) AS BIGINT) AS surging_windows,
       CASE WHEN {_BOROUGH_RATIO} >= 2.0 THEN 'High' WHEN {_BOROUGH_RATIO} >= 1.3 THEN 'Medium' ELSE 'Normal' END
         AS anomaly_band
FROM demand_vs_baseline GROUP BY pickup_borough""")

GAME_DAY_WEATHER_TREND_SQL = with_ctes(list(dict.fromkeys(TREND + WEATHER)), f"""
SELECT t.venue_name, t.event_phase, w.weather_condition, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT t.event_id) AS BIGINT) AS games,
       {exact_avg('t.pickup_trip_count', 2)} AS avg_pickup_trips,
       {exact_avg('t.baseline_avg_trip_count', 2)} AS avg_baseline_trips,
       {exact_avg('t.demand_lift_pct', 2)} AS avg_demand_lift_pct
FROM sports_event_demand_trend t LEFT JOIN main_weather w ON CAST(t.bucket_start_ts AS DATE) = w.weather_date
GROUP BY 1, 2, 3""")

_AIR_REV = f"coalesce(sum({dec('total_amount')}) FILTER (WHERE pickup_is_airport), 0)"
AIRPORT_PICKUP_SHARE_SQL = with_ctes(TRIPS, f"""
SELECT strftime(pickup_date, '%Y-%m') AS year_month, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE pickup_is_airport) AS BIGINT) AS airport_trip_count,
       {r('count(*) FILTER (WHERE pickup_is_airport) / count(*) * 100.0', 2)} AS airport_trip_share_pct,
       {rdec(f"sum({dec('total_amount')})", 2)} AS total_revenue,
       {rdec(_AIR_REV, 2)} AS airport_revenue,
       CASE WHEN sum({dec('total_amount')}) > 0 THEN
         {r(f"CAST({_AIR_REV} AS DOUBLE) / CAST(sum({dec('total_amount')}) AS DOUBLE) * 100.0", 2)} END
         AS airport_revenue_share_pct
FROM trips_clean GROUP BY 1, 2""")
