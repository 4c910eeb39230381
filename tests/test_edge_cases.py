"""Hand-built rows at every threshold and decision of the curated and gold jobs."""

import datetime as dt

from kerbside.functions.columns import anomaly_band, event_lift_band, time_of_day, weather_lift_band
from kerbside.operators import demand

T0 = dt.datetime(2024, 1, 10, 10, 0, 0)


def trips_frame(spark, rows):
    cols = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
            "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
            "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
            "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
            "total_amount double, congestion_surcharge double, airport_fee double, year int, month int")
    full = [(1, p, d, 1.0, dist, 1.0, "N", pu, do, 1, 10.0, 0.0, 0.5, 0.0, 0.0, 0.3, total, 2.5, 0.0, 2024, 1)
            for p, d, dist, pu, do, total in rows]
    return spark.createDataFrame(full, cols)


def test_labels_and_bands(spark):
    df = spark.createDataFrame([(h,) for h in (4, 5, 10, 11, 15, 16, 20, 21)], "h int")
    assert [r[0] for r in df.select(time_of_day("h")).collect()] == [
        "Late Night", "Morning", "Morning", "Midday", "Midday", "Evening", "Evening", "Late Night"]
    lifts = spark.createDataFrame([(50.0,), (15.0,), (-30.0,), (None,), (100.0,), (20.0,)], "x double")
    assert [r[0] for r in lifts.select(weather_lift_band("x")).collect()] == [
        "High Increase", "Moderate Increase", "Large Decrease", "Normal", "High Increase", "Moderate Increase"]
    assert [r[0] for r in lifts.select(event_lift_band("x")).collect()] == [
        "High Increase", "Normal", "Decrease", "Normal", "Very High Increase", "Moderate Increase"]
    ratios = spark.createDataFrame([(2.0,), (1.5,), (1.2,), (None,), (0.5,), (1.0,)], "r double")
    assert [r[0] for r in ratios.select(anomaly_band("r")).collect()] == [
        "Critical", "High", "Elevated", "No Baseline", "Low", "Normal"]


def schedule_frame(spark, rows):
    cols = ("event_id string, league string, team_name string, opponent_name string, event_name string, "
            "venue_name string, venue_borough string, event_start_ts_utc string, event_start_ts_local string, "
            "estimated_event_end_ts_local string, event_date_local string, event_hour_local int, "
            "event_duration_hours double, is_home_event boolean, include_in_taxi_analysis boolean")
    return spark.createDataFrame(rows, cols)
