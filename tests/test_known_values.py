"""Hand-computed values for keys, clocks, stores and the live monitor; all rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from kerbside.functions.columns import parse_local_wall_clock, wall_text
from kerbside.plans import batch, views
from kerbside.plans.store import TableStore


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_text_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.5' AS t").select(wall_text("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == "2024-03-10 02:30:00"


def test_malformed_game_times_are_null(spark):
    texts = ["2024-01-15T19:30-05:00", "2024-01-15T19:30:10Z", "2024-01-15T19:30garbage", "TBD"]
    got = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_local_wall_clock("t").alias("p")).collect()
    assert [r.p and (r.p.minute, r.p.second) for r in got] == [(30, 0), (30, 10), None, None]


def test_revenue_of_many_trips_keeps_its_cents(spark):
    trend = spark.sql("SELECT 'v' venue_name, 'NBA' league, 't' team_name, 5 pickup_trip_count, 60D demand_lift_pct, "
                      "10D event_day_lift_vs_avg_hour_pct, 'Post-event' event_phase, 'primary' catchment_type")
    flows = spark.sql("SELECT 'v' venue_name, 'Post-event outbound' flow_window, 'primary' catchment_type, "
                      "1000000L trip_count, 40D / 3D avg_total_amount, 12.5D avg_trip_duration_minutes")
    row = views.event_ops_opportunity(trend, flows).first()
    assert (row.estimated_post_event_revenue, row.weighted_avg_trip_amount) == (13333333.33, 13.33)


def test_stores_stay_apart_and_follow_new_columns(spark, scratch_dir):
    one, other = (TableStore(spark, os.path.join(scratch_dir, x)) for x in "ab")
    one.overwrite("t", spark.range(1), "first")
    other.overwrite("t", spark.range(5))
    one.overwrite("t", spark.range(2).withColumn("more", F.lit("x")), "second")
    assert one.read("t").columns == ["id", "more"] and one.read("t").count() == 2 and other.read("t").count() == 5
    assert spark.catalog.getTable(one.qualified("t")).description == "second"


def test_footprint_counts_files_without_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "files")
    spark.range(0, 1, 1, 1).write.parquet(path)
    spark.range(0).coalesce(1).write.mode("append").parquet(path)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    row = batch.table_footprint(spark, path).first()
    assert row.num_files == len(files) == 2
    assert row.size_in_bytes == sum(os.path.getsize(os.path.join(path, f)) for f in files)
