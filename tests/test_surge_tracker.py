"""Surge episodes of a request stream: late requests, restarts, midnight and repeated batches.

The requests below are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kerbside.operators.surges import join_episodes, surging_windows
from kerbside.plans.store import TableStore
from kerbside.streaming.surge_tracker import SurgeTracker

REQUESTS = "event_ts timestamp_ntz, pickup_location_id int, pickup_borough string, pickup_zone string"


@pytest.fixture()
def baseline(spark):
    # Four trips an hour, so one a quarter-hour, in each hour of 30 December (a Monday) and the day after.
    slots = [(12, day, hour, 7, 4.0) for day in (2, 3) for hour in range(24)]
    return spark.createDataFrame(slots, "pickup_month int, pickup_day_of_week int, pickup_hour int, pickup_location_id int, avg_trip_count double")


def requests(spark, folder, *windows):
    """Adds a file with n requests in each quarter-hour (day, hour, minute, n)."""
    rows = [(dt.datetime(2024, 12, *start), 7, None, "Astoria") for *start, n in windows for _ in range(n)]
    spark.createDataFrame([*rows, (None, 7, None, "Astoria")], REQUESTS).coalesce(1).write.mode("append").parquet(folder)


def follow(spark, scratch_dir, baseline):
    """A run of a tracker that knows only what earlier ones stored."""
    tracker = SurgeTracker(TableStore(spark, os.path.join(scratch_dir, "tables")), baseline)
    tracker.follow(spark.readStream.schema(REQUESTS).parquet(os.path.join(scratch_dir, "requests"))).awaitTermination()
    found = tracker.episodes().orderBy("episode_start_ts").collect()
    return tracker, [(r.episode_start_ts.strftime("%d %H:%M"), r.episode_end_ts.strftime("%d %H:%M"), r.windows, r.live_request_count,
                      r.excess_requests, r.max_demand_ratio, r.peak_start_ts.strftime("%d %H:%M")) for r in found]


def test_late_requests_join_episodes_past_midnight(spark, scratch_dir, baseline):
    folder = os.path.join(scratch_dir, "requests")
    requests(spark, folder, (30, 23, 30, 3), (31, 0, 0, 3), (31, 0, 15, 2), (31, 9, 0, 1))
    apart = [("30 23:30", "30 23:45", 1, 3, 2.0, 3.0, "30 23:30"), ("31 00:00", "31 00:30", 2, 5, 3.0, 3.0, "31 00:00")]
    assert follow(spark, scratch_dir, baseline)[1] == apart
    # A restart without new files changes nothing.
    assert follow(spark, scratch_dir, baseline)[1] == apart
    # One late request isn't a surge, a second one of the same window makes it one.
    requests(spark, folder, (30, 23, 45, 1))
    assert follow(spark, scratch_dir, baseline)[1] == apart
    requests(spark, folder, (30, 23, 59, 1))
    tracker, joined = follow(spark, scratch_dir, baseline)
    assert joined == [("30 23:30", "31 00:30", 4, 10, 6.0, 3.0, "30 23:30")]
    # The last batch again, as after a failure before its end was noted.
    tracker.renew(tracker.store.read("changed_request_windows").drop("event_day"))
    assert tracker.episodes().count() == 1 and tracker.episodes().first().live_request_count == 10


def test_no_requests(spark, scratch_dir, baseline):
    os.makedirs(os.path.join(scratch_dir, "requests"))
    assert follow(spark, scratch_dir, baseline)[1] == []


def test_zones_without_attributes_stay_apart(spark):
    demand = spark.createDataFrame(
        [(dt.datetime(2024, 12, 30, 10, m), dt.datetime(2024, 12, 30, 10, m + 15), zone, None, None, 4, 2.0, 2.0, "Critical")
         for m in (0, 15) for zone in (1, None)],
        "window_start_ts timestamp_ntz, window_end_ts timestamp_ntz, pickup_location_id int, pickup_borough string, pickup_zone string, "
        "live_request_count long, baseline_avg_trip_count double, demand_ratio double, anomaly_band string")
    found = join_episodes(surging_windows(demand)).orderBy("pickup_location_id")
    assert [(r.pickup_location_id, r.windows) for r in found.collect()] == [(None, 2), (1, 2)]
    assert join_episodes(surging_windows(demand.where(F.lit(False)))).count() == 0
