"""Surge episodes: neighbouring surging quarter-hours of a zone, joined into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside import config

ZONE = ("pickup_location_id", "pickup_borough", "pickup_zone")
EPISODE_COLUMNS = (
    *ZONE, "episode_start_ts", "episode_end_ts", "windows", "live_request_count", "baseline_trip_count",
    "excess_requests", "max_demand_ratio", "peak_start_ts",
)


def surging_windows(demand: DataFrame) -> DataFrame:
    """Each surging window of scored demand as an episode of its own."""
    requests, expected = F.col("live_request_count"), F.col("baseline_avg_trip_count")
    return demand.where(F.col("anomaly_band").isin(*config.THRESHOLDS.surge_bands)).select(
        *ZONE, F.col("window_start_ts").alias("episode_start_ts"), F.col("window_end_ts").alias("episode_end_ts"),
        F.lit(1).cast("long").alias("windows"), requests, expected.alias("baseline_trip_count"),
        (requests - expected).alias("excess_requests"), F.col("demand_ratio").alias("max_demand_ratio"),
        F.col("window_start_ts").alias("peak_start_ts"))


def join_episodes(parts: DataFrame, *within: str) -> DataFrame:
    """Episodes of one zone that follow each other without a gap, joined into one.

    The parts don't overlap.  They may be single windows or longer episodes, so the
    episodes of each day can be joined to those of all days.  ``within`` names columns,
    such as the day, that parts must share to be joined.  A null zone equals a null zone.
    """
    keys = [*ZONE, *within]
    order = Window.partitionBy(*keys).orderBy("episode_start_ts")
    follows = F.lag("episode_end_ts").over(order).eqNullSafe(F.col("episode_start_ts"))
    runs = parts.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(order))
    joined = runs.groupBy(*keys, "_run").agg(
        F.min("episode_start_ts").alias("episode_start_ts"), F.max("episode_end_ts").alias("episode_end_ts"),
        F.sum("windows").alias("windows"), F.sum("live_request_count").alias("live_request_count"),
        F.sum("baseline_trip_count").alias("baseline_trip_count"), F.max("max_demand_ratio").alias("max_demand_ratio"),
        # The earliest of the windows with the highest ratio.
        F.min_by("peak_start_ts", F.struct(-F.col("max_demand_ratio"), F.col("peak_start_ts"))).alias("peak_start_ts"))
    excess = F.col("live_request_count") - F.col("baseline_trip_count")
    return joined.withColumn("excess_requests", excess).select(*EPISODE_COLUMNS, *within)
