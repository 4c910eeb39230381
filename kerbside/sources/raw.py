"""Readers for the raw input tables.

A raw data folder holds one Parquet dataset per input:

  taxi_trips       raw metered trips (grows with volume)
  taxi_zones       zone lookup
  weather_obs      daily weather observations, one row per date/station/measure
  game_schedule    normalised home-game schedule (25 fields)
  feed_payloads    saved raw schedule and weather API responses
  venue_catchment  venue-to-zone catchment list
  ride_requests    live ride requests as they land

Readers only declare the scan; Catalyst prunes columns and pushes filters
into the Parquet reader when the jobs select and filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "taxi_trips",
    "taxi_zones",
    "weather_obs",
    "game_schedule",
    "feed_payloads",
    "venue_catchment",
    "ride_requests",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Snapshot scan of one raw table."""
    if name not in TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
