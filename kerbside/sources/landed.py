"""Reports over landed raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def records_per_file(requests: DataFrame) -> DataFrame:
    """Records per request landing file, with its file name and dt folder."""
    return (requests.groupBy("landing_file").agg(F.count(F.lit(1)).alias("record_count"))
            .select("landing_file",
                    F.regexp_extract("landing_file", r"([^/]*)$", 1).alias("file_name"),
                    F.when(F.col("landing_file").rlike("dt=([^/]*)"),
                           F.regexp_extract("landing_file", r"dt=([^/]*)", 1)).alias("dt"),
                    "record_count"))


def records_per_landed_file(spark, landing_dir: str) -> DataFrame:
    """Lines per landed JSON Lines file, read straight from the landing folder."""
    lines = spark.read.text(landing_dir)
    return (lines.groupBy(F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("record_count")))


def catchment_seed(spark) -> DataFrame:
    """The configured venue catchment list as a small table."""
    from kerbside import config

    return spark.createDataFrame(list(config.VENUE_CATCHMENT),
                                 "venue_name string, location_id bigint, catchment_type string")
