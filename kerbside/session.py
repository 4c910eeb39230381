"""Session settings sized for the data, for jobs launched from this package.

Spark's adaptive execution coalesces small shuffle partitions and splits
skewed ones at run time; these settings give it sensible starting points
so that shuffle partitions fit executor memory at the target volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MB = 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, target_partition_mb: int = 128) -> dict:
    """Shuffle and scan settings for ``input_bytes`` of trip input on ``total_cores`` cores.

    Shuffle partitions start at about one per ``target_partition_mb`` of
    input (never fewer than twice the cores); AQE then coalesces them.
    """
    partitions = max(2 * total_cores, int(input_bytes / (target_partition_mb * MB)) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_mb * MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
    }


def configure(spark: SparkSession, input_bytes: int, total_cores: int) -> SparkSession:
    """Apply :func:`cluster_conf` to a running session (runtime SQL settings only)."""
    for key, value in cluster_conf(input_bytes, total_cores).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Other settings of a running session for one block of code; the old ones come back after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
