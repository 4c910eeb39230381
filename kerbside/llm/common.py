"""What the operators share: stored intermediate tables and text as byte arrays."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but these six bytes, the ones bytes.split() splits at.
WORD = r"[^\x20\x09-\x0D]+"


def scratch_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="llm-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    It cuts the lineage, so a lost executor costs no recomputation, and gives the
    planner the table's true size. The files stay until the folder is cleared.
    """
    path = f"{scratch_folder(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(name: str = "text"):
    """The text column with nulls as empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column without nulls, and its n + 1 offsets, without copying."""
    kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """The column in runs of rows with about most_bytes of text, or one longer row."""
    _, at = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, side="right")) - 1)
        yield column[first:last]
        first = last


def remainder(column, by: int):
    """crc32 of an id's text, modulo by: a split into folds that never changes. A missing id counts as an empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % by
