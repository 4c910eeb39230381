"""Finds each query's nearest vectors by inner product, tile by tile."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors on each side of a tile.
QUERY_ROWS, CANDIDATE_ROWS = 4096, 16_384


def _matrix(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows whose vector has the size."""
    table = table.filter(pa.compute.equal(pa.compute.list_value_length(table["vector"]), size))
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.reshape(-1, size)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors and their scales, with the lengths of what they stand for and of what they miss."""
    scale = np.abs(vectors).max(1, keepdims=True) / 127
    whole = np.rint(vectors / scale).astype(np.int8)
    near = whole * scale
    return whole, scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def nearest_in_tile(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k nearest (query, other, product) of each query, ties to the smaller id, itself left out.

    Products of int8 vectors are near the true ones, with a bound on the error. Only
    pairs that may still be among the k nearest are worked out in double precision.
    """
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    order = np.argsort(others, kind="stable")
    copy = pd.Series(np.ascontiguousarray(vectors[order]).view(f"V{vectors.dtype.itemsize * vectors.shape[1]}").ravel().tolist())
    order = order[copy.groupby(copy).cumcount().to_numpy() <= k]
    others, vectors = others[order], vectors[order].astype(np.float64)
    right, right_scale, right_length, right_rest = quantised(vectors)
    found = []
    for first in range(0, len(ids), 256):
        part = queries[first : first + 256].astype(np.float64)
        left, left_scale, left_length, left_rest = quantised(part)
        # Sums of int8 products are whole numbers that float32 holds for up to 1,040 dimensions at a time.
        about = np.zeros((len(part), len(others)))
        for d in range(0, part.shape[1], 1024):
            about += left[:, d : d + 1024].astype(np.float32) @ right[:, d : d + 1024].astype(np.float32).T
        about *= left_scale * right_scale.T
        # The rest is for rounding in double precision.
        error = (left_rest[:, None] * (right_length + right_rest) + left_length[:, None] * right_rest) * (1 + 1e-9) + 1e-12 * left_length[:, None] * right_length
        about[ids[first : first + 256, None] == others] = -np.inf
        low = about - error
        sure = np.partition(low, -k, 1)[:, -k] if len(others) > k else np.full(len(part), -np.inf)
        query, other = np.nonzero((about + error >= sure[:, None]) & (about > -np.inf))
        starts = np.searchsorted(query, np.arange(len(part) + 1))
        for q, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            # One query at a time: near copies can leave nearly all pairs open.
            product = (part[q] * vectors[other[a:b]]).sum(1)
            best = heapq.nsmallest(k, zip((-product).tolist(), others[other[a:b]].tolist()))
            found += [(int(ids[first + q]), i, -p) for p, i in best]
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's k nearest among all other rows of vectors (id, vector): query_id, rank, id, score.

    Nearness is the largest inner product, and ties go to the smaller id. Null
    ids, and vectors that are null, empty, zero or not finite, take no part; nor do pairs of
    different sizes. Repeated rows of one id count once. With fewer than k others all are
    returned.

    Queries and candidates lie in blocks by hash. Each block of queries meets each
    block of candidates in a task of its own, which keeps k for each query; then
    those are merged. Both kinds of blocks hold thousands of rows, however many
    there are.
    """
    whole = F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(whole & F.col("id").isNotNull()).select("id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")).distinct()
    counts = usable.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks = 1 + counts["rows"] // CANDIDATE_ROWS
    query_blocks = 1 + counts["queries"] // QUERY_ROWS

    # Both sides number their blocks in one type, as equal numbers of different types go to different partitions.
    def own_block(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every_block(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    asked = usable.where("asks").select("id", "vector", own_block(query_blocks).alias("query_block"), every_block(blocks).alias("block"))
    others = usable.select("id", "vector", every_block(query_blocks).alias("query_block"), own_block(blocks).alias("block"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for size in pa.compute.unique(pa.compute.list_value_length(left["vector"])).to_pylist():
            found += nearest_in_tile(*_matrix(left, size), *_matrix(right, size), k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])

    tiles = asked.groupBy("query_block", "block").cogroup(others.groupBy("query_block", "block")).applyInArrow(tile, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return tiles.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
