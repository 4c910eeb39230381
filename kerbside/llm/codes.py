"""Exact nearest binary codes, by looking up segments of them, block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.common import stored

#: Codes on each side of a tile.
QUERY_ROWS, CANDIDATE_ROWS = 16_384, 131_072
#: 64-bit codes are looked up by 4 segments of 16 bits.
SEGMENTS = 4
#: By number of bits, the changes that so many bits can make to a segment.
FLIPS = [np.flatnonzero(np.bitwise_count(np.arange(2**16)) == bits) for bits in range(17)]


def sign_code(vector: Column) -> Column:
    """64 bits: on which side of 64 random planes a vector lies. Null if the vector is null or holds a null or non-finite value."""

    @F.arrow_udf("long")
    def codes(vectors: pa.Array) -> pa.Array:
        found = []
        for values in vectors.to_pylist():
            point = np.array([np.nan] if values is None else values, float)
            planes = np.random.default_rng(11).standard_normal((64, len(point))) if len(point) not in known else known[len(point)]
            known[len(point)] = planes
            bits = np.packbits(planes @ point > 0, bitorder="little").view(np.int64)[0]
            found.append(int(bits) if np.isfinite(point).all() else None)
        return pa.array(found, pa.int64())

    known: dict[int, np.ndarray] = {}
    return codes(vector)


def nearest_in_tile(queries: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The k nearest (query, other, distance) of each query, ties to the smaller id, itself left out.

    Two codes at most 4 r + 3 bits apart have a segment at most r bits apart. So r
    grows from 0: each round looks up all segment values that far from the query's,
    until the k-th neighbour is near enough to be covered. A round that would visit
    over a 64th of the codes compares them all instead, which is quicker then.
    """
    others = others.sort_by("id")
    ids, codes = others["id"].to_numpy(), others["code"].to_numpy().view(np.uint64)
    # For each segment, the codes by its value, and where each value begins.
    values = codes.view(np.uint16).reshape(-1, SEGMENTS)
    order = np.argsort(values, axis=0, kind="stable")
    begins = [np.searchsorted(values[order[:, s], s], np.arange(2**16 + 1)) for s in range(SEGMENTS)]
    found = []
    for query, code in zip(queries["id"].to_numpy(), queries["code"].to_numpy().view(np.uint64)):
        near = np.zeros(0, np.int64)
        for radius, flips in enumerate(FLIPS):
            looked = [int(value) ^ flips for value in code.reshape(1).view(np.uint16)]
            first = [begins[s][v] for s, v in enumerate(looked)]
            many = [begins[s][v + 1] - first[s] for s, v in enumerate(looked)]
            everything = 64 * (SEGMENTS * len(flips) + sum(n.sum() for n in many)) > len(codes)
            if everything:
                near = np.arange(len(codes))
            else:
                places = [np.repeat(f - n.cumsum() + n, n) + np.arange(n.sum()) for f, n in zip(first, many)]
                near = np.unique(np.concatenate([near, *(order[place, s] for s, place in enumerate(places))]))
            near = near[ids[near] != query]
            distance = np.bitwise_count(codes[near] ^ code)
            if len(near) > k:
                # The k-th nearest of some is no nearer than the k-th nearest of all.
                close = distance <= np.partition(distance[: 4096 + k], k - 1)[k - 1]
                near, distance = near[close], distance[close]
            best = np.argsort(distance, kind="stable")[:k]
            near, distance = near[best], distance[best]
            if everything or len(near) == k and distance[-1] < SEGMENTS * (radius + 1):
                break
        found.append((np.full(len(near), query), ids[near], distance.astype(np.int32)))
    columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32))
    return pa.table(list(columns), names=["query_id", "id", "distance"])


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's k nearest among all other rows of codes (id, code): query_id, rank, id, distance in bits.

    Ties go to the smaller id. Null ids and codes take no part; with fewer than k
    others all are returned. Repeated rows of an id count once.

    Queries and candidates lie in blocks by hash. Each block of queries meets each
    block of candidates in a task of its own, which keeps k for each query; then those
    are merged. Codes far from all others are compared with every code, so the work can
    grow to queries times codes, but what a task holds and hands on stays bounded.
    """
    asks = F.max(F.coalesce(is_query, F.lit(False))).alias("asks")
    usable = stored(codes.where("id is not null and code is not null").groupBy("id", "code").agg(asks))
    counts = usable.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks, query_blocks = 1 + counts["rows"] // CANDIDATE_ROWS, 1 + counts["queries"] // QUERY_ROWS

    # Both sides number their blocks in one type, as equal numbers of different types go to different partitions.
    def own_block(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every_block(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    asked = usable.where("asks").select("id", "code", own_block(query_blocks).alias("query_block"), every_block(blocks).alias("block"))
    others = usable.select("id", "code", every_block(query_blocks).alias("query_block"), own_block(blocks).alias("block"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return nearest_in_tile(left, right, k)

    tiles = asked.groupBy("query_block", "block").cogroup(others.groupBy("query_block", "block")).applyInArrow(tile, "query_id long, id long, distance int")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def nearest_embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 embeddings whose binary codes are nearest to that of every fiftieth."""
    codes = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
