"""Whitens vectors: turns them to their principal components and gives each component unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import stored

#: Passes that make the rows orthonormal: the first is shifted, two more reach double precision.
PASSES = 3
#: Components whose deviation is below this part of the largest are rounding errors.
LEAST_DEVIATION = 1e-13


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one length, without nulls, as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def gram(points: DataFrame, turned: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a.T @ a over all rows of points (x), where a is what ``turned`` makes of a block of rows.

    Each task sums its own rows; then every line of the matrix is summed in a task of its own.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, task = None, 0
        for batch in batches:
            rows = turned(matrix(batch.column("x")))
            found = rows.T @ rows + (0 if found is None else found)
            task = batch.column("task")[0].as_py()
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([task] * len(found)), pa.array(range(len(found)), pa.int32()), pa.array(found.tolist())], ["task", "line", "values"])

    def summed(lines: pa.Table) -> pa.Table:
        # In the order of tasks, so that reruns round alike.
        total = matrix(lines.sort_by("task")["values"].combine_chunks()).sum(0)
        return pa.table({"line": lines["line"][:1], "values": pa.array([total.tolist()])})

    parts = points.select("x", F.spark_partition_id().cast("long").alias("task")).mapInArrow(products, "task long, line int, values array<double>")
    lines = parts.groupBy("line").applyInArrow(summed, "line int, values array<double>").collect()  # as many as dimensions
    return np.array([row["values"] for row in sorted(lines)])


def triangle(square: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular r with r.T @ r = square, whose diagonal is raised by as little as the factorisation needs."""
    least = 11 * len(square) * (len(square) + 1) * np.finfo(float).eps * np.trace(square)
    for shift in [0.0] * (not shifted) + [least * 10.0**i for i in range(16)]:
        try:
            return np.linalg.cholesky(square + shift * np.eye(len(square))).T
        except np.linalg.LinAlgError:
            continue
    raise ValueError("the vectors are too large to multiply")


def solved(rows: np.ndarray, triangles: list[np.ndarray]) -> np.ndarray:
    """rows times the inverse of each triangular matrix in turn."""
    for r in triangles:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


class Whitening:
    """Mean, components and variances of a set of vectors.

    ``components`` has a unit vector in each row, by falling variance. Those without
    variance are left out, so there may be fewer than dimensions.
    """

    def __init__(self, rows: int, sums: list[int], components: np.ndarray, variances: np.ndarray, total_variance: float):
        self.rows, self.sums, self.components, self.variances, self.total_variance = rows, sums, components, variances, total_variance
        self.mean = np.array([s / rows for s in sums])

    def turned(self, rows: np.ndarray, most: int) -> np.ndarray:
        return (rows - self.mean) @ self.components[:most].T / np.sqrt(self.variances[:most])

    def whitened(self, vector: Column, most: int) -> Column:
        """The first ``most`` whitened components of a column of vectors."""

        @F.arrow_udf("array<double>")
        def components(vectors: pa.Array) -> pa.Array:
            return pa.array(self.turned(matrix(vectors), most).tolist(), pa.list_(pa.float64()))

        return components(vector)

    def identity_error(self, points: DataFrame, most: int) -> float:
        """How far the covariance of the whitened points is from the identity, at its worst entry."""
        found = gram(points, lambda rows: self.turned(rows, most)) / self.rows
        return float(np.abs(found - np.eye(len(found))).max())


def fit_whitening(points: DataFrame) -> Whitening | None:
    """Learns from all rows of points (x: whole numbers, one length, no nulls), repeated ones each time. None without rows.

    Passes over the rows orthogonalise them by the triangular factor of their products,
    which never squares the rounding errors of the data twice. The factors together have
    the components and deviations of the centred rows. ``points`` is read several times, so store it first.
    """
    sums = points.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("rows"), F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"))
    sums = sorted(sums.collect())  # a row for each dimension
    if not sums:
        return None
    rows, sums = sums[0]["rows"], [int(row["sum"]) for row in sums]
    mean, triangles = np.array([s / rows for s in sums]), []
    for i in range(PASSES):
        products = gram(points, lambda x: solved(x - mean, triangles))
        if not products.any():
            return Whitening(rows, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
        triangles.append(triangle(products, shifted=i == 0))
    _, deviations, components = np.linalg.svd(np.linalg.multi_dot(triangles[::-1]))
    kept = deviations > LEAST_DEVIATION * max(deviations[0], np.abs(mean).max() * np.sqrt(rows))
    # Either sign would do; the largest entry is positive, so that reruns agree.
    components = components * np.sign(np.take_along_axis(components, np.abs(components).argmax(1)[:, None], 1))
    variances = deviations**2 / rows
    return Whitening(rows, sums, components[kept], variances[kept], float(variances.sum()))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of vectors (id, vector) without null or non-finite entries; of several lengths only the one that most rows have."""
    whole = vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("vector") == (length["length"] if length else 0))


def whitened_embeddings(spark: SparkSession, data_dir: str, most: int = 4) -> DataFrame:
    """The first whitened components of every embedding, a row for each, with its distance from the mean.

    Entries are rounded down to 256ths. Equal vectors count once in mean and
    components. Components without variance give no rows; a deviation beyond a long is null.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    whole = usable_vectors(vectors).select("id", F.transform("vector", lambda c: F.floor(256 * c.cast("double"))).alias("x"))
    points = stored(whole.select("x").distinct())
    fitted = fit_whitening(points)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    apart = F.zip_with("x", F.array(*(F.lit(s).cast("long") for s in fitted.sums)), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.rows).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e / fitted.total_variance)) for e in fitted.variances[:most]))
    rows = whole.select("id", deviation.alias("deviation"), F.posexplode(fitted.whitened(F.col("x"), most)).alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(fitted.identity_error(points, most)).alias("identity_error"),
    )
