"""K-means over vector columns and per-group mean vectors.

Each k-means iteration is one distributed pass: the ``k`` current centres
(``k x dim`` numbers, independent of the data size) travel with the
assignment UDF, every task assigns its points with NumPy, and the new
centres come from Spark ML's ``Summarizer`` mean - a true aggregate with
map-side combining, so a cluster holding a third of the points is still
summed in parallel. Only the centres ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(arr), dim) if len(arr) else np.zeros((0, dim))


def _normalise(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=1)
    n[n == 0] = 1.0
    return m / n[:, None]


def assign_nearest(
    df: DataFrame, vec: str, centers: np.ndarray, top: int = 1, out: str = "cluster", normalise: bool = False
) -> DataFrame:
    """Add ``out``: the index of the nearest centre (Euclidean; ties to the
    lower index), or with ``top > 1`` the array of the ``top`` nearest."""
    centers = np.asarray(centers, dtype=np.float64)
    if normalise:
        centers = _normalise(centers)
    k, dim = centers.shape
    c_sq = np.einsum("ij,ij->i", centers, centers)
    ret = T.IntegerType() if top == 1 else T.ArrayType(T.IntegerType())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arr in batches:
            m = _as_matrix(arr, dim)
            if normalise:
                m = _normalise(m)
            d = np.einsum("ij,ij->i", m, m)[:, None] - 2.0 * (m @ centers.T) + c_sq[None, :]
            if top == 1:
                yield pa.array(np.argmin(d, axis=1).astype(np.int32))
            else:
                idx = np.argsort(d, axis=1, kind="stable")[:, :top].astype(np.int32)
                yield pa.ListArray.from_arrays(
                    pa.array(np.arange(0, idx.size + 1, idx.shape[1], dtype=np.int32)), pa.array(idx.ravel())
                )

    udf = F.arrow_udf(run, ret)
    return df.withColumn(out, udf(F.col(f"`{vec}`")))


def group_means(df: DataFrame, group: str | Column, vec: str, dtype: str = "float32") -> DataFrame:
    """``__g, count, mean``: element-wise mean vector per group, summed in
    double precision and returned as ``dtype`` elements."""
    g = F.col(group) if isinstance(group, str) else group
    summary = Summarizer.metrics("mean", "count")
    return (
        df.groupBy(g.alias("__g"))
        .agg(summary.summary(array_to_vector(F.col(f"`{vec}`"))).alias("__s"))
        .select(
            F.col("__g"),
            F.col("__s.count").alias("count"),
            vector_to_array(F.col("__s.mean"), dtype).alias("mean"),
        )
    )


def _centers_array(rows, k: int, dim: int, previous: np.ndarray) -> np.ndarray:
    out = previous.copy()
    for r in rows:
        out[int(r["__g"])] = np.asarray(r["mean"], dtype=np.float64)
    return out


def kmeans_centers(
    points: DataFrame,
    vec: str,
    init: DataFrame,
    max_iter: int,
    normalise: bool = False,
) -> np.ndarray:
    """Lloyd iterations from the initial centres in ``init`` (one vector per
    row, in order). Returns the centres used for the final assignment: the
    loop stops when an update leaves every centre unchanged (so no
    assignment would change), and an empty cluster keeps its centre."""
    rows = init.select(F.col(f"`{vec}`")).collect()
    centers = np.asarray([np.asarray(r[0], dtype=np.float64) for r in rows], dtype=np.float64)
    if normalise:
        centers = _normalise(centers)
    k, dim = centers.shape
    src = points.select(F.col(f"`{vec}`").alias("__v"))
    if normalise:
        src = src.withColumn("__v", _normalised_column("__v"))
    for it in range(max_iter):
        if it == max_iter - 1:
            break
        assigned = assign_nearest(src, "__v", centers)
        updated = _centers_array(group_means(assigned, "cluster", "__v", "float64").collect(), k, dim, centers)
        if np.max(np.abs(updated - centers)) <= CONVERGED:
            break
        centers = updated
    return centers


# Centres closer than this (per element) to their previous position count
# as unchanged; sums of the same points in another order differ by less.
CONVERGED = 1e-9


def _normalised_column(c: str) -> Column:
    v = F.col(c)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda a, x: a + x.cast("double") * x.cast("double")))
    return F.transform(v, lambda x: (x / F.when(norm > 0, norm).otherwise(F.lit(1.0))).cast("float"))
