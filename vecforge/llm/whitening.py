"""Whiten embeddings: project them on their main directions, each scaled to variance 1.

The main directions are eigenvectors of the vectors' covariance, found without
building that matrix. A block of trial directions Q is multiplied by it in one
pass over the vectors: every task adds up (x - mean) (x - mean)ᵀ Q for its own.
A Chebyshev polynomial of the covariance, applied by its recurrence with one pass
for each degree, shrinks everything outside the wanted part of the spectrum. QR
and a Rayleigh-Ritz step then turn the block into better directions, until the
residuals certify them. Only blocks of (dimensions x directions) numbers reach
Spark's driver.

Entries are first rounded to whole steps, so that counts, sums and distances are
exact. The fit takes each distinct vector once. Vectors that are NULL or hold a
NULL or non-finite entry take no part, nor do those of another length than most.
Directions without variance are left out, so equal vectors alone, or none, give
no components. Vectors may repeat any number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from vecforge.llm.batches import annotate
from vecforge.session import new_work_dir

#: Steps in which an entry is rounded down, and what is added to their number.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this many steps count as this many.
LARGEST = float(1 << 52)
#: Vectors in one written block.
BLOCK = 4096
#: Highest polynomial degree, thus passes, between two Rayleigh-Ritz steps.
DEGREE = 12
ROUNDS = 200
#: Residuals under this share of the greatest eigenvalue certify the directions.
CERTIFIED = 1e-14

WHITENED = StructType([StructField("deviation", LongType()), StructField("components", ArrayType(DoubleType()))])


class Whitening(NamedTuple):
    vectors: int
    """Distinct vectors fitted on."""
    sums: np.ndarray
    """Their exact sum per dimension, as Python integers."""
    directions: np.ndarray
    """(dimensions, components), unit columns by falling variance."""
    variances: np.ndarray
    explained: np.ndarray
    """Share of the whole variance per component."""
    identity_error: float
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""


def whole_steps(vector: str) -> Column:
    """Each entry c of a vector as the integer floor(64 c) + 1,000,000; NULL if the vector can't take part."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = lambda c: F.greatest(F.least(c.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(good, F.transform(vector, lambda c: F.floor(steps(c)).cast("long") + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class Centred:
    """The distinct vectors less their mean, written in blocks, and products with them."""

    def __init__(self, df: DataFrame, vector: str):
        x = df.select(whole_steps(vector).alias("x")).where("size(x) > 0")
        usual = x.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
        self.dimensions = usual["n"] if usual else 0
        path = new_work_dir(df.sparkSession, "distinct-vectors")

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), BLOCK):
                    part = _matrix(batch.column(0).slice(first, BLOCK))
                    yield pa.RecordBatch.from_pydict({"vectors": [len(part)], "sums": [part.sum(axis=0)], "x": [part.tobytes()]})

        distinct = x.where(F.size("x") == self.dimensions).distinct()
        distinct.mapInArrow(blocks, "vectors long, sums array<long>, x binary").write.option("compression", "zstd").parquet(path)
        self.blocks = df.sparkSession.read.parquet(path)
        total = self.blocks.select("vectors", F.posexplode("sums")).groupBy("pos").agg(F.sum("vectors"), F.sum(F.col("col").cast("decimal(38,0)")))
        rows = sorted(total.collect())
        self.vectors = rows[0][1] if rows else 0
        self.sums = np.array([int(r[2]) for r in rows], dtype=object)

    def product(self, right: np.ndarray, left: np.ndarray | None = None) -> np.ndarray:
        """Covariance x ``right``, or leftᵀ x covariance x ``right``, in one pass over the vectors."""
        centre, width = centring(self.vectors, self.sums), right.shape[1]
        names = [f"c{j}" for j in range(width)]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for block in batch.column(0):
                    part = centre(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(right)))
                    total = total + (part if left is None else part @ left).T @ (part @ right)
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), *map(pa.array, total.T)], names=["row", *names])

        parts = self.blocks.select("x").mapInArrow(add_up, f"row long, {', '.join(f'{c} double' for c in names)}")
        rows = sorted(parts.groupBy("row").agg(*(F.sum(c) for c in names)).collect())
        return np.array([r[1:] for r in rows]) / self.vectors


def centring(vectors: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from whole steps to their exact distance from the mean, rounded once."""
    near = np.array([s // vectors for s in sums], np.int64)
    rest = np.array([(s % vectors) / vectors for s in sums])
    return lambda x: (x - near) - rest


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 16, seed: int = 13) -> Whitening | None:
    """The ``components`` directions of greatest variance, or all with any; None if there are none."""
    data = Centred(df, vector)
    d = data.dimensions
    if data.vectors < 2:
        return None
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, min(d, components + components // 2))))
    # The block and its product together show how far down the spectrum reaches.
    krylov, _ = np.linalg.qr(np.hstack([q, data.product(q)]))
    ak = data.product(krylov)
    values, turn = np.linalg.eigh(krylov.T @ ak)
    lowest = max(0.0, values[0] - np.linalg.norm(ak @ turn[:, 0] - krylov @ turn[:, 0] * values[0]))
    top = turn[:, ::-1][:, : q.shape[1]]
    q, aq, values = krylov @ top, ak @ top, values[::-1][: q.shape[1]]
    best, worse = np.inf, 0
    for _ in range(ROUNDS):
        wanted = min(components, int((values > values[0] * 1e-12).sum())) if values[0] > 0 else 0
        residual = np.linalg.norm(aq - q * values, axis=0)[:wanted].max(initial=0.0) / max(values[0], 1e-300)
        worse = worse + 1 if residual > best / 2 else 0
        best = min(best, residual)
        # Rounding ends the descent somewhere near the certified bound.
        if residual <= CERTIFIED or worse == 2 or q.shape[1] == d:
            break
        q = filtered(data, q, aq, lowest, values[-1])
        aq = data.product(q)
        values, turn = np.linalg.eigh((q.T @ aq + aq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, aq = q @ turn, aq @ turn
    if not wanted:
        return None
    directions, variances = q[:, :wanted], values[:wanted]
    scaled = directions / np.sqrt(variances)
    error = np.abs(data.product(scaled, scaled) - np.eye(wanted)).max()
    return Whitening(data.vectors, data.sums, directions, variances, variances / total_variance(data), float(error))


def total_variance(data: Centred) -> float:
    """The covariance's trace, from the squared lengths of the centred vectors."""
    centre, d = centring(data.vectors, data.sums), data.dimensions

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [centre(np.frombuffer(b.as_buffer(), np.int64).reshape(-1, d)) for b in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"square": [float(np.square(p).sum()) for p in parts]})

    return data.blocks.select("x").mapInArrow(squares, "square double").agg(F.sum("square")).first()[0] / data.vectors


def filtered(data: Centred, q: np.ndarray, aq: np.ndarray, low: float, high: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times the block, as an orthonormal basis.

    The polynomial stays under 1 from ``low`` to ``high`` and grows fast above.
    """
    middle, half = (high + low) / 2, max((high - low) / 2, 1e-12 * high)
    before, now = q, (aq - middle * q) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (data.product(now) - middle * now) / half - before
        size = np.linalg.norm(now, axis=0).max()
        before, now = before / size, now / size
    return np.linalg.qr(now)[0]


def whiten(df: DataFrame, model: Whitening | None, vector: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add column ``output``: (deviation, components) of each vector.

    ``components`` are its whitened coordinates. ``deviation`` is the sum over
    dimensions of (n x - sum)^2 in whole steps, an exact measure of the distance
    from the mean; NULL where it doesn't fit a long. Rows that can't take part get
    NULL. An existing column named ``output`` is replaced.
    """
    if model is None:
        return df.withColumn(output, F.lit(None).cast(WHITENED))
    scaled = model.directions / np.sqrt(model.variances)
    n, sums, centre = model.vectors, model.sums, centring(model.vectors, model.sums)

    def project(column: pa.Array) -> pa.Array:
        fits = (column.value_lengths().fill_null(0).to_numpy() == len(sums))
        x = _matrix(column.filter(pa.array(fits))) if fits.any() else np.zeros((0, len(sums)), np.int64)
        rows = np.full(len(column), None, object)
        # Numbers that could pass 63 bits are worked out as Python integers.
        small = n * float(np.abs(centre(x)).max(initial=1.0)) < 2**31 / np.sqrt(len(sums)) and n * float(np.abs(x).max(initial=1)) < 2**62
        away = n * x - sums.astype(np.int64) if small else n * x.astype(object) - sums
        squares = (away * away).sum(axis=1).tolist()
        rows[fits] = [{"deviation": s if s < 2**63 else None, "components": c} for s, c in zip(squares, centre(x) @ scaled)]
        return pa.array(rows, pa.struct([("deviation", pa.int64()), ("components", pa.list_(pa.float64()))]))

    steps = "__steps"
    return annotate(df.withColumn(steps, whole_steps(vector)), steps, output, WHITENED, lambda: project).drop(steps)
