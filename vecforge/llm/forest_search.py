"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on a random
direction. A query walks all trees with one shared priority queue: the side it
lies on is free, the other side costs its distance from the cut, and leaves
are opened in order of cost until ``SEARCHED`` of all leaves are open. The
vectors in open leaves are compared exactly, in double precision.

Queries go out in blocks of bounded size. For each block every task reads its
share of the vectors once, compares them leaf by leaf, and passes on only the best
it found for each query. Vectors are never shuffled again after equal ones are
brought together, and a task's memory does not depend on how many it reads.

Equal vectors are indexed once with their smallest ids, as many as can be
returned, so a vector repeated any number of times neither fills leaves nor
hides other results. Only the cuts are fitted on a bounded sample; every
vector is indexed. Vectors that are NULL, zero, of another length than most, or
hold a NULL or non-finite component take no part. Rows that share an id are
separate vectors with that id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecforge.session import new_work_dir

TREES = 2
#: A tree has at most this many levels, and fewer if leaves would hold under ``LEAF`` vectors.
LEVELS, LEAF = 6, 64
#: Share of all leaves that a query opens.
SEARCHED = 0.45
#: Queries sent to all tasks at once, and how many a task compares at a time with how many vectors.
QUERIES, AT_ONCE, VECTORS = 16_384, 512, 4096
#: Vectors that the cuts are fitted on.
SAMPLE = 20_000


class Forest(NamedTuple):
    directions: np.ndarray
    """(trees, depth, dimensions)"""
    cuts: np.ndarray
    """(trees, 2**depth): the cut of each inner node, numbered like a heap from 1."""


def fit_forest(sample: np.ndarray, vectors: int, seed: int = 5) -> Forest:
    """Directions and median cuts for trees over a number of ``vectors``."""
    rng = np.random.default_rng(seed)
    depth = min(LEVELS, max(0, int(np.ceil(np.log2(max(1, vectors / LEAF))))))
    directions = rng.normal(size=(TREES, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts = np.zeros((TREES, 1 << depth))
    for t in range(TREES):
        node = np.ones(len(sample), dtype=np.int64)
        for level in range(depth):
            side = sample @ directions[t, level]
            for k in np.unique(node):
                cuts[t, k] = np.median(side[node == k])
            node = node * 2 + (side > cuts[t, node])
    return Forest(directions, cuts)


def leaves(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree: (vectors, trees)."""
    out = np.ones((len(vectors), TREES), dtype=np.int64)
    for t in range(TREES):
        for direction in forest.directions[t]:
            out[:, t] = out[:, t] * 2 + (vectors @ direction > forest.cuts[t, out[:, t]])
    return out


def open_leaves(forest: Forest, query: np.ndarray) -> list[tuple[int, int]]:
    """(tree, leaf) pairs in order of cost, from one queue over all trees."""
    depth = forest.directions.shape[1]
    side = forest.directions @ query
    queue = [(0.0, t, 1, 0) for t in range(TREES)]
    found, wanted = [], max(TREES, int(np.ceil(SEARCHED * TREES * (1 << depth))))
    while queue and len(found) < wanted:
        cost, t, node, level = heapq.heappop(queue)
        while level < depth:
            off = side[t, level] - forest.cuts[t, node]
            heapq.heappush(queue, (cost + off * off, t, node * 2 + (off <= 0), level + 1))
            node, level = node * 2 + (off > 0), level + 1
        found.append((t, node))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(df: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that take part."""
    df = df.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    df = df.where(good & F.exists("vector", lambda x: x != 0))
    usual = df.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return df.where(F.size("vector") == (usual["n"] if usual else 0))


class Found(NamedTuple):
    """Candidates of a block of queries: the query's place, the distinct vector's ids and the score."""

    query: np.ndarray
    ids: pa.ListArray
    score: np.ndarray

    def best(self, most: int) -> Found:
        """At most ``most`` for each query, the greatest scores first, ties to the smallest id."""
        order = np.lexsort((pa.compute.list_element(self.ids, 0).to_numpy(), -self.score, self.query))
        query = self.query[order]
        first = np.searchsorted(query, query)
        order = order[np.arange(len(order)) - first < most]
        return Found(self.query[order], self.ids.take(pa.array(order)), self.score[order])


def join_found(parts: list[Found]) -> Found:
    return Found(np.concatenate([p.query for p in parts]), pa.concat_arrays([p.ids for p in parts]), np.concatenate([p.score for p in parts]))


def compare(queries: np.ndarray, opened: np.ndarray, vectors: np.ndarray, leaf: np.ndarray, ids: pa.ListArray, most: int, first: int) -> Found:
    """The best ``most`` of some vectors for each query, among those in leaves that it opened.

    ``opened`` is (queries, trees, leaves), ``leaf`` (vectors, trees); ``first`` is the first query's place.
    """
    score = np.full((len(queries), len(vectors)), -np.inf)
    for t in range(leaf.shape[1]):
        for node in np.unique(leaf[:, t]):
            rows, columns = np.flatnonzero(opened[:, t, node]), np.flatnonzero(leaf[:, t] == node)
            score[np.ix_(rows, columns)] = np.einsum("qd,vd->qv", queries[rows], vectors[columns])
    least = np.partition(score, -most, axis=1)[:, -most, None] if len(vectors) > most else -np.inf
    query, vector = np.nonzero((score >= least) & (score > -np.inf))
    return Found(query + first, ids.take(pa.array(vector)), score[query, vector]).best(most)


def nearest_neighbors(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 20, queries: str = "id % 20 = 0",
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found for each query row, by inner product.

    ``queries`` is a condition on ``id``. Equal scores go to the smaller id, and
    a query never finds its own row.
    """
    spark = df.sparkSession
    rows = usable_vectors(df, id, vector)
    same = [F.xxhash64("vector"), F.xxhash64(F.lit("second"), "vector")]
    rows = rows.select("id", "vector", F.struct(*same).alias("same"))
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("same").orderBy("id"))).where(F.col("place") <= k + 1)
    path = new_work_dir(spark, "distinct-vectors")
    first.groupBy("same").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min_by("vector", "id").alias("vector")).drop("same").write.parquet(path)
    distinct = spark.read.parquet(path)
    count = distinct.count()
    asked = rows.where(queries).select("id", "vector")
    blocks = -(-asked.count() // QUERIES)
    if not blocks:
        return df.select(F.col(id).alias("query_id"), F.lit(1).alias("rank"), F.col(id), F.lit(0.0).alias("score")).where("false")
    share = F.pmod(F.xxhash64(F.lit("sample"), "ids"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / count) * (1 << 30))
    sample = distinct.where(share).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = distinct.limit(1).select("vector").toArrow()["vector"].combine_chunks()
    forest, results = fit_forest(_matrix(sample), count), new_work_dir(spark, "nearest-vectors")
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow()
        if len(block):
            search_block(distinct, forest, block, k, id).write.mode("append").parquet(results)
    return spark.read.parquet(results)


def search_block(distinct: DataFrame, forest: Forest, block: pa.Table, k: int, id: str) -> DataFrame:
    """The ``k`` nearest of all distinct vectors for each query of a block (id, vector)."""
    shared = distinct.sparkSession.sparkContext.broadcast((tuple(forest), block["id"].to_numpy(), _matrix(block["vector"].combine_chunks())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, names, queries = shared.value
        trees = Forest(*trees)
        opened = np.zeros((len(queries), TREES, 2 * trees.cuts.shape[1]), dtype=bool)
        for i, q in enumerate(queries):
            for t, node in open_leaves(trees, q):
                opened[i, t, node] = True
        best: list[Found] = []
        for whole in batches:
            for start in range(0, len(whole), VECTORS):
                part = whole.slice(start, VECTORS)
                vectors, ids = _matrix(part["vector"]), part["ids"]
                leaf = leaves(trees, vectors)
                # One distinct vector may be the query's own row, so one more is kept.
                new = [compare(queries[f : f + AT_ONCE], opened[f : f + AT_ONCE], vectors, leaf, ids, k + 1, f) for f in range(0, len(queries), AT_ONCE)]
                best = [join_found([*best, *new]).best(k + 1)]
        for found in best:
            yield pa.RecordBatch.from_arrays([pa.array(names[found.query]), found.ids, pa.array(found.score)], names=["id", "ids", "score"])

    def merge(group: pa.Table) -> pa.Table:
        """A query's k best over all tasks."""
        own = group["id"][0].as_py()
        found = Found(np.zeros(len(group), np.int64), group["ids"].combine_chunks(), group["score"].to_numpy()).best(k + 1)
        pairs = sorted((-s, v) for s, ids in zip(found.score, found.ids) for v in ids.as_py() if v != own)[:k]
        return pa.table({
            "query_id": pa.array([own] * len(pairs), pa.int64()), "rank": pa.array(range(1, len(pairs) + 1), pa.int32()),
            id: pa.array([v for _, v in pairs], pa.int64()), "score": pa.array([-s for s, _ in pairs], pa.float64()),
        })

    found = distinct.select("ids", "vector").mapInArrow(search, "id long, ids array<bigint>, score double")
    return found.groupBy("id").applyInArrow(merge, f"query_id long, rank int, `{id}` long, score double")
