"""Near-duplicate groups from HyperMinHash sketches and exact verification.

1. Each text becomes the set of its word shingles. Equal sets form one class,
   stood for by its smallest id.
2. A class gets a sketch: shingles fall into buckets, and each bucket keeps the
   leading-zero count and first mantissa bits of its least hash. Empty buckets
   borrow from full ones, so small sets compare as well as large ones.
3. Bands of registers are hashed. Classes that share a band are candidates:
   each is tied to the band's smallest id. If a band has just two classes, the
   Jaccard estimate, corrected for chance collisions of registers, decides first.
4. Candidates form clusters. Within a cluster all sets are compared exactly
   through an index of their shingles; large clusters are cut into blocks that
   are compared in separate tasks. Linked classes form the final groups.

A pair exactly at the similarity bound is missed with a chance under 1e-6.
NULL and blank texts have an empty set and are linked with nothing. Rows with
the same id count as one document; a NULL id stays NULL and unlinked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from vecforge.llm.batches import annotate
from vecforge.llm.components import connected_components
from vecforge.llm.words import combine, mix, split_words, text_slices
from vecforge.session import new_work_dir

REGISTERS = 384
#: Greatest chance that a pair exactly at the similarity bound shares no band.
MISSED = 1e-6
MANTISSA_BITS = 10
#: Estimates come within this distance of the true similarity (about five standard errors).
ESTIMATE_ERROR = 0.1
#: Classes of a cluster that are compared in one task.
BLOCK = 1000

SHINGLES = StructType([
    StructField("size", LongType()), StructField("key1", LongType()), StructField("key2", LongType()),
    StructField("sketch", BinaryType()),
])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets)
        line = words.hash
        runs = combine([line[k : len(line) - width + 1 + k] for k in range(width)]) if len(line) >= width else line[:0]
        for low, high in zip(words.bounds[:-1], words.bounds[1:]):
            if high - low >= width:
                yield np.unique(runs[low : high - width + 1])
            else:
                yield combine([line[k : k + 1] for k in range(low, high)]) if high > low else line[:0]


_donors = np.random.default_rng(11).integers(0, REGISTERS, (64, REGISTERS))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that is sorted and not empty."""
    global _donors
    least = np.zeros(REGISTERS, dtype=np.uint64)
    # Low bits choose the bucket; of several hashes the least, written last, stays.
    least[(shingles[::-1] & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)] = shingles[::-1] | np.uint64(1)
    full = least > 0
    empty, k = np.flatnonzero(~full), 0
    while len(empty):
        if k == len(_donors):
            _donors = np.concatenate([_donors, np.random.default_rng(k).integers(0, REGISTERS, (k, REGISTERS))])
        donor = _donors[k][empty]
        found = full[donor]
        least[empty[found]] = least[donor[found]]
        empty, k = empty[~found], k + 1
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = np.minimum((fraction * 2 - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1)
    return ((64 - exponent) * (1 << MANTISSA_BITS) + mantissa).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the share that agrees by chance.

    The registers of different least hashes agree with a chance of about
    (1/3) / 2**MANTISSA_BITS: equal leading zeros, then equal mantissa bits.
    """
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def _describe(width: int, least_size: int):
    def apply(texts: pa.Array) -> pa.Array:
        rows = []
        for s in shingle_sets(texts, width):
            keys = [int(mix(s + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]
            rows.append((len(s), *keys, sketch(s).tobytes() if len(s) >= least_size else None))
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.name for f in SHINGLES])

    return apply


def band_width(threshold: float) -> int:
    """Most registers a band can have so that similar pairs are still found."""
    return max((r for r in range(1, 33) if (1 - threshold**r) ** (REGISTERS // r) < MISSED), default=1)


def _bands(width: int):
    n = REGISTERS // width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = _registers(batch["sketch"])[:, : n * width].reshape(-1, n, width).astype(np.uint64)
            band = combine([np.tile(np.arange(n, dtype=np.uint64), len(registers)), *(registers[:, :, k].ravel() for k in range(width))])
            node = np.repeat(batch["node"].to_numpy(), n)
            yield pa.RecordBatch.from_arrays([pa.array(band.view(np.int64)), pa.array(node)], names=["band", "node"])

    return run


def candidate_links(classes: DataFrame, threshold: float) -> DataFrame:
    """(node, pivot) for classes that share a band with a smaller one."""
    bands = classes.select("node", "sketch").mapInArrow(_bands(band_width(threshold)), "band long, node long")
    shared = bands.groupBy("band").agg(F.min("node").alias("pivot"), F.count("node").alias("n")).where("n > 1")
    links = bands.join(shared, "band").where("node != pivot").groupBy("node", "pivot").agg(F.max("n").alias("n"))
    links = links.join(classes.select("node", "sketch"), "node")
    links = links.join(classes.select(F.col("node").alias("pivot"), F.col("sketch").alias("other")), "pivot")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = estimate(_registers(b["sketch"]), _registers(b["other"])) >= threshold - ESTIMATE_ERROR
            # In a larger band, a class may be like another one and not like the smallest.
            yield b.select(["node", "pivot"]).filter(pa.array(near | (b["n"].to_numpy() > 2)))

    return links.mapInArrow(likely, "node long, pivot long")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group, linked by exact Jaccard similarity."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(token))
    begins = np.concatenate([[0], ends[:-1]])
    root = np.arange(len(sets))
    for k, tokens in enumerate(np.split(token, np.cumsum(size)[:-1])):
        shared = np.bincount(np.concatenate([holders[begins[t] : ends[t]] for t in tokens]), minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (size + size[k] - shared))
        roots = np.unique(root[near])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return root


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, percent: int = 85,
) -> DataFrame:
    """(id, n_shingles, component_id, kept) per row: its group's smallest id, and whether that is its own.

    Texts are linked when they share at least ``percent`` hundredths of the
    union of their shingles of ``width`` words; a shorter text is one shingle.
    """
    spark = docs.sparkSession
    # Sets with fewer shingles can't differ and still be this similar.
    least_size = -(-percent // (100 - percent))
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    path = new_work_dir(spark, "shingle-sketches")
    annotate(docs, "text", "set", SHINGLES, lambda: _describe(width, least_size)).select("id", "set.*").write.parquet(path)
    described = spark.read.parquet(path)
    same = described.where("size > 0").groupBy("key1", "key2").agg(F.min("id").alias("node"))
    nodes = described.select("id", "key1", "key2", "sketch").where("sketch is not null").join(same, ["key1", "key2"]).where("id = node")
    path = new_work_dir(spark, "shingle-classes")
    nodes.select("node", "sketch", F.struct("key1", "key2").alias("key")).dropDuplicates(["node", "key"]).write.parquet(path)
    clusters = connected_components(candidate_links(spark.read.parquet(path), percent / 100), "node", "pivot").checkpoint()

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
    blocked = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocked = blocked.select("component", "node", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def compare(group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        node = group["node"].to_numpy()
        order = np.argsort(node, kind="stable")
        sets = list(shingle_sets(texts, width))
        root = linked_sets([sets[k] for k in order], percent)
        return pa.table({"node": node[order], "root": node[order][root]})

    links = docs.join(blocked, docs["id"] == blocked["node"]).select("component", "one", "two", "node", "text")
    links = links.groupBy("component", "one", "two").applyInArrow(compare, "node long, root long")
    groups = connected_components(links, "node", "root").withColumnRenamed("component", "group")

    found = described.select("id", "size", "key1", "key2").join(same, ["key1", "key2"], "left").join(groups, "node", "left")
    component = F.coalesce("group", "node", "id")
    return found.select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
