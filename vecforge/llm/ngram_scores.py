"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

A token's probability mixes two: that of the word alone, with 0.1 added to each
count, and that of the word after the one before. Words before are told apart by
a hash of 20 bits, so how often each was followed by anything fits a table of
fixed size. Counts of pairs are stored by their logarithm: a pair with level q is
in the filter as (pair, 1) to (pair, q), and reading it means probing levels
until one is absent. After any word, seen or not, the probabilities sum to 1, but
for chance hits: about one reading in two thousand is a level too high.

The filter grows with the corpus, so it is divided by hash into parts of bounded
size. The task that counts a part's pairs builds its filter; no table of pairs is
written. To be scored, tokens are packed and sent to their part, which adds up
what they give each text. A word's pairs lie in one part, which thus knows its
exact count. Only the most frequent words, whose counts every machine gets, are
spread over all parts, and the most common pairs are read where the text is. Which
way a token takes changes no score.

NULL and empty texts consist of the end token alone. Repeated rows each count
and are each scored. An empty table trains a model without tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from vecforge.llm.words import combine, split_words, text_slices
from vecforge.session import new_work_dir

#: Every machine gets the words and the pairs that make up at least one in so many tokens, so there are no more than that.
FREQUENT_WORDS = COMMON_PAIRS = 1 << 16
#: Tokens that one part of the filter is made for.
PART_TOKENS = 1 << 21
#: Bits of the hash that tells words before apart.
CONTEXT_BITS = 20
PROBES = 4
#: The filter has at least this many bits for each one set, so all probes of a level hit by chance once in two thousand.
BITS_PER_PROBE = 6
SMOOTHING = 0.1
#: Weight of the pair probability against that of the word alone.
PAIR_WEIGHT = 0.5
END = np.uint64(0x27D4EB2F165667C5)
MULTIPLIER = 0xD6E8FEB86659FD93

COUNT = "gram long, n long"


def _binaries(*names: str) -> list[StructField]:
    return [StructField(n, BinaryType()) for n in names]


#: Tokens of one text slice for one part: distinct words, how many tokens each has, and per token the hash of
#: the word before and a number: the pair's count in training, else the text's place after row ``first``.
#: ``given`` holds what is known of the slice's texts already.
PACKED = StructType([StructField("part", IntegerType()), StructField("first", LongType()), *_binaries("words", "sizes", "contexts", "numbers", "given")])
#: A part's filter, the exact counts of its words, its share of the counts of frequent words, what its pairs
#: add to each context, and its common pairs.
PART = StructType([
    StructField("part", IntegerType()), StructField("vocabulary", LongType()),
    *_binaries("bits", "words", "counts", "frequent", "frequent_n", "contexts", "masses", "pairs", "levels"),
])
#: What a part gives a slice's texts: their places and their sums as whole numbers.
GIVEN = StructType([StructField("first", LongType()), *_binaries("places", "n_tokens", "n_known", "base_score", "gain")])
SUMS = StructType([StructField("row", LongType()), StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())])


class Tables(NamedTuple):
    """What every machine gets; words and pairs are in ascending order."""

    tokens: int
    vocabulary: int
    parts: int
    words: np.ndarray
    counts: np.ndarray
    masses: np.ndarray
    """Sum of the stored counts after each context."""
    pairs: np.ndarray
    levels: np.ndarray


class Model(NamedTuple):
    tables: Tables
    filter: DataFrame
    """One row per part."""

    @property
    def tokens(self) -> int:
        return self.tables.tokens

    @property
    def vocabulary(self) -> int:
        return self.tables.vocabulary


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by the end token, and each text's range."""
    words = split_words(data, offsets)
    n = len(offsets) - 1
    out = np.full(len(words.hash) + n, END)
    out[np.arange(len(words.hash)) + np.repeat(np.arange(n), np.diff(words.bounds))] = words.hash
    return out, words.bounds + np.arange(n + 1)


def contexts(line: np.ndarray) -> np.ndarray:
    """Short hash of the token before each one; a text's first word follows an end."""
    before = np.concatenate([[END], line[:-1]]).astype(np.uint64)
    return (before >> np.uint64(64 - CONTEXT_BITS)).astype(np.uint32)


def pair_hashes(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return combine([context.astype(np.uint64), word])


def find(known: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted array, -1 where it is absent."""
    if not len(known):
        return np.full(len(gram), -1)
    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
    return np.where(known[at] == gram, at, -1)


def sums_by_value(values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in ascending order, a position of each, and the sum of ``n`` over it."""
    order = np.argsort(values)
    ordered = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(values)])
    sums = np.add.reduceat(n[order].astype(np.float64), starts) if len(starts) else np.zeros(0)
    return ordered[starts], order[starts], sums


# Parts ----------------------------------------------------------------------


def squeeze(values: np.ndarray, width: int) -> bytes:
    """Compress the lower ``width`` bytes of each number, all first bytes before all second ones."""
    data = values.view(np.uint8).reshape(len(values), -1)[:, :width].T.tobytes()
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(data: bytes, width: int, kind: type) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd"), np.uint8)
    out = np.zeros((len(flat) // width, np.dtype(kind).itemsize), np.uint8)
    out[:, :width] = flat.reshape(width, -1).T
    return out.view(kind)[:, 0]


def pack(word: np.ndarray, context: np.ndarray, number: np.ndarray, pair: np.ndarray, frequent: np.ndarray, parts: int, first: int = 0) -> list[dict]:
    """Tokens as rows of ``PACKED``, one for each part that gets any."""
    part = (np.where(find(frequent, word) < 0, word, pair) % np.uint64(parts)).astype(np.int64)
    # By part, then by the upper bits of the word: equal words are nearly always neighbours.
    order = np.argsort(part.astype(np.uint64) << np.uint64(40) | word >> np.uint64(24))
    word, context, number, part = word[order], context[order], number[order].astype(np.uint32), part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    rows = []
    for a, b in zip(starts, [*starts[1:], len(part)]):
        new = np.flatnonzero(np.concatenate([[True], word[a + 1 : b] != word[a : b - 1]]))
        rows.append({
            "part": int(part[a]), "first": first, "words": squeeze(word[a:b][new], 8), "sizes": squeeze(np.diff(new, append=b - a).astype(np.uint32), 4),
            "contexts": squeeze(context[a:b], 3), "numbers": squeeze(number[a:b], 4),
        })
    return rows


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and number of each token of a ``PACKED`` row."""
    word = np.repeat(expand(row["words"], 8, np.uint64), expand(row["sizes"], 4, np.uint32))
    return word, expand(row["contexts"], 3, np.uint32), expand(row["numbers"], 4, np.uint32)


# Filter ---------------------------------------------------------------------


def levels(n: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return np.frexp(n)[1]


def typical(level: np.ndarray) -> np.ndarray:
    """The middle of a level's counts, 0 for level 0."""
    return np.where(level > 0, 0.75 * np.exp2(level) - 0.5, 0.0)


def probe(gram: np.ndarray, step: np.ndarray, level: int, i: int, n_bits: int) -> np.ndarray:
    """Position of the ``i``-th bit of each (n-gram, level), for ``steps`` of the n-grams."""
    return ((gram + step * np.uint64(pow(MULTIPLIER, 1 + i + PROBES * level, 1 << 64))) >> np.uint64(32)) * np.uint64(n_bits) >> np.uint64(32)


def steps(gram: np.ndarray) -> np.ndarray:
    return combine([gram]) | np.uint64(1)


def build_filter(gram: np.ndarray, level: np.ndarray) -> np.ndarray:
    n_bits = 8 * max(128, int(level.sum()) * PROBES * BITS_PER_PROBE // 8 + 1)
    bits, step = np.zeros(n_bits // 8, dtype=np.uint8), steps(gram)
    for q in range(1, int(level.max(initial=0)) + 1):
        for i in range(PROBES):
            at = probe(gram[level >= q], step[level >= q], q, i, n_bits)
            np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    return bits


def read_levels(bits: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """The highest level present without a gap below it, 0 if there is none."""
    level, left, step = np.zeros(len(gram), np.int64), np.arange(len(gram)), steps(gram)
    q = 0
    while len(left):
        q += 1
        for i in range(PROBES):
            at = probe(gram[left], step[left], q, i, 8 * len(bits))
            left = left[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        level[left] = q
    return level


# Training -------------------------------------------------------------------


def frequent_words(df: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """The number of tokens, and the words that make up at least one in ``FREQUENT_WORDS`` of them, in ascending order.

    A batch only reports words that are twice as frequent in it, so a word that is just frequent enough can be missing.
    """
    share = FREQUENT_WORDS // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(data, offsets)[0] for _, data, offsets in text_slices(batch.column(0))]
            gram, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            often = n * share >= n.sum()
            yield pa.RecordBatch.from_arrays([pa.array([None, *gram[often].view(np.int64).tolist()], pa.int64()), pa.array([n.sum(), *n[often]])], names=["gram", "n"])

    path = new_work_dir(df.sparkSession, "frequent-words")
    df.select(text).mapInArrow(run, COUNT).groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    total = counts.where("gram is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = counts.where(F.col("gram").isNotNull() & (F.col("n") * FREQUENT_WORDS >= total)).select("gram").toArrow()
    return total, np.sort(often["gram"].to_numpy().view(np.uint64))


def build_part(rows: list[dict], frequent: np.ndarray, common: float) -> dict:
    """A part's filter and tables from its packed training pairs; pairs that occur ``common`` times are listed."""
    word, context, n = map(np.concatenate, zip(*map(unpack, rows)))
    pair, first, n = sums_by_value(pair_hashes(word, context), n)
    word, context, level, at = word[first], context[first], levels(n), find(frequent, word[first])
    words, _, counts = sums_by_value(word[at < 0], n[at < 0])
    often, _, often_n = sums_by_value(at[at >= 0], n[at >= 0])
    context, _, masses = sums_by_value(context.astype(np.int64), typical(level))
    listed = n >= common
    tables = {
        "bits": build_filter(pair, level), "words": words, "counts": counts, "frequent": often, "frequent_n": often_n,
        "contexts": context, "masses": masses, "pairs": pair[listed], "levels": level[listed].astype(np.int64),
    }
    return {"part": rows[0]["part"], "vocabulary": len(words)} | {name: t.tobytes() for name, t in tables.items()}


def sums_over_parts(filter: DataFrame, position: str, value: str, size: int) -> np.ndarray:
    """An array of ``size`` numbers, each summed over all parts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for at, values in zip(*batch.columns):
                total[np.frombuffer(at.as_buffer(), np.int64)] += np.frombuffer(values.as_buffer())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["at", "value"])

    sums = filter.select(position, value).mapInArrow(add_up, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return out


def fit_ngrams(train: DataFrame, text: str = "text") -> Model:
    """Count the training texts' words and pairs."""
    spark = train.sparkSession
    total, words = frequent_words(train, text)
    parts, common, frequent = -(-total // PART_TOKENS) or 1, total / COMMON_PAIRS, spark.sparkContext.broadcast(words)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                line, _ = tokens(data, offsets)
                context = contexts(line)
                pair, first, n = sums_by_value(pair_hashes(line, context), np.ones(len(line)))
                rows = pack(line[first], context[first], n, pair, frequent.value, parts)
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(to_arrow_type(PACKED))))

    def build(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([build_part(group.to_pylist(), frequent.value, common)], pa.schema(list(to_arrow_type(PART))))

    path = new_work_dir(spark, "ngram-filter")
    train.select(text).mapInArrow(pairs, PACKED).groupBy("part").applyInArrow(build, PART).write.parquet(path)
    filter = spark.read.parquet(path)
    own = filter.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    listed = filter.select("pairs", "levels").where("octet_length(pairs) > 0").collect()
    pair, level = (np.frombuffer(b"".join(r[i] for r in listed), kind) for i, kind in enumerate((np.uint64, np.int64)))
    order = np.argsort(pair)
    counts, masses = sums_over_parts(filter, "frequent", "frequent_n", len(words)), sums_over_parts(filter, "contexts", "masses", 1 << CONTEXT_BITS)
    return Model(Tables(total, own + len(words), parts, words, counts, masses, pair[order], level[order]), filter)


# Scoring --------------------------------------------------------------------


def add_up(tables: Tables, count: np.ndarray, level: np.ndarray, context: np.ndarray, place: np.ndarray, places: int) -> list[np.ndarray]:
    """Known tokens, word score and what the model adds to it of each place, from the count of each token and the level of its pair."""
    alone = (count + SMOOTHING) / (tables.tokens + SMOOTHING * (tables.vocabulary + 1))
    mass = tables.masses[context]
    # After a context that training never saw, the word alone has full weight.
    mixed = np.where(mass > 0, (1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * typical(level) / np.maximum(mass, 1), alone)
    return [np.bincount(place, v, places).astype(np.float64) for v in (count > 0, np.log10(alone), np.log10(mixed / alone))]


def sender(tables: Tables) -> Callable[[int, np.ndarray, np.ndarray], list[dict]]:
    """A function from a slice of texts to packed tokens; common pairs are worked out at once."""

    def send(row: int, data: np.ndarray, offsets: np.ndarray) -> list[dict]:
        line, bounds = tokens(data, offsets)
        n, context = len(offsets) - 1, contexts(line)
        place, pair = np.repeat(np.arange(n), np.diff(bounds)), pair_hashes(line, context)
        at, word = find(tables.pairs, pair), find(tables.words, line)
        here = (at >= 0) & (word >= 0)
        rest = ~here
        sums = add_up(tables, tables.counts[word[here]], tables.levels[at[here]], context[here], place[here], n)
        packed = pack(line[rest], context[rest], place[rest], pair[rest], tables.words, tables.parts, row)
        given = {"given": np.stack([np.diff(bounds), *sums]).astype(np.float64).tobytes()}
        return [packed[0] | given, *packed[1:]] if packed else [{"part": 0, "first": row} | given]

    return send


#: Steps to 1 in which the sums of ``GIVEN`` are counted.
STEPS = np.array([1, 1, 1 << 32, 1 << 24], np.float64)


def answer(tables: Tables, row: dict, part: dict | None) -> dict:
    """What one slice's tokens in a part give its texts, as a row of ``GIVEN``."""
    sums = np.zeros((4, 0))
    if row["words"] is not None:
        word, context, place = unpack(row)
        at = find(tables.words, word)
        count = np.where(at < 0, 0, np.append(tables.counts, 0)[at])
        level = np.zeros(len(word), np.int64)
        if part:
            at = np.where(at < 0, find(part["words"], word), -1)
            count = np.where(at < 0, count, np.append(part["counts"], 0)[at])
            level = read_levels(part["bits"], pair_hashes(word, context))
        texts = int(place.max()) + 1
        sums = np.stack([np.zeros(texts), *add_up(tables, count, level, context, place, texts)])
    if row["given"] is not None:
        more = np.frombuffer(row["given"]).reshape(4, -1).copy()
        more[:, : sums.shape[1]] += sums
        sums = more
    places = np.flatnonzero(sums.any(axis=0))
    whole = np.rint(sums[:, places].T * STEPS).astype(np.int64).T
    columns = [squeeze(places, 4), *(squeeze(np.ascontiguousarray(c), 8) for c in whole)]
    return dict(zip(GIVEN.names, [row["first"], *columns]))


def add_given(group: pa.Table) -> pa.Table:
    """The sums of a slice's texts over all parts."""
    rows = group.to_pylist()
    places = [expand(r["places"], 4, np.uint32) for r in rows]
    # Every text has its end token, so each occurs.
    total = np.zeros((4, int(np.concatenate(places).max()) + 1), np.int64)
    for r, at in zip(rows, places):
        total[:, at] += np.stack([expand(r[name], 8, np.int64) for name in GIVEN.names[2:]])
    base, gain = total[2] / STEPS[2], total[3] / STEPS[3]
    return pa.table([rows[0]["first"] + np.arange(total.shape[1]), total[0], total[1], base, base + gain], names=SUMS.names)


def score_texts(docs: DataFrame, model: Model, text: str = "text", output: str = "lm") -> DataFrame:
    """Replace the text column by a struct: n_tokens, n_known, base_score (words alone) and score (the model)."""
    spark, row, docs = docs.sparkSession, f"{output}_row", docs.drop(output) if text.lower() != output.lower() else docs
    shared = spark.sparkContext.broadcast(tuple(model.tables))
    # Written once: row numbers must not change between the two reads below.
    path = new_work_dir(spark, "numbered-texts")
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    numbered = spark.read.parquet(path)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack_slice = sender(Tables(*shared.value))
        for batch in batches:
            # Row numbers go up by one within a slice.
            starts = np.flatnonzero(np.diff(batch.column(0).to_numpy(), prepend=-2) != 1)
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                part = batch.slice(a, b - a)
                for first, data, offsets in text_slices(part.column(1)):
                    yield pa.RecordBatch.from_pylist(pack_slice(part.column(0)[first].as_py(), data, offsets), pa.schema(list(to_arrow_type(PACKED))))

    def look_up(asked: pa.Table, parts: pa.Table) -> pa.Table:
        tables, part = Tables(*shared.value), parts.to_pylist()[0] if len(parts) else None
        if part:
            part = {name: np.frombuffer(part[name], kind) for name, kind in (("bits", np.uint8), ("words", np.uint64), ("counts", np.float64))}
        rows = [answer(tables, r, part) for batch in asked.to_batches(64) for r in batch.to_pylist()]
        return pa.Table.from_pylist(rows, pa.schema(list(to_arrow_type(GIVEN))))

    filter = model.filter.select("part", "bits", "words", "counts")
    given = numbered.select(row, text).mapInArrow(send, PACKED).groupBy("part").cogroup(filter.groupBy("part")).applyInArrow(look_up, GIVEN)
    sums = given.groupBy("first").applyInArrow(add_given, SUMS)
    given = sums.select(F.col("row").alias(row), F.struct(*SUMS.names[1:]).alias(output))
    return numbered.drop(text).join(given, row).drop(row)
