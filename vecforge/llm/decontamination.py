"""Benchmark decontamination: find passages of test items in a corpus.

Every window of ``window`` consecutive words of a benchmark item (the whole
item if it has fewer) is one pattern of a single Aho-Corasick automaton whose
symbols are words. Each text is read once; a match marks its words, and the
marked runs are mapped back to character offsets of the original text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. NULL and empty texts have no words and no hits. Repeated benchmark
rows count once per item id; an item without an id still marks words.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from vecforge.llm.batches import annotate
from vecforge.llm.words import LETTERS_DIGITS, split_words, text_slices

#: The benchmark is broadcast, so its text may not be larger than this.
MAX_BENCHMARK_BYTES = 64 << 20

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
OVERLAP = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(SPAN)),
])


def mark_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 13, output: str = "overlap",
) -> DataFrame:
    """Add a struct with each text's word count, marked words, items and spans.

    ``items`` are the ids (as text, sorted) of items with an occurring window;
    ``spans`` are the marked passages as code-point offsets, end exclusive.
    A benchmark over ``MAX_BENCHMARK_BYTES`` is refused; split it and combine
    the spans of the parts.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} can be broadcast")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.where("text is not null").collect()])
    return annotate(docs, text, output, OVERLAP, lambda: scanner(shared.value, window))


def scanner(items: list[tuple[str | None, str]], window: int) -> Callable[[pa.Array], pa.Array]:
    """A function from a batch of texts to their overlaps with ``items``."""
    known, automaton = _automaton(items, window)

    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for _, data, offsets in text_slices(texts):
            words = split_words(data, offsets, LETTERS_DIGITS)
            rows += _overlaps(data, offsets, words, _symbols(words, known), automaton)
        return pa.array(rows, type=pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ]))

    return scan


def _automaton(items: list[tuple[str | None, str]], window: int) -> tuple[np.ndarray, ahocorasick.Automaton]:
    data = [text.encode() for _, text in items]
    offsets = np.cumsum([0, *map(len, data)])
    words = split_words(np.frombuffer(b"".join(data), dtype=np.uint8), offsets, LETTERS_DIGITS)
    known = np.unique(words.hash)
    line = _symbols(words, known)
    owners: dict[str, set[str]] = {}
    for i, (item, _) in enumerate(items):
        # One separator stands before each text's words.
        first, last = words.bounds[i] + i + 1, words.bounds[i + 1] + i + 1
        for k in range(first, max(last - window, first) + 1 if last > first else first):
            owners.setdefault(line[k : min(k + window, last)], set()).update([item] if item is not None else [])
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (len(pattern), ids))
    automaton.make_automaton()
    return known, automaton


def _symbols(words, known: np.ndarray) -> str:
    """One character per word, with a NUL before each text and for unknown words."""
    n = len(words.bounds) - 1
    codes = np.zeros(len(words.hash) + n, dtype="<u4")
    if len(known):
        at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        code = np.where(known[at] == words.hash, at + 1, 0)
        code[code >= 0xD800] += 0x800  # surrogates are no characters
        codes[np.arange(len(code)) + np.repeat(np.arange(1, n + 1), np.diff(words.bounds))] = code
    return codes.tobytes().decode("utf-32-le")


def _overlaps(data, offsets, words, line: str, automaton) -> list[tuple]:
    edges = np.zeros(len(line) + 1, dtype=np.int64)
    found: dict[int, set[str]] = {}
    heads = words.bounds[:-1] + np.arange(len(words.bounds) - 1)
    for last, (length, ids) in automaton.iter(line) if len(automaton) else ():
        edges[last - length + 1] += 1
        edges[last + 1] -= 1
        found.setdefault(int(np.searchsorted(heads, last, side="right")) - 1, set()).update(ids)
    hit = np.cumsum(edges[:-1]) > 0
    rows = []
    for i, n in enumerate(np.diff(words.bounds)):
        if i not in found:
            rows.append((int(n), 0, [], []))
            continue
        first = words.bounds[i]
        marked = np.flatnonzero(hit[heads[i] + 1 : heads[i] + 1 + n])
        runs = np.split(marked, np.flatnonzero(np.diff(marked) > 1) + 1)
        # Bytes 0x80-0xBF continue a character, so they don't count.
        points = np.concatenate([[0], np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)])
        spans = [(int(points[words.start[first + r[0]] - offsets[i]]), int(points[words.end[first + r[-1]] - offsets[i]])) for r in runs]
        rows.append((int(n), len(marked), sorted(found[i]), spans))
    return [dict(zip(("n_words", "n_hit", "items", "spans"), r)) for r in rows]
