"""Fill-in-the-middle training examples: a text's middle part is moved to its end.

Cuts fall between tokens: runs of ASCII letters, and single other characters.
To find them, a rolling hash divides a text into chunks at places that depend
on the characters there alone, so texts that share passages share chunks. A
task remembers the summary of each chunk it has seen: its number of tokens, and
whether a letter stands first and last. Summaries are looked up by the whole
chunk, so two chunks are never mixed up. Adding them up, less one where a run of
letters goes on across a border, gives the tokens before each chunk; only the
chunk that holds a cut is read token by token.

NULL texts count as empty, and a NULL key as the empty text. Texts that are
empty or hold one of the markers stay plain, so every example can be turned
back. Repeated rows give equal examples. A text may be of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
LETTERS = re.compile(r"[A-Za-z]+")
LETTER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
#: A chunk ends where this many upper bits of the rolling hash are 0: every 256 characters on average.
BITS = 8
#: Chunks are at most this long, also in texts that repeat one character.
LONGEST = 4096
#: Characters of chunks that a task remembers before it starts anew.
REMEMBERED = 1 << 23

GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
CUTS = "units long, prefix_chars long, middle_chars long"


def chunk_ends(text: str) -> list[int]:
    """Ends of the text's chunks; each depends on the 32 characters before it, or on ``LONGEST``."""
    rolling = GEAR[np.frombuffer(text.encode("utf-32-le"), np.uint32) & 255]
    for width in (1, 2, 4, 8, 16):
        longer = rolling.copy()
        longer[width:] += rolling[:-width] << np.uint32(width)
        rolling = longer
    ends, last = [], 0
    for end in [*(np.flatnonzero(rolling >> np.uint32(32 - BITS) == 0) + 1).tolist(), len(text)]:
        ends.extend(range(last + LONGEST, end, LONGEST))
        if end > last:
            ends.append(end)
        last = end
    return ends


class TokenCounter:
    """Counts tokens and finds their ends by remembered chunk summaries."""

    def __init__(self):
        self.seen: dict[str, tuple[int, bool, bool]] = {}
        self.size = 0

    def summary(self, chunk: str) -> tuple[int, bool, bool]:
        """Tokens of a chunk, and whether its first and its last character are letters."""
        found = self.seen.get(chunk)
        if found is None:
            if self.size > REMEMBERED:
                self.seen, self.size = {}, 0
            found = self.seen[chunk] = len(LETTERS.sub("a", chunk)), chunk[0] in LETTER, chunk[-1] in LETTER
            self.size += len(chunk)
        return found

    def measure(self, text: str) -> tuple[list[int], list[int], list[bool]]:
        """Per chunk: its start, the tokens up to its end, and whether its first token began before it."""
        starts, totals, joined = [], [], []
        start, total, open_run = 0, 0, False
        for end in chunk_ends(text):
            tokens, first, last = self.summary(text[start:end])
            joined.append(open_run and first)
            total += tokens - joined[-1]
            starts.append(start)
            totals.append(total)
            start, open_run = end, last
        return starts, totals, joined

    def cut(self, text: str, draws: tuple[int, int]) -> tuple[int, int, int]:
        """The number of tokens, and the characters before and between the two drawn cuts."""
        starts, totals, joined = self.measure(text)
        units = totals[-1] if totals else 0
        places = []
        for after in sorted(d % (units + 1) for d in draws):
            if after == 0:
                places.append(0)
                continue
            k = int(np.searchsorted(totals, after))
            inside = after - (totals[k - 1] if k else 0) + joined[k]
            # The last match may run on into the next chunk, as the token does.
            places.append(next(islice(TOKEN.finditer(text, starts[k]), inside - 1, None)).end())
        return units, places[0], places[1] - places[0]


def _find_cuts(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    counter = TokenCounter()
    for texts, first, second in batches:
        rows = [counter.cut(t.as_py(), d) for t, *d in zip(texts, first.to_pylist(), second.to_pylist())]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["units", "prefix_chars", "middle_chars"])


def fill_in_middle(
    df: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
    output: str = "example",
) -> DataFrame:
    """Add column ``output``: (units, form, prefix_chars, middle_chars, text).

    Form ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle,
    for ``suffix_first_percent`` of the others; ``plain`` leaves the text as it
    is, for ``plain_percent`` of all. All draws come from the SHA-256 of the seed
    and the key, so a rerun gives the same examples. An existing column named
    ``output`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    cuts = F.arrow_udf(_find_cuts, CUTS).asNondeterministic()(whole, draw[0], draw[1])
    found = df.drop(output).withColumn(output, cuts)
    part, one = F.col(output), F.lit(1)
    before, between = part["prefix_chars"], part["middle_chars"]
    prefix = F.substring(whole, one, before.cast("int"))
    middle = F.substring(whole, (before + 1).cast("int"), between.cast("int"))
    suffix = F.substring(whole, (before + between + 1).cast("int"), F.length(whole))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (draw[2] % 100 >= 100 - plain_percent), "plain")
        .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    example = (
        F.when(form == "plain", whole)
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    moved = form != "plain"
    return found.withColumn(output, F.struct(
        part["units"].alias("units"), form.alias("form"), F.when(moved, before).alias("prefix_chars"),
        F.when(moved, between).alias("middle_chars"), example.alias("text"),
    ))


def restore_text(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    head, middle = F.substring_index(example, MIDDLE, 1), F.substring_index(example, MIDDLE, -1)
    first = lambda mark: F.substring(F.substring_index(head, mark, 1), len(PREFIX) + 1, 2**31 - 1)
    last = lambda mark: F.substring_index(head, mark, -1)
    return (
        F.when(form == "plain", example)
        .when(form == "spm", F.concat(last(PREFIX), middle, first(PREFIX)))
        .otherwise(F.concat(first(SUFFIX), middle, last(SUFFIX)))
    )
