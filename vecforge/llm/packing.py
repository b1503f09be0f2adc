"""Pack tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads one after another. An array counts the
partly filled sequences of every fill level, and a document goes where the sum
of the squared counts stays least: into a sequence of a level that many share,
if it leads to one that few share. So levels that a later document can complete
stay available. A document longer than a sequence first fills whole ones.

When ``OPEN`` sequences are partly filled, and at the end, the emptiest are
taken apart and their documents cut to fill the gaps of the others. What is left
at a task's end is cut into sequences whose lengths are powers of two, so
nothing needs padding. Documents never leave their task, so nothing is shuffled,
and a task holds at most ``OPEN`` sequences whatever the lengths are.

NULL texts count as empty; every document has at least its end id. Repeated rows
are packed each. A text may be of any length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Partly filled sequences that a task keeps.
OPEN = 1024
#: Words whose ids a task remembers, and the length up to which it does.
REMEMBERED, WORD = 600_000, 40
#: Bytes of ids handed back to Spark at once.
BATCH = 8 << 20
ID = 4
#: Words between white space that every tokenizer takes as such.
SPACED = re.compile(r"[^ \t\n\r]+")
#: The word pattern of the tokenizers that ``WORDS`` follows, for lower-case texts of the characters in ``LATIN``.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t\n\ra-z0-9ß-öø-ÿ]+")
LATIN = re.compile(r"[\t\n\r -~¡§«»¿À-ÖØ-öø-ÿ–—‘’“”„…]*")


class Piece(NamedTuple):
    document: object
    start: int
    ids: bytes
    """Little-endian unsigned 32-bit ids."""
    tokens: int
    """Ids of the whole document."""


class WordEncoder(dict):
    """Ids of a text, joined from the ids of its words.

    Texts of common Latin letters and signs are cut by ``WORDS``, which gives
    the words that a tokenizer with the pattern ``SPLIT`` encodes one by one.
    All others are cut at white space only, and the tokenizer does the rest.
    """

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.end = Tokenizer.from_str(definition), np.array([end], "<u4").tobytes()
        self.model, self.letters = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.splits = json.dumps(SPLIT) in definition or json.dumps(SPLIT, ensure_ascii=False) in definition
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        """Ids of a lower-case word as the pattern gives it."""
        plain = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
        return self.keep(self, word, [t.id for t in self.model.tokenize(plain)])

    def keep(self, memory: dict[str, bytes], word: str, ids: list[int]) -> bytes:
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= WORD:
            if len(self) + len(self.spaced) >= REMEMBERED:
                self.clear()
                self.spaced.clear()
            memory[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit numbers, with the end id."""
        text = text or ""
        if self.splits and LATIN.fullmatch(text) and not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, WORDS.findall(text.lower()))) + self.end
        known = self.spaced
        return b"".join([
            known.get(w) or self.keep(known, w, self.tokenizer.encode(w, add_special_tokens=False).ids) for w in SPACED.findall(text)
        ]) + self.end


@lru_cache(maxsize=1)
def shared_encoder(definition: str, end: int) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words stay known."""
    return WordEncoder(definition, end)


class Packer:
    """Online packing of documents into sequences of ``width`` ids."""

    def __init__(self, width: int, most_open: int = OPEN):
        self.width, self.most_open = width, most_open
        self.counts = np.zeros(width + 1, np.int64)
        self.levels: dict[int, list[list[Piece]]] = {}
        self.open = 0

    def level_for(self, size: int) -> int:
        """The level of the sequence to put ``size`` ids into, 0 for a new one."""
        before, after = self.counts[1 : self.width - size + 1], self.counts[size + 1 :]
        # Twice what the sum of squares grows by, less a constant; full sequences don't count.
        growth = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if len(growth) and before[-1]:
            growth[-1] = 1 - 2 * before[-1]
        if not len(growth):
            return 0
        fullest = len(growth) - 1 - int(np.argmin(growth[::-1]))
        return fullest + 1 if growth[fullest] <= 2 * self.counts[size] + 1 else 0

    def put(self, level: int, pieces: list[Piece]) -> None:
        self.levels.setdefault(level, []).append(pieces)
        self.counts[level] += 1
        self.open += 1

    def take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.open -= 1
        return self.levels[level].pop()

    def add(self, document: object, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document; gives the sequences that are full now."""
        tokens, whole = len(ids) // ID, len(ids) // ID // self.width * self.width
        for start in range(0, whole, self.width):
            yield [Piece(document, start, ids[start * ID : (start + self.width) * ID], tokens)]
        size = tokens - whole
        if size:
            level = self.level_for(size)
            pieces = self.take(level) if level else []
            pieces.append(Piece(document, whole, ids[whole * ID :], tokens))
            if level + size == self.width:
                yield pieces
            else:
                self.put(level + size, pieces)
        if self.open > self.most_open:
            yield from self.settle()

    def settle(self) -> Iterator[list[Piece]]:
        """Fill all gaps with the documents of the emptiest sequences; one may stay open."""
        waiting = [(level, pieces) for level in sorted(self.levels) for pieces in self.levels[level]]
        self.levels, self.open = {}, 0
        self.counts[:] = 0
        loose: list[Piece] = []
        while waiting:
            level, pieces = waiting.pop()
            while level < self.width:
                if not loose:
                    if not waiting:
                        break
                    loose = waiting.pop(0)[1]
                piece, gap = loose.pop(), self.width - level
                if len(piece.ids) // ID > gap:
                    loose.append(piece._replace(start=piece.start + gap, ids=piece.ids[gap * ID :]))
                    piece = piece._replace(ids=piece.ids[: gap * ID])
                pieces.append(piece)
                level += len(piece.ids) // ID
            if level == self.width:
                yield pieces
            else:
                self.put(level, pieces)
        if loose:
            self.put(sum(len(p.ids) // ID for p in loose), loose)

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences still open: full ones, then some whose lengths are powers of two."""
        yield from self.settle()
        loose = [p for sequences in self.levels.values() for pieces in sequences for p in pieces]
        left = sum(len(p.ids) // ID for p in loose)
        while left:
            size = room = 1 << left.bit_length() - 1
            pieces = []
            while room:
                piece = loose.pop()
                if len(piece.ids) // ID > room:
                    loose.append(piece._replace(start=piece.start + room, ids=piece.ids[room * ID :]))
                    piece = piece._replace(ids=piece.ids[: room * ID])
                pieces.append(piece)
                room -= len(piece.ids) // ID
            yield pieces
            left -= size


def pack_documents(df: DataFrame, tokenizer_file: str, end: int, text: str = "text", key: str = "doc_id", width: int = 4096) -> DataFrame:
    """One row per piece of a document: ``key``, start, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit numbers, as training loaders read
    them; ``start`` counts the document's ids before them, ``offset`` those
    before them in the sequence. ``end`` is the id put after each document.
    Sequence numbers are unique, not consecutive. The tokenizer must drop white
    space, so that no token depends on more than one word.
    """
    definition = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = StructType([
        StructField(key, df.schema[key].dataType), StructField("start", LongType()), StructField("ids", BinaryType()),
        StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType()),
    ])
    types = list(to_arrow_schema(schema).types)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(definition.value, end), Packer(width)

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for document, content in zip(batch.column(0), batch.column(1)):
                    yield from packer.add(document.as_py(), encoder.encode(content.as_py()))
            yield from packer.finish()

        rows, size = [], 0
        for number, pieces in enumerate(sequences(), TaskContext.get().partitionId() << 40):
            offset = 0
            for p in pieces:
                rows.append((p.document, p.start, p.ids, p.tokens, number, offset))
                offset += len(p.ids) // ID
            size += offset * ID
            if size >= BATCH:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names=schema.names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names=schema.names)

    return df.select(key, text).mapInArrow(pack, schema)
