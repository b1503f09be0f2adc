"""SentencePiece (merge-type) encoding and decoding of whole texts.

A text is cut where a blank follows another character; no piece spans such a
cut, so each part is encoded alone. For every prefix of a part the encoder
stores the one piece that can stand last in the prefix's encoding: an
Aho-Corasick automaton lists the pieces ending there, and a piece fits if it
and the last piece of the shorter prefix stay apart when merged together.
The ids are then read backwards from the end. This takes time in proportion to
the text's length, however long a part is.

NULL and empty texts encode to the end id alone and decode to the empty text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from vecforge.llm.batches import annotate

BLANK = "▁"
LATIN_END = "\u0250"
PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Tested pairs of pieces that a task remembers before it starts anew.
PAIRS = 450_000
#: Encoded parts that a task remembers, besides as many older ones.
REMEMBERED = 150_000

ROUND_TRIP = StructType([StructField("pieces", ArrayType(IntegerType())), StructField("decoded", StringType())])


class PrefixEncoder:
    """Encodes texts with a merge-type SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.bytes, *(i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.scores = {p: model.get_score(i) for i, p in enumerate(self.pieces) if i not in special}
        # A step through an automaton takes time in proportion to the letters that can follow, so
        # Latin parts, which only Latin pieces match, have a smaller one.
        self.latin, self.full = ahocorasick.Automaton(), ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if i not in special and len(piece) > 1:
                self.full.add_word(piece, (i, len(piece)))
                if max(piece.replace(BLANK, "a")) < LATIN_END:
                    self.latin.add_word(piece, (i, len(piece)))
        self.latin.make_automaton()
        self.full.make_automaton()
        self.characters = {p: i for i, p in enumerate(self.pieces) if i not in special and len(p) == 1}
        self.apart: dict[int, bool] = {}
        self.parts = _Remembered(self.encode_part)
        #: Keys are words; a word stands for itself after a blank, or alone if it starts with a line break.
        self.words = _Remembered(lambda w: self.encode_part(w if w[:1] == "\n" else BLANK + w))
        self.lines_apart = not any("\n" in p for p in self.scores)

    def merge(self, text: str) -> list[str]:
        """Encode a short text directly: merge the best-scored neighbours, leftmost first."""
        symbols = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores]
            if not pairs:
                return symbols
            k = min(pairs)[1]
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces (or -1 and the first piece) stay as they are side by side."""
        pair = [self.pieces[i] for i in (left, right) if i >= 0]
        if len(self.apart) >= PAIRS:
            self.apart.clear()
        known = self.apart[left << 20 | right] = self.merge("".join(pair)) == pair
        return known

    def encode_part(self, part: str) -> bytes:
        """The ids of a part as packed 32-bit numbers, from its table of last pieces."""
        # Where no longer piece fits, a character stands alone: as its piece or, having none (-1), as its bytes.
        last, length = [-1, *map(self.characters.get, part, repeat(-1))], [1] * (len(part) + 1)
        done, apart = -1, self.apart.get
        automaton = self.latin if max(part.lstrip(BLANK), default="") < LATIN_END else self.full
        for end, (piece, size) in automaton.iter(part):
            if end != done:
                left = last[end + 1 - size]
                fits = apart(left << 20 | piece)
                if self.stay_apart(left, piece) if fits is None else fits:
                    last[end + 1], length[end + 1], done = piece, size, end
        out = array("i")
        end = len(part)
        while end:
            if last[end] >= 0:
                out.append(last[end])
            else:
                out.extend(self.bytes[b] for b in reversed(part[end - 1].encode()))
            end -= length[end]
        out.reverse()
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text, without an end id."""
        if not text:
            return b""
        if self.lines_apart and text[0] != " " and "  " not in text and BLANK not in text:
            return b"".join(map(self.words.__getitem__, text.replace("\n", " \n").split(" ")))
        return b"".join(map(self.parts.__getitem__, PART.findall(BLANK + text.replace(" ", BLANK))))


class _Remembered(dict):
    """Results of a function by argument. When it is full they become the older ones, of which only those asked for again stay."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.pop(key, None)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self[key] = self.function(key) if value is None else value
        return value


@lru_cache(maxsize=1)
def _encoder(model_proto: bytes) -> PrefixEncoder:
    """One encoder per Python worker, so later tasks reuse what it remembers."""
    return PrefixEncoder(model_proto)


def encoder(model_proto: bytes) -> Callable[[pa.Array], pa.Array]:
    """A function from a batch of texts to their ids, each list ended by the end id."""
    shared = _encoder(model_proto)
    encode, end = shared.encode, array("i", [shared.model.eos_id()]).tobytes()

    def apply(texts: pa.Array) -> pa.Array:
        lists = [encode(t.as_py() or "") + end for t in texts]
        offsets = np.cumsum([0, *map(len, lists)]) // len(end)
        ids = np.frombuffer(b"".join(lists), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    return apply


def decoder(model_proto: bytes) -> Callable[[pa.Array], pa.Array]:
    """A function from a batch of id lists to texts; NULL decodes to the empty text."""
    model = _encoder(model_proto).model

    def apply(lists: pa.Array) -> pa.Array:
        ids, size = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(size)
        return pa.array([model.decode(ids[e - n : e].tolist()) for e, n in zip(ends, size)], pa.string())

    return apply


def _with_model(df: DataFrame, model_file: str, make: Callable) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    with open(model_file, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())
    return lambda: make(shared.value)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", output: str = "pieces") -> DataFrame:
    """Add the ids of each text, as the model's library encodes it, with an end id.

    ``model_file`` is read by the driver; executors get a broadcast copy.
    """
    return annotate(df, text, output, ArrayType(IntegerType()), _with_model(df, model_file, encoder))


def decode_pieces(df: DataFrame, model_file: str, pieces: str = "pieces", output: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for."""
    return annotate(df, pieces, output, StringType(), _with_model(df, model_file, decoder))


def round_trip(df: DataFrame, model_file: str, text: str = "text", output: str = "round_trip") -> DataFrame:
    """Add a struct of each text's ids and the text that these stand for, in one pass over the table."""

    def both(model_proto: bytes) -> Callable[[pa.Array], pa.Array]:
        encode, decode = encoder(model_proto), decoder(model_proto)

        def apply(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ROUND_TRIP.names)

        return apply

    return annotate(df, text, output, ROUND_TRIP, _with_model(df, model_file, both))
