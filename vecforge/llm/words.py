"""Word splitting and hashing of whole Arrow text batches with numpy.

A word is a maximal run of word bytes in the UTF-8 text. Its hash is the
polynomial sum of one random 64-bit value per byte, so all words of a batch
are hashed with one cumulative sum and no Python object per word. Upper-case
A-Z hash like a-z; no other letter is folded. Words longer than the text slice
they stand in do not occur: a slice always holds whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_set(ranges: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


#: Everything but space, tab and the line breaks 0x0A-0x0D.
NOT_SPACE = ~_byte_set([(0x09, 0x0D), (0x20, 0x20)])
#: ASCII digits and letters, and every byte of a non-ASCII character.
LETTERS_DIGITS = _byte_set([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


class Words(NamedTuple):
    """The words of consecutive texts: byte spans, hashes and each text's word range."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray
    """Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1] - 1``."""
    sums: np.ndarray
    """Running byte sums, from which hashes of word prefixes follow."""


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0 to n-1 and their inverses, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    h ^= h >> np.uint64(32)
    return h


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash per position for a sequence of hashes, order included."""
    out = np.zeros_like(parts[0])
    for part in parts:
        out = mix(out * np.uint64(3) + part + np.uint64(0x632BE59BD9B4E019))
    return out


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The words of the texts stored back to back in ``data`` (UTF-8 bytes)."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64), np.zeros(1, np.uint64))
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets), sums)


def prefix_hashes(words: Words, length: int) -> np.ndarray:
    """Hashes of each word's first ``length`` bytes (the whole word if shorter)."""
    _, down = powers(len(words.sums))
    end = np.minimum(words.start + length, words.end)
    return mix((words.sums[end] - words.sums[words.start]) * down[words.start])


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``slice_bytes``.

    Yields the first row, the bytes and the offsets (starting at 0) of each
    run. NULL counts as empty. A longer text is a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of a per-word value over each text's words; 0 for texts without any."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
