"""Text encoders.

An encoder is a small picklable object with ``name``, ``dim`` and
``batch_size`` attributes and a ``load()`` method. ``load()`` runs once per
Spark task (so model weights or clients are created once per task, not once
per row) and returns a function from a list of strings to an ``n x dim``
float32 array. The embedding operator owns batching, NULL handling and the
shape check, so an encoder only has to turn texts into numbers.

Any real model - a local ONNX or sentence-piece model, or a client for a
hosted embedding service - plugs in through this interface.

``HashingEncoder`` is the offline default: signed feature hashing
(Weinberger et al., "Feature Hashing for Large Scale Multitask Learning",
ICML 2009). It captures word overlap only, **not meaning**; it exists so
the whole pipeline can run and be tested without a network or a model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

EncodeFn = Callable[[Sequence[str]], np.ndarray]
# Longer tokens are hashed each time: they seldom come again, and text without spaces would fill the memory.
REMEMBERED_CHARS = 64

def split_tokens(text: str) -> list[str]:
    """Pieces between single space, tab, CR or LF characters (nothing else
    separates: a no-break space is part of a token). Runs of separators give
    empty pieces, which the caller drops; this is much faster than a
    regular-expression split."""
    return text.replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of lower-cased white-space tokens.

    For each token, ``h`` is the first four bytes (eight hex digits) of the
    MD5 of its UTF-8 bytes, read as an unsigned big-endian integer. The token
    adds +1 at position ``h % dim`` when ``h < 2**31`` and -1 otherwise. The
    counts are L2-normalised in double precision and stored as float32; a
    text without tokens gives the zero vector.
    """

    dim: int = 768
    batch_size: int = 1024
    name: str = "hashing-md5"
    cache_size: int = 1 << 17

    def load(self) -> EncodeFn:
        dim = self.dim
        cache = _TokenCodes(dim)
        cache_size = self.cache_size
        split = split_tokens

        def encode(texts: Sequence[str]) -> np.ndarray:
            n = len(texts)
            ends: list[int] = []
            codes: list[int] = []
            lookup = cache.__getitem__
            for text in texts:
                if len(cache) > cache_size:
                    cache.reset()
                codes.extend(map(lookup, split(text.lower())))
                ends.append(len(codes))
            out = np.zeros((n, dim), dtype=np.float64)
            if codes:
                arr = np.asarray(codes, dtype=np.int64)
                row_of = np.repeat(np.arange(n, dtype=np.int64), np.diff(np.asarray([0] + ends)))
                keep = arr != 0
                arr, row_of = arr[keep], row_of[keep]
                flat = row_of * dim + (np.abs(arr) - 1)
                out = np.bincount(flat, weights=np.sign(arr).astype(np.float64), minlength=n * dim)
                out = out.astype(np.float64, copy=False).reshape(n, dim)
                norms = np.sqrt(np.einsum("ij,ij->i", out, out))
                nz = norms > 0
                out[nz] /= norms[nz, None]
            return out.astype(np.float32)

        return encode


class _TokenCodes(dict):
    """Token -> signed position code (+(pos + 1) or -(pos + 1)), filled on
    first use unless the token is long; the empty string (from leading or
    trailing white space) maps to 0 and is dropped."""

    def __init__(self, dim: int):
        super().__init__()
        self.dim = dim
        self[""] = 0

    def reset(self) -> None:
        self.clear()
        self[""] = 0

    def __missing__(self, token: str) -> int:
        h = int.from_bytes(hashlib.md5(token.encode("utf-8")).digest()[:4], "big")
        pos = h % self.dim + 1
        code = pos if h < (1 << 31) else -pos
        if len(token) <= REMEMBERED_CHARS:
            self[token] = code
        return code


@dataclass(frozen=True)
class LengthLimitedEncoder:
    """Wraps another encoder and raises for texts of more than ``max_tokens``
    white-space tokens, as models with a fixed input length do."""

    inner: HashingEncoder = HashingEncoder()
    max_tokens: int = 512

    @property
    def dim(self) -> int:
        return self.inner.dim

    @property
    def batch_size(self) -> int:
        return self.inner.batch_size

    @property
    def name(self) -> str:
        return f"{self.inner.name}-{self.max_tokens}"

    def load(self) -> EncodeFn:
        fn = self.inner.load()
        limit = self.max_tokens

        def encode(texts: Sequence[str]) -> np.ndarray:
            for t in texts:
                n = sum(map(bool, split_tokens(t)))
                if n > limit:
                    raise ValueError(f"text has {n} tokens, the encoder takes {limit}")
            return fn(texts)

        return encode


@dataclass(frozen=True)
class FailingEncoder:
    """Wraps another encoder and raises for texts containing ``marker``.

    Used to exercise the encoder-failure path (dead letters for rows whose
    embedding call fails) without a flaky remote service.
    """

    inner: HashingEncoder = HashingEncoder()
    marker: str = "\x00"

    @property
    def dim(self) -> int:
        return self.inner.dim

    @property
    def batch_size(self) -> int:
        return self.inner.batch_size

    @property
    def name(self) -> str:
        return f"failing({self.inner.name})"

    def load(self) -> EncodeFn:
        fn = self.inner.load()
        marker = self.marker

        def encode(texts: Sequence[str]) -> np.ndarray:
            for t in texts:
                if marker in t:
                    raise ValueError(f"encoder refused input containing {marker!r}")
            return fn(texts)

        return encode
