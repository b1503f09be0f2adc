"""Language identification with a byte-level convolutional network.

The network reads fixed windows of ``WINDOW`` bytes. Filters two, three and
four bytes wide respond at every position, each filter keeps its strongest
response in the window, and a softmax layer turns those into language
probabilities. It is trained with plain numpy on a bounded, labelled sample.
A text's probabilities are the mean over all its windows, weighted by length.

A text that is NULL or holds no letter is ``und`` with score 0. Repeated rows have
equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vecforge.llm.batches import annotate
from vecforge.llm.sampling import labelled_sample
from vecforge.llm.words import text_slices

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Texts sampled per language to fit the network.
ROWS_PER_LANGUAGE = 250
UNDETERMINED = "und"

_REACH = max(WIDTHS) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

LANGUAGE = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


class Network(NamedTuple):
    labels: list[str]
    filters: list[np.ndarray]
    """Per width w: an array (w, 256, FILTERS) with a weight for each byte at each filter position."""
    dense: np.ndarray
    bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and text number of each window; every text has at least one."""
    count = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    text = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[text] + within * WINDOW, text


def window_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The windows' bytes with the filters' reach, lower-cased, blanks after the text's end."""
    at = start[:, None] + np.arange(WINDOW + _REACH)
    inside = at < end[:, None]
    return np.where(inside, _LOWER[data[np.where(inside, at, 0)]] if len(data) else 0x20, 0x20).astype(np.uint8)


def fit_language(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", epochs: int = 3) -> Network:
    """Train on at most about ``ROWS_PER_LANGUAGE`` whole texts of each label, NULLs left out."""
    df = labelled.where(F.col(text).rlike(r"\p{L}"))
    rows = labelled_sample(df, label, key, ROWS_PER_LANGUAGE).select(key, label, text).collect()
    rows = sorted(rows, key=lambda r: (str(r[0]), r[2]))
    if not rows:
        return Network([], [], np.zeros((0, 0)), np.zeros(0))
    labels = sorted({r[1] for r in rows})
    texts = [r[2].encode() for r in rows]
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    start, text_no = windows(data, offsets)
    y = np.array([labels.index(r[1]) for r in rows])[text_no]
    return train(window_bytes(data, start, offsets[text_no + 1]), y, labels, epochs)


def train(x: np.ndarray, y: np.ndarray, labels: list[str], epochs: int, seed: int = 7) -> Network:
    """Minimise the cross-entropy over windows with Adagrad steps on small batches."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
    bias = np.zeros(len(labels), dtype=np.float32)
    parts = [*filters, dense, bias]
    seen = [np.full_like(p, 1e-3) for p in parts]
    weight = len(y) / (len(labels) * np.maximum(1, np.bincount(y, minlength=len(labels))))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            xb, n = x[batch], len(batch)
            pooled, best = [], []
            for f in filters:
                response = sum(f[j][xb[:, j : j + WINDOW]] for j in range(len(f)))
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = softmax(active @ dense + bias)
            error[np.arange(n), y[batch]] -= 1
            error *= (weight[y[batch]] / n)[:, None]
            back = (error @ dense.T) * (hidden > 0)
            steps = []
            for k, f in enumerate(filters):
                step = np.zeros_like(f)
                for j in range(len(f)):
                    byte = np.take_along_axis(xb, best[k] + j, 1)
                    np.add.at(step[j], (byte, np.arange(FILTERS)[None, :]), back[:, k * FILTERS : (k + 1) * FILTERS])
                steps.append(step)
            for p, s, step in zip(parts, seen, [*steps, active.T @ error, error.sum(axis=0)], strict=True):
                s += step * step
                p -= 0.05 * step / np.sqrt(s)
    return Network(labels, filters, dense, bias)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def pair_tables(net: Network) -> tuple[np.ndarray, np.ndarray]:
    """All filters' responses to a pair of bytes, at their start and two bytes on.

    A filter's response to four bytes is the sum of one row of each table, so
    applying the network takes two lookups per byte.
    """
    first, second = (np.zeros((256, 256, len(WIDTHS) * FILTERS), dtype=np.float32) for _ in range(2))
    for k, f in enumerate(net.filters):
        part = slice(k * FILTERS, (k + 1) * FILTERS)
        for j, position in enumerate(f):
            table = (first, second)[j // 2][:, :, part]
            table += position[:, None] if j % 2 == 0 else position[None]
    return first.reshape(65536, -1), second.reshape(65536, -1)


def predictor(net: Network, chunk: int = 64) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from a batch of texts to label numbers and probabilities."""
    first, second = pair_tables(net)

    def window_probabilities(x: np.ndarray) -> np.ndarray:
        pair = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        response = first[pair[:, :WINDOW]]
        response += second[pair[:, 2 : WINDOW + 2]]
        return softmax(np.maximum(response.max(axis=1), 0) @ net.dense + net.bias)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros((len(texts), len(net.labels)))
        for row, data, offsets in text_slices(texts):
            start, text = windows(data, offsets)
            end = offsets[text + 1]
            for k in range(0, len(start), chunk):
                part = slice(k, k + chunk)
                p = window_probabilities(window_bytes(data, start[part], end[part]))
                size = np.clip(end[part] - start[part], 1, WINDOW)
                np.add.at(total, row + text[part], p * size[:, None])
        total /= total.sum(axis=1, keepdims=True)
        return total.argmax(axis=1), total.max(axis=1)

    return predict


def identify_language(docs: DataFrame, net: Network, text: str = "text", output: str = "language") -> DataFrame:
    """Add a struct with the predicted language and its probability."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(net))

    def make() -> Callable[[pa.Array], pa.Array]:
        model = Network(*shared.value)
        predict, labels = predictor(model), np.array(model.labels, dtype=object)

        def apply(texts: pa.Array) -> pa.Array:
            best, score = predict(texts) if len(texts) else (np.zeros(0, dtype=int), np.zeros(0))
            return pa.StructArray.from_arrays([pa.array(labels[best], pa.string()), pa.array(score)], ["lang", "score"])

        return apply

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")).cast(LANGUAGE)
    if not net.labels:
        return docs.withColumn(output, unknown)
    found = annotate(docs, text, output, LANGUAGE, make)
    return found.withColumn(output, F.when(F.col(text).rlike(r"\p{L}"), F.col(output)).otherwise(unknown))
