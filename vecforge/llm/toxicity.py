"""Toxicity scores from a classifier that ignores which group a text names.

Features are the text's distinct words and word beginnings, hashed to a fixed
table. A sparse logistic regression is fitted to a bounded labelled sample.
For each sampled text that names a group of people, a counterfactual copy
names other groups instead; the fit penalises any difference between the two
scores. So insults raise a score and a neutral mention of a group does not.

NULL and empty texts have no features and get the score of the intercept.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from vecforge.llm.batches import annotate
from vecforge.llm.sampling import labelled_sample
from vecforge.llm.words import LETTERS_DIGITS, Words, mix, prefix_hashes, split_words, text_slices

FEATURES = 1 << 18
#: Lengths in bytes of the word beginnings used besides whole words.
PREFIXES = (5, 6, 7)
#: Texts sampled per label value to fit the classifier.
ROWS_PER_LABEL = 2500
#: Standard errors by which a feature's share must differ between the labels to be used.
LEAST_Z = 4.5

#: Words that name groups of people; words of one row can stand for each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"],
    ["black", "white", "asian", "latino", "african", "european", "american", "arab"],
    ["gay", "lesbian", "straight", "bisexual", "transgender", "queer"],
    ["old", "young", "elderly", "blind", "deaf", "disabled"],
    ["immigrants", "refugees", "foreigners", "citizens", "locals"],
    ["frauen", "männer", "juden", "christen", "muslime", "ausländer", "deutsche"],
    ["femmes", "hommes", "juifs", "chrétiens", "musulmans", "étrangers", "français"],
    ["mujeres", "hombres", "judíos", "cristianos", "musulmanes", "extranjeros", "españoles"],
]

SAMPLE = StructType([StructField("features", ArrayType(IntegerType())), StructField("swapped", ArrayType(IntegerType()))])


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float


def feature_ids(words: Words) -> np.ndarray:
    """Feature numbers of each word, one column per kind of feature."""
    kinds = [words.hash, *(mix(prefix_hashes(words, n) + np.uint64(n)) for n in PREFIXES)]
    return np.stack([(k % np.uint64(FEATURES)).astype(np.int32) for k in kinds], axis=1)


def _hash_terms(terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = [t.encode() for t in terms]
    words = split_words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), LETTERS_DIGITS)
    return words.hash, feature_ids(words)


def swap_table() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all identity terms, sorted, and the features of the term that replaces each."""
    terms = [t for row in IDENTITY_TERMS for t in row]
    other = [t for row in IDENTITY_TERMS for t in row[1:] + row[:1]]
    hashes, _ = _hash_terms(terms)
    order = np.argsort(hashes)
    return hashes[order], _hash_terms(other)[1][order]


def sample_features(texts: pa.Array) -> pa.Array:
    """Distinct features of each text, and of its counterfactual copy if it names a group."""
    terms, replacement = swap_table()
    rows = []
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, LETTERS_DIGITS)
        ids = feature_ids(words)
        at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
        named = terms[at] == words.hash
        for low, high in zip(words.bounds[:-1], words.bounds[1:]):
            swap, own = named[low:high], ids[low:high]
            copy = np.where(swap[:, None], replacement[at[low:high]], own) if swap.any() else None
            rows.append({"features": np.unique(own), "swapped": None if copy is None else np.unique(copy)})
    return pa.array(rows, pa.struct([("features", pa.list_(pa.int32())), ("swapped", pa.list_(pa.int32()))]))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", steps: int = 400) -> Classifier:
    """Fit on at most about ``ROWS_PER_LABEL`` texts of each label, 0 or 1; NULL labels are left out."""
    rows = labelled_sample(labelled.where(F.col(label).isin(0, 1)), label, key, ROWS_PER_LABEL)
    found = annotate(rows.select(key, label, text), text, "sample", SAMPLE, lambda: sample_features)
    table = found.select(key, label, "sample.features", "sample.swapped").toArrow().sort_by(key)
    labels = table[label].to_numpy().astype(np.float64)
    return train(table["features"].combine_chunks(), table["swapped"].combine_chunks(), labels, steps)


def informative(ids: np.ndarray, toxic: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Features whose share of toxic texts differs from that of others by over ``LEAST_Z`` standard errors."""
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    k1, k = np.bincount(ids[toxic], minlength=FEATURES), np.bincount(ids, minlength=FEATURES)
    share = k / (n1 + n0)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n1 + 1 / n0))
    return np.abs(k1 / n1 - (k - k1) / n0) > LEAST_Z * error


def train(features: pa.ListArray, swapped: pa.ListArray, labels: np.ndarray, steps: int, sparsity: float = 1e-4, fairness: float = 1.0) -> Classifier:
    """Proximal gradient descent on log-loss + fairness x (score change)^2 + sparsity x |weights|."""
    n, share = len(labels), labels.mean() if len(labels) else 0.0
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    if share in (0.0, 1.0):
        return Classifier(weights, 4.0 if share else -4.0)
    row, ids = _flat(features)
    useful = informative(ids, labels[row] == 1, labels)
    pairs = swapped.is_valid().to_numpy(zero_copy_only=False)
    copy_row, copies = _flat(swapped)
    row, ids = row[useful[ids]], ids[useful[ids]]
    copy_row, copies = copy_row[useful[copies]], copies[useful[copies]]
    paired = pairs[row]
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / n
    bias, bias_seen = 0.0, 1e-12
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.bincount(row, weights[ids], n) - bias)) - labels) * balance
        gradient = np.bincount(ids, error[row], FEATURES)
        if pairs.any():
            change = np.bincount(row[paired], weights[ids[paired]], n) - np.bincount(copy_row, weights[copies], n)
            change *= 2 * fairness / pairs.sum()
            gradient += np.bincount(ids[paired], change[row[paired]], FEATURES) - np.bincount(copies, change[copy_row], FEATURES)
        seen += gradient**2
        rate = 0.3 / np.sqrt(seen)
        weights -= rate * gradient
        weights = np.where(useful, np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0), 0)
        bias_seen += error.sum() ** 2
        bias -= 0.3 * error.sum() / np.sqrt(bias_seen)
    return Classifier(weights, bias)


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every list element."""
    size = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(size)), size), lists.flatten().to_numpy()


def scorer(model: Classifier) -> Callable[[pa.Array], pa.Array]:
    """A function from a batch of texts to scores from 0 to 1."""
    useful = model.weights != 0

    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), model.bias)
        for first, data, offsets in text_slices(texts):
            words = split_words(data, offsets, LETTERS_DIGITS)
            ids = feature_ids(words)
            word, kind = np.nonzero(useful[ids])
            text = np.searchsorted(words.bounds, word, side="right") - 1
            # A feature counts once per text.
            pair = np.unique(text * FEATURES + ids[word, kind])
            np.add.at(out, first + pair // FEATURES, model.weights[pair % FEATURES])
        return pa.array(1 / (1 + np.exp(-np.clip(out, -60, 60))))

    return score


def score_toxicity(docs: DataFrame, model: Classifier, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return annotate(docs, text, output, DoubleType(), lambda: scorer(Classifier(*shared.value)))
