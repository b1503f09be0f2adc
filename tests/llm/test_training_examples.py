"""Fill-in-the-middle examples, packed sequences and whitened vectors against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vecforge.llm import fill_middle, jobs, packing, whitening

#: Made-up texts: NULL, empty, blank, markers, repeated rows, other scripts, long runs without any border.
ODD = [
    None, "", " \n", "a <P> b", "tail <", "M>S>P>", "same words here", "same words here", "Ünï çödé ✓ 日本 é İ",
    "It's O'NEIL'S !'s <|endoftext|> x\x1cy \xa0z", "long " * 30_000, "a" * 50_000, "é" * 9_000,
]


def table(spark, texts):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, units string, start long")


def expected_example(key, text):
    text = text or ""
    ends = [0, *(m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text))]
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(ends[d % len(ends)] for d in draws[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(ends) - 1, "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(ends) - 1, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_computation_and_can_be_turned_back(spark):
    rng = random.Random(2)
    shared = " ".join(rng.choice(["alpha", "Beta", "x1", "é", "<", "\n"]) for _ in range(2_000))
    texts = [*ODD, *(f"{rng.random()} {shared[rng.randrange(3_000):]}" for _ in range(60))]
    made = fill_middle.fill_in_middle(table(spark, texts))
    part = F.col("example")
    got = {r[0]: tuple(r[1:]) for r in made.select("doc_id", "example.*", fill_middle.restore_text(part["text"], part["form"])).collect()}
    assert got == {i: (*expected_example(i, t), t or "") for i, t in enumerate(texts)}
    assert fill_middle.fill_in_middle(table(spark, texts).limit(0)).count() == 0


def test_chunks_of_a_shared_passage_are_the_same_in_other_texts():
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    cut = lambda t: {t[a:b] for a, b in zip([0, *fill_middle.chunk_ends(t)], fill_middle.chunk_ends(t))}
    one, other = cut("start " + passage), cut("another beginning " + passage + " end")
    assert len(one & other) > 0.9 * len(one) and len(one) > 40


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(rows, ids, width):
    """Every id once, sequences without gaps, padding nowhere."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert piece and piece == ids[r.doc_id][r.start : r.start + len(piece)] and r.doc_tokens == len(ids[r.doc_id])
        documents[r.doc_id].append((r.start, len(piece)))
        sequences[r.sequence_id].append((r.offset, len(piece)))
    whole = lambda pieces: all(a + n == b for (a, n), (b, _) in zip([(0, 0), *sorted(pieces)], sorted(pieces)))
    assert all(map(whole, [*documents.values(), *sequences.values()]))
    assert {d: sum(n for _, n in p) for d, p in documents.items()} == {d: len(i) for d, i in ids.items()}
    sizes = [sum(n for _, n in p) for p in sequences.values()]
    assert all(s == width or s < width and s & (s - 1) == 0 for s in sizes)


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice(["one", "Two", "3", "fünf,"]) for _ in range(rng.randrange(1, 900))) for _ in range(300)]
    encoded = Tokenizer.from_file(tokenizer_file()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids = {i: e.ids + [2] for i, e in enumerate(encoded)}
    for width in (64, 4096):
        check_packing(packing.pack_documents(table(spark, texts), tokenizer_file(), 2, width=width).collect(), ids, width)
    assert packing.pack_documents(table(spark, texts).limit(0), tokenizer_file(), 2).count() == 0


def test_documents_stay_whole_where_levels_fit_together():
    packer, done = packing.Packer(100), []
    ids = lambda n: bytes(4 * n)
    for i in range(600):
        done.extend(packer.add(i, ids((30, 70, 50)[i % 3])))
    assert packer.open <= 3 and all(sum(len(p.ids) for p in s) == 400 for s in done)
    assert all(len(p.ids) == 4 * p.tokens for s in done for p in s)


def test_few_sequences_stay_open_whatever_the_lengths():
    packer = packing.Packer(100, most_open=20)
    count = 0
    for i in range(1_000):
        count += sum(1 for _ in packer.add(i, bytes(4 * 51)))
        assert packer.open <= 20
    assert (count + sum(1 for _ in packer.finish())) * 100 >= 51_000


def whitened(spark, vectors, components):
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x int")
    model = whitening.fit_whitening(df, components=components)
    return model, {r[0]: r[1] for r in whitening.whiten(df, model).select("vec_id", "whitened").collect()}


def test_whitening_equals_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(3_000, 24)) * np.linspace(1, 2, 24)).astype(np.float32)
    # A third of the rows repeat one vector, which the fit takes once.
    rows = [*good.tolist(), *[good[0].tolist()] * 1_500]
    odd = [None, [], [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [float("inf")] * 24, [1.0, 2.0]]
    model, got = whitened(spark, [*rows, *odd], 6)
    x = np.floor(64 * np.array(rows, np.float64)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov((distinct - mean).T, bias=True))
    want = (x - mean) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    have = np.array([got[i]["components"] for i in range(len(rows))])
    assert model.vectors == n and model.identity_error < 1e-9
    assert np.abs(have * np.sign((have * want).sum(axis=0)) - want).max() < 1e-7
    assert np.allclose(model.explained, values[::-1][:6] / values.sum(), rtol=1e-10)
    away = [int(s) for s in ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1)]
    assert [got[i]["deviation"] for i in range(len(rows))] == away
    assert all(got[len(rows) + i] is None or got[len(rows) + i]["components"] is None for i in range(len(odd)))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 5, [[]]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    model, got = whitened(spark, vectors, 3)
    assert model is None and all(v is None for v in got.values())


def test_directions_without_variance_are_left_out(spark):
    model, got = whitened(spark, [[float(i), 2.0 * i, 5.0, float(i % 2)] for i in range(40)], 4)
    assert model.directions.shape == (4, 2) and model.identity_error < 1e-9
    huge, _ = whitened(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]], 2)
    assert huge.vectors == 3 and np.isfinite(huge.variances).all()


def test_reports_have_one_digest_per_document(spark, tables_dir):
    examples, documents = jobs.middle_examples(spark, tables_dir), spark.read.parquet(f"{tables_dir}/documents.parquet")
    whole = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    assert examples.join(whole, "doc_id").where("restored_sha256 = sha").count() == documents.count()
    row = jobs.packed_documents(spark, tables_dir).where("start = 0").orderBy("length").first()
    text = documents.where(F.col("doc_id") == row.doc_id).first().text or ""
    ids = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids + [2]
    assert row.ids_crc32 == zlib.crc32(np.array(ids[: row.length], "<u4").tobytes())
    components = jobs.whitened_vectors(spark, tables_dir).where("vec_id = 1").collect()
    assert [r.component for r in components] == list(range(1, 17)) and len({r.deviation for r in components}) == 1
