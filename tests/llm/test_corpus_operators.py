"""Corpus operators against brute-force versions on small, made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from vecforge.llm import (
    components, decontamination, forest_search, html_text, jobs, language, near_duplicates, ngram_scores, pieces,
    sampling, secret_scan, toxicity, url_reputation, words,
)

#: NULL, empty, blank, letterless, repeated and very long texts.
ODD = [None, "", " \n", "12 34!", "same words here", "same words here", "Ünï çödé ✓ 日本", "long " * 30_000]


def odd_documents(spark, extra=()):
    rows = [(i, t, i, "x") for i, t in enumerate([*ODD, *extra])]
    # Columns that operators use inside must not clash with the table's own.
    return spark.createDataFrame(rows, "doc_id long, text string, n long, node string")


def test_words_hash_alike_wherever_they_stand():
    texts = pa.array(["Ab cd", None, "", "xab AB\tab"])
    (_, data, offsets), = words.text_slices(texts)
    found = words.split_words(data, offsets)
    assert [bytes(data[a:b]) for a, b in zip(found.start, found.end)] == [b"Ab", b"cd", b"xab", b"AB", b"ab"]
    assert found.hash[0] == found.hash[3] == found.hash[4] != found.hash[2]
    assert found.bounds.tolist() == [0, 2, 2, 2, 5]


def test_toxicity_ignores_which_group_is_named(spark):
    rng, plain = random.Random(1), "tree river stone cloud bread lamp window music garden paper".split()
    rows = []
    for i in range(400):
        toxic = i % 2
        # Insults in the sample mostly come with one group, which the classifier must not learn.
        group = ["women"] if (toxic and i % 4 == 1) else ["men"] if i % 8 == 0 else []
        rows.append((i, " ".join(rng.choices(plain, k=12) + group + (["idiot"] if toxic else [])), toxic))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    score = lambda *t: toxicity.scorer(model)(pa.array(t, pa.string())).to_pylist()
    insult, women, men, empty, null = score("you idiot", "the women in the garden", "the men in the garden", "", None)
    assert insult > 0.5 > max(women, men, empty) and empty == null and abs(women - men) < 0.15
    out = toxicity.score_toxicity(odd_documents(spark), model)
    assert out.count() == len(ODD) and out.where("toxicity not between 0 and 1 or toxicity is null").count() == 0
    assert toxicity.score_toxicity(odd_documents(spark).limit(0), model).count() == 0


def test_main_text_leaves_out_page_furniture(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/a>Home</a></nav><div class='cookie-notice'>We use cookies on this site</div>"
        "<article><h1>A &amp; B</h1><p>First   <b>bold</b> line<br>second<p>Short.</article><script>var a='</p>'</script>"
        "<section id='comments'><p>Nice article, thanks a lot for writing it</p></section><footer>&copy; site"
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>"), (5, "<<a b=\"")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(df).collect()}
    assert got == {1: "A & B\nFirst bold line\nsecond\nShort.", 2: "", 3: "", 4: "", 5: got[5]}


def test_unclosed_elements_keep_the_text_after_them():
    text = "one two three four five six seven eight nine ten " * 4
    body = f"<article><p>{text}</p><p>{text}</p></article>"
    starts = ["<head><title>x</title><body>", "<head><title>x</title>", "<HEAD><script>'<body>'</script></HEAD><body>"]
    starts += [f"<{t}>" for t in "button select svg object canvas".split()] + ["<button><button>a</button>", "<svg>a</svg><svg>"]
    hidden = [f"<{t}>" for t in "script style textarea title".split()]
    got = html_text.extractor()(pa.array([s + body for s in starts + hidden])).to_pylist()
    assert got == [f"{text.strip()}\n{text.strip()}"] * len(starts) + [""] * len(hidden)


def test_markup_around_the_whole_page_does_not_hide_the_article():
    text = "one two three four five six seven eight nine ten " * 4
    body = f"<div class=menu><a href=/>Home</a></div><p>{text}</p><p>{text}</p><footer>About us</footer>"
    pages = [f"{start}{body}" for start in ("<form>", '<div class="layout has-sidebar">', '<div class="post comments open">', "<p title=it's>", '<p class="a"">')]
    assert html_text.extractor()(pa.array(pages)).to_pylist() == [f"{text.strip()}\n{text.strip()}"] * len(pages)


def test_pieces_equal_the_library(spark):
    with open(jobs.piece_model(), "rb") as f:
        proto = f.read()
    model, rng = sentencepiece.SentencePieceProcessor(model_proto=proto), random.Random(3)
    letters = ["a b  ▁▁the in", " ab\n\t12é日😀\x00ing", "aaaaab bbb", "═══──  ==>  \n\n"]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [t or "" for t in ODD] + ["x" * 20_000]
    ids = pieces.encoder(proto)(pa.array(texts))
    assert ids.to_pylist() == model.encode(texts, add_eos=True)
    assert pieces.decoder(proto)(ids).to_pylist() == [model.decode(i) for i in ids.to_pylist()]
    out = pieces.decode_pieces(pieces.encode_pieces(odd_documents(spark), jobs.piece_model()), jobs.piece_model())
    assert out.where("decoded != coalesce(text, '')").count() == 0
    both = pieces.round_trip(odd_documents(spark), jobs.piece_model()).select("doc_id", "round_trip.*")
    assert sorted(both.collect()) == sorted(out.select("doc_id", "pieces", "decoded").collect())


def test_pieces_are_the_same_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    with open(jobs.piece_model(), "rb") as f:
        proto = f.read()
    encoder, model = pieces.PrefixEncoder(proto), sentencepiece.SentencePieceProcessor(model_proto=proto)
    text = "one two three one four five one six two seven one"
    for _ in range(3):
        assert np.frombuffer(encoder.encode(text), dtype=np.int32).tolist() == model.encode(text)
        assert len(encoder.words) <= 3 and len(encoder.words.older) <= 3


def test_url_rules_and_reputation(spark):
    urls = [
        "http://A.Example.NET/en/1", "http://example.net/de/1", "https://x.example.com/de/", "http://notexample.com/de/", "no url", None,
        "http://q.org?x=/fr/", "http://net/", "http://b.org/fr/a#b",
    ]
    urls += [f"http://bad.example.com/de/{i}" for i in range(60)] + ["http://bad.example.com/other"]
    judged = url_reputation.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    got = {r.page_id: r.judged for r in judged.collect()}
    assert len(got) == len(urls)
    assert [got[i].rule for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", None, None, None, None, "net/", "org/fr/"]
    assert (got[0].host, got[0].path, got[5].host, got[6].path, got[8].path) == ("a.example.net", "/en/1", "", "", "/fr/a")
    assert got[0].verdict == got[3].verdict == "allow" and got[1].verdict == got[len(urls) - 1].verdict == "block"


def test_host_shares_equal_a_plain_computation(spark):
    rng = random.Random(5)
    hosts = [f"h{i}.{d}" for i in range(4) for d in ("a.com", "b.com", "c.co.uk", "d.co.uk", "e.org")] + ["e.org", "localhost", ""]
    rows = [(h, rng.choice([None, int(rng.random() < (0.9 if "a.com" in h or "d.co" in h else 0.1))])) for h in hosts for _ in range(rng.randint(1, 60))]
    cut = lambda h, n: ".".join(h.split(".")[-n:])
    double = lambda h: h.endswith("co.uk")
    above = {h: cut(h, 2 + double(h)) + "/" for h in hosts}
    above |= {d: cut(d[:-1], 1 + double(d[:-1])) + "//" for d in set(above.values())}
    outcomes = {h: [b for x, b in rows if x == h and b is not None] for h in hosts}
    for level in ("/", "//"):
        for g in {a for a in above.values() if a.strip("/") + level == a}:
            outcomes[g] = [sum(o) / len(o) for x, o in list(outcomes.items()) if above.get(x) == g and o]
    groups = {n: [g for g in outcomes if g.count("/") == n] for n in (2, 1, 0)}
    votes = [v for g in groups[2] for v in outcomes[g]]
    share, size = {None: sum(votes) / len(votes)}, {}
    for members in groups.values():
        k, n = {g: sum(outcomes[g]) for g in members}, {g: len(outcomes[g]) for g in members}
        prior = {g: share[above.get(g)] for g in members}
        noise = {g: p * (1 - p) for g, p in prior.items()}
        room = sum(n[g] * (n[g] - 1) * noise[g] for g in members)
        alike = min(max(sum((k[g] - n[g] * prior[g]) ** 2 - n[g] * noise[g] for g in members) / room, 0.05), 0.95)
        size |= {g: n[g] + 1 / alike - 1 for g in members}
        share |= {g: (k[g] + (1 / alike - 1) * prior[g]) / size[g] for g in members}
    share = {h: share[h] for h in hosts}
    got = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, blocked int")).collect()}
    assert {h: r.share for h, r in got.items()} == pytest.approx(share)
    assert {h: r.bound for h, r in got.items()} == pytest.approx({h: p - 1.645 * (p * (1 - p) / (size[h] + 1)) ** 0.5 for h, p in share.items()})


def test_forest_finds_nearest_vectors_and_all_copies(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(3000, 16))] + [[1.0] * 16] * 50
    rows = list(enumerate(vectors)) + [(4000, None), (4001, [0.0] * 16), (4002, [math.nan] * 16), (4003, [None] * 16), (4004, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in forest_search.nearest_neighbors(df, k=5, queries="id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    matrix, right = np.array(vectors), 0
    for q, found in got.items():
        score = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(len(score)), -score)) if i != q][:5]
        right += len(set(best) & set(found))
    assert len(got) == 61 and right >= 0.9 * 5 * len(got)
    assert got[3000] == [3001, 3002, 3003, 3004, 3005]
    assert forest_search.nearest_neighbors(df.where("vec_id >= 4000")).count() == 0


def test_benchmark_windows_match_a_plain_search(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("ab cd ef gh é1 x".split())
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([3, 5, 8, 20, 5])] + [(9, None), (10, "..."), (0, "Q r")]
    texts = [" ".join(word().upper() if rng.random() < 0.3 else word() for _ in range(rng.randint(0, 60))) for _ in range(80)] + ["q, R!"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = odd_documents(spark, texts)
    marked = decontamination.mark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"), window=5)
    for r in marked.collect():
        line, hit, owners = split(r.text), set(), set()
        for i, t in items:
            w = split(t)
            for k in range(max(1, len(w) - 4) if w else 0):
                part = w[k : k + 5]
                for at in range(len(line) - len(part) + 1):
                    if line[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        owners.add(str(i))
        assert (r.overlap.n_words, r.overlap.n_hit, r.overlap.items) == (len(line), len(hit), sorted(owners)), r.text
        assert sum(len(split(r.text[s.start : s.end])) for s in r.overlap.spans) == len(hit)


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = sampling.fold("doc_id", 4) == 2
    net = language.fit_language(docs.where(~held_out))
    found = language.identify_language(docs.where(held_out), net)
    assert found.select(F.avg((F.col("lang") == F.col("language.lang")).cast("int"))).first()[0] > 0.95
    odd = [r.language.lang for r in language.identify_language(odd_documents(spark), net).orderBy("doc_id").collect()]
    assert odd[:4] == ["und"] * 4 and "und" not in odd[4:]


def test_secrets_match_plain_patterns_and_random_strings(spark):
    # All credentials here are made up for the test.
    key = "Zk9+Qw3xLr7Tb2/Vn8Hs5Yd1Gf6Jc4PmAe0Ui"
    texts = [
        'é token = "abc123def", PASSWD:short passwd: longer1', "AKIA" + "A1" * 8 + " AKIA12", "deadbeef" * 4 + " " + "ab" * 11,
        f"see {key} there", "token=token:abcdefg", "an-ordinary-but-rather-long-name-2024 zzzzzzzzzzzzzzzzzzzzzzzzzzzz1",
    ]
    found = secret_scan.find_secrets(odd_documents(spark, texts)).withColumn("spans", secret_scan.spans_text(F.col("secrets")))
    got = [r.spans for r in found.orderBy("doc_id").collect()]
    assert got[: len(ODD)] == [""] * len(ODD)
    assert got[len(ODD) :] == ["assign:2:20,assign:36:51", "access:0:20", "hex:0:32", f"random:4:{4 + len(key)}", "", ""]
    clean = [r.text for r in secret_scan.redact_secrets(found).orderBy("doc_id").collect()]
    assert clean[0] is None and clean[len(ODD) + 3] == "see [REDACTED] there" and clean[len(ODD) - 1] == ODD[-1]


def test_random_keys_are_found_in_every_alphabet_and_length(spark):
    # All keys here are made up for the test.
    rng, rows = random.Random(12), []
    kinds = [("0123456789ABCDEF", n) for n in (32, 40, 64, 128)] + [(secret_scan.BASE64, n) for n in (40, 342, 1600)]
    for k, (letters, n) in enumerate(kinds):
        rows += [(k, n, f"see {''.join(rng.choices(letters, k=n))} there") for _ in range(50)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "kind int, n int, text string"))
    whole = F.col("spans") == F.concat(F.lit("random:4:"), F.col("n") + 4)
    shares = found.withColumn("spans", secret_scan.spans_text(F.col("secrets"))).groupBy("kind").agg(F.avg(whole.cast("int")).alias("share"))
    shares = {r.kind: r.share for r in shares.collect()}
    assert min(shares.values()) >= 0.8, shares
    words = [("1234567890123456789012E5",), ("2024010112000000000000A",), ("an-ordinary-but-rather-long-name-2024",), ("version1234567890numbers",)]
    plain = secret_scan.find_secrets(spark.createDataFrame(words, "text string"))
    assert plain.where(F.size("secrets") > 0).count() == 0


def test_paths_and_class_names_are_no_secrets(spark):
    # All names and keys here are made up for the test.
    rng, words = random.Random(7), """docs guide install spark server record writer factory abstract stream client config user image batch index table
        remote cache query node test data model report update access handler service manager builder default schema format release archive""".split()
    name = lambda n, join, change=str: join.join(change(rng.choice(words)) for _ in range(n))
    kinds = {
        "path": lambda: f"{name(2, '/')}/{rng.randint(2000, 2030)}/{rng.randint(1, 12)}/{name(2, '-')}-v{rng.randint(1, 9)}",
        "class": lambda: f"{name(rng.randint(3, 5), '', str.title)}{rng.randint(1, 99)}",
        "snake": lambda: f"{name(4, '_')}_{rng.randint(1, 999)}",
        "key": lambda: "".join(rng.choices(secret_scan.BASE64[:62], k=32)),
    }
    rows = [(kind, f"see {make()} there") for kind, make in kinds.items() for _ in range(1500)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "kind string, text string"))
    shares = {r.kind: r.share for r in found.groupBy("kind").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert shares.pop("key") >= 0.95 and max(shares.values()) < 0.01, shares


def test_near_duplicate_groups_match_all_pairs(spark):
    rng, texts = random.Random(6), []
    for _ in range(6):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([9, 40, 120]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(odd_documents(spark, texts)).collect()}
    sets = {}
    for i, t in enumerate([*ODD, *texts]):
        line = (t or "").lower().split()
        sets[i] = {tuple(line[k : k + 3]) for k in range(max(1, len(line) - 2))} if line else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: r.component_id for i, r in rows.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in rows.items())


def test_documents_without_a_language_get_the_one_found(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 3 != 0, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, hidden, "")
    assert kept.columns == docs.columns and kept.where("lang is null").count() == 0
    told = kept.select("doc_id", F.col("lang").alias("told")).join(docs, "doc_id").where("doc_id % 3 = 0 and lang is not null")
    assert told.select(F.avg((F.col("told") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_corpus_drops_copies_that_share_four_fifths_of_five_word_runs(spark):
    line = lambda name, n: [f"{name}{i}" for i in range(n)]
    edited = line("b", 1000)
    for i in range(20, 1000, 40):
        edited[i] = f"new{i}"
    texts = [line("a", 100), line("a", 100) + line("more", 20), line("b", 1000), edited]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    for threshold in (0.5, 0.8, 0.85, 0.95):
        width = near_duplicates.band_width(threshold)
        assert (1 - threshold**width) ** (near_duplicates.REGISTERS // width) < 1e-6


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def stored(n):
    """The middle of the counts with as many binary digits as ``n``."""
    return 0.75 * 2 ** n.bit_length() - 0.5 if n else 0


@pytest.mark.parametrize("frequent, common, part", [(1 << 16, 1 << 16, 1 << 21), (40, 1, 100), (1 << 16, 1, 300), (40, 300, 1 << 21)])
def test_text_scores_equal_a_plain_computation(spark, monkeypatch, frequent, common, part):
    monkeypatch.setattr(ngram_scores, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(ngram_scores, "COMMON_PAIRS", common)
    monkeypatch.setattr(ngram_scores, "PART_TOKENS", part)
    rng = random.Random(9)
    texts = [" ".join(f"{rng.choice('wW')}{int(rng.expovariate(0.05))}" for _ in range(40)) for _ in range(60)] + ["unseen w1 unseen"] * 3
    docs = odd_documents(spark, texts)
    model = ngram_scores.fit_ngrams(docs.where("doc_id % 10 != 0 and text not like 'unseen%'"))
    rows = {r.doc_id: r.lm for r in ngram_scores.score_texts(docs, model).collect()}
    lines = {i: [None, *(t or "").lower().split(), None] for i, t in enumerate([*ODD, *texts])}
    trained = [line for i, line in lines.items() if i % 10 and "unseen" not in line]
    count = Counter(w for line in trained for w in line[1:])
    pairs = Counter(p for line in trained for p in zip(line, line[1:]))
    after = Counter()
    for (a, _), n in pairs.items():
        after[a] += stored(n)
    alone = lambda w: (count[w] + 0.1) / (sum(count.values()) + 0.1 * (len(count) + 1))
    chance = lambda a, b: 0.5 * stored(pairs[a, b]) / after[a] + 0.5 * alone(b) if after[a] else alone(b)
    for a in [*count, "unseen"]:
        assert sum(chance(a, b) for b in [*count, "unseen"]) == pytest.approx(1)
    assert (model.tokens, model.vocabulary, len(rows)) == (sum(count.values()), len(count), len(lines))
    exact = 0
    for i, line in lines.items():
        assert (rows[i].n_tokens, rows[i].n_known) == (len(line) - 1, sum(w in count for w in line[1:]))
        assert rows[i].base_score == pytest.approx(sum(math.log10(alone(w)) for w in line[1:]), rel=1e-9)
        score = sum(math.log10(chance(a, b)) for a, b in zip(line, line[1:]))
        # A pair can be read a level too high by chance, which makes a text likelier.
        assert rows[i].score >= score - 1e-6
        exact += rows[i].score == pytest.approx(score, rel=1e-6)
    assert exact >= len(lines) - 4


def test_word_pairs_help_on_texts_not_seen(spark):
    rng = random.Random(8)
    texts = [" ".join(x for _ in range(30) for x in rng.choice([("red", "Fox"), ("blue", "sky"), (f"r{rng.randint(0, 99)}",)])) for _ in range(60)]
    docs = odd_documents(spark, texts)
    model = ngram_scores.fit_ngrams(docs.where("doc_id % 10 != 0"))
    held_out = ngram_scores.score_texts(docs.where(f"doc_id % 10 = 0 and doc_id >= {len(ODD)}"), model)
    assert held_out.where("lm.score > lm.base_score").count() == held_out.count() > 4
    empty = ngram_scores.fit_ngrams(docs.limit(0))
    assert ngram_scores.score_texts(docs, empty).where("lm.score is null").count() == 0
    assert ngram_scores.score_texts(docs.limit(0), model).count() == 0
