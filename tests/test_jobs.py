"""Jobs over the sf0.01 tables checked against brute-force Python."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import vecforge.plans as plans_package
from vecforge.functions.encoders import HashingEncoder
from vecforge.plans import dead_letter_jobs, load_jobs, report_jobs, text_jobs
from vecforge.plans import vectorize as VZ
from vecforge.plans.incremental import merge_source
from vecforge.session import new_work_dir
from vecforge.sinks.keyed import create_keyed_table, read_keyed
from vecforge.sinks.tables import SameTableError
from vecforge.sources.tables import read_table

SQL_DIR = Path(plans_package.__file__).parent / "sql"


def pdf(spark, tables_dir, name):
    return read_table(spark, tables_dir, name).toPandas()


def valid_vec(v, dim=768):
    if v is None:
        return False
    a = np.asarray(v, dtype=np.float64)
    return len(a) == dim and np.all(np.isfinite(a)) and np.any(a != 0)


def brute_top_k(ids, mat, qids, qmat, k, exclude_self):
    m = mat / np.linalg.norm(mat, axis=1)[:, None]
    q = qmat / np.linalg.norm(qmat, axis=1)[:, None]
    out = {}
    for i, qid in enumerate(qids):
        sims = m @ q[i]
        cands = [(-s, int(j)) for s, j in zip(sims, ids) if not (exclude_self and j == qid)]
        out[int(qid)] = [j for _, j in sorted(cands)[:k]]
    return out


def current(spark, tables_dir):
    src = pdf(spark, tables_dir, "source_records")
    return src.sort_values("updated_at").groupby("record_id").tail(1)


def test_vectorize_table_accounts_for_every_row(spark, tables_dir):
    runs = []
    for read_b, write_b in [(10_000, 10_000), (37, 101)]:
        result = load_jobs._run_profile_load(
            spark, tables_dir, read_batch_size=read_b, write_batch_size=write_b, job_name=f"acct-{read_b}"
        )
        dest = VZ.destination_frame(spark, result)
        letters = VZ.dead_letter_frame(spark, result.error_folder)
        n_src = read_table(spark, tables_dir, "source_records").count()
        assert result.source_rows == n_src
        assert dest.count() == result.loaded_rows
        assert letters.count() == result.rejected_rows
        assert result.loaded_rows + result.rejected_rows == n_src
        assert dest.select("record_id").distinct().count() == dest.count()
        runs.append(sorted(tuple(r) for r in dest.select("record_id", "col1_embedding_vector").collect()))
    assert runs[0] == runs[1]


def test_texts_too_long_for_the_encoder_become_dead_letters(spark, tables_dir):
    source = pdf(spark, tables_dir, "source_records")
    ok = source[source.col2.notna() & (source.col2.str.len() <= 64)]
    fits = ok.col1.isna() | (ok.col1.fillna("").str.split(r"[ \t\r\n]+", regex=True).map(lambda w: sum(map(bool, w))) <= 512)
    assert not fits.all()
    got = load_jobs.encoder_failure_dead_letters(spark, tables_dir).select("record_id").collect()
    assert sorted(r.record_id for r in got) == sorted(set(ok[fits].record_id))


def test_vectorize_refuses_source_as_destination(spark, tables_dir):
    with pytest.raises(SameTableError):
        VZ.vectorize_table(
            spark, "profile_vectors", "profile", new_work_dir(spark, "e"), "j", 10, 10,
            rules=load_jobs.profile_rules(spark, tables_dir), location_root=new_work_dir(spark, "t"),
        )


def test_stream_source_equals_batch(spark, tables_dir):
    from vecforge.streaming import source as SRC

    src = read_table(spark, tables_dir, "source_records")
    spec = load_jobs.profile_rules(spark, tables_dir)
    folder = new_work_dir(spark, "files")
    # Two files written in turn: the second half by record order arrives later.
    ordered = src.withColumn("__h", F.col("record_id") >= F.lit(src.approxQuantile("record_id", [0.5], 0)[0]))
    ordered.filter(~F.col("__h")).drop("__h").write.parquet(folder)
    log, dead, ckpt = (new_work_dir(spark, n) for n in ("log", "dead", "ckpt"))
    SRC.start_source_stream(spark, folder, src.schema, spec, log, dead, ckpt)
    ordered.filter(F.col("__h")).drop("__h").write.mode("append").parquet(folder)
    SRC.start_source_stream(spark, folder, src.schema, spec, log, dead, ckpt)
    streamed = SRC.destination(spark, log)
    batch = load_jobs.vectorize_table(spark, tables_dir)
    cols = ["record_id", "updated_at", "ingested_at", "col1", "col2", "col1_embedding_vector"]
    a = sorted(map(tuple, streamed.select(*cols).collect()))
    b = sorted(map(tuple, batch.select(*cols).collect()))
    assert a == b
    assert spark.read.json(f"{dead}/*/*").count() == src.count() - len(a)


def parse_literal(t, dim=768):
    if t is None:
        return None, True
    s = t.strip(" \t\r\n")
    if not (s.startswith("[") and s.endswith("]")) or "[" in s[1:-1] or "]" in s[1:-1]:
        return None, False
    parts = s[1:-1].split(",")
    num = re.compile(r"[ \t\r\n]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\r\n]*")
    if len(parts) != dim or not all(num.fullmatch(p) for p in parts):
        return None, False
    vals = np.asarray([float(p) for p in parts], dtype=np.float64).astype(np.float32)
    if not np.all(np.isfinite(vals)):
        return None, False
    return vals, True


def test_text_to_vectors_brute_force(spark, tables_dir):
    ex = pdf(spark, tables_dir, "vector_exports")
    got = {r.export_id: (r.vector, r.valid) for r in text_jobs.text_to_vectors(spark, tables_dir).collect()}
    for eid, t in zip(ex.export_id, ex.vector_text):
        want_v, want_ok = parse_literal(t)
        v, ok = got[eid]
        assert ok == want_ok, t[:80] if t else t
        if want_v is None:
            assert v is None
        else:
            assert np.array_equal(np.asarray(v, dtype=np.float32), want_v)


def strict_json(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    return json.loads(text, object_pairs_hook=pairs)


def test_read_error_files_and_summary(spark, tables_dir):
    files = pdf(spark, tables_dir, "error_files")
    want_rows, want_sum = [], {}
    for path, job, written, body in zip(files.path, files.job_name, files.written_at, files.body):
        try:
            doc = strict_json(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("records"), list):
            continue
        msg = doc.get("error_message")
        s = want_sum.setdefault((job, msg), [0, 0, set()])
        s[0] += 1
        s[1] += len(doc["records"])
        for i, rec in enumerate(doc["records"]):
            rid = rec.get("record_id") if isinstance(rec, dict) else None
            want_rows.append((path, i, None if rid is None else int(rid)))
            if rid is not None:
                s[2].add(int(rid))
    got = sorted((r.path, r.item_index, r.record_id) for r in dead_letter_jobs.read_error_files(spark, tables_dir).collect())
    assert got == sorted(want_rows)
    summ = {(r.job_name, r.error_message): (r.files, r.records, r.distinct_records)
            for r in dead_letter_jobs.reject_summary(spark, tables_dir).collect()}
    assert summ == {k: (v[0], v[1], len(v[2])) for k, v in want_sum.items()}


def test_payload_key_inventory(spark, tables_dir):
    src = pdf(spark, tables_dir, "source_records")
    want = {}
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    for p in src.payload:
        if p is None:
            continue
        try:
            doc = strict_json(p)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for k, v in doc.items():
            w = want.setdefault(k, [0, 0, set()])
            w[0] += 1
            w[1] += v is None
            w[2].add(names[type(v)])
    got = {r.key_name: (r.rows_with_key, r.null_values, list(r.value_types))
           for r in report_jobs.payload_key_inventory(spark, tables_dir).collect()}
    assert got == {k: (a, b, sorted(c)) for k, (a, b, c) in want.items()}


def test_approximations_within_bounds(spark, tables_dir):
    exact = {r.column_name: r.distinct_inputs for r in report_jobs.encoder_input_count(spark, tables_dir).collect()}
    for r in report_jobs.approx_distinct_texts(spark, tables_dir).collect():
        e = exact[r.column_name]
        assert abs(r.approx_distinct - e) <= (2 if e < 40 else 0.05 * e)
    src = pdf(spark, tables_dir, "source_records")
    for r in report_jobs.text_length_quantiles(spark, tables_dir).collect():
        vals = src[r.column_name]
        lens = np.sort(vals[~(vals.isna() | vals.isin(["", "None"]))].str.len().to_numpy())
        n = len(lens)
        assert r.max_chars == lens[-1]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(q * n))
            positions = np.nonzero(lens == got)[0] + 1
            assert positions.size and np.min(np.abs(positions - target)) <= 0.01 * n + 1


def test_incremental_vectorize(spark, tables_dir):
    enc = HashingEncoder().load()
    cur = current(spark, tables_dir)
    cur = cur[cur.col2.notna() & (cur.col2.str.len() <= 64)]
    stored = pdf(spark, tables_dir, "stored_vectors").set_index("record_id")
    got = {r.record_id: r for r in load_jobs.incremental_vectorize(spark, tables_dir).collect()}
    assert set(got) == set(cur.record_id)

    def absent(t):
        return t is None or t in ("", "None")

    for rid, c1, c2 in zip(cur.record_id, cur.col1, cur.col2):
        r = got[rid]
        c1 = None if pd.isna(c1) else c1
        keep = False
        if rid in stored.index:
            s = stored.loc[rid]
            s1 = None if pd.isna(s.col1) else s.col1
            s2 = None if pd.isna(s.col2) else s.col2

            def ok(t, v):
                return (v is None) if absent(t) else (v is not None and len(v) == 768 and np.all(np.isfinite(v)))

            keep = s1 == c1 and s2 == c2 and ok(c1, s.col1_embedding_vector) and ok(c2, s.col2_embedding_vector)
        assert r.reembedded == (not keep), rid
        if not keep:
            want1 = None if absent(c1) else enc([c1])[0]
            if want1 is None:
                assert r.col1_embedding_vector is None
            else:
                assert np.array_equal(np.asarray(r.col1_embedding_vector, dtype=np.float32), want1)


def test_a_second_merge_updates_the_same_table(spark, tables_dir):
    name, rules = "merged_vectors", load_jobs.profile_rules(spark, tables_dir)
    source = read_table(spark, tables_dir, "source_records").where("length(col2) <= 64")
    ids = [r.record_id for r in source.select("record_id").distinct().orderBy("record_id").limit(2).collect()]
    stored = read_table(spark, tables_dir, "stored_vectors").drop("model_name", "embedded_at")
    create_keyed_table(spark, name, stored, "record_id", new_work_dir(spark, "tables"))

    def merge(rows):
        keys = merge_source(spark, rows, name, rules, new_work_dir(spark, "errors"))
        return [k.record_id for k in keys.collect()], {r.record_id: r for r in read_keyed(spark, name).collect()}

    _, before = merge(source)
    edited = F.when(F.col("record_id") == ids[0], F.lit("a new text")).otherwise(F.col("col1"))
    files = lambda: {r[0] for r in spark.table(name).select("_metadata.file_path").distinct().collect()}
    old = files()
    sent, after = merge(source.where(F.col("record_id") != ids[1]).withColumn("col1", edited))
    assert set(before) - set(after) == {ids[1]} and set(after) <= set(before)
    assert sent == [ids[0]]
    # Only the partitions of the two changed records have new files.
    assert len(files() - old) <= 2 and len(old & files()) >= len(old) - 2
    assert all(after[k].col1_embedding_vector == before[k].col1_embedding_vector for k in after if k != ids[0])
    assert merge(source.where(F.col("record_id") != ids[1]).withColumn("col1", edited))[0] == []


def test_replay_dead_letters(spark, tables_dir):
    enc = HashingEncoder().load()
    files = pdf(spark, tables_dir, "error_files")
    best = {}
    for path, written, body in zip(files.path, files.written_at, files.body):
        try:
            doc = strict_json(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("records"), list):
            continue
        for i, rec in enumerate(doc["records"]):
            if not isinstance(rec, dict) or rec.get("record_id") is None:
                continue
            rid = int(rec["record_id"])
            order = (written, path, -i)
            if rid not in best or order > best[rid][0]:
                best[rid] = (order, rec)
    got = {r.record_id: r for r in dead_letter_jobs.replay_dead_letters(spark, tables_dir).collect()}
    assert set(got) == set(best)

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    for rid, (_, rec) in best.items():
        r = got[rid]
        c1, c2 = text(rec.get("col1")), text(rec.get("col2"))
        assert (r.col1, r.col2) == (c1, c2)
        reason = "not_null:col2" if c2 is None else ("too_long:col2" if len(c2) > 64 else None)
        assert r.reason == reason and r.status == ("loadable" if reason is None else "refused")
        if reason is None and c1 is not None and c1 not in ("", "None"):
            assert np.array_equal(np.asarray(r.col1_embedding_vector, dtype=np.float32), enc([c1])[0])
        if reason is not None:
            assert r.col1_embedding_vector is None and r.col2_embedding_vector is None


def test_vectorize_record_batches(spark, tables_dir):
    enc = HashingEncoder().load()
    rb = pdf(spark, tables_dir, "record_batches").sort_values(["emitted_at", "batch_id"])
    seen, want, refused = set(), {}, 0
    for recs in rb.records:
        if recs is None:
            continue
        for item in recs:
            if item is None:
                continue
            rid, c1, c2 = item["record_id"], item["col1"], item["col2"]
            if c2 is None or len(c2) > 64:
                refused += 1
                continue
            if rid is not None and rid in seen:
                refused += 1
                continue
            if rid is not None:
                seen.add(rid)
            want.setdefault(rid, []).append((c1, c2))
    got = load_jobs.vectorize_record_batches(spark, tables_dir).collect()
    assert len(got) == sum(len(v) for v in want.values())
    for r in got:
        if r.record_id is None:
            continue
        (c1, c2), = want[r.record_id]
        assert (r.col1, r.col2) == (c1, c2)
        if c2 not in ("", "None"):
            assert np.array_equal(np.asarray(r.col2_embedding_vector, dtype=np.float32), enc([c2 or " "])[0])


def test_vector_norm_profile(spark, tables_dir):
    sv = pdf(spark, tables_dir, "stored_vectors")
    got = {r.column_name: r for r in report_jobs.vector_norm_profile(spark, tables_dir).collect()}
    for c in ("col1", "col2"):
        vecs = [np.asarray(v, dtype=np.float64) for v in sv[f"{c}_embedding_vector"] if v is not None]
        fin = [v for v in vecs if np.all(np.isfinite(v))]
        norms = np.array([np.linalg.norm(v) for v in fin])
        r = got[c]
        assert r.vectors == len(vecs) and r.non_finite == len(vecs) - len(fin)
        assert np.isclose(r.min_norm, norms.min()) and np.isclose(r.max_norm, norms.max())
        assert np.isclose(r.mean_norm, norms.mean())
        assert r.not_unit == int(np.sum(np.abs(norms - 1) > 1e-3))
        assert np.isclose(r.mean_nonzero, np.mean([np.count_nonzero(v) for v in fin]))


def test_dead_letter_trend(spark, tables_dir):
    files = pdf(spark, tables_dir, "error_files")
    want = {}
    for path, job, written, body in zip(files.path, files.job_name, files.written_at, files.body):
        try:
            doc = strict_json(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("records"), list) or not doc["records"]:
            continue
        k = (job, doc.get("error_message"), written.date())
        w = want.setdefault(k, [0, set()])
        w[0] += len(doc["records"])
        w[1].add(path)
    got = {(r.job_name, r.error_message, r.day): (r.records, r.files)
           for r in dead_letter_jobs.dead_letter_trend(spark, tables_dir).collect()}
    assert got == {k: (a, len(b)) for k, (a, b) in want.items()}


def test_normalize_json_against_python(spark, tables_dir):
    src = pdf(spark, tables_dir, "source_records")
    # No shuffle: rows come back in file order, like the pandas read.
    got = text_jobs.normalize_json(spark, tables_dir).collect()
    assert len(got) == len(src)
    strings = re.compile(r'"(?:[^"\\]|\\.)*"')

    def sorted_keys(pairs):
        keys = [k for k, _ in pairs]
        assert keys == sorted(keys)
        return dict(pairs)

    for p, r in zip(src.payload, got):
        if p is None:
            assert (r.payload_json, r.payload_valid) == (None, None)
            continue
        try:
            obj = strict_json(p)
        except ValueError:
            assert (r.payload_json, r.payload_valid) == (None, False), p[:60]
            continue
        assert r.payload_valid is True
        assert json.loads(r.payload_json, object_pairs_hook=sorted_keys) == obj
        assert not re.search(r"\s", strings.sub("", r.payload_json))


def test_vector_literals_round_trip_on_stored_vectors(spark, tables_dir):
    texts = {r.record_id: r for r in text_jobs.vectors_to_text(spark, tables_dir).collect()}
    sv = pdf(spark, tables_dir, "stored_vectors")
    for rid, v in zip(sv.record_id, sv.col1_embedding_vector):
        t = texts[rid].col1_vector_text
        if v is None:
            assert t is None
            continue
        parts = t[1:-1].split(", ")
        assert len(parts) == len(v)
        back = np.asarray([float(x) for x in parts], dtype=np.float64).astype(np.float32)
        a = np.asarray(v, dtype=np.float32)
        assert np.array_equal(np.isnan(back), np.isnan(a))
        assert np.array_equal(back[~np.isnan(a)], a[~np.isnan(a)])


def test_import_and_export_vectors(spark, tables_dir):
    ex = pdf(spark, tables_dir, "vector_exports")
    got = {r.export_id: r for r in load_jobs.import_vector_exports(spark, tables_dir).collect()}
    assert set(got) == set(ex.export_id)
    for eid, t in zip(ex.export_id, ex.vector_text):
        vec, ok = parse_literal(t)
        r = got[eid]
        assert r.status == ("null" if t is None else ("loaded" if ok else "rejected"))
        if r.status == "loaded":
            assert np.array_equal(np.asarray(r.vector, dtype=np.float32), vec)
        else:
            assert r.vector is None
    sv = pdf(spark, tables_dir, "stored_vectors").set_index("record_id")

    def ok(v):
        return v is None or (len(v) == 768 and np.all(np.isfinite(np.asarray(v, dtype=np.float64))))

    want = {rid for rid, r in sv.iterrows() if ok(r.col1_embedding_vector) and ok(r.col2_embedding_vector)}
    out = {r.record_id: r for r in load_jobs.export_destination_text(spark, tables_dir).collect()}
    assert set(out) == want
    for rid in want:
        t = out[rid].col1_vector_text
        v = sv.loc[rid].col1_embedding_vector
        if v is None:
            assert t is None
        else:
            back = np.asarray([float(x) for x in t[1:-1].split(", ")], dtype=np.float64).astype(np.float32)
            assert np.array_equal(back, np.asarray(v, dtype=np.float32))


@pytest.mark.parametrize("bucket_seconds", [86_400, 3_600, 600])
def test_late_changes_do_not_depend_on_bucket_width(spark, bucket_seconds):
    import os

    import duckdb

    from tests.compare import assert_same, duck_rows, spark_rows
    from vecforge.operators.versions import late_changes

    # sf0.1 is the smallest scale whose feed has changes overtaken by newer ones.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    path = os.path.join(folder, "source_changes.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW source_changes AS SELECT * FROM read_parquet('{path}')")
    sql = (SQL_DIR / "late_changes.sql").read_text()
    got = spark_rows(late_changes(spark.read.parquet(path), bucket_seconds=bucket_seconds))
    assert sum(got.values()) > 0
    assert_same(got, duck_rows(con, sql))
