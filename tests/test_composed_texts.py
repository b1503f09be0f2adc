"""Texts put together from versions, joined tables and JSON documents, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np

from vecforge.functions.encoders import HashingEncoder
from vecforge.functions.json import text_values
from vecforge.operators.history import add_periods, record_events
from vecforge.plans import composed_jobs


def same_vector(vector, text):
    return np.array_equal(np.asarray(vector, np.float32), HashingEncoder().load()([text])[0])


def test_history_of_made_up_events(spark):
    at = lambda day: datetime(2025, 1, day)
    source = spark.createDataFrame([(1, at(1), "a", "x"), (1, at(1), "a", "x"), (1, at(5), "e", None), (2, at(1), "s", "s")], "record_id long, updated_at timestamp_ntz, col1 string, col2 string")
    changes = spark.createDataFrame([
        (10, 1, "update", "b", None, at(3), at(9)), (11, 1, " DELETE", None, None, at(4), at(4)), (12, 1, "insert", None, "n", at(7), at(7)),
        (12, 1, "insert", None, "n", at(7), at(8)), (13, 2, "update", "t", "t", at(1), at(2)), (14, 2, "update", "u", "u", at(1), at(2)),
    ], "change_id long, record_id long, op string, col1 string, col2 string, changed_at timestamp_ntz, arrived_at timestamp_ntz")
    got = add_periods(record_events(source, changes)).where("not ended").orderBy("record_id", "valid_from")
    assert [tuple(r) for r in got.select("record_id", "valid_from", "valid_to", "col1", "col2").collect()] == [
        (1, at(1), at(3), "a", "x"), (1, at(3), at(4), "b", None), (1, at(5), at(7), "e", None), (1, at(7), None, None, "n"), (2, at(1), None, "u", "u"),
    ]


def test_history_table_equals_a_plain_computation(spark, tables_dir):
    source, changes = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("source_records", "source_changes"))
    events, seen = defaultdict(dict), set()
    for r in source.collect():
        events[r.record_id][r.updated_at] = (-1, "", r.col1, r.col2)
    for r in changes.orderBy("arrived_at").collect():
        if r.change_id not in seen:
            seen.add(r.change_id)
            events[r.record_id][r.changed_at] = max(events[r.record_id].get(r.changed_at, (-1,)), (r.change_id, r.op.strip().lower(), r.col1, r.col2), key=lambda e: e[0])
    want = {}
    for key, moments in events.items():
        line = sorted(moments)
        for start, end in zip(line, [*line[1:], None]):
            if moments[start][1] != "delete":
                want[key, start] = (end, *moments[start][2:])
    for _ in range(2):
        table = composed_jobs.vectorize_history(spark, tables_dir)
        assert {(r.record_id, r.valid_from): (r.valid_to, r.col1, r.col2) for r in table.drop("col1_embedding_vector", "col2_embedding_vector").collect()} == want
        assert table.count() == len(want)
    for r in table.limit(20).collect():
        assert same_vector(r.col1_embedding_vector, r.col1) if r.col1 not in (None, "", "None") else r.col1_embedding_vector is None


def test_customer_texts_equal_a_plain_join(spark, tables_dir):
    t = {n: spark.read.parquet(f"{tables_dir}/{n}.parquet").collect() for n in ("customer", "nation", "orders", "lineitem", "part")}
    nations, parts = {r.n_nationkey: r.n_name for r in t["nation"]}, {r.p_partkey: r.p_name for r in t["part"]}
    owner, bought = {r.o_orderkey: r.o_custkey for r in t["orders"]}, defaultdict(list)
    for r in t["lineitem"]:
        bought[owner.get(r.l_orderkey)].append(parts.get(r.l_partkey))
    present = lambda values: [v for v in values if v not in (None, "", "None")]
    want = {c.c_custkey: "\n".join(present([nations.get(c.c_nationkey), c.c_mktsegment]) + sorted(present(bought[c.c_custkey]))) for c in t["customer"]}
    got = composed_jobs.vectorize_joined_tables(spark, tables_dir)
    assert {r.c_custkey: r.profile_text for r in got.select("c_custkey", "profile_text").collect()} == want
    assert got.count() == len(t["customer"]) and all(same_vector(r.profile_vector, r.profile_text) for r in got.where("profile_text != ''").limit(20).collect())
    assert got.where("(profile_text = '') != (profile_vector is null)").count() == 0


def test_json_text_does_not_depend_on_key_order_or_escapes():
    one = text_values('{"b": ["x", {"z": "1", "a": null, "c": "\\u00e9"}, 3], "a": "first"}')
    assert one == text_values('{"a":"first","b":["x",{"c":"é","a":null,"z":"1"},3.0]}') == ["first", "x", "é", "1"]
    assert [text_values(t) for t in ("", '{"a":1,"a":2}', '"\\ud800"', "1", '"s"')] == [None, None, None, [], ["s"]]


def test_json_documents_or_refusals_for_every_payload(spark, tables_dir):
    source = spark.read.parquet(f"{tables_dir}/source_records.parquet").where("payload is not null")
    want = sorted((r.record_id, "\n".join(v for v in values if v not in ("", "None"))) for r in source.collect() if (values := text_values(r.payload)) is not None)
    got = composed_jobs.vectorize_json_documents(spark, tables_dir)
    assert sorted(map(tuple, got.select("record_id", "document_text").collect())) == want
    assert 0 < len(want) < source.count()
    assert got.where("(document_text = '') != (document_vector is null)").count() == 0
    assert all(same_vector(r.document_vector, r.document_text) for r in got.where("document_text != ''").limit(20).collect())
