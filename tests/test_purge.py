"""Deleted records vanish from all places that hold them, and nothing else changes."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vecforge.plans import purge
from vecforge.session import new_work_dir
from vecforge.sinks import keyed
from vecforge.sources.tables import SortedPages


@pytest.fixture
def uncoalesced(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")


def test_list_elements_go_and_the_rest_of_the_text_stays():
    text = ' {"a" : [1, {"records": [0]}], "records" :[ {"record_id": 1.50e1} ,\n2, "x]"\t, [3] ], "z":null } '
    assert purge.drop_list_elements(text, "records", set()) == text.replace("[ {", "[{").replace(" ,\n2", ", 2").replace('"\t,', '",').replace("[3] ]", "[3]]")
    assert purge.drop_list_elements(text, "records", {1, 3}) == ' {"a" : [1, {"records": [0]}], "records" :[{"record_id": 1.50e1}, "x]"], "z":null } '
    assert json.loads(purge.drop_list_elements(text, "records", {0, 1, 2, 3}))["records"] == []
    assert purge.drop_list_elements('{"records": []}', "records", {0}) == '{"records": []}'
    assert purge.drop_list_elements("{ }", "records", {0}) == "{ }"


def test_purge_of_four_places(spark):
    day = lambda d: datetime(2025, 1, d)
    changes = spark.createDataFrame([
        (1, 1, "insert", day(1), day(1)), (2, 1, " DELETE", day(2), day(2)), (2, 1, " DELETE", day(2), day(3)),
        (3, 2, "delete", day(1), day(1)), (4, 2, "update", day(1), day(1)),  # the tie goes to the later change
        (5, 3, "delete", day(5), day(5)), (6, 3, "update", day(4), day(9)), (7, 4, "delete", day(1), day(1)),
    ], "change_id long, record_id long, op string, changed_at timestamp_ntz, arrived_at timestamp_ntz")
    body = lambda *ids: json.dumps({"error_message": "no", "records": [{"record_id": i} for i in ids]})
    tables = {
        "stored_vectors": ([(1, "a"), (2, "b"), (5, "c")], "record_id long, col1 string", "record_id"),
        "vector_exports": ([(10, 1), (11, 1), (12, 3), (13, 2)], "export_id long, record_id long", "record_id"),
        "record_batches": (
            [(1, [(1, "x"), None, (None, "y"), (2, "z"), (1, "w")]), (1, [(2, "same batch id")]), (2, None), (3, []), (4, [(3, None)])],
            "batch_id long, records array<struct<record_id long, col1 string>>", "batch_id",
        ),
        "error_files": (
            [("p1", "j", day(1), body(3, 2, 3)), ("p1", "j", day(1), body(2)), ("p2", "j", day(1), body(2)), ("p3", "j", day(1), "{"), ("p4", "j", day(1), body(1))],
            "path string, job_name string, written_at timestamp_ntz, body string", "path",
        ),
    }
    places = {}
    for name, (rows, schema, key) in tables.items():
        places[name] = f"purged_{name}_{uuid.uuid4().hex[:6]}"
        keyed.create_keyed_table(spark, places[name], spark.createDataFrame(rows, schema), key, new_work_dir(spark, "tables"), 4)
    unreadable = new_work_dir(spark, "unreadable")
    got = sorted(map(tuple, purge.purge_deleted_records(spark, changes, places, unreadable).collect()))
    assert got == [
        (1, "error_files", 1), (1, "record_batches", 2), (1, "stored_vectors", 1), (1, "vector_exports", 2),
        (3, "error_files", 2), (3, "record_batches", 1), (3, "vector_exports", 1),
    ]
    assert [r.path for r in spark.read.json(unreadable).collect()] == ["p3"]
    left = {n: sorted(map(repr, keyed.read_keyed(spark, t).collect())) for n, t in places.items()}
    assert [r.record_id for r in keyed.read_keyed(spark, places["stored_vectors"]).orderBy("record_id").collect()] == [2, 5]
    batches = sorted(((r.batch_id, r.records and [i and tuple(i) for i in r.records]) for r in keyed.read_keyed(spark, places["record_batches"]).collect()), key=repr)
    assert batches == [(1, [(2, "same batch id")]), (1, [None, (None, "y"), (2, "z")]), (2, None), (3, []), (4, [])]
    bodies = sorted(r.body for r in keyed.read_keyed(spark, places["error_files"]).collect())
    assert bodies == sorted([body(2), body(2), body(2), "{", body()])
    assert purge.purge_deleted_records(spark, changes, places, new_work_dir(spark, "unreadable")).count() == 0
    assert left == {n: sorted(map(repr, keyed.read_keyed(spark, t).collect())) for n, t in places.items()}


def test_later_pages_reuse_the_sorted_copy_and_read_only_their_files(spark, uncoalesced):
    pages = SortedPages(spark.range(0, 5_000, 1, 8).select((F.col("id") * 7919 % 5_000).alias("k")), ["k"])
    assert len(pages.counts) > 2
    for number in (0, 3, 49, 50):
        page = pages.page(number, 100)
        assert [r.k for r in page.collect()] == list(range(number * 100, min(5_000, number * 100 + 100)))
        scans = page._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: []" not in scans
