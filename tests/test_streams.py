"""Streams whose rows arrive out of order and whose last micro-batch runs twice."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from vecforge.operators.rules import ColumnRule, TableSpec
from vecforge.session import new_work_dir
from vecforge.sinks.keyed import create_keyed_table, read_keyed
from vecforge.streaming import changes as CH
from vecforge.streaming import source as SRC


def day(n: int | None) -> datetime | None:
    return n and datetime(2024, 1, n)


def forget_commit(checkpoint: str, batch: int) -> None:
    """As if the stream had stopped just before it recorded the micro-batch as done."""
    os.remove(f"{checkpoint}/commits/{batch}")
    os.remove(f"{checkpoint}/commits/.{batch}.crc")


def test_source_stream_keeps_each_keys_first_row(spark):
    folder, log, dead, ckpt = (new_work_dir(spark, n) for n in ("files", "log", "dead", "ckpt"))
    ddl = "record_id bigint, col1 string, col2 string, ingested_at timestamp_ntz, updated_at timestamp_ntz"
    spec = TableSpec("t", (ColumnRule("col2", 1, "text", nullable=False),))
    arrivals = [
        [(1, "b", "x", 5, 5), (1, "c", "x", 6, 6), (2, "a", "x", 1, 1), (3, "none", None, 1, 1), (None, "k", "x", 2, 2)],
        [(1, "a", "x", 4, 9), (1, "d", "x", 4, None), (2, "b", "x", 1, 1), (4, "a", "x", 3, 3), (None, "l", "x", 3, 3)],
    ]
    for rows in arrivals:
        rows = [(*r[:3], day(r[3]), day(r[4])) for r in rows]
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder)
        query = SRC.start_source_stream(spark, folder, spark.read.parquet(folder).schema, spec, log, dead, ckpt)
        # Records are compared in joins, not one by one in a stateful step.
        assert not query.lastProgress.stateOperators

    def outcome() -> tuple[list, list]:
        loaded = SRC.destination(spark, log).select("record_id", "col1")
        refused = spark.read.json(f"{dead}/*/*").select(F.col("records")[0]["record_id"], F.col("records")[0]["col1"], "error_message")
        return sorted(map(tuple, loaded.collect()), key=str), sorted(map(tuple, refused.collect()), key=str)

    loaded, refused = outcome()
    assert loaded == [(1, "d"), (2, "a"), (4, "a"), (None, "k")]
    taken = "duplicate_key:record_id"
    assert [r for r in refused if r[0] != 3] == [(1, "a", taken), (1, "b", taken), (1, "c", taken), (2, "b", taken), (None, "l", taken)]
    assert [r[:2] for r in refused if r[0] == 3] == [(3, "none")]
    forget_commit(ckpt, 1)
    SRC.start_source_stream(spark, folder, spark.read.parquet(folder).schema, spec, log, dead, ckpt)
    assert outcome() == (loaded, refused)


def test_change_stream_ignores_late_and_repeated_changes(spark):
    folder, ckpt = new_work_dir(spark, "changes"), new_work_dir(spark, "ckpt")
    table = f"changed_{os.path.basename(ckpt).replace('-', '_')}"
    stored = spark.createDataFrame([(1, "old", "x"), (2, "old", "x"), (3, "old", "x")], "record_id bigint, col1 string, col2 string")
    vectors = {f"{c}_embedding_vector": F.lit(None).cast("array<float>") for c in ("col1", "col2")}
    create_keyed_table(spark, table, stored.withColumns(vectors | {"last_change_id": F.lit(None).cast("bigint")}), "record_id", new_work_dir(spark, "tables"), 4)
    ddl = "change_id bigint, record_id bigint, op string, col1 string, col2 string, changed_at timestamp_ntz"
    arrivals = [
        [(10, 1, " Update", "new", "x", 5), (10, 1, " Update", "new", "x", 5), (11, 2, "DELETE", None, None, 5), (12, 4, "insert", "a", "x", None)],
        [(13, 1, "update", "late", "x", 4), (14, 2, "update", "late", "x", 4), (15, 4, "update", "b", "x", 1), (16, 5, "odd", "b", "x", 1)],
    ]
    for rows in arrivals:
        spark.createDataFrame([(*r[:5], day(r[5])) for r in rows], ddl).coalesce(1).write.mode("append").parquet(folder)
        query = CH.start_change_stream(spark, folder, spark.read.parquet(folder).schema, table, ckpt)
        assert not query.lastProgress.stateOperators
    want = [(1, "new", 10), (3, "old", None), (4, "b", 15)]
    assert sorted(map(tuple, read_keyed(spark, table).select("record_id", "col1", "last_change_id").collect())) == want
    forget_commit(ckpt, 1)
    CH.start_change_stream(spark, folder, spark.read.parquet(folder).schema, table, ckpt)
    assert sorted(map(tuple, read_keyed(spark, table).select("record_id", "col1", "last_change_id").collect())) == want
