"""Tables updated by key: only the partitions with changed keys get new files."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from vecforge.plans.incremental import with_flag
from vecforge.session import new_work_dir
from vecforge.sinks import keyed
from vecforge.sinks import tables as TB
from vecforge.sources import tables as S


def make(spark, rows, buckets=8):
    name = f"keyed_{uuid.uuid4().hex[:8]}"
    keyed.create_keyed_table(spark, name, spark.createDataFrame(rows, "id long, text string, v array<float>"), "id", new_work_dir(spark, "tables"), buckets)
    return name


def content(spark, name):
    return sorted(map(tuple, keyed.read_keyed(spark, name).select("id", "text").collect()), key=repr)


def files(spark, name):
    found = spark.table(name).select(keyed.BUCKET, "_metadata.file_path").groupBy(keyed.BUCKET)
    return {r[0]: r[1] for r in found.agg(F.sort_array(F.collect_set("file_path"))).collect()}


def test_update_replaces_adds_and_removes_by_key(spark):
    name = make(spark, [(i, "old", [1.0]) for i in range(100)] + [(None, "old", None), (7, "copy", None)])
    before = files(spark, name)
    rows = spark.createDataFrame([(7, "new", None), (1000, "new", [2.0])], "id long, text string, v array<float>")
    changed = keyed.update_keyed_table(spark, name, rows, spark.createDataFrame([(8,), (5555,)], "id int"))
    assert sorted(r.id for r in changed.collect()) == [7, 1000]
    want = [(i, "old") for i in range(100) if i not in (7, 8)] + [(None, "old"), (7, "new"), (1000, "new")]
    assert content(spark, name) == sorted(want, key=repr)
    after = files(spark, name)
    touched = {r[0] for r in spark.createDataFrame([(7,), (8,), (1000,), (5555,)], "id long").select(keyed._bucket("id", 8)).collect()}
    assert {b for b in before if before[b] != after.get(b)} <= touched and len(touched) < 8
    assert keyed.read_keyed(spark, name).schema["v"].metadata.get("vector_dim") == 768


def test_update_of_nothing_changes_no_file_and_null_is_a_key(spark):
    name = make(spark, [(1, "a", None), (None, "b", None)])
    before = files(spark, name)
    assert keyed.update_keyed_table(spark, name).count() == 0 and files(spark, name) == before
    keyed.update_keyed_table(spark, name, removed=spark.createDataFrame([(None,)], "id long"))
    assert content(spark, name) == [(1, "a")]
    keyed.update_keyed_table(spark, name, removed=spark.createDataFrame([(1,)], "id long"))
    assert content(spark, name) == []


def test_a_stopped_update_leaves_a_readable_table_and_can_be_repeated(spark, monkeypatch):
    name = make(spark, [(i, "old", None) for i in range(50)])
    rows = spark.createDataFrame([(i, "new", None) for i in range(50)], "id long, text string, v array<float>")
    point = keyed._point

    def stops(spark, table, buckets, folder):
        point(spark, table, buckets[:3], folder)
        raise RuntimeError("stopped")

    monkeypatch.setattr(keyed, "_point", stops)
    with pytest.raises(RuntimeError):
        keyed.update_keyed_table(spark, name, rows)
    half = content(spark, name)
    assert [i for i, _ in half] == sorted(range(50), key=lambda i: repr((i, dict(half)[i]))) and {t for _, t in half} == {"old", "new"}
    monkeypatch.undo()
    keyed.update_keyed_table(spark, name, rows)
    assert {t for _, t in content(spark, name)} == {"new"} and len(content(spark, name)) == 50


def test_a_source_is_recognised_however_its_path_is_written(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "managed")
    spark.range(5).write.parquet(path)
    spark.sql(f"CREATE TABLE same_source USING parquet LOCATION '{path}'")
    monkeypatch.chdir(tmp_path)
    spellings = [path, f"file:{path}", f"file://{path}/", f"{tmp_path}/x/../managed", f"{path}/part=1", str(tmp_path)]
    for ref in spellings:
        assert S.same_table(spark, ref, "same_source") and S.same_table(spark, "same_source", ref), ref
        with pytest.raises(TB.SameTableError):
            TB.replace_table_like(spark, ref, "same_source", new_work_dir(spark, "tables"))
    assert not S.same_table(spark, f"{path}-other", "same_source")
    assert spark.table("same_source").count() == 5


def test_a_destination_of_the_same_shape_is_never_away(spark, monkeypatch):
    root = new_work_dir(spark, "tables")
    plain = spark.createDataFrame([(1, "a")], "id long, text string")
    for name in ("swap_old", "swap_new"):
        TB.create_table(spark, name, plain.schema, root)
    TB.add_vector_columns(spark, "swap_new", ["text"], 3)
    TB.batched_write(plain.withColumn("text_embedding_vector", F.array(*map(F.lit, (1.0, 2.0, 3.0))).cast("array<float>")), "swap_new", 10)
    seen, sql = [], type(spark).sql

    def watched(self, query, *a, **k):
        out = sql(self, query, *a, **k)
        seen.append(self.catalog.tableExists("swap_old"))
        return out

    monkeypatch.setattr(type(spark), "sql", watched)
    TB.swap_in(spark, "swap_new", "swap_old")
    assert all(seen) and not spark.catalog.tableExists("swap_new")
    back = TB.read_back(spark, "swap_old")
    assert back.collect() == [(1, "a", [1.0, 2.0, 3.0])] and back.schema[2].metadata["vector_dim"] == 3


@pytest.mark.parametrize("limit", [0, 100])
def test_rows_with_vectors_are_not_sorted_to_find_their_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", limit)
    rows = spark.range(50).selectExpr("if(id = 7, null, id) as record_id", "array(cast(id as float)) as vector")
    keys = rows.where("record_id is null or record_id > 40").select("record_id")
    joined = with_flag(rows, keys, "record_id", "changed")
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and ("BroadcastHashJoin" if limit else "ShuffledHashJoin") in plan
    assert joined.count() == 50 and sorted(r.record_id or 0 for r in joined.where("changed").collect()) == [0, *range(41, 50)]
