"""Erase deleted records from everything that earlier loads left behind.

The places are keyed tables (``vecforge.sinks.keyed``), so only partitions that
hold a deleted record are rewritten: tables with a row for each record, tables
with lists of records, and dead letters, whose records stand in JSON text.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vecforge.operators.dead_letters import error_records, split_error_files
from vecforge.operators.versions import first_deliveries
from vecforge.session import new_work_dir
from vecforge.sinks.keyed import read_keyed, update_keyed_table

_SPACE = re.compile(r"[ \t\r\n]*")


def deleted_records(changes: DataFrame, key: str = "record_id") -> DataFrame:
    """Keys whose latest change, by (changed_at, change_id), is a delete."""
    first = first_deliveries(changes)
    last = first.groupBy(key).agg(F.max_by(F.lower(F.trim("op")), F.struct("changed_at", "change_id")).alias("__op"))
    return last.where("__op = 'delete'").select(key)


def drop_list_elements(text: str, name: str, gone: set[int]) -> str:
    """A JSON object's text without the elements at positions ``gone`` of its list ``name``.

    Everything else stays as it is written, numbers and spacing included.
    """
    read, skip = json.JSONDecoder().raw_decode, lambda at: _SPACE.match(text, at).end()
    at = skip(skip(0) + 1)
    while text[at] != "}":
        field, at = read(text, at)
        at = skip(skip(at) + 1)
        if field == name:
            start, kept, place = at + 1, [], 0
            at = skip(start)
            while text[at] != "]":
                begin = at
                _, at = read(text, at)
                if place not in gone:
                    kept.append(text[begin:at])
                place += 1
                at = skip(at)
                at = skip(at + 1) if text[at] == "," else at
            return text[:start] + ", ".join(kept) + text[at:]
        _, at = read(text, at)
        at = skip(at)
        at = skip(at + 1) if text[at] == "," else at
    return text


@F.pandas_udf(StringType())
def _without_records(body: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([b if g is None else drop_list_elements(b, "records", set(g)) for b, g in zip(body, gone)], dtype=object)


def _counted(spark: SparkSession, found: DataFrame, key: str, place: str) -> DataFrame:
    """Copies per record, written before the place changes."""
    path = new_work_dir(spark, "purged-records")
    found.groupBy(key).agg(F.count(F.lit(1)).alias("removed")).select(key, F.lit(place).alias("place"), "removed").write.parquet(path)
    return spark.read.parquet(path)


def purge_rows(spark: SparkSession, table: str, deleted: DataFrame, place: str, key: str = "record_id") -> DataFrame:
    """Remove a deleted record's rows from a table keyed by record."""
    counts = _counted(spark, read_keyed(spark, table).select(key).join(deleted, key), key, place)
    update_keyed_table(spark, table, removed=counts.select(key))
    return counts


def purge_list_items(spark: SparkSession, table: str, deleted: DataFrame, place: str, owner: str = "batch_id", items: str = "records", key: str = "record_id") -> DataFrame:
    """Remove a deleted record's items from the lists of a table keyed by ``owner``; other items stay."""
    rows = read_keyed(spark, table)
    found = rows.select(owner, F.explode(items).alias("item")).select(owner, F.col("item")[key].alias(key)).join(deleted, key)
    path = new_work_dir(spark, "purged-items")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    gone = found.groupBy(F.col(owner).alias("__owner")).agg(F.collect_set(key).alias("__gone"))
    kept = F.filter(items, lambda item: ~F.coalesce(F.array_contains("__gone", item[key]), F.lit(False)))
    changed = rows.join(gone, F.col(owner).eqNullSafe(F.col("__owner"))).withColumn(items, kept).select(*rows.columns)
    counts = _counted(spark, found, key, place)
    update_keyed_table(spark, table, changed)
    return counts


def purge_dead_letters(spark: SparkSession, table: str, deleted: DataFrame, place: str, unreadable_folder: str, key: str = "record_id") -> DataFrame:
    """Remove a deleted record from the dead letters in a table keyed by ``path``.

    Files that can't be read may still hold deleted records: their paths are
    listed, with the reason, in ``unreadable_folder``.
    """
    files = read_keyed(spark, table)
    readable, unreadable = split_error_files(files)
    unreadable.select("path", "quarantine_reason").write.json(unreadable_folder)
    # Files may share a path, so a body is told apart by its digest too.
    digest = F.sha2("body", 256)
    found = error_records(readable.withColumn("job_name", digest)).select(F.col("path").alias("__path"), F.col("job_name").alias("__digest"), "item_index", key)
    path = new_work_dir(spark, "purged-letters")
    found.distinct().join(deleted, key).write.parquet(path)
    found = spark.read.parquet(path)
    affected = files.join(found.select("__path").distinct(), F.col("path") == F.col("__path"), "left_semi").withColumn("__of", digest)
    places = found.groupBy("__path", "__digest").agg(F.collect_set("item_index").alias("__gone"))
    changed = affected.join(places, (F.col("path") == F.col("__path")) & (F.col("__of") == F.col("__digest")), "left")
    copies = changed.groupBy("path", "__of").count()
    counted = found.join(copies, (F.col("__path") == F.col("path")) & (F.col("__digest") == F.col("__of")))
    counts = _counted(spark, counted.select(key, F.explode(F.sequence(F.lit(1), "count"))), key, place)
    update_keyed_table(spark, table, changed.withColumn("body", _without_records("body", "__gone")).select(*files.columns))
    return counts


def purge_deleted_records(spark: SparkSession, changes: DataFrame, places: dict[str, str], unreadable_folder: str) -> DataFrame:
    """Purge all four places; one row per deleted record and place that held it, with its number of copies.

    ``places`` maps the names stored_vectors, vector_exports, record_batches and
    error_files to the keyed tables that hold them. A second purge removes nothing.
    """
    path = new_work_dir(spark, "deleted-records")
    deleted_records(changes).write.parquet(path)
    deleted = spark.read.parquet(path)
    parts = [purge_rows(spark, places[p], deleted, p) for p in ("stored_vectors", "vector_exports")]
    parts.append(purge_list_items(spark, places["record_batches"], deleted, "record_batches"))
    parts.append(purge_dead_letters(spark, places["error_files"], deleted, "error_files", unreadable_folder))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
