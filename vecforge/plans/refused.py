"""Load the rows that a full refresh refused, once its destination's rules allow them.

The rows come from the dead letters that the refresh wrote, with the destination's
own column types, so the source is not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.operators.embed import embed_text_columns, spread
from vecforge.operators.rules import LOADED, TableSpec, apply_rules
from vecforge.session import new_work_dir
from vecforge.sinks.dead_letters import (
    TIMESTAMP_FORMAT,
    TIMESTAMP_NTZ_FORMAT,
    dead_letter_records,
    job_folder,
    publish_dead_letters,
    staging_folder,
    write_dead_letters,
)
from vecforge.sinks.tables import batched_write, read_back


def read_refused_rows(spark: SparkSession, error_path: str, job_name: str, columns: T.StructType, reason: str = "old_reason") -> DataFrame:
    """The rows in a job's dead letters with their column types, and why each was refused.

    A line that isn't a dead letter of these columns fails the read, so no row
    gets lost on the way.
    """
    letter = T.StructType([T.StructField("error_message", T.StringType()), T.StructField("records", T.ArrayType(columns))])
    letters = (
        spark.read.schema(letter)
        .options(mode="FAILFAST", recursiveFileLookup="true", pathGlobFilter="*.json", lineSep="\n")
        .options(timestampNTZFormat=TIMESTAMP_NTZ_FORMAT, timestampFormat=TIMESTAMP_FORMAT)
        .json(job_folder(error_path, job_name))
    )
    return letters.select(F.col("error_message").alias(reason), F.explode("records").alias("row")).select("row.*", reason)


def _taken_keys(spark: SparkSession, rows: DataFrame, destination: str, unique: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Flag rows whose unique key the destination holds; it is read for those keys only."""
    flags = []
    for i, u in enumerate(unique):
        asked = rows.select(F.col(u).alias("__key")).where("__key is not null").distinct()
        held = spark.table(destination).select(F.col(u).alias("__held")).join(asked, F.col("__held") == F.col("__key"), "left_semi").distinct()
        flags.append(f"__taken_{i}")
        rows = rows.join(held.withColumn(flags[-1], F.lit(True)), F.col(u) == F.col("__held"), "left").drop("__held")
    return rows, flags


def reload_refused_rows(
    spark: SparkSession, destination: str, error_path: str, job_name: str, rules: TableSpec, *,
    columns: Sequence[str] = ("col1", "col2"), order_by: Sequence[str] = ("ingested_at", "updated_at"),
    encoder=None, write_batch_size: int = 10_000,
) -> DataFrame:
    """Check a job's refused rows against ``rules`` again and append those that now pass.

    Returns every refused row with ``old_reason``, ``new_reason`` (NULL if it is
    loaded now) and its vectors. A row is also refused if the destination already
    holds its unique key, or an earlier refused row took it. Rows refused again
    replace the job's dead letters, whose old folder is kept beside them; so each
    refused row is either loaded or a dead letter, and a second reload loads
    nothing. If a reload stops after the append, the next one finds the loaded
    keys taken; rows without a unique key would then load twice.
    """
    target = read_back(spark, destination)
    stored = [c for c in target.columns if c not in {f"{c}_embedding_vector" for c in columns}]
    schema = T.StructType([T.StructField(c, target.schema[c].dataType) for c in stored])
    kept = new_work_dir(spark, "refused-rows")
    read_refused_rows(spark, error_path, job_name, schema).write.parquet(kept)
    unique = [u.name for u in rules.unique_columns if u.name in stored]
    rows, flags = _taken_keys(spark, spark.read.parquet(kept), destination, unique)
    taken = F.coalesce(*(F.when(F.col(f), F.lit(f"duplicate_key:{u}")) for f, u in zip(flags, unique)), F.lit(None).cast("string"))
    present = TableSpec(rules.name, tuple(c for c in rules.columns if c.name in stored))
    judged = apply_rules(rows, present, order_by, status="__status", reason="new_reason", refused_before=taken)
    embedded = embed_text_columns(spread(judged), columns, encoder, skip_rows=F.col("__status") != LOADED)
    done = new_work_dir(spark, "reloaded-rows")
    vectors = [f"{c}_embedding_vector" for c in columns]
    embedded.select(*(F.col(f"`{c}`") for c in stored), "old_reason", "new_reason", *vectors).write.parquet(done)
    outcome = spark.read.parquet(done)
    batched_write(outcome.where("new_reason is null"), destination, write_batch_size)
    letters = staging_folder(error_path, job_name)
    write_dead_letters(dead_letter_records(outcome.where("new_reason is not null"), "new_reason", stored), f"{letters}/rules")
    publish_dead_letters(spark, letters, error_path, job_name)
    return outcome
