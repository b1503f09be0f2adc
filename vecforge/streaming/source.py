"""Streaming load: source files arriving in a folder, embedded and appended.

Each micro-batch checks the per-row destination rules; rows breaking one
go straight to the dead letters. The unique key is enforced across
micro-batches: the checkpoint keeps the order (ingested_at, updated_at) of
each key's current winner. A newcomer that beats it is loaded and the old
winner is sent to the dead letters; one that does not is refused. Only
winners reach the encoder.

Loaded rows are appended to a log; the destination is the best logged row
per key, which equals a batch full refresh over the same rows whatever the
split into files and micro-batches. Replayed micro-batches append equal
rows, so a restart from the checkpoint gives the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.operators.embed import embed_text_columns, spread
from vecforge.operators.rules import ROW_UID, TableSpec, first_failed_rule, row_checks, with_row_uid
from vecforge.session import new_work_dir
from vecforge.sinks.dead_letters import dead_letter_records, write_dead_letters
from vecforge.sinks.keyed import hashed_keys
from vecforge.streaming.winners import BEATEN, new_winners

REASON = "__reason"


def start_source_stream(
    spark: SparkSession,
    source_folder: str,
    schema: T.StructType,
    spec: TableSpec,
    log_folder: str,
    dead_letter_folder: str,
    checkpoint: str,
    *,
    key: str = "record_id",
    order_by: Sequence[str] = ("ingested_at", "updated_at"),
    columns: Sequence[str] = ("col1", "col2"),
    encoder=None,
    max_files_per_trigger: int = 1000,
):
    """Process every file now in ``source_folder`` and stop."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_folder)
    failed = first_failed_rule(row_checks(spec, stream.columns))
    names = schema.fieldNames()
    row = [F.col(f"`{c}`") for c in names]

    def load(batch: DataFrame, batch_id: int) -> None:
        arrived = new_work_dir(spark, "arrived-rows")
        with_row_uid(batch.withColumn(REASON, failed)).write.parquet(arrived)
        rows = spark.read.parquet(arrived)
        won = new_winners(rows.where(F.col(REASON).isNull()), key, order_by, checkpoint, batch_id)
        loads = rows.join(won, ROW_UID, "left_semi").select(*row)
        embed_text_columns(spread(loads), list(columns), encoder).write.mode("append").parquet(log_folder)
        duplicate = F.lit(f"duplicate_key:{key}").alias(REASON)
        refused = rows.join(won, ROW_UID, "left_anti").select(F.coalesce(REASON, duplicate).alias(REASON), *row)
        beaten = won.where(F.col(BEATEN).isNotNull()).select(F.col("key").alias("__key"), BEATEN)
        same = F.col(f"`{key}`").eqNullSafe(F.col("__key")) & F.struct(*[F.col(f"`{c}`") for c in order_by]).eqNullSafe(F.col(BEATEN))
        # A replayed micro-batch may have logged a winner twice.
        evicted = spark.read.parquet(log_folder).select(*row).join(beaten, same).dropDuplicates(["__key"])
        letters = refused.unionByName(evicted.select(duplicate, *row))
        # A micro-batch replayed after a restart holds the same rows; its
        # dead letters are written once, by the first attempt that finished.
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{dead_letter_folder}/batch={batch_id}")
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        finished = fs.exists(done) and any(
            fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            for st in fs.listStatus(done)
        )
        if not finished:
            write_dead_letters(
                dead_letter_records(letters, REASON, names),
                f"{dead_letter_folder}/batch={batch_id}/attempt-{uuid.uuid4().hex[:12]}",
            )

    return _run(stream, checkpoint, load)


def destination(spark: SparkSession, log_folder: str, key: str = "record_id", order_by: Sequence[str] = ("ingested_at", "updated_at")) -> DataFrame:
    """The best logged row per key (exact copies: any one of them).

    Only keys logged more than once are compared; all other rows, with their
    vectors, are read as they are.
    """
    log, k = spark.read.parquet(log_folder), F.col(f"`{key}`")
    stored = new_work_dir(spark, "repeated-keys")
    log.groupBy(k.alias("__key")).count().where("count > 1").select("__key").write.parquet(stored)
    keys = hashed_keys(spark.read.parquet(stored))
    same = k.eqNullSafe(F.col("__key"))
    order = F.struct(*[F.col(f"`{c}`") for c in order_by])
    row = F.struct(*[F.col(f"`{c}`") for c in log.columns])
    best = log.join(keys, same, "left_semi").groupBy(k.alias("__key")).agg(F.min_by(row, order).alias("__row"))
    return log.join(keys, same, "left_anti").unionByName(best.select("__row.*"))


def _run(stream, checkpoint: str, load):
    q = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
