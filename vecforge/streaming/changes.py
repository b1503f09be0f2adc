"""Streaming upsert of a change feed into a vector destination.

The feed is read as a file stream with a fixed schema. The checkpoint
keeps, per record, the order (changed_at, change_id) of the best change
applied so far, and a change gets through only when it beats that; late changes and repeated deliveries therefore never reach the
encoder. Each micro-batch embeds the changes that got through and applies them
to the destination, a keyed table (``vecforge.sinks.keyed``) of which only the
partitions with changed records are rewritten.

Applying a micro-batch again, as after a stop, gives the same table, so with
the checkpoint a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.operators.embed import embed_text_columns, spread
from vecforge.operators.rules import ROW_UID, with_row_uid
from vecforge.session import new_work_dir
from vecforge.sinks.keyed import update_keyed_table
from vecforge.streaming.winners import new_winners

OPS = ("insert", "update", "delete")


def start_change_stream(
    spark: SparkSession,
    changes_folder: str,
    schema: T.StructType,
    destination: str,
    checkpoint: str,
    *,
    key: str = "record_id",
    columns: Sequence[str] = ("col1", "col2"),
    encoder=None,
    max_files_per_trigger: int = 1000,
):
    """Apply every file now in ``changes_folder`` to ``destination`` and stop
    (an available-now trigger); returns the finished streaming query.

    The destination is keyed by ``key`` and has, besides the texts and their
    vectors, a column ``last_change_id`` for the change that a row comes from.
    """
    feed = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(changes_folder)
    )
    events = feed.select(
        F.col(key).cast("bigint").alias(key),
        F.col("change_id").cast("bigint"),
        F.lower(F.trim(F.col("op"))).alias("op"),
        "col1",
        "col2",
        F.unix_micros(F.col("changed_at").cast("timestamp")).alias("changed_us"),
    ).filter(F.col("op").isin(*OPS))

    def load(batch: DataFrame, batch_id: int) -> None:
        arrived = new_work_dir(spark, "arrived-changes")
        with_row_uid(batch).write.parquet(arrived)
        changes = spark.read.parquet(arrived)
        won = new_winners(changes, key, ["changed_us", "change_id"], checkpoint, batch_id, latest=True)
        applied = changes.join(won, ROW_UID, "left_semi").withColumnRenamed("change_id", "last_change_id")
        embedded = embed_text_columns(spread(applied.where("op != 'delete'")), list(columns), encoder)
        update_keyed_table(spark, destination, embedded, applied.where("op = 'delete'"))

    return _run(events, checkpoint, load)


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
