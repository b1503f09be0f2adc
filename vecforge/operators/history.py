"""Versions of records with the period in which each was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecforge.operators.versions import first_deliveries
from vecforge.session import new_work_dir


def record_events(source: DataFrame, changes: DataFrame, columns: Sequence[str] = ("col1", "col2")) -> DataFrame:
    """(record_id, valid_from, ended, *columns): what each record became at each moment.

    A change counts once, as first delivered, at the time it was made. Of several
    events of a record at one moment the change with the greatest id counts, or
    the source row if there is no change.
    """
    texts = [F.col(f"`{c}`") for c in columns]
    no_change = F.lit(None).cast("long")
    loaded = source.select("record_id", F.col("updated_at").alias("valid_from"), no_change.alias("change_id"), F.lit(False).alias("ended"), *texts)
    made = first_deliveries(changes, count_as=None)
    ended = F.lower(F.trim("op")) == "delete"
    made = made.select("record_id", F.col("changed_at").alias("valid_from"), "change_id", ended.alias("ended"), *texts)
    # NULL is less than any id.
    order = F.struct("change_id")
    event = F.struct("ended", *texts)
    found = loaded.unionByName(made).groupBy("record_id", "valid_from").agg(F.max_by(event, order).alias("event"))
    return found.select("record_id", "valid_from", "event.*")


def add_periods(events: DataFrame, key: str = "record_id", start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Add the moment of the key's next event, NULL for its last one.

    Events are divided into ranges of equal size, by key and then by moment. So a
    key with a large share of all events is spread over many ranges, and only the
    first moment of each of its ranges is compared across them. The divided events
    are written once, since ranges may fall differently when computed again.
    """
    spark, path = events.sparkSession, new_work_dir(events.sparkSession, "record-events")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events.repartitionByRange(ranges, key, start).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    divided = spark.read.parquet(path)
    firsts = divided.groupBy(key, "__range").agg(F.min(start).alias("__first"))
    later = Window.partitionBy(key).orderBy("__range")
    firsts = firsts.withColumn("__later", F.lead("__first").over(later)).drop("__first")
    following = F.lead(start).over(Window.partitionBy(key, "__range").orderBy(start))
    periods = divided.withColumn(end, following).join(firsts, [key, "__range"])
    return periods.withColumn(end, F.coalesce(end, "__later")).drop("__range", "__later")
