"""Destination tables that are updated in place, by key.

The rows lie in partitions by a hash of their key, each with a folder of its
own. An update reads and writes only the partitions that hold changed keys: it
writes their new rows beside the old ones and then points each partition at its
new folder. All other partitions keep their files.

A partition changes in one step, so a stop at any moment leaves a readable table,
in which some partitions may have the update and others not yet; the same update
run again completes it. Old folders are never deleted. One update of a table must
end before the next begins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.functions.vectors import DEFAULT_DIM, VECTOR_TYPE
from vecforge.session import new_work_dir
from vecforge.sinks.tables import make_dirs, new_location, quote, read_back, table_details

BUCKET = "key_bucket"
#: Partitions of a new table; about one for each million rows keeps updates small.
BUCKETS = 32
#: Keys are broadcast to the rows they are joined with up to this number.
BROADCAST_KEYS = 100_000


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(buckets)).cast("int")


def _column(field: T.StructField) -> str:
    """A column definition; vectors get their length as a comment, as in other destinations."""
    comment = field.metadata.get("comment")
    if comment is None and field.dataType == VECTOR_TYPE:
        comment = f"vector({field.metadata.get('vector_dim', DEFAULT_DIM)})"
    return f"`{field.name}` {field.dataType.simpleString()}" + (f" COMMENT '{comment}'" if comment else "")


def _write(rows: DataFrame, folder: str) -> None:
    """Write rows by partition; large partitions are split over tasks, small ones share one.

    A task keeps a few files open, so that it need not sort rows with vectors by partition.
    """
    spark, setting = rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "4")
    try:
        rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    finally:
        spark.conf.set(setting, previous)


def hashed_keys(keys: DataFrame) -> DataFrame:
    """Stored, distinct keys to join with rows of vectors: only the keys are held in memory, the rows are not sorted."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.hint("shuffle_hash")


def _place(spark: SparkSession, folder: str, bucket: int) -> str:
    """A partition's folder, created if the partition has no rows."""
    place = f"{folder}/{BUCKET}={bucket}"
    make_dirs(spark, place)
    return place


def _point(spark: SparkSession, table: str, buckets: list[int], folder: str) -> None:
    for b in buckets:
        spark.sql(f"ALTER TABLE {quote(table)} PARTITION ({BUCKET}={b}) SET LOCATION '{_place(spark, folder, b)}'")
    spark.catalog.refreshTable(quote(table))


def create_keyed_table(spark: SparkSession, name: str, rows: DataFrame, key: str, location_root: str, buckets: int = BUCKETS) -> None:
    """Create a table holding ``rows``, to be updated by ``key``, which need not be unique."""
    folder = new_location(location_root, name)
    columns = ", ".join([*map(_column, rows.schema.fields), f"`{BUCKET}` int"])
    _write(rows.withColumn(BUCKET, _bucket(key, buckets)), f"{folder}/first")
    spark.sql(
        f"CREATE TABLE {quote(name)} ({columns}) USING parquet PARTITIONED BY (`{BUCKET}`) LOCATION '{folder}'"
        f" TBLPROPERTIES ('vecforge.key' = '{key}', 'vecforge.buckets' = '{buckets}')"
    )
    places = " ".join(f"PARTITION ({BUCKET}={b}) LOCATION '{_place(spark, f'{folder}/first', b)}'" for b in range(buckets))
    spark.sql(f"ALTER TABLE {quote(name)} ADD {places}")


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows without the partition column."""
    return read_back(spark, table).drop(BUCKET)


def _key_and_buckets(spark: SparkSession, table: str) -> tuple[str, int]:
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(table)}").collect()}
    return properties["vecforge.key"], int(properties["vecforge.buckets"])


def update_keyed_table(
    spark: SparkSession, table: str, rows: DataFrame | None = None, removed: DataFrame | None = None
) -> DataFrame:
    """Replace all rows that have the key of one of ``rows``, and drop those with a key in ``removed``.

    ``rows`` is evaluated once, so an encoder in its plan sees each row once. Keys
    that the table doesn't hold are added. NULL counts as a key. Returns the keys
    of ``rows`` as written. ``removed`` needs the key column only.
    """
    key, buckets = _key_and_buckets(spark, table)
    old = spark.table(table)
    staged, gone = new_work_dir(spark, "changed-rows"), new_work_dir(spark, "changed-keys")
    rows = old.limit(0) if rows is None else rows
    rows.select(*[F.col(f"`{c}`") for c in old.columns if c != BUCKET]).write.parquet(staged)
    new = spark.read.parquet(staged).withColumn(BUCKET, _bucket(key, buckets))
    keys = new.select(key)
    if removed is not None:
        keys = keys.unionByName(removed.select(F.col(f"`{key}`").cast(old.schema[key].dataType).alias(key)))
    keys.distinct().withColumn(BUCKET, _bucket(key, buckets)).write.parquet(gone)
    gone_keys = spark.read.parquet(gone).withColumnRenamed(key, "__key")
    touched = sorted(r[0] for r in gone_keys.select(BUCKET).distinct().collect())
    if touched:
        kept = old.where(F.col(BUCKET).isin(touched)).join(hashed_keys(gone_keys.drop(BUCKET)), F.col(f"`{key}`").eqNullSafe(F.col("__key")), "left_anti")
        folder = f"{table_details(spark, table)['Location']}/update-{uuid.uuid4().hex[:12]}"
        _write(kept.unionByName(new), folder)
        _point(spark, table, touched, folder)
    return spark.read.parquet(staged).select(key)
