"""Destination tables in the Spark catalog.

Destinations are external Parquet tables: the catalog entry points at a
folder that this library creates for each run. Dropping or replacing a
table therefore only changes the catalog, never deletes data, and a new
version of a table is built beside the old one and swapped in at the end,
so a failed run leaves the previous destination readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vecforge.functions.vectors import DEFAULT_DIM, VECTOR_TYPE
from vecforge.sources.tables import open_source, same_table


class SameTableError(ValueError):
    """The destination names the source table."""


def quote(name: str) -> str:
    """A table name quoted part by part for SQL."""
    return ".".join(f"`{p}`" for p in name.split("."))


def new_location(location_root: str, name: str) -> str:
    """A fresh folder for one version of a table."""
    return f"{location_root.rstrip('/')}/{name.replace('.', '__')}/v-{uuid.uuid4().hex[:12]}"


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, location_root: str
) -> str:
    """Create an empty external Parquet table; returns its folder."""
    loc = new_location(location_root, name)
    spark.catalog.createTable(name, path=loc, source="parquet", schema=schema)
    return loc


def replace_table_like(
    spark: SparkSession, source: str, destination: str, location_root: str
) -> T.StructType:
    """Drop ``destination`` if it exists and recreate it empty, with the
    source's columns and types. Refuses a destination equal to the source.

    Returns the new table's schema (every column nullable).
    """
    if same_table(spark, source, destination):
        raise SameTableError(f"destination {destination!r} is the source table")
    schema = open_source(spark, source).schema
    schema = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
    spark.sql(f"DROP TABLE IF EXISTS {quote(destination)}")
    create_table(spark, destination, schema, location_root)
    return spark.table(destination).schema


def add_vector_columns(
    spark: SparkSession, table: str, columns: Sequence[str], dim: int = DEFAULT_DIM,
    suffix: str = "_embedding_vector",
) -> list[str]:
    """``ALTER TABLE ... ADD COLUMNS`` one nullable vector per column.

    Existing rows read NULL in the new columns. Fails, changing nothing,
    when a column of that name already exists.
    """
    names = [f"{c}{suffix}" for c in columns]
    present = set(spark.table(table).columns)
    clash = [n for n in names if n in present]
    if clash:
        raise ValueError(f"table {table} already has column(s) {clash}")
    spec = ", ".join(f"`{n}` ARRAY<FLOAT> COMMENT 'vector({dim})'" for n in names)
    spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({spec})")
    return names


def read_back(spark: SparkSession, table: str) -> DataFrame:
    """Read a destination, marking vector columns with their length."""
    df = spark.table(table)
    cols = []
    for f in df.schema.fields:
        comment = f.metadata.get("comment", "")
        if f.dataType == VECTOR_TYPE and comment.startswith("vector("):
            dim = int(comment[len("vector(") : -1])
            cols.append(df[f"`{f.name}`"].alias(f.name, metadata={"vector_dim": dim}))
        else:
            cols.append(df[f"`{f.name}`"])
    return df.select(*cols)


def batched_write(df: DataFrame, table: str, batch_size: int) -> None:
    """Append ``df`` to ``table`` by plain append (no upsert).

    Columns are matched by name to the table's order. Each output file holds
    at most ``batch_size`` rows and the last, partial batch is flushed with
    the rest; Spark commits each task's files together, so a failed task
    leaves no partial batch behind.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    target = df.sparkSession.table(table).columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks destination column(s) {missing}")
    (
        df.select(*[df[f"`{c}`"] for c in target])
        .write.option("maxRecordsPerFile", batch_size)
        .insertInto(table)
    )


def replace_rows(
    rows: DataFrame, name: str, location_root: str, vectors: Sequence[str], dim: int = DEFAULT_DIM, batch_size: int = 10_000
) -> DataFrame:
    """Make ``rows`` the whole content of a table, whose last columns are ``vectors``; returns it as read back.

    The rows are written to a staging table first, so the old content stays
    readable until all are there.
    """
    spark, staging = rows.sparkSession, f"{name}__staging_{uuid.uuid4().hex[:12]}"
    create_table(spark, staging, rows.drop(*vectors).schema, location_root)
    added = ", ".join(f"`{v}` ARRAY<FLOAT> COMMENT 'vector({dim})'" for v in vectors)
    spark.sql(f"ALTER TABLE {quote(staging)} ADD COLUMNS ({added})")
    batched_write(rows, staging, batch_size)
    swap_in(spark, staging, name)
    return read_back(spark, name)


def table_details(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog says about a table: Type, Provider, Location and the like."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()}


def swap_in(spark: SparkSession, staging: str, destination: str) -> None:
    """Make the staged table's data the destination.

    A destination with the same columns, or only the first of them, is pointed
    at the staged folder in one catalog change, so there is no moment without a
    readable destination. One of another shape is renamed, replaced by the
    staging table and then dropped; if the staging table can't be renamed, it
    gets its name back. Old data files stay where they are.
    """
    if not spark.catalog.tableExists(destination):
        spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(destination)}")
        return
    columns = lambda t: [(f.name, f.dataType, f.metadata.get("comment")) for f in spark.table(t).schema.fields]
    new, old, details = columns(staging), columns(destination), table_details(spark, destination)
    alike = details.get("Provider") == "parquet" and "# Partition Information" not in details and details.get("Type") == "EXTERNAL"
    if alike and new[: len(old)] == old:
        added = ", ".join(
            f"`{name}` {kind.simpleString()}" + (f" COMMENT '{comment}'" if comment else "") for name, kind, comment in new[len(old) :]
        )
        if added:
            spark.sql(f"ALTER TABLE {quote(destination)} ADD COLUMNS ({added})")
        location = table_details(spark, staging)["Location"]
        spark.sql(f"ALTER TABLE {quote(destination)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(quote(destination))
        spark.sql(f"DROP TABLE {quote(staging)}")
        return
    aside = f"{destination}_replaced_{uuid.uuid4().hex[:8]}"
    spark.sql(f"ALTER TABLE {quote(destination)} RENAME TO {quote(aside)}")
    try:
        spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(destination)}")
    except Exception:
        spark.sql(f"ALTER TABLE {quote(aside)} RENAME TO {quote(destination)}")
        raise
    spark.sql(f"DROP TABLE {quote(aside)}")


def hadoop_rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder. One that has the name already is moved aside, so that
    a job that was stopped after this step can be run again."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    if fs.exists(d):
        aside = jvm.org.apache.hadoop.fs.Path(f"{dst.rstrip('/')}.replaced-{uuid.uuid4().hex[:8]}")
        if not fs.rename(d, aside):
            raise OSError(f"could not move {dst} aside")
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).mkdirs(p)
