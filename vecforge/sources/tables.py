"""Table sources: Parquet folders, catalog tables, key-range scans, paging.

A source reference is either a catalog table name (``db.table`` or
``table``) or a path to Parquet data. Everything returned is a lazy
DataFrame, so filters and column selections applied later still reach the
scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.session import new_work_dir


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of a table stored in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_path(ref: str) -> bool:
    """Whether a source reference is a path rather than a table name."""
    return "/" in ref or ref.endswith(".parquet") or ":" in ref


def open_source(spark: SparkSession, ref: str) -> DataFrame:
    """A catalog table by name, or Parquet data by path."""
    return spark.read.parquet(ref) if is_path(ref) else spark.table(ref)


def _full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system and parent folders filled in, however it is written."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString().rstrip("/")


def _full_name(spark: SparkSession, table: str) -> tuple[str, ...]:
    """A table name as (catalog, database, table), in lower case."""
    parts = [(quoted or plain).replace("``", "`").lower() for quoted, plain in re.findall(r"`((?:[^`]|``)+)`|([^.`]+)", table)]
    default = [spark.catalog.currentCatalog(), spark.catalog.currentDatabase()]
    return tuple(x.lower() for x in default[: max(0, 3 - len(parts))]) + tuple(parts)


def _location(spark: SparkSession, ref: str) -> str | None:
    """The folder of a path or an existing table, NULL for views and unknown names."""
    if is_path(ref):
        return _full_path(spark, ref)
    if not spark.catalog.tableExists(ref):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ref}").where("col_name = 'Location'").collect()
    return _full_path(spark, rows[0]["data_type"]) if rows else None


def same_table(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two references name the same table or folder.

    Names are compared with their catalog and database filled in, and tables
    by their folder as well, so a table's path counts as the table, and so does
    a folder inside it or around it.
    """
    if not is_path(a) and not is_path(b) and _full_name(spark, a) == _full_name(spark, b):
        return True
    places = [f"{p}/" for p in (_location(spark, a), _location(spark, b)) if p]
    return len(places) == 2 and (places[0].startswith(places[1]) or places[1].startswith(places[0]))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: every stored row counted, copies and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def key_ranges(
    key: str, num_ranges: int, lower: int, upper: int
) -> list[Column]:
    """Disjoint predicates covering every key value, NULL included.

    Like Spark's JDBC partitioning, the bounds only set the stride: the
    first range is open below (and also takes NULL keys) and the last is
    open above, so no row is dropped whatever the bounds.
    """
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    k = F.col(f"`{key}`")
    if num_ranges == 1 or upper <= lower:
        return [F.lit(True)]
    stride = max(1, (upper - lower) // num_ranges)
    cuts = [lower + stride * i for i in range(1, num_ranges)]
    preds: list[Column] = [(k < F.lit(cuts[0])) | k.isNull()]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append((k >= F.lit(lo)) & (k < F.lit(hi)))
    preds.append(k >= F.lit(cuts[-1]))
    return preds


def partitioned_scan(
    df: DataFrame,
    key: str,
    num_ranges: int,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Read ``df`` as ``num_ranges`` key ranges, unioned.

    Each range is its own scan with a pushed-down range predicate, so a
    Parquet source skips row groups outside the range (file order follows
    the key) and a JDBC source gets one ``WHERE`` per range. Missing bounds
    come from one min/max aggregate over the key column only.
    """
    if lower is None or upper is None:
        b = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        lower = b["lo"] if lower is None else lower
        upper = b["hi"] if upper is None else upper
    if lower is None or upper is None:
        return df
    parts = [df.filter(p) for p in key_ranges(key, num_ranges, int(lower), int(upper))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


class SortedPages:
    """A table's rows in a fixed order, written once and read page by page.

    The ordering columns must make the order stable (rows equal on them must be
    exact copies). The sorted copy lies in the shared checkpoint folder, one
    folder for each partition of the sort, with each row's place in it. The
    partitions' row counts are kept, so a page reads only the folders that hold
    its rows, and no task holds more than its own partition.
    """

    PART, PLACE = "__part", "__place"

    def __init__(self, df: DataFrame, order_by: Sequence[str]):
        row, path = F.monotonically_increasing_id(), new_work_dir(df.sparkSession, "sorted-rows")
        keys = [F.col(f"`{c}`").asc_nulls_first() for c in order_by]
        # The id holds the partition in its upper bits and the row's place in the lower 33.
        numbered = df.orderBy(*keys).withColumn(self.PLACE, row.bitwiseAND((1 << 33) - 1)).withColumn(self.PART, F.shiftright(row, 33))
        numbered.write.partitionBy(self.PART).parquet(path)
        schema = T.StructType([*df.schema.fields, T.StructField(self.PLACE, T.LongType()), T.StructField(self.PART, T.LongType())])
        self.rows = df.sparkSession.read.schema(schema).parquet(path)
        self.counts = [tuple(r) for r in self.rows.groupBy(self.PART).count().orderBy(self.PART).collect()]

    def page(self, number: int, size: int) -> DataFrame:
        """Rows ``number * size`` to ``number * size + size - 1``; pages start at 0, one past the end is empty."""
        if number < 0 or size < 0:
            raise ValueError("page and size must be non-negative")
        start, inside = number * size, F.lit(False)
        for part, count in self.counts:
            low, high = max(start, 0), min(start + size, count)
            if low < high:
                inside |= (F.col(self.PART) == part) & (F.col(self.PLACE) >= low) & (F.col(self.PLACE) < high)
            start -= count
        return self.rows.filter(inside).orderBy(self.PART, self.PLACE).drop(self.PART, self.PLACE)


def page_slice(df: DataFrame, order_by: Sequence[str], page: int, size: int) -> DataFrame:
    """One page of ``df``. To read several, keep a ``SortedPages`` instead, which sorts once."""
    if page < 0 or size < 0:
        raise ValueError("page and size must be non-negative")
    return SortedPages(df, order_by).page(page, size)
