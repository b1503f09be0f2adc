"""Row-shape operators: output projection and record-batch flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.operators.rules import TableSpec, spark_type


def target_schema(spec: TableSpec) -> T.StructType:
    """Spark schema of a destination definition, in ordinal order."""
    return T.StructType(
        [T.StructField(c.name, spark_type(c), c.nullable) for c in spec.columns]
    )


def output_projection(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape rows to ``schema``: matching columns (same name, case-sensitive)
    keep their values unchanged, missing ones become typed NULLs, and
    columns not in the target are dropped."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def flatten_record_batches(
    df: DataFrame,
    records: str = "records",
    keep: Sequence[str] = ("batch_id", "emitted_at"),
    index: str = "item_index",
) -> DataFrame:
    """One row per non-NULL item of each list, with its list position.

    NULL and empty lists give no rows; positions count NULL items, so
    ``index`` is the item's place in the original list. An item whose
    fields are all NULL is still a record. Each list is exploded where it
    lies (no shuffle); lists are bounded by what one writer call handed
    over.
    """
    exploded = df.select(
        *[F.col(f"`{k}`") for k in keep],
        F.posexplode(F.col(f"`{records}`")).alias(index, "__item"),
    ).filter(F.col("__item").isNotNull())
    fields = df.schema[records].dataType.elementType.fieldNames()
    return exploded.select(
        *[F.col(f"`{k}`") for k in keep],
        F.col(index).cast("int").alias(index),
        *[F.col(f"__item.`{f}`").alias(f) for f in fields],
    )
