"""One vector for every distinct text, so that each text costs one encoder call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.functions.encoders import HashingEncoder
from vecforge.functions.text import is_absent
from vecforge.functions.vectors import DEFAULT_DIM, VECTOR_TYPE, vector_is_valid
from vecforge.operators.embed import encode_columns, spread
from vecforge.sinks.tables import batched_write, create_table

STORE = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("vector", VECTOR_TYPE, metadata={"comment": f"vector({DEFAULT_DIM})"}),
    T.StructField("reused", T.BooleanType()),
])


def count_texts(*columns: DataFrame) -> DataFrame:
    """(text, uses): each distinct text in one-column tables, except absent ones."""
    values = columns[0].toDF("text")
    for c in columns[1:]:
        values = values.unionAll(c.toDF("text"))
    return values.where(~is_absent("text")).groupBy("text").agg(F.count(F.lit(1)).alias("uses"))


def reusable_vectors(
    stored: DataFrame, model: str, columns: tuple[str, ...] = ("col1", "col2"), key: str = "record_id", dim: int = DEFAULT_DIM
) -> DataFrame:
    """(text, vector): for each stored text its latest usable vector by the encoder ``model``.

    Of vectors stored at the same time the one with the greatest key counts, then
    the first column's. Unusable are vectors of another length, with a non-finite
    element or all zeros.
    """
    pairs = None
    for i, c in enumerate(columns):
        part = stored.where(F.col("model_name") == model).select(
            F.col(c).alias("text"), F.col(f"{c}_embedding_vector").alias("vector"), F.struct("embedded_at", key, F.lit(-i)).alias("order")
        )
        pairs = part if pairs is None else pairs.unionAll(part)
    usable = pairs.where(F.col("text").isNotNull() & vector_is_valid("vector", dim, allow_zero=False))
    return usable.groupBy("text").agg(F.max_by("vector", "order").alias("vector"))


def create_text_store(spark: SparkSession, name: str, location_root: str) -> None:
    """An empty store: text, vector and whether the vector was taken over from elsewhere."""
    create_table(spark, name, STORE, location_root)


def add_missing_texts(spark: SparkSession, texts: DataFrame, store: str, known: DataFrame | None = None, encoder=None) -> None:
    """Append the distinct ``texts`` that ``store`` lacks.

    Texts in ``known`` (text, vector) take that vector unchanged; only the others
    reach the encoder. What the store has stays as it is, so a second run over the
    same texts encodes nothing and writes nothing.
    """
    encoder = encoder or HashingEncoder()
    held = spark.table(store).select(F.col("text").alias("__held"))
    missing = texts.select("text").join(held, F.col("text") == F.col("__held"), "left_anti")
    if known is None:
        found = missing.withColumn("vector", F.lit(None).cast(VECTOR_TYPE))
    else:
        found = missing.join(known.select("text", "vector"), "text", "left")
    reused = F.col("vector").isNotNull()
    encoded = encode_columns(spread(found), {"__new": F.col("text")}, encoder, skip={"__new": reused})
    rows = encoded.select("text", F.coalesce("vector", "__new").alias("vector"), reused.alias("reused"))
    batched_write(rows, store, 100_000)
