"""Profiles of the text to embed and of stored vectors.

These reports plan inference cost and check destinations before a load.
Each is a single aggregation over the table with map-side combining: the
text columns are unpivoted into (column_name, value) rows and grouped by
column, so the work is spread over every task whatever the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecforge.functions.json import json_type, object_fields, normalize_json
from vecforge.functions.text import ABSENT_TOKENS, char_count, is_absent, text_kind, token_count
from vecforge.functions.vectors import DEFAULT_DIM, vector_is_valid, vector_problem


def unpivot_text(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """(column_name, value) rows, one per input row and column."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("string").alias(value)) for c in columns])
        ).alias("__p")
    ).select(f"__p.{name}", f"__p.{value}")


def absent_text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, kind): null, empty, none_token, blank or text, and
    whether that kind is gated (gets a NULL vector)."""
    kinds = unpivot_text(df, columns).withColumn("kind", text_kind("value"))
    return (
        kinds.groupBy("column_name", "kind")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("gated", F.col("kind").isin("null", "empty", "none_token"))
    )


def encoder_input_count(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ABSENT_TOKENS
) -> DataFrame:
    """Values the encoder must see per column after the gate, and how many
    distinct inputs (compared exactly)."""
    p = unpivot_text(df, columns).withColumn("__gated", is_absent("value", tokens))
    return p.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("__gated")).alias("rows_gated"),
        F.count_if(~F.col("__gated")).alias("rows_to_encode"),
        F.count_distinct(F.when(~F.col("__gated"), F.col("value"))).alias("distinct_inputs"),
    )


def embedding_char_volume(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ABSENT_TOKENS
) -> DataFrame:
    """Texts, code points and white-space tokens sent to the encoder."""
    p = unpivot_text(df, columns).filter(~is_absent("value", tokens))
    return p.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("texts"),
        F.coalesce(F.sum(char_count("value")), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.sum(token_count("value")), F.lit(0)).cast("bigint").alias("tokens"),
    )


def approx_distinct_texts(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ABSENT_TOKENS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-absent values per column.

    With the default relative standard deviation of 1% the estimate is
    within 5% with overwhelming probability; the sketch is a fixed few
    kilobytes per task whatever the data size.
    """
    p = unpivot_text(df, columns).filter(~is_absent("value", tokens))
    return p.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))


def text_length_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    tokens: Sequence[str] = ABSENT_TOKENS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate p50/p90/p99 of lengths (code points) and the exact maximum.

    ``percentile_approx`` keeps a bounded sketch per task; its rank error is
    at most ``n / accuracy``.
    """
    p = unpivot_text(df, columns).filter(~is_absent("value", tokens)).withColumn("__len", char_count("value"))
    q = F.percentile_approx("__len", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("column_name").agg(q.alias("__q"), F.max("__len").cast("bigint").alias("max_chars")).select(
        "column_name",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
        "max_chars",
    )


def payload_key_inventory(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Top-level keys of the valid JSON objects in ``payload``.

    NULL, invalid (duplicate keys included) and non-object payloads are
    skipped. Per key: rows having it, rows where it is JSON null, and the
    sorted distinct JSON types of its values.
    """
    valid = df.select(normalize_json(payload)["json"].alias("__json")).where("__json is not null")
    fields = valid.select(object_fields(F.try_parse_json("__json")).alias("__m")).filter(F.col("__m").isNotNull())
    kv = fields.select(F.explode("__m").alias("key_name", "__v")).withColumn("__t", json_type(F.col("__v")))
    return kv.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count_if(F.col("__t") == F.lit("null")).alias("null_values"),
        F.array_sort(F.collect_set("__t")).alias("value_types"),
    )


def vector_problems(
    df: DataFrame, key: str, columns: Sequence[str], dim: int = DEFAULT_DIM, suffix: str = "_embedding_vector"
) -> DataFrame:
    """One row per non-NULL bad vector: wrong_dimension, non_finite or
    zero_vector (the first that applies)."""
    p = df.select(
        F.col(f"`{key}`"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}{suffix}`").alias("v"))
                    for c in columns
                ]
            )
        ).alias("__p"),
    )
    return (
        p.select(
            F.col(f"`{key}`"),
            F.col("__p.column_name").alias("column_name"),
            vector_problem(F.col("__p.v"), dim).alias("problem"),
            F.size(F.col("__p.v")).alias("length"),
        )
        .filter(F.col("problem").isNotNull())
    )


def vector_coverage(
    df: DataFrame, columns: Sequence[str], dim: int = DEFAULT_DIM, suffix: str = "_embedding_vector"
) -> DataFrame:
    """Rows with no vector, a valid vector or an invalid one, per column."""
    p = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}{suffix}`").alias("v")) for c in columns]
            )
        ).alias("__p")
    ).select("__p.column_name", F.col("__p.v").alias("v"))
    valid = vector_is_valid(F.col("v"), dim, allow_zero=False)
    return p.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("null_vectors"),
        F.count_if(valid).alias("valid_vectors"),
        F.count_if(F.col("v").isNotNull() & ~valid).alias("invalid_vectors"),
    )


def vector_norm_profile(
    df: DataFrame, columns: Sequence[str], suffix: str = "_embedding_vector", tolerance: float = 1e-3
) -> DataFrame:
    """Per vector column: how many non-NULL vectors, their L2 norms (least,
    mean, greatest), how many are not unit length within ``tolerance``, and
    the mean count of non-zero elements - a check that an encoder still
    normalises and still fills its vectors. Vectors with a NaN, infinite or
    NULL element are counted apart and left out of the norm figures."""
    p = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}{suffix}`").alias("v")) for c in columns])
        ).alias("__p")
    ).select("__p.column_name", F.col("__p.v").alias("v"))
    p = p.filter(F.col("v").isNotNull())
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0).cast("double"), lambda a, x: a + x.cast("double") * x.cast("double")))
    p = p.withColumn("__finite", finite).withColumn("__norm", F.when(F.col("__finite"), norm))
    p = p.withColumn("__nz", F.when(F.col("__finite"), F.size(F.filter("v", lambda x: x != F.lit(0.0)))))
    return p.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("vectors"),
        F.count_if(~F.col("__finite")).alias("non_finite"),
        F.min("__norm").alias("min_norm"),
        F.avg("__norm").alias("mean_norm"),
        F.max("__norm").alias("max_norm"),
        F.count_if(F.abs(F.col("__norm") - F.lit(1.0)) > F.lit(tolerance)).alias("not_unit"),
        F.avg("__nz").alias("mean_nonzero"),
    )
