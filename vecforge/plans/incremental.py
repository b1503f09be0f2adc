"""Keep a destination of vectors up to date without rebuilding it.

The destination is a keyed table (``vecforge.sinks.keyed``): a run sends only
changed rows to the encoder and rewrites only the partitions that hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecforge.functions.encoders import HashingEncoder
from vecforge.functions.text import is_absent
from vecforge.functions.vectors import vector_is_valid
from vecforge.operators.embed import embed_text_columns, spread
from vecforge.operators.rules import TableSpec, first_failed_rule, row_checks
from vecforge.operators.versions import latest_versions
from vecforge.sinks.dead_letters import dead_letter_records, write_dead_letters
from vecforge.sinks.keyed import hashed_keys, read_keyed, update_keyed_table


def merge_source(
    spark: SparkSession, source: DataFrame, destination: str, rules: TableSpec, error_folder: str, *,
    key: str = "record_id", version: str = "updated_at", columns: Sequence[str] = ("col1", "col2"), encoder=None,
) -> DataFrame:
    """Insert, update and delete records so that ``destination`` follows ``source``.

    Each record counts with its latest version. Records that ``rules`` refuse are
    written to ``error_folder`` and leave the destination, as do those that the
    source no longer has. Only records that are new, whose text changed, or whose
    stored vectors do not match the gate (NULL exactly when the text is absent,
    else finite and of full length) reach the encoder. Returns their keys. To find
    them, the destination's texts are compared, not its vectors.
    """
    encoder = encoder or HashingEncoder()
    current = latest_versions(source.select(key, version, *columns), key, version).drop(version)
    reason = "__reason"
    current = current.withColumn(reason, first_failed_rule(row_checks(rules, current.columns)))
    refused = current.where(F.col(reason).isNotNull())
    write_dead_letters(dead_letter_records(refused, reason, [key, *columns]), error_folder)
    wanted = current.where(F.col(reason).isNull()).drop(reason)

    def matches_gate(c: str):
        vector = F.col(f"{c}_embedding_vector")
        return F.when(is_absent(c), vector.isNull()).otherwise(vector_is_valid(vector, encoder.dim))

    good = F.lit(True)
    for c in columns:
        good &= matches_gate(c)
    stored = read_keyed(spark, destination)
    held = stored.select(F.col(key).alias("__key"), *(F.col(c).alias(f"__{c}") for c in columns), good.alias("__good"))
    both = wanted.join(held, F.col(key).eqNullSafe(F.col("__key")), "left")
    same = F.coalesce(F.col("__good"), F.lit(False))
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    fresh = embed_text_columns(spread(both.where(~same).select(key, *columns)), columns, encoder)
    vanished = held.join(wanted.select(key), F.col(key).eqNullSafe(F.col("__key")), "left_anti").select(F.col("__key").alias(key))
    return update_keyed_table(spark, destination, fresh, vanished)


def reembed_stale_vectors(
    spark: SparkSession, destination: str, encoder, *, columns: Sequence[str] = ("col1", "col2"),
    model: str = "model_name", stamp: str = "embedded_at",
) -> DataFrame:
    """Embed the rows again that another encoder, or none, is named for; returns their keys.

    Their vectors, model name and time become this run's. All other rows stay as
    they are, so a second run with the same encoder changes nothing.
    """
    stored = read_keyed(spark, destination)
    stale = stored.where(~F.col(model).eqNullSafe(F.lit(encoder.name)))
    fresh = embed_text_columns(spread(stale.drop(*(f"{c}_embedding_vector" for c in columns))), columns, encoder)
    now = F.current_timestamp().cast(stored.schema[stamp].dataType)
    return update_keyed_table(spark, destination, fresh.withColumns({model: F.lit(encoder.name), stamp: now}))


def with_flag(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add whether a row's key is one of ``keys``, which are stored and distinct."""
    marked = hashed_keys(keys.select(F.col(key).alias("__key"), F.lit(True).alias(flag)))
    return rows.join(marked, F.col(key).eqNullSafe(F.col("__key")), "left").drop("__key").withColumn(flag, F.coalesce(flag, F.lit(False)))
