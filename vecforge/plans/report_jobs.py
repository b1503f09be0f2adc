"""Planning and validation reports over source text and stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecforge.operators import profiles as P
from vecforge.sources.tables import read_table

EMBEDDED = ("col1", "col2")


def _src(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_records").select(*EMBEDDED)


def absent_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of NULL, empty, 'None', blank and real text per column."""
    return P.absent_text_profile(_src(spark, tables_dir), EMBEDDED)


def encoder_input_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values the encoder must see per column, and distinct ones."""
    return P.encoder_input_count(_src(spark, tables_dir), EMBEDDED)


def embedding_char_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts, code points and tokens sent to the encoder per column."""
    return P.embedding_char_volume(_src(spark, tables_dir), EMBEDDED)


def approx_distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct texts to embed per column (HyperLogLog++)."""
    return P.approx_distinct_texts(_src(spark, tables_dir), EMBEDDED)


def text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate length percentiles and the exact maximum per column."""
    return P.text_length_quantiles(_src(spark, tables_dir), EMBEDDED)


def payload_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of the valid JSON payloads, with null counts and types."""
    src = read_table(spark, tables_dir, "source_records").select("payload")
    return P.payload_key_inventory(src)


def validate_stored_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors a 768-element column would refuse, or all zeros."""
    stored = read_table(spark, tables_dir, "stored_vectors")
    return P.vector_problems(stored, "record_id", EMBEDDED).select("record_id", "column_name", "problem", "length")


def vector_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, valid and invalid stored vectors per column."""
    return P.vector_coverage(read_table(spark, tables_dir, "stored_vectors"), EMBEDDED)


def vector_norm_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Norm and fill statistics of the stored vectors per column."""
    return P.vector_norm_profile(read_table(spark, tables_dir, "stored_vectors"), EMBEDDED)
