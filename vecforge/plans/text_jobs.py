"""Jobs over the text and vector columns of the tables in one folder.

Each job takes a Spark session and the folder holding the tables
(``{folder}/{name}.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecforge.functions import json as J
from vecforge.functions import text as X
from vecforge.functions import vectors as V
from vecforge.operators import embed as E
from vecforge.operators import records as R
from vecforge.operators.rules import load_table_spec
from vecforge.sources.tables import read_table

EMBEDDED = ("col1", "col2")


def embed_documents_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the default-encoder embedding of its text.

    Absent text (NULL, '' or 'None') gets a NULL vector and never reaches
    the encoder.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = E.embed_text_columns(E.spread(docs), ["text"])
    return out.select("doc_id", "text_embedding_vector")


def embedding_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All source columns plus the cleaned working copy of col1 and col2."""
    return E.embedding_inputs(read_table(spark, tables_dir, "source_records"), EMBEDDED)


def fill_blank_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs of col1 and col2: NULL and '' made one space."""
    src = read_table(spark, tables_dir, "source_records")
    return src.select(
        "record_id",
        "updated_at",
        X.fill_blank_text("col1").alias("col1_input"),
        X.fill_blank_text("col2").alias("col2_input"),
    )


def stringify_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """col1 and amount as text, NULL written as 'None'."""
    src = read_table(spark, tables_dir, "source_records")
    return src.select(
        "record_id",
        "updated_at",
        X.stringify("col1").alias("col1_text"),
        X.stringify("amount").alias("amount_text"),
    )


def embed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """col1 and col2 working copies replaced by their embeddings (no gate)."""
    src = read_table(spark, tables_dir, "source_records").select("record_id", "updated_at", *EMBEDDED)
    prepared = E.embedding_inputs(src, EMBEDDED)
    out = E.embed_columns(E.spread(prepared), [f"{c}_embedding" for c in EMBEDDED])
    return out.select("record_id", "updated_at", "col1_embedding", "col2_embedding")


def vector_null_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors with NULL where the text is absent."""
    stored = read_table(spark, tables_dir, "stored_vectors")
    gated = E.vector_null_gate(stored, {f"{c}_embedding_vector": c for c in EMBEDDED})
    return gated.select("record_id", "col1_embedding_vector", "col2_embedding_vector")


def output_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """documents shaped to the document_vectors column list."""
    spec = load_table_spec(read_table(spark, tables_dir, "column_rules"), "document_vectors")
    return R.output_projection(read_table(spark, tables_dir, "documents"), R.target_schema(spec))


def flatten_record_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-NULL record of each batch, with its list position."""
    return R.flatten_record_batches(read_table(spark, tables_dir, "record_batches"))


def vectors_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors as [a, b, ...] literals; NULL stays NULL."""
    stored = read_table(spark, tables_dir, "stored_vectors")
    return stored.select(
        "record_id",
        V.vector_to_text("col1_embedding_vector").alias("col1_vector_text"),
        V.vector_to_text("col2_embedding_vector").alias("col2_vector_text"),
    )


def text_to_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported literals parsed at dimension 768, with a validity flag."""
    ex = read_table(spark, tables_dir, "vector_exports")
    p = V.parse_vector_literal("vector_text", V.DEFAULT_DIM)
    return ex.select("export_id", p.alias("__p")).select("export_id", "__p.vector", "__p.valid")


def normalize_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads in canonical JSON form, with a validity flag."""
    src = read_table(spark, tables_dir, "source_records")
    n = J.normalize_json("payload")
    return src.select("record_id", "updated_at", n.alias("__n")).select(
        "record_id",
        "updated_at",
        F.col("__n.json").alias("payload_json"),
        F.col("__n.valid").alias("payload_valid"),
    )
