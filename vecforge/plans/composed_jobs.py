"""Jobs that embed texts put together from versions, joined tables and JSON documents.

Each job takes a Spark session and the folder holding the tables, replaces its
destination table with this run's rows, and returns that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecforge.functions.json import string_values
from vecforge.functions.text import ABSENT_TOKENS
from vecforge.operators import embed as E
from vecforge.operators.history import add_periods, record_events
from vecforge.operators.joined_text import customer_texts
from vecforge.session import new_work_dir
from vecforge.sinks.dead_letters import dead_letter_records, write_dead_letters
from vecforge.sinks.tables import replace_rows
from vecforge.sources.tables import read_table


def vectorize_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each record's texts with its vectors and period of validity,
    so that a search can be run as of any past moment."""
    source, changes = (read_table(spark, tables_dir, t) for t in ("source_records", "source_changes"))
    versions = add_periods(record_events(source, changes)).where("not ended")
    versions = versions.select("record_id", "valid_from", "valid_to", "col1", "col2")
    rows = E.embed_text_columns(E.spread(versions), ["col1", "col2"])
    return replace_rows(rows, "record_history", new_work_dir(spark, "tables"), ["col1_embedding_vector", "col2_embedding_vector"])


def _embed_composed(texts: DataFrame, text: str, vector: str) -> DataFrame:
    """Add the vector of a composed text, NULL where it is empty."""
    return E.encode_columns(E.spread(texts), {vector: F.col(text)}, skip={vector: F.col(text) == ""})


def vectorize_joined_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text and vector per customer: where they are and what they buy."""
    tables = (read_table(spark, tables_dir, t) for t in ("customer", "nation", "orders", "lineitem", "part"))
    rows = _embed_composed(customer_texts(*tables), "profile_text", "profile_vector")
    return replace_rows(rows, "customer_profiles", new_work_dir(spark, "tables"), ["profile_vector"])


def vectorize_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text and vector per raw JSON document, made of all its string values.

    Texts that are no valid JSON become dead letters.
    """
    source, parsed = read_table(spark, tables_dir, "source_records"), new_work_dir(spark, "json-documents")
    values = source.where("payload is not null").select("record_id", "updated_at", "payload", string_values("payload").alias("values"))
    kept = F.filter("values", lambda v: ~v.isin(*ABSENT_TOKENS))
    refused = F.when(F.col("values").isNull(), F.col("payload"))
    values.select("record_id", "updated_at", F.array_join(kept, "\n").alias("document_text"), refused.alias("payload")).write.parquet(parsed)
    found = spark.read.parquet(parsed)
    letters = found.where("document_text is null").withColumn("message", F.lit("payload is not valid JSON"))
    write_dead_letters(
        dead_letter_records(letters, "message", ["record_id", "updated_at", "payload"]), f"{new_work_dir(spark, 'errors')}/vectorize-json-documents"
    )
    rows = _embed_composed(found.where("document_text is not null").drop("payload"), "document_text", "document_vector")
    return replace_rows(rows, "json_documents", new_work_dir(spark, "tables"), ["document_vector"])
