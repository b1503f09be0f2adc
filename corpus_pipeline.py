"""Prepare a document table for training a language model.

``run`` applies the stages in order: drop texts without a language, keep one of
each group of near duplicates, drop texts that hold benchmark passages, redact
secrets, and encode what is left. Each stage's result is written and read
again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecforge.llm.decontamination import mark_overlaps
from vecforge.llm.jobs import is_contaminated, piece_model
from vecforge.llm.language import UNDETERMINED, fit_language, identify_language
from vecforge.llm.near_duplicates import near_duplicate_groups
from vecforge.llm.pieces import round_trip
from vecforge.llm.secret_scan import find_secrets, redact_secrets
from vecforge.session import new_work_dir
from vecforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language can't be told: NULL, empty or without a letter.

    Documents without a language get the one found.
    """
    found = identify_language(docs, fit_language(docs), output="found_language")
    told = found.where(F.col("found_language")["lang"] != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", F.col("found_language")["lang"])).drop("found_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one row of each id; NULL ids stay.

    Texts are near duplicates if they share four fifths of their runs of five words.
    """
    groups = near_duplicate_groups(docs, width=5, percent=80)
    kept = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least one word in twenty stands in a benchmark passage."""
    marked = mark_overlaps(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.where(~is_contaminated()).drop("overlap")


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings by a mark and count the characters anew."""
    clean = redact_secrets(find_secrets(docs)).drop("secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    encoded = round_trip(docs, piece_model())
    ids, decoded = F.col("round_trip")["pieces"], F.col("round_trip")["decoded"]
    lossless = decoded == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", ids.alias("pieces"), F.size(ids).alias("n_tokens"), lossless.alias("lossless"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
