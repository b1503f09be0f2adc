"""Jobs over dead-letter files from earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecforge.operators import dead_letters as D
from vecforge.operators.embed import embed_text_columns, spread
from vecforge.session import new_work_dir
from vecforge.sources.tables import read_table


def write_quarantine(quarantine: DataFrame, folder: str) -> None:
    """Keep unreadable dead-letter files, with their path, as JSON Lines."""
    quarantine.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)


def read_error_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per refused record; unreadable files go to a quarantine."""
    files = read_table(spark, tables_dir, "error_files")
    readable, quarantine = D.split_error_files(files)
    write_quarantine(quarantine, new_work_dir(spark, "quarantine"))
    return D.error_records(readable)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, records, distinct keys and time range per job and message."""
    files = read_table(spark, tables_dir, "error_files")
    readable, _ = D.split_error_files(files)
    return D.reject_summary(readable)


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest copy of each refused record, re-checked and embedded if now
    loadable."""
    return replay(read_table(spark, tables_dir, "error_files"))


def replay(files: DataFrame) -> DataFrame:
    """Latest copy of each record refused in ``files`` (path, job_name,
    written_at, body), such as ``read_dead_letters`` gives, re-checked and
    embedded if now loadable. Records without a record_id can't be told apart
    and are left out; unreadable bodies go to a quarantine."""
    readable, quarantine = D.split_error_files(files)
    write_quarantine(quarantine, new_work_dir(files.sparkSession, "quarantine"))
    latest = D.latest_refused_records(D.error_records(readable)).select("record_id", "col1", "col2")
    reason = (
        F.when(F.col("col2").isNull(), F.lit("not_null:col2"))
        .when(F.char_length("col2") > F.lit(64), F.lit("too_long:col2"))
    )
    checked = latest.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("loadable")).otherwise(F.lit("refused"))
    )
    loadable = embed_text_columns(spread(checked.filter(F.col("status") == "loadable")), ["col1", "col2"])
    refused = checked.filter(F.col("status") == "refused").withColumns(
        {
            "col1_embedding_vector": F.lit(None).cast("array<float>"),
            "col2_embedding_vector": F.lit(None).cast("array<float>"),
        }
    )
    cols = ["record_id", "col1", "col2", "status", "reason", "col1_embedding_vector", "col2_embedding_vector"]
    return loadable.select(*cols).unionByName(refused.select(*cols))


def dead_letter_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused records per job, message and day over readable error files."""
    readable, _ = D.split_error_files(read_table(spark, tables_dir, "error_files"))
    return D.reject_trend(readable)
