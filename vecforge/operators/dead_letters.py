"""Reading dead letters back: parse, quarantine, summarise, replay.

Bodies are parsed into Variants; a body is
readable when it is a JSON object whose ``records`` value is a list.
Unreadable bodies are not dropped silently: they are returned (and can be
written) as a quarantine with their path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecforge.functions.json import parse_json_text

RECORD_FIELDS = ("org_key", "col1", "col2", "amount", "updated_at")


def _parsed(files: DataFrame, body: str = "body") -> DataFrame:
    v = parse_json_text(body)
    recs = F.try_variant_get(v, "$.records", "array<variant>")
    readable = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & recs.isNotNull(), F.lit(False))
    return files.withColumn("__v", v).withColumn("__recs", recs).withColumn("__readable", readable)


def split_error_files(files: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """(readable files with their parsed records list, quarantined files)."""
    p = _parsed(files, body)
    readable = p.filter(F.col("__readable")).withColumn(
        "error_message", F.try_variant_get(F.col("__v"), "$.error_message", "string")
    )
    quarantine = p.filter(~F.col("__readable")).select(
        "path",
        *[c for c in files.columns if c not in ("path", body)],
        F.col(body),
        F.when(F.col(body) == F.lit(""), F.lit("empty_body"))
        .when(F.col("__v").isNull(), F.lit("not_json"))
        .otherwise(F.lit("no_records_list"))
        .alias("quarantine_reason"),
    )
    return readable.drop("__readable"), quarantine


def error_records(readable: DataFrame) -> DataFrame:
    """One row per element of each readable file's records list."""
    e = readable.select(
        "path",
        "job_name",
        "written_at",
        "error_message",
        F.posexplode(F.col("__recs")).alias("item_index", "__e"),
    )
    return e.select(
        "path",
        "job_name",
        "written_at",
        "error_message",
        F.col("item_index").cast("int").alias("item_index"),
        F.try_variant_get(F.col("__e"), "$.record_id", "bigint").alias("record_id"),
        *[F.try_variant_get(F.col("__e"), f"$.{f}", "string").alias(f) for f in RECORD_FIELDS],
        F.try_variant_get(F.col("__e"), "$.col1_embedding", "variant").isNotNull().alias("has_embedding"),
    )


def reject_summary(readable: DataFrame) -> DataFrame:
    """Per (job, message): readable files, records, distinct keys, time range."""
    per_file = readable.groupBy("job_name", "error_message").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.size("__recs")), F.lit(0)).cast("bigint").alias("records"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    keys = (
        error_records(readable)
        .groupBy(F.col("job_name").alias("__j"), F.col("error_message").alias("__m"))
        .agg(F.count_distinct("record_id").alias("distinct_records"))
    )
    j = per_file.join(
        keys, (F.col("job_name") == F.col("__j")) & F.col("error_message").eqNullSafe(F.col("__m")), "left"
    )
    return j.select(
        "job_name",
        "error_message",
        "files",
        "records",
        F.coalesce(F.col("distinct_records"), F.lit(0)).cast("bigint").alias("distinct_records"),
        "first_written",
        "last_written",
    )


def latest_refused_records(records: DataFrame) -> DataFrame:
    """Per record_id, the copy from the latest file (ties: greater path,
    then earlier list position, then the greater text of the record)."""
    cand = records.filter(F.col("record_id").isNotNull())
    row = F.struct(*[F.col(c) for c in cand.columns])
    order = F.struct(F.col("written_at"), F.col("path"), (-F.col("item_index")).alias("pos"), F.to_json(row).alias("text"))
    return cand.groupBy(F.col("record_id").alias("__k")).agg(F.max_by(row, order).alias("__r")).select("__r.*")


def reject_trend(readable: DataFrame) -> DataFrame:
    """Refused records per job, error message and day the file was written,
    to see whether a source's rejects grow from run to run."""
    return (
        error_records(readable)
        .withColumn("day", F.to_date("written_at"))
        .groupBy("job_name", "error_message", "day")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("path").alias("files"))
    )
