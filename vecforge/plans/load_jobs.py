"""Load jobs: rule checks, table writes, full and incremental refreshes.

Jobs that write take their output folders from the session's shared
checkpoint folder (``spark.checkpoint.dir``), each under a fresh name, and
return what they read back from the written destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.functions.encoders import LengthLimitedEncoder
from vecforge.functions.vectors import DEFAULT_DIM, parse_vector_literal, vector_is_valid, vector_to_text
from vecforge.operators import embed as E
from vecforge.operators import rules as RU
from vecforge.operators.passages import split_passages
from vecforge.operators.records import flatten_record_batches
from vecforge.plans import vectorize as VZ
from vecforge.plans.incremental import merge_source, with_flag
from vecforge.plans.text_store import add_missing_texts, count_texts, create_text_store, reusable_vectors
from vecforge.session import new_work_dir
from vecforge.sinks import dead_letters as DL
from vecforge.sinks import tables as TB
from vecforge.sinks.keyed import create_keyed_table, read_keyed
from vecforge.sources import tables as S

EMBEDDED = ("col1", "col2")
ORDER = ("ingested_at", "updated_at")
PROFILE = "profile_vectors"
DOCUMENTS = "document_vectors"


def profile_rules(spark: SparkSession, tables_dir: str) -> RU.TableSpec:
    """The profile_vectors destination rules from the column_rules table."""
    return RU.load_table_spec(S.read_table(spark, tables_dir, "column_rules"), PROFILE)


def isolate_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source row's outcome under the profile_vectors rules."""
    src = S.read_table(spark, tables_dir, "source_records")
    out = RU.apply_rules(src, profile_rules(spark, tables_dir), ORDER)
    return out.select("record_id", "ingested_at", "updated_at", "status", "reason")


def destination_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile_vectors rule each source row breaks, one row each."""
    src = S.read_table(spark, tables_dir, "source_records")
    out = RU.rule_violations(src, profile_rules(spark, tables_dir), ORDER)
    return out.select("record_id", "ingested_at", "updated_at", "rule")


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (status, reason); the counts sum to the source row count."""
    return (
        isolate_bad_rows(spark, tables_dir)
        .groupBy("status", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def validate_source_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns against the destination definition, before any row
    is read (only the schema and the column rules are consulted)."""
    src = S.read_table(spark, tables_dir, "source_records")
    rows = RU.schema_report(src.schema, profile_rules(spark, tables_dir), EMBEDDED)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored source rows, copies and NULL-valued rows included."""
    return S.row_count(S.read_table(spark, tables_dir, "source_records"))


def page_slice(spark: SparkSession, tables_dir: str, page: int = 3, size: int = 100) -> DataFrame:
    """One page of the source in (record_id, ingested_at, updated_at) order."""
    src = S.read_table(spark, tables_dir, "source_records")
    return S.page_slice(src, ("record_id", "ingested_at", "updated_at"), page, size)


def partitioned_scan(spark: SparkSession, tables_dir: str, num_ranges: int = 16) -> DataFrame:
    """The whole source read as key ranges of record_id, each row once."""
    src = S.read_table(spark, tables_dir, "source_records")
    return S.partitioned_scan(src, "record_id", num_ranges)


def batched_write(spark: SparkSession, tables_dir: str, batch_size: int = 10_000) -> DataFrame:
    """Append source_records to a fresh destination in batches; read back."""
    root = new_work_dir(spark, "tables")
    source = S.table_path(tables_dir, "source_records")
    name = f"batched_{root.rsplit('-', 1)[-1]}"
    TB.replace_table_like(spark, source, name, root)
    TB.batched_write(S.open_source(spark, source), name, batch_size)
    return TB.read_back(spark, name)


def _run_profile_load(spark: SparkSession, tables_dir: str, **kw) -> VZ.LoadResult:
    return VZ.vectorize_table(
        spark,
        S.table_path(tables_dir, "source_records"),
        "profile",
        new_work_dir(spark, "errors"),
        kw.pop("job_name", "vectorize-profile"),
        kw.pop("read_batch_size", 10_000),
        kw.pop("write_batch_size", 10_000),
        rules=profile_rules(spark, tables_dir),
        location_root=new_work_dir(spark, "tables"),
        columns=EMBEDDED,
        order_by=ORDER,
        **kw,
    )


def vectorize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of profile_vectors from source_records; the destination
    as read back."""
    return VZ.destination_frame(spark, _run_profile_load(spark, tables_dir))


def encoder_failure_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh with an encoder that takes at most 512 tokens: longer
    texts become dead letters instead of failing the job."""
    result = _run_profile_load(
        spark,
        tables_dir,
        encoder=LengthLimitedEncoder(),
        encoder_failures="dead_letter",
        job_name="vectorize-profile-tolerant",
    )
    return VZ.destination_frame(spark, result)


def vectorize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of document_vectors from documents (text and source)."""
    spec = RU.load_table_spec(S.read_table(spark, tables_dir, "column_rules"), DOCUMENTS)
    result = VZ.vectorize_table(
        spark,
        S.table_path(tables_dir, "documents"),
        "document",
        new_work_dir(spark, "errors"),
        "vectorize-documents",
        10_000,
        10_000,
        rules=spec,
        location_root=new_work_dir(spark, "tables"),
        columns=("text", "source"),
        order_by=("doc_id",),
    )
    return VZ.destination_frame(spark, result)


RECORD_BATCH_RULES = RU.TableSpec(
    "record_vectors",
    (
        RU.ColumnRule("record_id", 1, "bigint", nullable=True, is_unique=True),
        RU.ColumnRule("col1", 2, "text"),
        RU.ColumnRule("col2", 3, "varchar(64)", nullable=False, max_chars=64),
    ),
)


def vectorize_record_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten record batches, embed col1 and col2, load keyed by record_id
    (first record per key in emission order wins)."""
    flat = flatten_record_batches(S.read_table(spark, tables_dir, "record_batches"))
    result = VZ.vectorize_frame(
        spark,
        flat,
        "record_vectors",
        new_work_dir(spark, "errors"),
        "vectorize-record-batches",
        rules=RECORD_BATCH_RULES,
        location_root=new_work_dir(spark, "tables"),
        columns=EMBEDDED,
        order_by=("emitted_at", "batch_id", "item_index"),
        store_columns=("record_id", "col1", "col2"),
    )
    return VZ.destination_frame(spark, result)


def import_vector_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse exported literals at dimension 768: loaded vectors go to a
    vector table, malformed ones to dead letters; one status row each."""
    ex = S.read_table(spark, tables_dir, "vector_exports")
    p = parse_vector_literal("vector_text", DEFAULT_DIM)
    parsed = ex.withColumn("__p", p).select(
        "export_id",
        "record_id",
        "column_name",
        "vector_text",
        F.col("__p.vector").alias("vector"),
        F.when(F.col("vector_text").isNull(), F.lit("null"))
        .when(F.col("__p.valid"), F.lit("loaded"))
        .otherwise(F.lit("rejected"))
        .alias("status"),
    )
    root = new_work_dir(spark, "tables")
    name = f"imported_vectors_{root.rsplit('-', 1)[-1]}"
    schema = T.StructType(
        [
            T.StructField("export_id", T.LongType()),
            T.StructField("record_id", T.LongType()),
            T.StructField("column_name", T.StringType()),
        ]
    )
    TB.create_table(spark, name, schema, root)
    spark.sql(f"ALTER TABLE {TB.quote(name)} ADD COLUMNS (`vector` ARRAY<FLOAT> COMMENT 'vector({DEFAULT_DIM})')")
    TB.batched_write(parsed.filter(F.col("status") == "loaded"), name, 10_000)
    rejects = parsed.filter(F.col("status") == "rejected").withColumn(
        "__msg", F.lit(f"malformed vector literal for dimension {DEFAULT_DIM}")
    )
    DL.write_dead_letters(
        DL.dead_letter_records(rejects, "__msg", ["export_id", "record_id", "column_name", "vector_text"]),
        f"{new_work_dir(spark, 'errors')}/import-vector-exports",
    )
    loaded = TB.read_back(spark, name).withColumn("status", F.lit("loaded"))
    others = parsed.filter(F.col("status") != "loaded").select(
        "export_id", "record_id", "column_name", "vector", "status"
    )
    return loaded.select("export_id", "record_id", "column_name", "vector", "status").unionByName(others)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("col1_vector_text", T.StringType()),
        T.StructField("col2_vector_text", T.StringType()),
    ]
)


def export_destination_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors a 768-element column accepts, exported as literals to a CSV
    folder for a bulk load; rows with other vectors become dead letters."""
    stored = S.read_table(spark, tables_dir, "stored_vectors")
    ok = None
    for c in EMBEDDED:
        v = F.col(f"{c}_embedding_vector")
        e = v.isNull() | vector_is_valid(v, DEFAULT_DIM)
        ok = e if ok is None else ok & e
    marked = stored.withColumn("__ok", ok)
    good = marked.filter("__ok").select(
        "record_id",
        *[vector_to_text(f"{c}_embedding_vector").alias(f"{c}_vector_text") for c in EMBEDDED],
    )
    folder = new_work_dir(spark, "exports")
    good.write.option("header", "true").option("quoteAll", "true").csv(folder)
    bad = marked.filter(~F.col("__ok")).withColumn(
        "__msg", F.lit(f"vector is not NULL or {DEFAULT_DIM} finite elements")
    )
    DL.write_dead_letters(
        DL.dead_letter_records(bad, "__msg", stored.columns), f"{new_work_dir(spark, 'errors')}/export-destination-text"
    )
    return spark.read.option("header", "true").schema(EXPORT_SCHEMA).csv(folder)


def incremental_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a destination holding stored_vectors up to date with the current
    source_records; the destination as read back, with the records embedded now."""
    root = new_work_dir(spark, "tables")
    name = f"profile_vectors_incremental_{root.rsplit('-', 1)[-1]}"
    vectors = [f"{c}_embedding_vector" for c in EMBEDDED]
    stored = S.read_table(spark, tables_dir, "stored_vectors").select("record_id", *EMBEDDED, *vectors)
    create_keyed_table(spark, name, stored, "record_id", root)
    source, errors = S.read_table(spark, tables_dir, "source_records"), new_work_dir(spark, "errors")
    embedded = merge_source(spark, source, name, profile_rules(spark, tables_dir), f"{errors}/incremental-vectorize")
    return with_flag(read_keyed(spark, name), embedded, "record_id", "reembedded")


STORE_MODEL = "encoder-v2"


def shared_text_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector for every distinct text of the source, its changes and the record
    batches, with how often it is used and whether a stored vector was reused."""
    source, changes = (S.read_table(spark, tables_dir, t) for t in ("source_records", "source_changes"))
    records = flatten_record_batches(S.read_table(spark, tables_dir, "record_batches"))
    counted = new_work_dir(spark, "text-uses")
    count_texts(*(t.select(c) for t in (source, changes, records) for c in EMBEDDED)).write.parquet(counted)
    texts, root = spark.read.parquet(counted), new_work_dir(spark, "tables")
    store = f"text_vectors_{root.rsplit('-', 1)[-1]}"
    create_text_store(spark, store, root)
    add_missing_texts(spark, texts, store, reusable_vectors(S.read_table(spark, tables_dir, "stored_vectors"), STORE_MODEL))
    return texts.join(TB.read_back(spark, store), "text").select("text", "uses", "vector", "reused")


def vectorize_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into overlapping passages of 200 words, each with its own
    vector, in a table that replaces the last run's."""
    root, name = new_work_dir(spark, "tables"), "document_passages"
    passages = split_passages(S.read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    rows = E.encode_columns(E.spread(passages), {"passage_vector": F.col("passage_text")})
    return TB.replace_rows(rows, name, root, ["passage_vector"])
