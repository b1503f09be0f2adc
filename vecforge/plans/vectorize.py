"""Full refresh: rebuild a destination with embedded text columns.

One DataFrame plan reads the source once, checks the destination's rules,
embeds the accepted rows and writes every row with its outcome into a
staging folder partitioned by outcome: the accepted part backs a staging
table, the refused part becomes staged dead letters. Only when both are
written is
the staging table swapped in as the destination and the dead-letter
folder renamed into place, so a stopped or failed run leaves the previous
destination readable and no partial dead letters in the job's folder. A
run started again with the same arguments gives the same result as one
uninterrupted run.

The encoder never sees rows that break a rule of their own, nor gated
(absent) text. Of rows that share a unique key it sees only the one that
loads, unless encoder failures are tolerated: then rows are encoded first, so
that a failed row leaves its key to the next good one. The source's rows
are counted before the load; loaded and refused rows are counted in what was
written, and a load that does not add up is not published.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.functions.text import ABSENT_TOKENS
from vecforge.functions.vectors import DEFAULT_DIM
from vecforge.operators.embed import embed_text_columns, spread
from vecforge.operators.rules import (
    LOADED,
    REJECTED,
    TableSpec,
    apply_rules,
    first_failed_rule,
    row_checks,
    schema_report,
)
from vecforge.sinks.dead_letters import (
    dead_letter_records,
    publish_dead_letters,
    staging_folder,
    write_dead_letters,
)
from vecforge.sinks.tables import (
    SameTableError,
    add_vector_columns,
    make_dirs,
    new_location,
    path_exists,
    quote,
    read_back,
    swap_in,
)
from vecforge.sources.tables import open_source, same_table

STATUS = "__load_status"
REASON = "__load_reason"
ENCODER_ERROR = "__encoder_error"


@dataclass(frozen=True)
class StagedLoad:
    """A load written to staging locations but not yet published."""

    destination: str
    staging_table: str
    dead_letter_staging: str
    error_path: str
    job_name: str
    source_rows: int
    loaded_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class LoadResult:
    """A published load: destination, dead-letter folder and row counts."""
    destination: str
    error_folder: str
    source_rows: int
    loaded_rows: int
    rejected_rows: int


def _nullable(source: T.StructType) -> T.StructType:
    """The source's columns, all nullable, as a fresh destination takes them."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in source.fields])


@contextmanager
def _arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Arrow batches of ``rows`` rows and at most 64 MB (long texts), and one
    open writer per outcome instead of sorting each task's wide rows by it."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(rows),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def stage_load(
    spark: SparkSession,
    source: DataFrame,
    spec: TableSpec,
    destination: str,
    error_path: str,
    job_name: str,
    *,
    columns: Sequence[str],
    order_by: Sequence[str],
    location_root: str,
    encoder=None,
    dim: int = DEFAULT_DIM,
    read_batch_size: int = 10_000,
    write_batch_size: int = 10_000,
    absent_tokens: Sequence[str] = ABSENT_TOKENS,
    encoder_failures: str = "fail",
    store_columns: Sequence[str] | None = None,
) -> StagedLoad:
    """Write the loaded rows to a staging table and the refused rows to a
    staging dead-letter folder. Nothing visible changes until publish.

    The source is read once: every row, with its outcome, is written in one
    pass into a staging folder partitioned by outcome. The staging table
    points at the ``loaded`` part; the refused part is small and becomes the
    dead letters. With ``encoder_failures="dead_letter"`` the rows are encoded
    and written once before their keys are ranked.
    """
    if read_batch_size < 1 or write_batch_size < 1:
        raise ValueError("batch sizes must be at least 1")
    if encoder_failures not in ("fail", "dead_letter"):
        raise ValueError("encoder_failures must be 'fail' or 'dead_letter'")
    report = schema_report(source.schema, spec, columns)
    clash = [r[1] for r in report if r[4] == "clash"]
    if clash:
        raise ValueError(f"source already has vector column(s) {clash}")
    source_cols = list(store_columns) if store_columns is not None else source.columns
    stored_schema = T.StructType([source.schema[c] for c in source_cols])

    staging = f"{destination}__staging_{uuid.uuid4().hex[:12]}"
    stage_root = new_location(location_root, staging)
    spark.catalog.createTable(
        staging, path=f"{stage_root}/{STATUS}={LOADED}", source="parquet", schema=_nullable(stored_schema)
    )
    add_vector_columns(spark, staging, columns, dim)
    target_cols = spark.table(staging).columns

    # Counted apart from the load: a task that runs again after a lost executor would count its rows twice.
    source_rows = source.count()
    tolerant = encoder_failures == "dead_letter"
    own_rules = TableSpec(spec.name, tuple(c for c in spec.columns if c.name in source.columns))
    failure = None
    if tolerant:
        breaks_rule = first_failed_rule(row_checks(own_rules, source.columns)).isNotNull()
        encoded = embed_text_columns(
            spread(source), columns, encoder, tokens=absent_tokens, error_column=ENCODER_ERROR, skip_rows=breaks_rule
        )
        encoded_path = new_location(location_root, f"{destination}__encoded")
        with _arrow_batches(spark, read_batch_size):
            encoded.write.parquet(encoded_path)
        source = spark.read.schema(encoded.schema).parquet(encoded_path)
        failure = F.concat(F.lit("encoder_error: "), F.col(ENCODER_ERROR))
    outcomes = apply_rules(source, own_rules, order_by, status=STATUS, reason=REASON, refused_before=failure)
    if tolerant:
        embedded = outcomes
    else:
        rows = spread(outcomes.select(*[F.col(f"`{c}`") for c in source_cols], STATUS, REASON))
        embedded = embed_text_columns(
            rows, columns, encoder, tokens=absent_tokens, skip_rows=F.col(STATUS) != F.lit(LOADED)
        )

    with _arrow_batches(spark, read_batch_size):
        (
            embedded.select(*[F.col(f"`{c}`") for c in target_cols], STATUS, REASON)
            .write.partitionBy(STATUS)
            .option("maxRecordsPerFile", write_batch_size)
            .mode("append")
            .parquet(stage_root)
        )
    spark.sql(f"REFRESH TABLE {quote(staging)}")

    dl_stage = staging_folder(error_path, job_name)
    rejected = 0
    if path_exists(spark, f"{stage_root}/{STATUS}={REJECTED}"):
        refused = spark.read.parquet(f"{stage_root}/{STATUS}={REJECTED}")
        write_dead_letters(dead_letter_records(refused, REASON, source_cols), f"{dl_stage}/rules")
        rejected = refused.count()
    else:
        make_dirs(spark, dl_stage)
    loaded = spark.table(staging).count() if path_exists(spark, f"{stage_root}/{STATUS}={LOADED}") else 0
    if loaded + rejected != source_rows:
        raise RuntimeError(f"{source_rows} rows read, but {loaded} loaded and {rejected} refused")
    return StagedLoad(
        destination=destination,
        staging_table=staging,
        dead_letter_staging=dl_stage,
        error_path=error_path,
        job_name=job_name,
        source_rows=source_rows,
        loaded_rows=loaded,
        rejected_rows=rejected,
    )


def publish_load(spark: SparkSession, staged: StagedLoad) -> LoadResult:
    """Swap the staging table in as the destination, then move the dead
    letters into the job's folder."""
    swap_in(spark, staged.staging_table, staged.destination)
    folder = publish_dead_letters(spark, staged.dead_letter_staging, staged.error_path, staged.job_name)
    return LoadResult(
        destination=staged.destination,
        error_folder=folder,
        source_rows=staged.source_rows,
        loaded_rows=staged.loaded_rows,
        rejected_rows=staged.rejected_rows,
    )


def vectorize_table(
    spark: SparkSession,
    source_table: str,
    destination_prefix: str,
    error_path: str,
    job_name: str,
    read_batch_size: int,
    write_batch_size: int,
    *,
    rules: TableSpec,
    location_root: str,
    columns: Sequence[str] = ("col1", "col2"),
    order_by: Sequence[str] = ("ingested_at", "updated_at"),
    encoder=None,
    dim: int = DEFAULT_DIM,
    absent_tokens: Sequence[str] = ABSENT_TOKENS,
    encoder_failures: str = "fail",
) -> LoadResult:
    """Rebuild ``{destination_prefix}_vectors`` from ``source_table``.

    The destination gets every source column plus one nullable
    ``{c}_embedding_vector`` of length ``dim`` per embedded column. Rows the
    destination's rules refuse are written as JSON dead letters under
    ``{error_path}/{job_name}``. Loaded plus refused equals the source row
    count whatever the partition count or batch sizes.
    """
    destination = f"{destination_prefix}_vectors"
    if same_table(spark, source_table, destination):
        raise SameTableError(f"destination {destination!r} is the source table")
    source = open_source(spark, source_table)
    staged = stage_load(
        spark,
        source,
        rules,
        destination,
        error_path,
        job_name,
        columns=columns,
        order_by=order_by,
        location_root=location_root,
        encoder=encoder,
        dim=dim,
        read_batch_size=read_batch_size,
        write_batch_size=write_batch_size,
        absent_tokens=absent_tokens,
        encoder_failures=encoder_failures,
    )
    return publish_load(spark, staged)


def vectorize_frame(
    spark: SparkSession,
    source: DataFrame,
    destination: str,
    error_path: str,
    job_name: str,
    *,
    rules: TableSpec,
    location_root: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    encoder=None,
    read_batch_size: int = 10_000,
    write_batch_size: int = 10_000,
    encoder_failures: str = "fail",
    store_columns: Sequence[str] | None = None,
) -> LoadResult:
    """Full refresh of ``destination`` from an arbitrary DataFrame.

    ``store_columns`` limits the stored columns (for instance to leave out
    columns that only order the rows for duplicate ranking)."""
    staged = stage_load(
        spark,
        source,
        rules,
        destination,
        error_path,
        job_name,
        columns=columns,
        order_by=order_by,
        location_root=location_root,
        encoder=encoder,
        read_batch_size=read_batch_size,
        write_batch_size=write_batch_size,
        encoder_failures=encoder_failures,
        store_columns=store_columns,
    )
    return publish_load(spark, staged)


def destination_frame(spark: SparkSession, result: LoadResult | str) -> DataFrame:
    """The published destination read back."""
    name = result.destination if isinstance(result, LoadResult) else result
    return read_back(spark, name)


def dead_letter_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The dead letters of a published load."""
    return spark.read.json(f"{folder}/*")


__all__ = [
    "LoadResult",
    "StagedLoad",
    "dead_letter_frame",
    "destination_frame",
    "publish_load",
    "stage_load",
    "vectorize_frame",
    "vectorize_table",
]
