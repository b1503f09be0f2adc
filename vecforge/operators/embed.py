"""Embedding operators: working copies, the encoder call and the NULL gate.

The encoder runs inside an iterator Arrow UDF: Spark sends only the text
columns (and their gate flags) to Python in Arrow batches, keeps the other
columns in the JVM, and the encoder is loaded once per task. Gated values
never reach the encoder, so absent text costs no inference. Each batch is
encoded and handed back in slices of bounded rows and text, so a task's memory
does not depend on the batch size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.functions.encoders import HashingEncoder
from vecforge.functions.text import ABSENT_TOKENS, fill_blank_text, is_absent
from vecforge.functions.vectors import VECTOR_TYPE

ERROR_FIELD = "error"
# Most text encoded at a time, unless a single row has more.
SLICE_BYTES = 4 * 1024 * 1024


class SchemaClashError(ValueError):
    """A column the job would add already exists in the input."""


def _refuse_existing(df: DataFrame, names: Sequence[str]) -> None:
    present = set(df.columns)
    clash = [n for n in names if n in present]
    if clash:
        raise SchemaClashError(f"input already has column(s) {clash}; refusing to overwrite them")


def embedding_inputs(
    df: DataFrame, columns: Sequence[str], suffix: str = "_embedding"
) -> DataFrame:
    """Keep every column and add ``{c}{suffix}``, the cleaned model input.

    The model input is the value with NULL and ``''`` made one space;
    nothing is trimmed or case-folded.
    """
    outputs = {f"{c}{suffix}": fill_blank_text(F.col(f"`{c}`")) for c in columns}
    _missing(df, columns)
    _refuse_existing(df, list(outputs))
    return df.withColumns(outputs)


def _missing(df: DataFrame, columns: Sequence[str]) -> None:
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"columns to embed not found in input: {absent}")


def vector_null_gate(
    df: DataFrame,
    vectors: Mapping[str, str],
    tokens: Sequence[str] = ABSENT_TOKENS,
) -> DataFrame:
    """Set each vector column to NULL where its text column is absent.

    ``vectors`` maps vector column -> text column. Other vectors are kept
    unchanged, whatever their length or values.
    """
    return df.withColumns(
        {
            v: F.when(is_absent(F.col(f"`{t}`"), tokens), F.lit(None).cast(VECTOR_TYPE)).otherwise(
                F.col(f"`{v}`")
            )
            for v, t in vectors.items()
        }
    )


def _slices(arrays: Sequence[pa.Array], rows: int) -> Iterator[list[pa.Array]]:
    """Cut (text, skip) arrays into slices of at most ``rows`` rows and ``SLICE_BYTES`` of text."""
    sizes = sum(pc.fill_null(pc.binary_length(a), 0).to_numpy(zero_copy_only=False).astype(np.int64) for a in arrays[::2])
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and (i - start == rows or total + size > SLICE_BYTES):
            yield [a.slice(start, i - start) for a in arrays]
            start, total = i, 0
        total += size
    yield [a.slice(start) for a in arrays]


def _encode_udf(encoder, outputs: Sequence[str], with_errors: bool):
    """Iterator Arrow UDF mapping (text, skip) pairs to a struct of vectors."""
    dim = int(encoder.dim)
    batch_size = max(1, int(getattr(encoder, "batch_size", 1024)))
    k = len(outputs)
    fields = [T.StructField(o, VECTOR_TYPE, True) for o in outputs]
    if with_errors:
        fields.append(T.StructField(ERROR_FIELD, T.StringType(), True))
    return_type = T.StructType(fields)
    arrow_names = [f.name for f in fields]
    list_type = pa.list_(pa.float32())

    def check(block: np.ndarray, n: int) -> np.ndarray:
        block = np.asarray(block)
        if block.shape != (n, dim):
            raise ValueError(f"encoder returned shape {block.shape}, expected {(n, dim)}")
        return block.astype(np.float32, copy=False)

    def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        fn = encoder.load()
        for arrays in (part for batch in batches for part in _slices(batch, batch_size)):
            n = len(arrays[0])
            errors: list[str | None] = [None] * n
            out_arrays = []
            for j in range(k):
                texts = arrays[2 * j].to_pylist()
                skip = arrays[2 * j + 1].to_pylist()
                todo = [i for i in range(n) if not skip[i] and texts[i] is not None and errors[i] is None]
                values = np.empty((len(todo), dim), dtype=np.float32)
                ok = np.ones(len(todo), dtype=bool)
                if todo:
                    try:
                        values[:] = check(fn([texts[i] for i in todo]), len(todo))
                    except Exception:
                        if not with_errors:
                            raise
                        # Retry one by one so only the failing rows are lost.
                        for m, i in enumerate(todo):
                            try:
                                values[m] = check(fn([texts[i]]), 1)[0]
                            except Exception as row_error:
                                ok[m] = False
                                errors[i] = f"{type(row_error).__name__}: {row_error}"
                present = np.zeros(n, dtype=bool)
                todo_arr = np.asarray(todo, dtype=np.int64)
                present[todo_arr[ok]] = True
                lengths = np.where(present, dim, 0).astype(np.int32)
                offsets = np.zeros(n + 1, dtype=np.int32)
                np.cumsum(lengths, out=offsets[1:])
                flat = values[ok].reshape(-1)
                out_arrays.append(
                    pa.ListArray.from_arrays(
                        pa.array(offsets), pa.array(flat, type=pa.float32()), type=list_type,
                        mask=pa.array(~present),
                    )
                )
            if with_errors:
                out_arrays.append(pa.array(errors, type=pa.string()))
            yield pa.StructArray.from_arrays(out_arrays, names=arrow_names)

    udf = F.arrow_udf(run, return_type)
    return udf.asNondeterministic()


def encode_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    encoder=None,
    *,
    skip: Mapping[str, Column] | None = None,
    error_column: str | None = None,
) -> DataFrame:
    """Add one vector column per entry of ``inputs`` (output name -> text).

    ``skip`` maps output names to boolean Columns; where true the vector is
    NULL and the encoder is not called. A NULL text also gives NULL. With
    ``error_column`` set, a failing encoder call marks only the failing rows
    (NULL vectors and the message in that column) instead of failing the
    task. Every other column passes through unchanged.
    """
    encoder = encoder or HashingEncoder()
    outputs = list(inputs)
    if not outputs:
        return df
    skip = skip or {}
    args: list[Column] = []
    for o in outputs:
        args.append(inputs[o].cast("string"))
        args.append(F.coalesce(skip.get(o, F.lit(False)), F.lit(False)))
    udf = _encode_udf(encoder, outputs, error_column is not None)
    tmp = "__vecforge_encoded"
    out = df.withColumn(tmp, udf(*args))
    cols = {o: F.col(f"{tmp}.`{o}`") for o in outputs}
    if error_column is not None:
        cols[error_column] = F.col(f"{tmp}.{ERROR_FIELD}")
    return out.withColumns(cols).drop(tmp)


def embed_columns(
    df: DataFrame,
    columns: Sequence[str],
    encoder=None,
    *,
    error_column: str | None = None,
) -> DataFrame:
    """Replace each listed text column by its embedding; others pass through.

    No gate is applied here: every non-NULL value is encoded. Use
    ``embedding_inputs`` first so the encoder never gets NULL or ``''``.
    """
    _missing(df, columns)
    return encode_columns(
        df, {c: F.col(f"`{c}`") for c in columns}, encoder, error_column=error_column
    )


def embed_text_columns(
    df: DataFrame,
    columns: Sequence[str],
    encoder=None,
    *,
    suffix: str = "_embedding_vector",
    tokens: Sequence[str] = ABSENT_TOKENS,
    error_column: str | None = None,
    skip_rows: Column | None = None,
) -> DataFrame:
    """Clean, embed and gate in one step: add ``{c}{suffix}`` per column.

    Each vector is E(model input) where the model input is the value with
    NULL and ``''`` made one space, or NULL when the original value is
    absent (NULL or one of ``tokens``). Absent values are skipped before the
    encoder, which gives the same result as embedding then gating. Rows
    where ``skip_rows`` is true (for instance rows a load refuses) get NULL
    vectors without an encoder call.
    """
    _missing(df, columns)
    names = [f"{c}{suffix}" for c in columns]
    _refuse_existing(df, names)
    inputs = {n: fill_blank_text(F.col(f"`{c}`")) for n, c in zip(names, columns)}
    skip = {n: is_absent(F.col(f"`{c}`"), tokens) for n, c in zip(names, columns)}
    if skip_rows is not None:
        skip = {n: cond | F.coalesce(skip_rows, F.lit(False)) for n, cond in skip.items()}
    return encode_columns(df, inputs, encoder, skip=skip, error_column=error_column)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a narrow input over at least ``min_partitions`` tasks
    (default: twice the cluster's cores).

    A source stored as one large row group gives one input task, and
    adaptive execution may merge small shuffle partitions, so the encoder
    could run on a few cores. An explicit partition count is kept as it is
    by adaptive execution. Plain scans that already have enough partitions are
    left alone. The partitions of anything that shuffles are not counted,
    since counting them runs the shuffles.
    """
    target = min_partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    shuffles = re.search(r"\b(Join|Aggregate|Sort|Window|Repartition\w*|Distinct|\w*Limit)\b", plan)
    if not shuffles and df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
