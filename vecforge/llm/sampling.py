"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The cross-validation fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(df: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """At most about ``rows_per_label`` rows of each label value.

    Rows are kept by a hash of their key, so a rerun keeps the same ones and
    no row order or shuffle is needed. Labels with fewer rows keep them all.
    NULL labels are dropped. The number of different labels must be small:
    their counts are collected.
    """
    df = df.where(F.col(label).isNotNull())
    counts = df.groupBy(label).count().collect()
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label) == F.lit(r[0]), F.lit(rows_per_label / r["count"])).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(draw < share)
