"""Run a text function over Arrow batches and keep the other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

#: Rows given to the function at once, so that large results don't pile up in a task.
ROWS_AT_ONCE = 2000


def annotate(
    df: DataFrame, text: str, output: str, result: DataType, make: Callable[[], Callable[[pa.Array], pa.Array]]
) -> DataFrame:
    """Add column ``output`` holding a function of the text column.

    ``make`` runs once per task and returns the function from a batch of texts
    to a batch of results. Every other column passes through; an existing
    column named ``output`` (in any case) is replaced.
    """
    df = df.drop(output)
    names = df.columns
    at = [n.lower() for n in names].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, apply(part.column(at))], names=[*names, output])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(output, result)]))
