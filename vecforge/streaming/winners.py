"""Which rows of a micro-batch win their key over all rows that came before.

The best order of every key is kept in a folder of the stream's checkpoint, so a
stream that starts again goes on from it. Each micro-batch reads keys and orders
only, never whole rows, and a key with very many rows is reduced before it is
gathered.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecforge.operators.rules import ROW_UID
from vecforge.sinks.tables import path_exists

#: The order of the earlier row that a winner beats; NULL if its key is new.
BEATEN = "__beaten"


def new_winners(
    rows: DataFrame, key: str, order_by: Sequence[str], checkpoint: str, batch_id: int, *, latest: bool = False
) -> DataFrame:
    """The key, row id and beaten order of each key's first row by ``order_by``
    (its last, if ``latest``), unless an earlier micro-batch had one as good.

    ``rows`` are stored rows with ids (``with_row_uid``). NULL counts as a key. A
    micro-batch that runs again is compared with those before it, not with itself.
    """
    spark, folder, attempt = rows.sparkSession, f"{checkpoint.rstrip('/')}/winners", uuid.uuid4().hex
    best = F.max if latest else F.min
    order = F.struct(*[F.col(f"`{c}`") for c in order_by])
    found = rows.groupBy(F.col(f"`{key}`").alias("key")).agg(best(F.struct(order.alias("order"), ROW_UID)).alias("row")).select("key", "row.*")
    if path_exists(spark, folder):
        earlier = spark.read.parquet(folder).where(F.col("batch") < batch_id)
        earlier = earlier.groupBy(F.col("key").alias("__key")).agg(best("order").alias(BEATEN))
        better = F.col("order") > F.col(BEATEN) if latest else F.col("order") < F.col(BEATEN)
        found = found.join(earlier, F.col("key").eqNullSafe(F.col("__key")), "left").where(F.col(BEATEN).isNull() | better).drop("__key")
    else:
        found = found.withColumn(BEATEN, F.lit(None).cast(found.schema["order"].dataType))
    found.withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).where(F.col("attempt") == attempt).select("key", ROW_UID, BEATEN)
