"""Record versions and change feeds.

Every reduction here is an aggregate (``max_by`` / ``min_by`` over a
struct of the whole row) rather than a window, so Spark combines rows on
the map side before the shuffle and a hot key costs one partial row per
task instead of pulling all of its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# Keys with several versions are broadcast when at most this many exist.
BROADCAST_KEY_LIMIT = 1_000_000


def latest_versions(
    df: DataFrame,
    key: str = "record_id",
    version: str = "updated_at",
    broadcast_key_limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows tied on (key, version) must be exact copies, so any of them may be
    returned. Rows with a NULL key form one group of their own.

    Most keys have a single row. A narrow aggregate over (key, version)
    finds the keys with several rows and their latest version; when there
    are few enough they are broadcast, rows of single-row keys pass through
    without any shuffle, and only the latest rows of contested keys are
    de-duplicated (a small shuffle). Beyond the bound the whole table is
    reduced with a map-side-combined ``max_by``.
    """
    cols = df.columns
    contested = (
        df.groupBy(_c(key).alias("__ck"))
        .agg(F.count(F.lit(1)).alias("__n"), F.max(_c(version)).alias("__vmax"))
        .filter(F.col("__n") > 1)
        .select("__ck", "__vmax", F.lit(True).alias("__hit"))
    )
    if df.sparkSession.sparkContext.getCheckpointDir() is not None:
        contested = contested.checkpoint(eager=True)
    if contested.count() > broadcast_key_limit:
        return _reduce_latest(df, key, version)
    j = df.join(F.broadcast(contested), _c(key).eqNullSafe(F.col("__ck")), "left")
    single = j.filter(F.col("__hit").isNull())
    latest = j.filter(F.col("__hit") & _c(version).eqNullSafe(F.col("__vmax")))
    one_each = _reduce_latest(latest.select(*[_c(c) for c in cols]), key, version)
    return single.select(*[_c(c) for c in cols]).unionByName(one_each)


def _reduce_latest(df: DataFrame, key: str, version: str) -> DataFrame:
    cols = df.columns
    rest = [c for c in cols if c != key]
    row = F.struct(*[_c(c) for c in rest])
    return (
        df.groupBy(_c(key))
        .agg(F.max_by(row, _c(version)).alias("__row"))
        .select(*[_c(key) if c == key else F.col(f"__row.`{c}`").alias(c) for c in cols])
    )


def first_deliveries(
    df: DataFrame, key: str = "change_id", arrival: str = "arrived_at", count_as: str | None = "deliveries"
) -> DataFrame:
    """One row per key: the delivery with the least ``arrival``, plus the
    number of deliveries of that key."""
    cols = df.columns
    rest = [c for c in cols if c != key]
    row = F.struct(*[_c(c) for c in rest])
    aggs = [F.min_by(row, _c(arrival)).alias("__row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_as))
    out = df.groupBy(_c(key)).agg(*aggs)
    return out.select(
        *[_c(key) if c == key else F.col(f"__row.`{c}`").alias(c) for c in cols], *([count_as] if count_as else [])
    )


def late_changes(
    changes: DataFrame,
    key: str = "record_id",
    change_id: str = "change_id",
    changed_at: str = "changed_at",
    arrived_at: str = "arrived_at",
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Changes that arrived after a newer change to the same record.

    Each change counts once, at its first arrival. A change is late when a
    change of the same key arrived strictly earlier with a strictly later
    ``changed_at``; ``newer_change_id`` is the latest such change (ties to
    the larger id).

    The running maximum over earlier arrivals is split by arrival-time
    bucket, so one record with a large share of all changes is spread over
    many tasks: a window runs within each (key, bucket), and the maxima of
    earlier buckets come from a per-bucket aggregate with a window over
    bucket rows only (one row per key and bucket).
    """
    first = first_deliveries(changes, change_id, arrived_at, count_as=None)
    micros = F.unix_micros(_c(arrived_at).cast("timestamp"))
    b = "__bucket"
    t = "__arr"
    rank = F.struct(_c(changed_at).alias("c"), _c(change_id).alias("i"))
    d = first.withColumn(t, micros).withColumn(b, F.floor(F.col(t) / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(_c(key), F.col(b)).orderBy(F.col(t)).rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__in", F.max(rank).over(in_bucket))
    per_bucket = d.groupBy(_c(key).alias("__k"), F.col(b).alias("__b")).agg(F.max(rank).alias("__bmax"))
    earlier = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("__prev", F.max("__bmax").over(earlier)).drop("__bmax")
    j = d.join(prefix, (_c(key) == F.col("__k")) & (F.col(b) == F.col("__b")), "left")
    newer = F.greatest(F.col("__in"), F.col("__prev"))
    j = j.withColumn("__newer", newer)
    return j.filter(F.col("__newer.c") > _c(changed_at)).select(
        _c(change_id), _c(key), _c(changed_at), _c(arrived_at), F.col("__newer.i").alias("newer_change_id")
    )


def text_equal(a: Column, b: Column) -> Column:
    """Exact text equality where NULL equals NULL and differs from any text."""
    return a.eqNullSafe(b)


def drift_states(
    current: DataFrame,
    stored: DataFrame,
    key: str = "record_id",
    columns: tuple[str, ...] = ("col1", "col2"),
) -> DataFrame:
    """``new`` / ``removed`` / ``changed`` / ``same`` per key of either side."""
    s = current.select(_c(key), *[_c(c).alias(f"__s_{c}") for c in columns], F.lit(True).alias("__in_s"))
    d = stored.select(_c(key).alias("__k2"), *[_c(c).alias(f"__d_{c}") for c in columns], F.lit(True).alias("__in_d"))
    j = s.join(d, _c(key) == F.col("__k2"), "full_outer")
    same = None
    for c in columns:
        e = text_equal(F.col(f"__s_{c}"), F.col(f"__d_{c}"))
        same = e if same is None else same & e
    state = (
        F.when(F.col("__in_d").isNull(), F.lit("new"))
        .when(F.col("__in_s").isNull(), F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(F.coalesce(_c(key), F.col("__k2")).alias(key), state.alias("state"))
