"""Destination rules: declared constraints checked in Spark before a load.

A destination is described by column rules (name, ordinal, type, nullable,
maximum length, unique, vector length). Checking them in Spark splits the
rows a destination would refuse from those it accepts, so good rows load
and each bad row gets a reason - the declared-constraint path of row-level
failure isolation. Parquet destinations enforce nothing, so this is also
the only way to give them constraints.

Semantics follow SQL: a NULL check result passes (NULL is not too long),
NULL keys are distinct, and duplicate keys are ranked only among rows that
pass every other rule, by a fixed order with a deterministic tie-break, so
of exact copies exactly one loads.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecforge.functions.text import char_count
from vecforge.functions.vectors import VECTOR_TYPE, vector_is_valid
from vecforge.session import checkpoint_root, new_work_dir

LOADED = "loaded"
REJECTED = "rejected"

# Column rule tables are tiny (one row per destination column); a bound on
# what is collected to the driver keeps a wrong input from being pulled in.
MAX_RULE_ROWS = 10_000


@dataclass(frozen=True)
class ColumnRule:
    """One destination column: its type and the rules a value must meet."""
    name: str
    ordinal: int
    data_type: str
    nullable: bool = True
    max_chars: int | None = None
    is_unique: bool = False
    vector_dim: int | None = None

    @property
    def is_vector(self) -> bool:
        return self.vector_dim is not None or self.data_type.lower().startswith("vector")


@dataclass(frozen=True)
class TableSpec:
    """Ordered column rules of one destination table."""

    name: str
    columns: tuple[ColumnRule, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnRule:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_column(self, name: str, **changes) -> TableSpec:
        """The same rules with another limit on one column."""
        self.column(name)
        return replace(self, columns=tuple(replace(c, **changes) if c.name == name else c for c in self.columns))

    @property
    def unique_columns(self) -> list[ColumnRule]:
        return [c for c in self.columns if c.is_unique]

    @property
    def vector_columns(self) -> list[ColumnRule]:
        return [c for c in self.columns if c.is_vector]


def load_table_spec(rules: DataFrame, table_name: str) -> TableSpec:
    """Collect the rules of ``table_name`` (ordered by ordinal)."""
    selected = rules.filter(F.col("table_name") == table_name).select(
        "column_name", "ordinal", "data_type", "nullable", "max_chars", "is_unique", "vector_dim"
    )
    if selected.count() > MAX_RULE_ROWS:
        raise ValueError(f"more than {MAX_RULE_ROWS} column rules for {table_name}")
    rows = selected.collect()
    if not rows:
        raise ValueError(f"no column rules for table {table_name!r}")
    cols = sorted(
        (
            ColumnRule(
                name=r["column_name"],
                ordinal=int(r["ordinal"]),
                data_type=r["data_type"],
                nullable=bool(r["nullable"]),
                max_chars=None if r["max_chars"] is None else int(r["max_chars"]),
                is_unique=bool(r["is_unique"]),
                vector_dim=None if r["vector_dim"] is None else int(r["vector_dim"]),
            )
            for r in rows
        ),
        key=lambda c: c.ordinal,
    )
    return TableSpec(table_name, tuple(cols))


_DECIMAL = re.compile(r"^(?:numeric|decimal)\((\d+)\s*,\s*(\d+)\)$")


def spark_type(rule: ColumnRule) -> T.DataType:
    """Spark type for a destination column type name."""
    t = rule.data_type.strip().lower()
    if rule.is_vector:
        return VECTOR_TYPE
    if t in ("bigint", "int8", "long"):
        return T.LongType()
    if t in ("int", "integer", "int4"):
        return T.IntegerType()
    if t in ("text", "jsonb", "json") or t.startswith("varchar") or t.startswith("character varying"):
        return T.StringType()
    if t in ("boolean", "bool"):
        return T.BooleanType()
    if t in ("timestamp", "timestamp without time zone"):
        return T.TimestampNTZType()
    if t in ("timestamptz", "timestamp with time zone"):
        return T.TimestampType()
    if t in ("double precision", "float8", "double"):
        return T.DoubleType()
    if t == "date":
        return T.DateType()
    if t.endswith("[]"):
        return T.ArrayType(spark_type(ColumnRule(rule.name, rule.ordinal, t[:-2])))
    m = _DECIMAL.match(t)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported destination type {rule.data_type!r} for {rule.name}")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def row_checks(spec: TableSpec, columns: Sequence[str]) -> list[tuple[str, Column]]:
    """(reason, fails) pairs for the per-row rules, in rule order.

    Rules whose column is absent from ``columns`` are skipped (vector
    columns, for instance, exist only after embedding). Unique rules are not
    per-row and are handled by ranking.
    """
    present = set(columns)
    checks: list[tuple[str, Column]] = []
    for c in spec.columns:
        if c.name not in present:
            continue
        if not c.nullable:
            checks.append((f"not_null:{c.name}", _c(c.name).isNull()))
        if c.max_chars is not None:
            checks.append(
                (f"too_long:{c.name}", F.coalesce(char_count(_c(c.name)) > F.lit(c.max_chars), F.lit(False)))
            )
        if c.is_vector and c.vector_dim is not None:
            checks.append(
                (
                    f"bad_vector:{c.name}",
                    _c(c.name).isNotNull() & ~vector_is_valid(_c(c.name), c.vector_dim),
                )
            )
    return checks


def first_failed_rule(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first check that fails, NULL when all pass."""
    expr = None
    for reason, fails in checks:
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def _rank_struct(order_by: Sequence[str], uid: str) -> Column:
    return F.struct(*[_c(o) for o in order_by], _c(uid).alias("__uid"))


ROW_UID = "__row_uid"


def with_row_uid(df: DataFrame) -> DataFrame:
    """Tag each row with an id that is stable for a deterministic input.

    The id only breaks ties between exact copies; it is the partition index
    and the position within it, so a re-run of the same scan gives the same
    ids.
    """
    return df.withColumn(ROW_UID, F.monotonically_increasing_id())


# Keys with more than one competing row are broadcast to every task when
# their text takes at most this many bytes; beyond it they are joined with a
# shuffle.
BROADCAST_KEY_BYTES = 64 << 20


def duplicate_flags(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    eligible: Column,
    flag: str = "__duplicate",
    broadcast_key_bytes: int = BROADCAST_KEY_BYTES,
) -> DataFrame:
    """Add ``flag``: true for eligible rows whose key an earlier eligible row
    took, by ``order_by`` then the row uid. NULL keys never duplicate.

    Only keys with two or more eligible rows can have duplicates. Their rows
    are written once, with their uids, and ranked in that copy; all other
    rows pass straight through. Only keys are carried from one read of the
    input to the next, so a source that returns its rows in another order
    each time loses nothing. A hot key costs one partial row per task.
    Expects ``with_row_uid`` to have been applied.
    """
    elig, contested = "__eligible", "__contested_key"
    spark = df.sparkSession
    tagged = df.withColumn(elig, F.coalesce(eligible, F.lit(False)))
    keys = tagged.filter(F.col(elig) & _c(key).isNotNull()).groupBy(_c(key).alias(contested)).count()
    checkpoint_root(spark)
    keys = keys.filter("count > 1").select(contested).checkpoint(eager=True)
    size = keys.agg(F.sum(F.octet_length(F.col(contested).cast("string")))).first()[0] or 0
    if size <= broadcast_key_bytes:
        keys = F.broadcast(keys)
    same = _c(key) == F.col(contested)
    path = new_work_dir(spark, "contested-rows")
    tagged.join(keys, same).drop(contested).write.parquet(path)
    rows = spark.read.schema(tagged.schema).parquet(path)
    first = rows.filter(elig).groupBy(_c(key).alias(contested)).agg(F.min(_rank_struct(order_by, ROW_UID)).alias("__first"))
    ranked = rows.join(first, same)
    ranked = ranked.withColumn(flag, F.col(elig) & (F.col("__first.__uid") != _c(ROW_UID))).select(*map(_c, tagged.columns), flag)
    settled = tagged.join(keys, same, "left_anti").withColumn(flag, F.lit(False))
    return settled.unionByName(ranked).drop(elig)


def settle_unique_keys(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], eligible: Column, reason: str) -> DataFrame:
    """Add ``reason`` for eligible rows that lose one of several unique keys.

    The outcome is that of offering the rows one by one in order: a row loads if no
    row that really loaded before it has one of its keys. Rows that share a key
    with another are written and settled in rounds, all others pass straight
    through. In each round a row loads if it is the first of those left for all of
    its keys, and rows that share a key with it are out. Most tables need two or
    three rounds; a long chain of rows, each sharing one key with the next, needs
    one for every two rows. Expects ``with_row_uid``.
    """
    spark, shared, rank = df.sparkSession, F.lit(False), "__rank"
    tagged = df.withColumn("__eligible", F.coalesce(eligible, F.lit(False)))
    for i, k in enumerate(keys):
        several = tagged.where(F.col("__eligible") & _c(k).isNotNull()).groupBy(_c(k).alias(f"__k{i}")).count().where("count > 1")
        several = several.select(f"__k{i}")
        path = new_work_dir(spark, "shared-keys")
        several.write.parquet(path)
        tagged = tagged.join(spark.read.parquet(path), _c(k) == F.col(f"__k{i}"), "left")
        shared |= F.col(f"__k{i}").isNotNull()
    tagged = tagged.withColumn("__shared", F.col("__eligible") & shared).drop(*(f"__k{i}" for i in range(len(keys))))

    def written(rows: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "settled-rows")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    kept = written(tagged.where("__shared"))
    left = kept.select(*(_c(k).alias(f"__k{i}") for i, k in enumerate(keys)), _rank_struct(order_by, ROW_UID).alias(rank))
    names, loaded = [f"__k{i}" for i in range(len(keys))], None

    def firsts(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("__key")).agg(F.min(rank).alias("__first"))

    while not left.isEmpty():
        judged, wins = left, F.lit(True)
        for n in names:
            judged = judged.join(firsts(left, n).withColumnRenamed("__first", f"{n}_first"), F.col(n) == F.col("__key"), "left").drop("__key")
            wins &= F.col(n).isNull() | (F.col(f"{n}_first") == F.col(rank))
        new = written(judged.where(wins).select(*names, rank))
        loaded = new if loaded is None else loaded.unionAll(new)
        rest = left.join(new.select(F.col(rank).alias("__won")), F.col(rank) == F.col("__won"), "left_anti")
        for n in names:
            rest = rest.join(new.select(F.col(n).alias("__taken")), F.col(n) == F.col("__taken"), "left_anti")
        left = written(rest)
    if loaded is None:
        return df.withColumn(reason, F.lit(None).cast("string"))
    why, own = F.lit(None).cast("string"), _rank_struct(order_by, ROW_UID)
    for i, k in enumerate(keys):
        kept = kept.join(firsts(loaded, names[i]).withColumnRenamed("__first", f"__holder{i}"), _c(k) == F.col("__key"), "left").drop("__key")
        why = F.coalesce(why, F.when(F.col(f"__holder{i}") < own, F.lit(f"duplicate_key:{k}")))
    settled = kept.withColumn(reason, why).select(*map(_c, df.columns), reason)
    others = tagged.where(~F.col("__shared")).select(*map(_c, df.columns), F.lit(None).cast("string").alias(reason))
    return others.unionByName(settled)


def apply_rules(
    df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    *,
    status: str = "status",
    reason: str = "reason",
    refused_before: Column | None = None,
) -> DataFrame:
    """Add ``status`` ('loaded' or 'rejected') and ``reason`` (the first
    failed rule, NULL for loaded rows) to every row.

    Per-row rules come first, in column order; a unique column's
    ``duplicate_key:{column}`` applies only among rows passing them, and the
    first row per key by ``order_by`` (exact copies: one of them) loads. With
    several unique columns, only rows that load take their keys.
    ``refused_before`` gives the reason of rows that an earlier step refused
    (NULL for others); such rows don't take their key.
    """
    checks = row_checks(spec, df.columns)
    pre = "__pre_reason"
    failed = first_failed_rule(checks)
    if refused_before is not None:
        failed = F.coalesce(failed, refused_before)
    out = with_row_uid(df).withColumn(pre, failed)
    reason_expr = F.col(pre)
    flags = []
    unique = [u for u in spec.unique_columns if u.name in df.columns]
    if len(unique) > 1:
        out = settle_unique_keys(out, [u.name for u in unique], order_by, F.col(pre).isNull(), "__taken")
        reason_expr, unique = F.coalesce(pre, "__taken"), []
    for u in unique:
        flag = f"__dup_{len(flags)}"
        out = duplicate_flags(out, u.name, order_by, F.col(pre).isNull(), flag)
        flags.append((flag, f"duplicate_key:{u.name}"))
    for flag, r in flags:
        reason_expr = F.when(reason_expr.isNull() & F.col(flag), F.lit(r)).otherwise(reason_expr)
    out = out.withColumn(reason, reason_expr)
    out = out.withColumn(status, F.when(F.col(reason).isNull(), F.lit(LOADED)).otherwise(F.lit(REJECTED)))
    return out.drop(pre, ROW_UID, "__taken", *[f for f, _ in flags])


def rule_violations(df: DataFrame, spec: TableSpec, order_by: Sequence[str], rule: str = "rule") -> DataFrame:
    """One row per (input row, broken rule): every rule, not only the first.

    Duplicate keys are judged among rows breaking no other rule.
    """
    checks = row_checks(spec, df.columns)
    broken = "__broken"
    out = with_row_uid(df).withColumn(
        broken, F.filter(F.array(*[F.when(f, F.lit(r)) for r, f in checks]), lambda x: x.isNotNull())
        if checks
        else F.array().cast("array<string>"),
    )
    for i, u in enumerate(spec.unique_columns):
        if u.name not in df.columns:
            continue
        flag = f"__dup_{i}"
        out = duplicate_flags(out, u.name, order_by, F.size(F.col(broken)) == 0, flag)
        out = out.withColumn(
            broken,
            F.when(F.col(flag), F.array_append(F.col(broken), F.lit(f"duplicate_key:{u.name}"))).otherwise(
                F.col(broken)
            ),
        ).drop(flag)
    return out.drop(ROW_UID).withColumn(rule, F.explode(F.col(broken))).drop(broken)


def schema_report(source: T.StructType, spec: TableSpec, embedded: Sequence[str], suffix: str = "_embedding_vector") -> list[tuple]:
    """Compare a source schema with a destination definition, row by row.

    Returns ``(ordinal, column_name, source_type, target_type, status)``
    tuples. Raises before any row is read when a column to embed is missing
    from the source or is not text.
    """
    fields = {f.name: f for f in source.fields}
    for c in embedded:
        if c not in fields:
            raise ValueError(f"column to embed {c!r} is not in the source")
        if not isinstance(fields[c].dataType, T.StringType):
            raise ValueError(f"column to embed {c!r} has type {fields[c].dataType.simpleString()}, not string")
    vector_names = {f"{c}{suffix}" for c in embedded}
    out = []
    for c in spec.columns:
        f = fields.get(c.name)
        src_type = f.dataType.simpleString() if f is not None else None
        if c.name in vector_names:
            status = "clash" if f is not None else "vector_added"
        else:
            status = "ok" if f is not None else "missing"
        out.append((c.ordinal, c.name, src_type, c.data_type, status))
    return out
