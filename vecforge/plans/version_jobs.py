"""Current-state and change-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecforge.operators import versions as W
from vecforge.sources.tables import read_table


def latest_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record: its latest version by updated_at."""
    return W.latest_versions(read_table(spark, tables_dir, "source_records"))


def dedupe_change_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change: its first delivery and the delivery count."""
    return W.first_deliveries(read_table(spark, tables_dir, "source_changes"))


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that arrived after a newer change of the same record."""
    return W.late_changes(read_table(spark, tables_dir, "source_changes"))


def destination_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """new / removed / changed / same per record against stored vectors."""
    current = W.latest_versions(read_table(spark, tables_dir, "source_records").select("record_id", "updated_at", "col1", "col2"))
    stored = read_table(spark, tables_dir, "stored_vectors").select("record_id", "col1", "col2")
    return W.drift_states(current, stored)
