"""Spark session defaults and shared working folders.

Jobs that need somewhere to write intermediate tables (staging folders,
read-back copies) use the folder the cluster names in
``spark.checkpoint.dir``: on a cluster this is shared storage that every
executor and the driver can reach, so nothing depends on a machine-local
temporary folder. Only a local session with the setting unset gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Rows with two 768-float vectors are about 6 KB wide; 1024-row reader
    # batches keep each task's column buffers near 6 MB.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Texts can be very long; cap each Arrow batch sent to the encoder at
    # 64 MB as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app: str = "vecforge", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session if it has none.

    A missing setting is only filled in for a local master; a cluster job
    without ``spark.checkpoint.dir`` is refused, since any default would be
    local to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="vecforge-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The path is only named here; writers create it. Each call gives a new
    path, so runs never share or clear each other's folders.
    """
    return f"{checkpoint_root(spark)}/vecforge/{name}-{uuid.uuid4().hex[:12]}"
