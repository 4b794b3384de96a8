"""Session construction and shared working locations.

Jobs that write intermediate or output tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. A local session with no
such setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every geolake job relies on: UTC wall-clock for any timestamp
# rendering, adaptive execution with skew splitting (a join partition over
# 5x the median and 256 MiB is split) and coalescing of small partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches handed to Python (archive bodies for unzipping, lines for
    # JSON decoding) are cut at 64 MiB as well as at 10,000 rows, so a batch
    # of large archives never has to fit in a worker at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "geolake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with geolake's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a fresh folder of its own; on a
    cluster a machine-local folder would be invisible to other executors, so
    the setting is required there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; geolake needs a shared folder "
            "for checkpoints and intermediate tables")
    local = tempfile.mkdtemp(prefix="geolake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_root(spark)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/geolake-{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
