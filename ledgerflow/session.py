"""Session helpers: recommended settings, the shared checkpoint folder, and a
size-checked broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes (a checked broadcast), coalesces small shuffle partitions and
# splits skewed join partitions, which matters when one workbook or company
# holds a large share of the rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the SparkContext's checkpoint directory, else the
    ``spark.checkpoint.dir`` setting (and registers it with the context).
    Raises when neither is set: jobs that cut lineage or stage data must write
    to storage every executor can reach, never to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerflow/{label}-{uuid.uuid4().hex}"


def broadcast_if_at_most(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; a large side is returned unmarked and the
    planner falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared
    checkpoint folder and return it read back.

    This cuts lineage like a checkpoint, survives executor loss (the data is
    on shared storage, not on executors), and later readers get columnar
    scans with pruning instead of recomputing the plan.
    """
    path = f"{run_folder(df.sparkSession, 'stage')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def staged_small(df: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Stage a side that is expected to be small, and broadcast it if it has at
    most ``max_rows`` rows. What it is computed from is read only once."""
    return broadcast_if_at_most(stage_table(df, label), max_rows)
