"""Session helpers: where jobs write their intermediate and output folders.

Jobs that write files (Parquet round trips, saved models, streaming
checkpoints, quarantine tables) put them under the shared folder named by the
session's ``spark.checkpoint.dir``, which on a cluster must be a path every
executor can reach. Only a local session without that setting (a laptop or a
test) gets a temporary folder; a cluster session without it fails at once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a temporary one for local sessions only."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", "") or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
