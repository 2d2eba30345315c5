"""Cutting long lineages with reliable checkpoints.

Intermediate tables that are reused several times (genome tiles, rounds of
left alignment, normalised call sets) are written once with
``DataFrame.checkpoint``.  The folder is the shared ``spark.checkpoint.dir``
of the session, so a lost executor cannot lose a materialised table.  Only a
session in local mode that names no folder gets a fresh temporary one; on a
cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises on a cluster without one."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="checkpoints-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and return a DataFrame reading the stored result."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for a job's files."""
    return f"{checkpoint_folder(spark).rstrip('/')}/variantframe-{name}-{uuid.uuid4().hex}"
