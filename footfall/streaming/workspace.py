"""Where streaming jobs keep checkpoints and outputs.

Jobs use the shared folder the cluster names in ``spark.checkpoint.dir``; a
job never falls back to a machine-local folder, which would not survive the
loss of an executor or driver host.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state and outputs")
    return root.rstrip("/")


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/footfall/{job}/{uuid.uuid4().hex}"
