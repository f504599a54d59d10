"""Where a run may write.

Jobs that write (publishing, vault loads, snapshots, checkpoints) need a folder that
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never falls back to
a machine-local folder there. Only a local master without that setting (a laptop or a
test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only for a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starvault-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder that all executors share"
    )


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str = "sv") -> str:
    """A catalog database name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
