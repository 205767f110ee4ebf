"""Where jobs keep checkpoints and intermediate tables.

Checkpoints, stream state and staged tables must live in storage every
executor and a restarted driver can reach. The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session. Only a local session
with the setting unset gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). When it
    is unset on a local master, a fresh folder is made and registered; on a
    cluster an unset setting is an error, since a machine-local folder would
    not survive the loss of an executor or the driver.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session: the server must name the folder
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster") from None
    root = sc.getConf().get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="txnrisk-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a table called ``name`` inside a tables folder."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def cut_lineage(df):
    """Materialize ``df`` in the checkpoint folder and continue from the copy.

    Used where a plan would otherwise be computed twice (two consumers of one
    aggregate), and to keep a long plan from being recomputed after a lost
    executor. The copy lives in shared storage, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
