"""Where jobs write: folders under the cluster's shared checkpoint location.

Jobs never write over their inputs. Callers may pass explicit output folders;
when they do not, a fresh folder is taken under ``spark.checkpoint.dir`` (the
shared location the cluster names), so every run gets its own place and a
restart of one run can reuse its folder by name.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a directory, taken from the session setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one run of job ``name``; a given ``run_id`` names the same folder again."""
    return os.path.join(shared_root(spark), "servicebay", name, run_id or uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (survives executor loss) and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
