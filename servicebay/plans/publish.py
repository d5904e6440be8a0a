"""Run folders and publication for jobs that write sets of tables.

A job writes every table of a run under ``<out_root>/runs/<run_id>/``. Each
table write is a whole-folder overwrite, so a restarted run redoes a table
instead of adding to it, and a table whose write committed (Spark's
``_SUCCESS`` marker) is skipped on resume. Only when every table of the run
is written does the job append one row to ``<out_root>/published`` naming
the run; readers take the newest published run, so a failed or half-finished
run never replaces tables that readers already use.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicebay.streaming.source import nothing_written

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])


def run_dir(out_root: str, run_id: str) -> str:
    """Folder holding every table of one run."""
    return os.path.join(out_root, "runs", run_id)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS")).limit(1).collect()
        return True
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return False


def publish(spark: SparkSession, out_root: str, run_id: str) -> None:
    """Make ``run_id`` the current run: one committed append to the manifest."""
    row = [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(out_root, "published"))


def current_run(spark: SparkSession, out_root: str) -> str | None:
    """The newest published run id, or None before the first publication."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(out_root, "published"))
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
    last = manifest.orderBy(F.desc("published_at"), F.desc("run_id")).limit(1).collect()
    return last[0]["run_id"] if last else None


def read_published(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A table of the current published run."""
    run = current_run(spark, out_root)
    if run is None:
        raise FileNotFoundError(f"nothing published under {out_root}")
    return spark.read.parquet(os.path.join(run_dir(out_root, run), table))
