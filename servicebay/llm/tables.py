"""Scans of the corpus tables under a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<root>/<name>.parquet`` (all columns if none are named)."""
    table = spark.read.parquet(f"{root}/{name}.parquet")
    return table.select(*columns) if columns else table


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has that column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
