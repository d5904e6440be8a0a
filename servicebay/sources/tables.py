"""Typed scans of the workshop tables.

Every table is read with its declared schema (no inference), so a file that
drifts from its declared shape fails at the scan instead of deep inside a job.
Catalogue tables (staff, services, materials, norms) do not grow with business
volume; they are broadcast only after their row count has been checked against
a bound, and joined by shuffle otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.schema import schema_of

# Largest catalogue (in rows) that is shipped to every task as a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows of the largest table that meet in one task of a join.
ROWS_PER_PART = 500_000


def table_path(root: str, name: str) -> str:
    """Location of one table under a dataset root: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazily scanned tables of one dataset root.

    ``tables.car`` returns the scan of ``car``; ``tables.small("material")``
    returns the same scan marked for broadcast when its size is within
    ``BROADCAST_ROW_LIMIT``. Overrides replace a table with any DataFrame,
    which is how jobs chain (a cleaned or changed table feeds the next step).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides)
        self._sizes: dict[str, int] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        out = Tables(self.spark, self.root)
        out._frames = {**self._frames, **frames}
        return out

    def small(self, name: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """The table, with a broadcast hint only if its row count is proven small."""
        df = self.get(name)
        return F.broadcast(df) if self.rows(name) <= limit else df

    def rows(self, name: str) -> int:
        """The table's row count, taken once."""
        if name not in self._sizes:
            self._sizes[name] = self.get(name).count()
        return self._sizes[name]

    def dealt(self, df: DataFrame, key: str, *names: str) -> DataFrame:
        """``df`` dealt by ``key`` into enough parts for a join with the tables ``names``.

        Spark merges the parts of its own shuffles up to a size in compressed bytes, and numbers compress so well
        that a task then holds millions of rows. The other side of a join follows the parts given here, so that a
        task's memory does not grow with the tables. Small tables are left to Spark.
        """
        parts = -(-max(map(self.rows, names)) // ROWS_PER_PART)
        if parts <= self.spark.sparkContext.defaultParallelism:
            return df
        # with fewer parts than its setting, Spark would deal both sides anew
        return df.repartition(max(parts, int(self.spark.conf.get("spark.sql.shuffle.partitions"))), key)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it holds at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df
