"""Exact global positions without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. To
number rows 1..n in a total order at any scale, the rows are range-sorted
(Spark samples the full sort key, so even a value shared by a third of the
rows is split across tasks), tagged with ``monotonically_increasing_id``
(partition index in the high bits, offset in the low bits) and materialized
by a reliable checkpoint so the tagging is computed exactly once. Row counts
per partition form a table with one row per partition; their running sum
gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from servicebay.workspace import cut_lineage

_LOW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` (which must be a total order)."""
    tagged = cut_lineage(df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()))
    part = F.shiftright("_tag", _LOW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition of the sorted data
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    low = F.col("_tag").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + low + 1).cast("long"))
            .drop("_tag", "_part", "_offset"))


def running_total(df: DataFrame, key: str, order: list[Column], value: str, name: str = "total_before") -> DataFrame:
    """``df`` with ``name`` = the sum of ``value`` over the earlier rows of the same ``key``.

    ``key`` must not be NULL and ``order`` must be total. A key may hold most rows: a range sort on key and order spreads it over many tasks, each sums its own stretch, and
    the stretches before it are added from a table with one row per key and task.
    """
    sorted_rows = cut_lineage(df.orderBy(key, *order).withColumn("_part", F.spark_partition_id()))
    stretches = sorted_rows.groupBy(key, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select(key, "_part", F.sum("_sum").over(earlier).alias("_before"))
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (sorted_rows.withColumn("_within", F.sum(value).over(within)).join(before, [key, "_part"])
            .withColumn(name, F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0)))
            .drop("_part", "_before", "_within"))
