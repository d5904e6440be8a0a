"""Merging client records that are the same customer.

The records of a group become one, under the group's lowest client_id, and the cars
and orders of the others are handed to it. Nothing is lost: every other record is named
in a table that leads to its survivor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.operators.linkage import client_duplicate_groups
from servicebay.schema import TABLES
from servicebay.sources.tables import Tables
from servicebay.workspace import cut_lineage

# Tables that name their client.
HANDED_OVER = ["car", "service_order"]


@dataclass
class Merge:
    """``merged`` leads from each merged client_id to its ``survivor``; ``tables`` holds the tables after merging."""

    merged: DataFrame
    tables: dict[str, DataFrame]


def merge_duplicate_clients(t: Tables) -> Merge:
    """Merge the groups of ``client_duplicate_groups``.

    A survivor keeps its own values. Where it has none it takes the value of the group's
    lowest client_id that has one. Orders are handed over as they are, without a new
    check. Only grouped clients are shuffled for merging; the rest stay as they are.
    """
    spec = TABLES["client"]
    groups = cut_lineage(client_duplicate_groups(t).select("client_id", "group_id"))
    values = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("client_id"))).alias(c) for c in spec.columns if c != spec.key]
    survivors = (t.client.join(groups, "client_id").groupBy("group_id").agg(*values)
                 .withColumnRenamed("group_id", "client_id"))
    alone = t.client.join(groups, "client_id", "left_anti")
    merged = groups.where("client_id <> group_id").withColumnRenamed("group_id", "survivor")
    tables = {"client": alone.select(*spec.columns).unionByName(survivors.select(*spec.columns))}
    for name in HANDED_OVER:
        tables[name] = (t.get(name).join(merged, "client_id", "left")
                        .withColumn("client_id", F.coalesce("survivor", "client_id")).select(*TABLES[name].columns))
    return Merge(merged, tables)


def merged_client_report(t: Tables, merged: DataFrame) -> DataFrame:
    """Clients after merging (``t``) with the records each stands for, and the cars and orders it now has."""
    out = t.client
    stands_for = merged.groupBy(F.col("survivor").alias("client_id")).agg((F.count(F.lit(1)) + 1).alias("merged_rows"))
    out = out.join(stands_for, "client_id", "left").withColumn("merged_rows", F.coalesce("merged_rows", F.lit(1)).cast("long"))
    for name, count in zip(HANDED_OVER, ("cars", "orders")):
        theirs = t.get(name).groupBy("client_id").agg(F.count(F.lit(1)).alias(count))
        out = out.join(theirs, "client_id", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("long"))
    return out.select(*TABLES["client"].columns, "merged_rows", "cars", "orders")
