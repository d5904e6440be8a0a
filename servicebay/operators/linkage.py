"""Grouping client records that are probably the same customer.

Two clients are linked when their normalised phones are equal (and not
empty) or their normalised emails are equal. Groups are the connected
components of these links. Links are never materialized as client pairs:
each client points at its contact keys (at most two). Every round merges each
client into one that shares a key with it, chosen by a random order drawn anew,
so the clients still open at least about halve however long a chain is, and the
rounds together cost little more than the first. Every round is checkpointed to the shared
checkpoint folder, which keeps the lineage short and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.functions.expressions import normalized_email, normalized_phone
from servicebay.sources.tables import Tables
from servicebay.workspace import cut_lineage


def contact_keys(client: DataFrame) -> DataFrame:
    """(client_id, key) edges: 'p:<digits>' for a phone, 'e:<address>' for an email."""
    phone = normalized_phone("phone")
    email = normalized_email("email")
    keys = F.array_compact(F.array(F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)),
                                   F.when(email.isNotNull(), F.concat(F.lit("e:"), email))))
    return (client.select("client_id", F.explode(keys).alias("key"))
            .where(F.col("client_id").isNotNull()).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(client_id, label) where label is the smallest client_id of its component.

    ``edges`` links nodes (client_id) to hubs (key); two nodes are connected
    when they share a hub, directly or through a chain. Nodes that share no
    hub are left out.
    """
    left, moves = cut_lineage(edges), []
    while True:
        order = F.struct(F.xxhash64("client_id", F.lit(len(moves))).alias("rank"), "client_id")
        first = (left.groupBy("key").agg(F.min(order).alias("first"), F.min("client_id").alias("low"),
                                         F.max("client_id").alias("high"))
                 .where("low < high").select("key", "first"))
        step = cut_lineage(left.join(first, "key").groupBy("client_id").agg(F.min("first").alias("first"))
                           .select("client_id", F.col("first.client_id").alias("into")))
        if step.isEmpty():
            break
        moves.append(step)
        left = cut_lineage(left.join(step, "client_id").select(F.col("into").alias("client_id"), "key").distinct())
    ends = step
    for step in reversed(moves):
        later = ends.toDF("into", "end")
        ends = step.join(later, "into", "left").select("client_id", F.coalesce("end", "into").alias("into"))
    least = ends.groupBy("into").agg(F.min("client_id").alias("label"))
    return cut_lineage(ends.join(least, "into").select("client_id", "label"))


def client_duplicate_groups(t: Tables) -> DataFrame:
    """Clients in groups of two or more: client_id, group_id (smallest id), group_size."""
    labels = connected_components(contact_keys(t.client))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return labels.join(sizes, "label").select("client_id", F.col("label").alias("group_id"), "group_size")
