"""All request logs applied to the business tables in one run.

The phases follow each other: each judges its requests by the tables as the phase before
left them. What a phase decides is small, since logs are small, and is written before the
next one starts; a table is its scan joined with these decisions. So facts are read where
a phase needs them, but written once, at the end, however many phases change them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.operators.changes import Change, deactivate_cars, open_orders, register_cars, set_order_status
from servicebay.operators.deletes import delete_cascade, delete_employees_set_null
from servicebay.operators.inserts import register_clients
from servicebay.plans.publish import current_run, publish, run_dir
from servicebay.schema import TABLES
from servicebay.sources.tables import Tables

PHASES: list[tuple[str, Callable[[Tables], Change]]] = [
    ("register_clients", register_clients),
    ("register_cars", register_cars),
    ("open_orders", open_orders),
    ("set_order_status", set_order_status),
    ("deactivate_cars", deactivate_cars),
    *[(f"delete_{entity}", partial(delete_cascade, entity=entity))
      for entity in ("car", "client", "service_order", "service", "material")],
    ("delete_employee", delete_employees_set_null),
]


def apply_request_logs(spark: SparkSession, root: str, out_root: str, run_id: str) -> DataFrame:
    """Apply every log of ``root`` and publish the next state of the nine tables; return what changed per table.

    The run's folder gets one table of verdicts per phase and the nine tables; readers see them only when all are
    written. A run stopped midway starts again under its name, with the same keys, as these follow from the tables
    and the order of requests. A published run is final: called again, it only reports.
    """
    start, folder = Tables(spark, root), run_dir(out_root, run_id)
    if current_run(spark, out_root) != run_id:
        t = start
        for name, phase in PHASES:
            change = phase(t)
            change.verdicts.write.mode("overwrite").parquet(os.path.join(folder, "verdicts", name))
            t = t.with_tables(**{table: df for table, df in change.tables.items() if table in TABLES})
        for name in TABLES:
            t.get(name).write.mode("overwrite").parquet(os.path.join(folder, name))
        publish(spark, out_root, run_id)
    end = Tables(spark, **{name: spark.read.schema(spec.schema).parquet(os.path.join(folder, name))
                           for name, spec in TABLES.items()})
    return reduce(DataFrame.unionByName, [table_changes(start.get(name), end.get(name), spec.key)
                                          .select(F.lit(name).alias("table_name"), "*") for name, spec in TABLES.items()])


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: keys added, changed and removed between two versions of a table, and all keys of the later one.

    Both versions are read once and meet by key as digests. NULL differs from any value. Exact copies count once.
    """
    values = [c for c in before.columns if c != key]
    # hashing skips NULLs, so the digest also covers where they are
    digest = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    both = (before.select(key, digest.alias("old"), F.lit(None).cast("long").alias("new"))
            .unionByName(after.select(key, F.lit(None).cast("long").alias("old"), digest.alias("new"))))
    keys = both.groupBy(key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return keys.agg(F.count_if(F.col("old").isNull()).alias("added"),
                    F.count_if(F.col("old") != F.col("new")).alias("changed"),
                    F.count_if(F.col("new").isNull()).alias("removed"),
                    F.count("new").alias("total"))
