"""Apply the whole removal log in call order, as set jobs.

The log mixes car retirements, cascading deletes of every entity and staff
deletions. Applied one request at a time, later requests see the effects of
earlier ones; the same outcome is computed here without a sequential loop:

* Deletes are unconditional, so each row's removal time is the lowest
  ``request_seq`` whose cascade reaches it (the union of the per-entity
  cascades).
* A retirement at seq s is refused when the car has an open order still
  present at s (not removed by an earlier delete): per car, the latest
  removal time over its open orders (never removed = +inf) is compared with s.
* A staff deletion at seq s is refused when one of the employee's orders,
  present at s, fails the car rule at s (its car unknown, someone else's,
  not active, or retired by an earlier accepted request). Each order fails
  during an interval of seqs (from its car's retirement, or always, until its
  own removal); intervals are aggregated per employee and start value, which
  bounds them by the request log, not by the number of orders. The first
  accepted request of an employee blanks their rows; later ones find nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.functions.expressions import usage_rows
from servicebay.operators.changes import Change
from servicebay.operators.deletes import BLANKED, cascade
from servicebay.schema import OPEN_STATUSES, TABLES
from servicebay.sources.tables import Tables
from servicebay.workspace import cut_lineage

NEVER = 2**62  # stands for "never removed" / "always" in seq comparisons
DELETABLE = ("client", "car", "service_order", "service", "material")


def removal_times(t: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """Per table, (key, request_seq) of every row some delete request removes, lowest seq first."""
    per_table: dict[str, list[DataFrame]] = {}
    for entity in DELETABLE:
        ids = (requests.where((F.col("action") == "delete") & (F.col("entity") == entity))
               .select("entity_id", "request_seq"))
        for name, df in cascade(t, entity, ids).removed.items():
            per_table.setdefault(name, []).append(df)
    tagged = [reduce(lambda a, b: a.unionByName(b), frames).select(
        F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"), "request_seq")
        for name, frames in per_table.items()]
    times = cut_lineage(t.dealt(reduce(lambda a, b: a.unionByName(b), tagged), "row_key", *per_table)
                        .groupBy("table_name", "row_key").agg(F.min("request_seq").alias("removed_at")))
    return {name: times.where(F.col("table_name") == name)
            .select(F.col("row_key").alias(TABLES[name].key), "removed_at") for name in per_table}


def apply_removal_requests(t: Tables, requests: DataFrame | None = None) -> Change:
    """Verdicts for every removal request in call order and every table after the whole log."""
    requests = t.removal_request if requests is None else requests
    removed = removal_times(t, requests)

    def with_removal(name: str, df: DataFrame) -> DataFrame:
        key = TABLES[name].key
        return df.join(t.dealt(removed[name], key, name), key, "left").withColumn(
            "_until", F.coalesce(F.col("removed_at"), F.lit(NEVER)))

    orders = with_removal("service_order", t.service_order)

    # --- retirements -------------------------------------------------------
    deact = (requests.where((F.col("action") == "deactivate") & (F.col("entity") == "car"))
             .select("request_seq", F.col("entity_id").alias("car_id")))
    named_cars = deact.select("car_id").where(F.col("car_id").isNotNull()).distinct()
    open_until = (orders.where(F.col("status").isin(OPEN_STATUSES)).join(named_cars, "car_id", "left_semi")
                  .groupBy("car_id").agg(F.max("_until").alias("_open_until")))
    deact = deact.join(open_until, "car_id", "left").withColumn(
        "_blocked", F.coalesce(F.col("_open_until") > F.col("request_seq"), F.lit(False)))
    # request-sized, read by the verdicts, the staff check and the car table: computed once
    retired_at = cut_lineage(deact.where(~F.col("_blocked") & F.col("car_id").isNotNull())
                             .groupBy("car_id").agg(F.min("request_seq").alias("_retired_at")))
    car_until = with_removal("car", t.car).select("car_id", F.col("_until").alias("_car_until"))
    deact_verdicts = (deact.join(retired_at, "car_id", "left").join(car_until, "car_id", "left")
                      .select("request_seq", F.when(F.col("_blocked"), F.lit("has_open_orders")).alias("reason"),
                              F.when(~F.col("_blocked") & (F.col("request_seq") == F.col("_retired_at"))
                                     & F.coalesce(F.col("_car_until") > F.col("request_seq"), F.lit(False)), 1)
                              .otherwise(0).cast("long").alias("rows_affected")))

    # --- staff deletions ---------------------------------------------------
    emp_req = (requests.where((F.col("action") == "delete") & (F.col("entity") == "employee"))
               .select("request_seq", F.col("entity_id").alias("employee_id")))
    cars = t.car.select("car_id", F.col("client_id").alias("_owner"), F.col("is_active").alias("_active"))
    named_staff = emp_req.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    staffed = (orders.join(named_staff, "employee_id", "left_semi")
               .join(cars, "car_id", "left").join(retired_at, "car_id", "left"))
    static_ok = F.coalesce((F.col("_owner") == F.col("client_id")) & F.col("_active"), F.lit(False))
    fail_from = F.when(~static_ok, F.lit(-1)).otherwise(F.col("_retired_at"))
    intervals = (staffed.select("employee_id", fail_from.alias("_from"), "_until")
                 .where(F.col("_from").isNotNull())
                 .groupBy("employee_id", "_from").agg(F.max("_until").alias("_until")))
    hit = (emp_req.join(intervals, "employee_id", "inner")
           .where((F.col("_from") < F.col("request_seq")) & (F.col("request_seq") < F.col("_until")))
           .select("request_seq").distinct().withColumn("_refused", F.lit(True)))
    emp = emp_req.join(hit, "request_seq", "left").withColumn("_refused", F.coalesce("_refused", F.lit(False)))
    first_ok = cut_lineage(emp.where(~F.col("_refused") & F.col("employee_id").isNotNull())
                           .groupBy("employee_id").agg(F.min("request_seq").alias("_first_ok")))
    emp = emp.join(first_ok, "employee_id", "left")
    # requests after the first accepted one find the employee's rows already blanked
    refused = F.col("_refused") & ~F.coalesce(F.col("request_seq") > F.col("_first_ok"), F.lit(False))
    counts = None
    for name in BLANKED:
        rows = with_removal(name, usage_rows(t.get(name), "employee_id") if name == "material_usage" else t.get(name))
        c = (rows.join(first_ok, "employee_id")
             .where(F.col("_until") > F.col("_first_ok"))
             .groupBy("employee_id").agg(F.count(F.lit(1)).alias(f"_{name}")))
        counts = c if counts is None else counts.join(c, "employee_id", "full")
    present = t.employee.select("employee_id", F.lit(1).alias("_emp_row"))
    blanked = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in BLANKED])
    emp_verdicts = (emp.join(counts, "employee_id", "left").join(present, "employee_id", "left")
                    .select("request_seq",
                            F.when(refused, F.lit("order_vehicle_invalid")).alias("reason"),
                            F.when(~refused & (F.col("request_seq") == F.col("_first_ok")),
                                   blanked + F.coalesce(F.col("_emp_row"), F.lit(0)))
                            .otherwise(0).cast("long").alias("rows_affected")))

    # --- deletes -----------------------------------------------------------
    attributed = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.col("removed_at").alias("request_seq")) for df in removed.values()])
    del_counts = attributed.groupBy("request_seq").agg(F.count(F.lit(1)).alias("rows_affected"))
    del_verdicts = (requests.where((F.col("action") == "delete") & F.col("entity").isin(list(DELETABLE)))
                    .select("request_seq").join(del_counts, "request_seq", "left")
                    .select("request_seq", F.lit(None).cast("string").alias("reason"),
                            F.coalesce("rows_affected", F.lit(0)).cast("long").alias("rows_affected")))

    judged = deact_verdicts.unionByName(emp_verdicts).unionByName(del_verdicts)
    verdicts = (requests.join(judged, "request_seq", "left")
                .select("request_seq", "action", "entity", "entity_id",
                        F.coalesce(F.col("reason"), F.when(F.col("rows_affected").isNull(), F.lit("unsupported_request")))
                        .alias("reason"),
                        F.coalesce("rows_affected", F.lit(0)).cast("long").alias("rows_affected"))
                .withColumn("accepted", F.col("reason").isNull())
                .select("request_seq", "action", "entity", "entity_id", "accepted", "reason", "rows_affected"))

    # --- resulting tables ----------------------------------------------------
    gone_staff = first_ok.select("employee_id", F.lit(True).alias("_gone"))
    tables: dict[str, DataFrame] = {}
    for name in TABLES:
        key = TABLES[name].key
        df = t.get(name)
        if name in removed:
            df = df.join(t.dealt(removed[name].select(key), key, name), key, "left_anti")
        if name == "car":
            df = (df.join(retired_at, "car_id", "left")
                  .withColumn("is_active", F.when(F.col("_retired_at").isNotNull(), F.lit(False))
                              .otherwise(F.col("is_active"))))
        if name == "employee":
            df = df.join(gone_staff.select("employee_id"), "employee_id", "left_anti")
        if name in BLANKED:
            df = (df.join(gone_staff, "employee_id", "left")
                  .withColumn("employee_id", F.when(F.col("_gone").isNull(), F.col("employee_id"))))
        tables[name] = df.select(*TABLES[name].columns)
    return Change(verdicts, tables)
