"""Validated batch changes, re-aimed from one-row calls to jobs over request logs.

Each function takes a table of requests (with a unique ``request_seq`` that
stands for call order) and returns a :class:`Change`: one verdict row per
request (``accepted``, the first failing ``reason``, new keys) and the
changed table as a new DataFrame. Nothing is updated in place; callers write
the changed table to a new folder.

Call order is turned into set logic: "a plate already taken by an earlier
accepted request" becomes a ``min(request_seq)`` per plate among otherwise
valid requests; "the client's first active car" becomes a ``min`` over a
struct per client; new keys are numbered by ``request_seq`` with
:func:`~servicebay.operators.quality.assign_keys`, which never funnels rows
through a single task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicebay.functions.expressions import is_valid_status, too_long
from servicebay.operators.quality import CAR_TEXT_LIMITS, assign_keys, conform_text, max_key
from servicebay.schema import DEFAULT_AS_OF, OPEN_STATUSES, TABLES
from servicebay.sources.tables import Tables
from servicebay.workspace import cut_lineage


@dataclass
class Change:
    verdicts: DataFrame
    tables: dict[str, DataFrame]


def _flag(df: DataFrame, key: str, flag: str, rename: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``key`` with a TRUE marker, for a left join."""
    out = df.select(F.col(key).alias(rename or key)).where(F.col(rename or key).isNotNull()).distinct()
    return out.withColumn(flag, F.lit(True))


def _reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, code in cases:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


# ---------------------------------------------------------------------------
# register_cars

def car_request_reasons(t: Tables, requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        taken: DataFrame | None = None) -> DataFrame:
    """Requests with ``reason`` (NULL when accepted), in the declared order of checks.

    ``taken`` optionally adds plates already in use beyond the car table
    (a streaming run passes the plates it accepted in earlier batches).
    """
    named_clients = requests.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    named_plates = requests.select("license_plate").where(F.col("license_plate").isNotNull()).distinct()
    clients = _flag(t.client.join(named_clients, "client_id", "left_semi"), "client_id", "_client_found")
    in_use = t.car.select("license_plate")
    if taken is not None:
        in_use = in_use.unionByName(taken.select("license_plate"))
    plates = _flag(in_use.join(named_plates, "license_plate", "left_semi"), "license_plate", "_plate_in_car")
    r = requests.join(clients, "client_id", "left").join(plates, "license_plate", "left")
    found = F.coalesce(F.col("_client_found"), F.lit(False))
    long_value = F.lit(False)
    for c, n in CAR_TEXT_LIMITS.items():
        long_value = long_value | too_long(c, n)
    missing = F.lit(False)
    for c in ("brand", "model", "year", "license_plate"):
        missing = missing | F.col(c).isNull()
    bad_year = ~F.coalesce(F.col("year").between(1990, as_of.year + 1), F.lit(True))
    r = r.withColumn("_ok_else", found & ~long_value & ~missing & ~bad_year)
    first_claim = (r.where("_ok_else").where(F.col("license_plate").isNotNull())
                   .groupBy("license_plate").agg(F.min("request_seq").alias("_first_claim")))
    r = r.join(first_claim, "license_plate", "left")
    plate_taken = F.coalesce(F.col("_plate_in_car"), F.lit(False)) | (
        F.coalesce(F.col("_first_claim") < F.col("request_seq"), F.lit(False)))
    return r.withColumn("reason", _reason(
        (~found, "client_not_found"), (plate_taken, "plate_taken"), (long_value, "value_too_long"),
        (missing, "required_missing"), (bad_year, "valid_year")))


def register_cars(t: Tables, requests: DataFrame | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                  start: int | None = None, taken: DataFrame | None = None) -> Change:
    """Register requested cars for known clients with unused plates, in call order."""
    requests = t.car_request if requests is None else requests
    # judged once: key numbering reads it twice (its value range, then the numbering itself)
    judged = cut_lineage(car_request_reasons(t, requests, as_of, taken))
    start = max_key(t.car, "car_id") if start is None else start
    keyed = assign_keys(judged.where(F.col("reason").isNull()).select("request_seq"), "request_seq", start, "car_id")
    out = judged.join(keyed, "request_seq", "left")
    verdicts = out.select("request_seq", F.col("reason").isNull().alias("accepted"), "reason", "car_id")
    new_cars = out.where(F.col("reason").isNull()).select(
        "car_id", "client_id",
        *[conform_text(c, CAR_TEXT_LIMITS[c])[0].alias(c) if c in CAR_TEXT_LIMITS else F.col(c)
          for c in ("brand", "model", "year", "color", "license_plate")],
        F.lit(True).alias("is_active"), F.col("requested_at").alias("created_at"))
    return Change(verdicts, {"car": t.car.unionByName(new_cars), "new_car": new_cars})


# ---------------------------------------------------------------------------
# deactivate_cars

def deactivate_cars(t: Tables, requests: DataFrame | None = None) -> Change:
    """Retire cars unless they have an open (pending or in_progress) order."""
    requests = t.removal_request if requests is None else requests
    req = requests.where((F.col("action") == "deactivate") & (F.col("entity") == "car")).select(
        "request_seq", F.col("entity_id").alias("car_id"))
    named = req.select("car_id").where(F.col("car_id").isNotNull()).distinct()
    busy = _flag(t.service_order.where(F.col("status").isin(OPEN_STATUSES)).join(named, "car_id", "left_semi"),
                 "car_id", "_busy")
    judged = req.join(busy, "car_id", "left").withColumn(
        "reason", F.when(F.col("_busy"), F.lit("has_open_orders")))
    verdicts = cut_lineage(judged.select("request_seq", "car_id", F.col("reason").isNull().alias("accepted"), "reason"))
    retired = _flag(verdicts.where("accepted"), "car_id", "_retire")
    car = (t.car.join(retired, "car_id", "left")
           .withColumn("is_active", F.when(F.col("_retire"), F.lit(False)).otherwise(F.col("is_active")))
           .select(*TABLES["car"].columns))
    return Change(verdicts, {"car": car})


def orders_after_retirement(t: Tables) -> DataFrame:
    """Orders of retired cars, and whether each was taken after the car was retired.

    A car is retired by its earliest accepted request. Orders are the stored ones and those that the log opens;
    both logs are judged by the tables as given. Only orders of retired cars, which are few, are kept from the scan.
    """
    times = t.removal_request.select("request_seq", "requested_at")
    retired = (deactivate_cars(t).verdicts.where(F.col("accepted") & F.col("car_id").isNotNull()).join(times, "request_seq")
               .groupBy("car_id").agg(F.min("requested_at").alias("retired_at")))
    return (open_orders(t).tables["service_order"].join(retired, "car_id")
            .select("order_id", "car_id", "order_date", "retired_at",
                    (F.col("order_date") > F.col("retired_at")).alias("after_retirement")))


# ---------------------------------------------------------------------------
# opening orders

def first_active_cars(car: DataFrame) -> DataFrame:
    """Each client's active car with the earliest created_at (NULL last), ties to the lowest car_id."""
    pick = F.min(F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at").alias("c"),
                          F.col("car_id").alias("id")))
    return (car.where(F.col("is_active") & F.col("client_id").isNotNull())
            .groupBy("client_id").agg(pick.alias("_pick"))
            .select("client_id", F.col("_pick.id").alias("_default_car")))


def open_orders(t: Tables, requests: DataFrame | None = None, which: str = "all",
                start: int | None = None) -> Change:
    """Open pending orders for 'open' requests.

    ``which`` selects requests naming a car (``"named"``), requests without
    one (``"default"``, the client's first active car is chosen) or both.
    A named car must exist, be the client's and be active
    (``order_vehicle_invalid``); a request without a car needs an active car
    (``no_active_car``); then a non-NULL employee must exist
    (``employee_not_found``). Accepted requests get order keys in call order.
    """
    requests = t.order_request if requests is None else requests
    req = requests.where(F.col("action") == "open")
    if which == "named":
        req = req.where(F.col("car_id").isNotNull())
    elif which == "default":
        req = req.where(F.col("car_id").isNull())
    req = req.select("request_seq", "client_id", F.col("car_id").alias("_named_car"), "employee_id", "requested_at")

    named_cars = req.select(F.col("_named_car").alias("car_id")).where(F.col("car_id").isNotNull()).distinct()
    asking = req.where(F.col("_named_car").isNull()).select("client_id").where(F.col("client_id").isNotNull()).distinct()
    cars = (t.car.join(named_cars, "car_id", "left_semi")
            .select(F.col("car_id").alias("_named_car"), F.col("client_id").alias("_owner"),
                    F.col("is_active").alias("_active")))
    defaults = first_active_cars(t.car.join(asking, "client_id", "left_semi"))
    staff = _flag(t.small("employee"), "employee_id", "_staff")
    r = (req.join(cars, "_named_car", "left")
         .join(defaults, "client_id", "left")
         .join(staff, "employee_id", "left"))
    named = F.col("_named_car").isNotNull()
    vehicle_ok = (F.col("_owner") == F.col("client_id")) & F.coalesce(F.col("_active"), F.lit(False))
    vehicle_ok = F.coalesce(vehicle_ok, F.lit(False))
    car_id = F.when(named, F.col("_named_car")).otherwise(F.col("_default_car"))
    no_staff = F.col("employee_id").isNotNull() & F.col("_staff").isNull()
    r = cut_lineage(r.withColumn("car_id", car_id).withColumn("reason", _reason(
        (named & ~vehicle_ok, "order_vehicle_invalid"),
        (~named & F.col("_default_car").isNull(), "no_active_car"),
        (no_staff, "employee_not_found"))))
    start = max_key(t.service_order, "order_id") if start is None else start
    keyed = assign_keys(r.where(F.col("reason").isNull()).select("request_seq"), "request_seq", start, "order_id")
    out = r.join(keyed, "request_seq", "left")
    verdicts = out.select("request_seq", F.col("reason").isNull().alias("accepted"), "reason", "car_id", "order_id")
    new_orders = out.where(F.col("reason").isNull()).select(
        "order_id", "client_id", "car_id", "employee_id", F.col("requested_at").alias("order_date"),
        F.lit("pending").alias("status"), F.lit(0).cast(T.DecimalType(12, 2)).alias("total_amount"))
    return Change(verdicts, {"service_order": t.service_order.unionByName(new_orders), "new_order": new_orders})


def create_orders(t: Tables, requests: DataFrame | None = None) -> Change:
    """Open orders for requests that name a car; verdicts without the car column."""
    ch = open_orders(t, requests, "named")
    return Change(ch.verdicts.select("request_seq", "accepted", "reason", "order_id"), ch.tables)


def create_orders_default_car(t: Tables, requests: DataFrame | None = None) -> Change:
    """Open orders for requests without a car, on each client's first active car."""
    return open_orders(t, requests, "default")


# ---------------------------------------------------------------------------
# set_order_status

def vehicle_ok_orders(orders: DataFrame, car: DataFrame) -> DataFrame:
    """order_id with ``_vehicle_ok``: a car has the order's car_id, its client_id and is active."""
    cars = car.select("car_id", F.col("client_id").alias("_owner"), F.col("is_active").alias("_active"))
    ok = F.coalesce((F.col("_owner") == F.col("client_id")) & F.col("_active"), F.lit(False))
    # car_id is the car table's key, so the left join keeps one row per order
    return (orders.select("order_id", "client_id", "car_id").join(cars, "car_id", "left")
            .select("order_id", ok.alias("_vehicle_ok")))


def set_order_status(t: Tables, requests: DataFrame | None = None, revalidate: bool = True) -> Change:
    """Apply status requests in call order; the newest accepted request per order wins."""
    requests = t.order_request if requests is None else requests
    req = requests.where(F.col("action") == "status").select("request_seq", "order_id", "status")
    named = req.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    checks = vehicle_ok_orders(t.service_order.join(named, "order_id", "left_semi"), t.car)
    r = req.join(checks, "order_id", "left")
    vehicle_bad = F.col("_vehicle_ok").isNotNull() & ~F.col("_vehicle_ok") if revalidate else F.lit(False)
    r = cut_lineage(r.withColumn("reason", _reason(
        (too_long("status", 20), "value_too_long"),
        (vehicle_bad, "order_vehicle_invalid"),
        (F.col("status").isNotNull() & ~F.coalesce(is_valid_status(), F.lit(False)), "valid_status"))))
    verdicts = r.select("request_seq", "order_id", F.col("reason").isNull().alias("accepted"), "reason")
    latest = (r.where(F.col("reason").isNull() & F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.max(F.struct("request_seq", F.col("status").alias("s"))).alias("_last")))
    orders = (t.service_order.join(latest, "order_id", "left")
              .withColumn("status", F.when(F.col("_last").isNotNull(), F.col("_last.s")).otherwise(F.col("status")))
              .select(*TABLES["service_order"].columns))
    return Change(verdicts, {"service_order": orders})


# ---------------------------------------------------------------------------
# DuckDB statements for the verdicts.

REGISTER_CARS_SQL = """
WITH r AS (
  SELECT q.*, (q.client_id IN (SELECT client_id FROM client)) IS TRUE AS found,
         q.license_plate IN (SELECT license_plate FROM car WHERE license_plate IS NOT NULL) AS in_car,
         (length(rtrim(q.brand, ' ')) > 50 OR length(rtrim(q.model, ' ')) > 50 OR length(rtrim(q.color, ' ')) > 30
          OR length(rtrim(q.license_plate, ' ')) > 15) IS TRUE AS too_long,
         (q.brand IS NULL OR q.model IS NULL OR q.year IS NULL OR q.license_plate IS NULL) AS missing,
         (q.year NOT BETWEEN 1990 AND 2028) IS TRUE AS bad_year
  FROM car_request q),
o AS (SELECT *, found AND NOT too_long AND NOT missing AND NOT bad_year AS ok_else FROM r),
f AS (SELECT license_plate, MIN(request_seq) AS first_claim FROM o WHERE ok_else AND license_plate IS NOT NULL
      GROUP BY license_plate),
j AS (SELECT o.*, CASE WHEN NOT found THEN 'client_not_found'
                       WHEN in_car IS TRUE OR f.first_claim < o.request_seq THEN 'plate_taken'
                       WHEN too_long THEN 'value_too_long' WHEN missing THEN 'required_missing'
                       WHEN bad_year THEN 'valid_year' END AS reason
      FROM o LEFT JOIN f USING (license_plate))
SELECT request_seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT COALESCE(MAX(car_id), 0) FROM car)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY request_seq) END AS car_id
FROM j
"""

DEACTIVATE_CARS_SQL = """
SELECT request_seq, entity_id AS car_id,
       NOT EXISTS (SELECT 1 FROM service_order o WHERE o.car_id = r.entity_id AND o.status IN ('pending','in_progress')) AS accepted,
       CASE WHEN EXISTS (SELECT 1 FROM service_order o WHERE o.car_id = r.entity_id
                         AND o.status IN ('pending','in_progress')) THEN 'has_open_orders' END AS reason
FROM removal_request r WHERE action = 'deactivate' AND entity = 'car'
"""

_OPEN_SQL = """
WITH d AS (SELECT client_id, arg_min(car_id, (created_at IS NULL, created_at, car_id)) AS dcar
           FROM car WHERE is_active AND client_id IS NOT NULL GROUP BY client_id),
r AS (SELECT q.request_seq, q.client_id, q.employee_id,
             CASE WHEN q.car_id IS NOT NULL THEN q.car_id ELSE d.dcar END AS car_id,
             CASE WHEN q.car_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM car k WHERE k.car_id = q.car_id
                        AND k.client_id = q.client_id AND k.is_active) THEN 'order_vehicle_invalid'
                  WHEN q.car_id IS NULL AND d.dcar IS NULL THEN 'no_active_car'
                  WHEN q.employee_id IS NOT NULL AND q.employee_id NOT IN (SELECT employee_id FROM employee)
                       THEN 'employee_not_found' END AS reason
      FROM order_request q LEFT JOIN d ON q.client_id = d.client_id
      WHERE q.action = 'open' {filter})
SELECT request_seq, reason IS NULL AS accepted, reason, car_id,
       CASE WHEN reason IS NULL THEN (SELECT COALESCE(MAX(order_id), 0) FROM service_order)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY request_seq) END AS order_id
FROM r
"""

OPEN_ORDERS_SQL = _OPEN_SQL.format(filter="")
CREATE_ORDERS_DEFAULT_CAR_SQL = _OPEN_SQL.format(filter="AND q.car_id IS NULL")
CREATE_ORDERS_SQL = ("SELECT request_seq, accepted, reason, order_id FROM ("
                     + _OPEN_SQL.format(filter="AND q.car_id IS NOT NULL") + ")")

SET_ORDER_STATUS_SQL = """
SELECT q.request_seq, q.order_id, reason IS NULL AS accepted, reason FROM (
  SELECT q.*, CASE WHEN length(rtrim(q.status, ' ')) > 20 THEN 'value_too_long'
                   WHEN EXISTS (SELECT 1 FROM service_order o WHERE o.order_id = q.order_id)
                        AND NOT EXISTS (SELECT 1 FROM service_order o JOIN car k ON k.car_id = o.car_id
                                        AND k.client_id = o.client_id AND k.is_active WHERE o.order_id = q.order_id)
                        THEN 'order_vehicle_invalid'
                   WHEN q.status IS NOT NULL AND q.status NOT IN ('pending','in_progress','completed','cancelled')
                        THEN 'valid_status' END AS reason
  FROM order_request q WHERE q.action = 'status') q
"""

ORDERS_AFTER_RETIREMENT_SQL = f"""
WITH r AS (SELECT v.car_id, MIN(q.requested_at) AS retired_at FROM ({DEACTIVATE_CARS_SQL}) v
           JOIN removal_request q USING (request_seq) WHERE v.accepted AND v.car_id IS NOT NULL GROUP BY 1),
o AS (SELECT order_id, car_id, order_date FROM service_order
      UNION ALL SELECT v.order_id, v.car_id, q.requested_at FROM ({OPEN_ORDERS_SQL}) v
                JOIN order_request q USING (request_seq) WHERE v.accepted)
SELECT o.order_id, car_id, o.order_date, r.retired_at, o.order_date > r.retired_at AS after_retirement
FROM o JOIN r USING (car_id)
"""
