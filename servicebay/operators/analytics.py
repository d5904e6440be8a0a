"""Business analytics over the workshop tables.

Revenue by brand, day and month; staff workload and material use; service
popularity and price deviations; order line totals against billed totals;
consumption against norms and stock; client lifetime value, RFM scores and
cohort retention; visit intervals; and finders for suspicious rows (late
usage entries, the same plate or phone written differently).

Shapes used throughout: filter on raw columns (pushed to the Parquet scan),
aggregate facts by their join key before joining, join catalogues through a
size-checked broadcast, and keep any window either partitioned by a bounded
key or applied to an already aggregated table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from servicebay.functions.expressions import (
    MONEY,
    is_completed,
    is_valid_status,
    line_cost,
    money_sum,
    money_sum_or_zero,
    normalized_phone,
    normalized_plate,
    seconds_between,
    ts_literal,
    usage_rows,
    whole_days_between,
)
from servicebay.functions.ranking import global_position, running_total
from servicebay.schema import DEFAULT_AS_OF, OPEN_STATUSES
from servicebay.sources.tables import Tables, bounded_broadcast
from servicebay.workspace import cut_lineage

def _zero():
    return F.lit(0).cast(MONEY)


def _completed_dated(t: Tables) -> DataFrame:
    return t.service_order.where(is_completed() & F.col("order_date").isNotNull())


def _ym(c: str = "order_date"):
    return F.year(c).alias("year"), F.month(c).alias("month")


def _costed_usages(t: Tables, *cols: str) -> DataFrame:
    """Distinct usage rows (usage_id and ``cols``) with their cost at the current unit price.

    The cost is NULL for unknown materials.
    """
    prices = t.small("material").select("material_id", "price_per_unit")
    rows = usage_rows(t.material_usage, "material_id", "quantity_used", *cols)
    return rows.join(prices, "material_id", "left").withColumn("cost", line_cost())


# ---------------------------------------------------------------------------

def revenue_by_brand_month(t: Tables) -> DataFrame:
    """Completed revenue per car brand (as stored) and calendar month; unknown cars left out."""
    cars = t.car.select("car_id", "brand")
    return (_completed_dated(t).join(cars, "car_id", "inner")
            .groupBy("brand", *_ym())
            .agg(F.count(F.lit(1)).alias("orders"), money_sum_or_zero("total_amount").alias("revenue")))


REVENUE_BY_BRAND_MONTH_SQL = """
SELECT c.brand, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       COUNT(*) AS orders, CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM service_order o JOIN car c ON o.car_id = c.car_id
WHERE o.status = 'completed' AND o.order_date IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_revenue_running_total(t: Tables) -> DataFrame:
    """Completed revenue per day with its running total.

    The running sum is a window over the per-day table (one row per calendar
    day), which stays small however many orders there are.
    """
    daily = (_completed_dated(t).groupBy(F.to_date("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), money_sum_or_zero("total_amount").alias("revenue")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast(MONEY))


DAILY_REVENUE_RUNNING_TOTAL_SQL = """
SELECT day, orders, revenue, CAST(SUM(revenue) OVER (ORDER BY day) AS DECIMAL(38,2)) AS cumulative_revenue FROM (
  SELECT CAST(order_date AS DATE) AS day, COUNT(*) AS orders, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM service_order WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1)
"""


def status_by_month(t: Tables) -> DataFrame:
    """Orders per month and status exactly as stored, flagging invalid variants."""
    return (t.service_order.where(F.col("order_date").isNotNull())
            .groupBy(*_ym(), "status").agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("is_valid", F.coalesce(is_valid_status(), F.lit(False))))


STATUS_BY_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, status,
       COUNT(*) AS orders, COALESCE(status IN ('pending','in_progress','completed','cancelled'), false) AS is_valid
FROM service_order WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""


def employee_monthly_workload(t: Tables) -> DataFrame:
    """Orders, completed orders and completed revenue per employee and month (unknown staff included)."""
    done = is_completed()
    return (t.service_order.where(F.col("employee_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("employee_id", *_ym())
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(done).alias("completed_orders"),
                 F.coalesce(money_sum(F.when(done, F.col("total_amount"))), _zero()).alias("completed_revenue")))


EMPLOYEE_MONTHLY_WORKLOAD_SQL = """
SELECT employee_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'completed') AS completed_orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) AS completed_revenue
FROM service_order WHERE employee_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3
"""


def service_popularity(t: Tables) -> DataFrame:
    """Per catalogue service: lines sold, distinct orders and revenue (unsold services show zeros)."""
    sold = (t.order_service.groupBy("service_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 money_sum("actual_price").alias("revenue")))
    return (t.service.select("service_id", "service_name").join(sold, "service_id", "left")
            .select("service_id", "service_name",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("revenue", _zero()).alias("revenue")))


SERVICE_POPULARITY_SQL = """
SELECT s.service_id, s.service_name, COUNT(l.order_service_id) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       CAST(COALESCE(SUM(l.actual_price), 0) AS DECIMAL(38,2)) AS revenue
FROM service s LEFT JOIN order_service l ON l.service_id = s.service_id GROUP BY 1, 2
"""


def service_price_deviation(t: Tables) -> DataFrame:
    """Lines charged at a price other than the catalogue's, with the deviation in percent."""
    catalogue = t.small("service").select("service_id", F.col("price").alias("list_price"))
    list_price = F.col("list_price").cast("double")
    return (t.order_service.where(F.col("actual_price").isNotNull())
            .join(catalogue, "service_id", "inner")
            .where(F.col("actual_price") != F.col("list_price"))
            .select("order_service_id", "order_id", "service_id", "list_price", "actual_price",
                    F.when(F.col("list_price") > 0,
                           (F.col("actual_price").cast("double") - list_price) / list_price * 100)
                    .alias("deviation_pct")))


SERVICE_PRICE_DEVIATION_SQL = """
SELECT l.order_service_id, l.order_id, l.service_id, s.price AS list_price, l.actual_price,
       CASE WHEN s.price > 0 THEN (CAST(l.actual_price AS DOUBLE) - CAST(s.price AS DOUBLE)) / CAST(s.price AS DOUBLE) * 100 END
       AS deviation_pct
FROM order_service l JOIN service s ON l.service_id = s.service_id
WHERE l.actual_price IS NOT NULL AND l.actual_price <> s.price
"""


def client_lifetime_value(t: Tables) -> DataFrame:
    """Per client: completed orders, spend, first and last visit and distinct cars serviced."""
    done = (t.service_order.where(is_completed() & F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("completed_orders"), money_sum("total_amount").alias("spend"),
                 F.min("order_date").alias("first_visit"), F.max("order_date").alias("last_visit"),
                 F.count_distinct("car_id").alias("cars_serviced")))
    return (t.client.select("client_id").join(done, "client_id", "left")
            .select("client_id", F.coalesce("completed_orders", F.lit(0)).cast("long").alias("completed_orders"),
                    F.coalesce("spend", _zero()).alias("spend"), "first_visit", "last_visit",
                    F.coalesce("cars_serviced", F.lit(0)).cast("long").alias("cars_serviced")))


CLIENT_LIFETIME_VALUE_SQL = """
SELECT c.client_id, COUNT(o.order_id) AS completed_orders, CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(38,2)) AS spend,
       MIN(o.order_date) AS first_visit, MAX(o.order_date) AS last_visit, COUNT(DISTINCT o.car_id) AS cars_serviced
FROM client c LEFT JOIN service_order o ON o.client_id = c.client_id AND o.status = 'completed' GROUP BY 1
"""


def employee_material_usage(t: Tables) -> DataFrame:
    """Per employee: distinct usage rows, distinct orders and material cost at current prices."""
    return (_costed_usages(t, "employee_id", "order_id").where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("usage_rows"), F.count_distinct("order_id").alias("orders"),
                 money_sum_or_zero("cost").alias("cost")))


EMPLOYEE_MATERIAL_USAGE_SQL = """
SELECT u.employee_id, COUNT(*) AS usage_rows, COUNT(DISTINCT u.order_id) AS orders,
       CAST(COALESCE(SUM(ROUND(u.quantity_used * m.price_per_unit, 2)), 0) AS DECIMAL(38,2)) AS cost
FROM (SELECT DISTINCT * FROM material_usage) u LEFT JOIN material m ON u.material_id = m.material_id
WHERE u.employee_id IS NOT NULL GROUP BY 1
"""


def order_line_totals(t: Tables) -> DataFrame:
    """Per order: service lines and their value, usages and their value at current prices."""
    return _with_line_totals(t, t.service_order.select("order_id", "total_amount"))


def _with_line_totals(t: Tables, orders: DataFrame) -> DataFrame:
    lines = (t.order_service.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_count"), money_sum("actual_price").alias("services_total")))
    used = (_costed_usages(t, "order_id").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("usage_count"), money_sum("cost").alias("materials_total")))
    return (orders.join(lines, "order_id", "left").join(used, "order_id", "left")
            .select("order_id", "total_amount",
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce("services_total", _zero()).alias("services_total"),
                    F.coalesce("usage_count", F.lit(0)).cast("long").alias("usage_count"),
                    F.coalesce("materials_total", _zero()).alias("materials_total")))


ORDER_LINE_TOTALS_SQL = """
WITH l AS (SELECT order_id, COUNT(*) AS line_count, SUM(actual_price) AS services_total FROM order_service GROUP BY 1),
u AS (SELECT u.order_id, COUNT(*) AS usage_count, SUM(ROUND(u.quantity_used * m.price_per_unit, 2)) AS materials_total
      FROM (SELECT DISTINCT * FROM material_usage) u LEFT JOIN material m ON u.material_id = m.material_id GROUP BY 1)
SELECT o.order_id, o.total_amount, COALESCE(l.line_count, 0) AS line_count,
       CAST(COALESCE(l.services_total, 0) AS DECIMAL(38,2)) AS services_total,
       COALESCE(u.usage_count, 0) AS usage_count, CAST(COALESCE(u.materials_total, 0) AS DECIMAL(38,2)) AS materials_total
FROM service_order o LEFT JOIN l USING (order_id) LEFT JOIN u USING (order_id)
"""


def order_total_mismatch(t: Tables) -> DataFrame:
    """Completed orders whose billed total is NULL or differs from lines plus materials."""
    totals = _with_line_totals(t, t.service_order.where(is_completed()).select("order_id", "total_amount"))
    lines_total = (F.col("services_total") + F.col("materials_total")).cast(MONEY)
    return (totals.withColumn("lines_total", lines_total)
            .where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))
            .select("order_id", "total_amount", "lines_total",
                    (F.col("total_amount") - F.col("lines_total")).cast(MONEY).alias("difference")))


ORDER_TOTAL_MISMATCH_SQL = f"""
SELECT order_id, total_amount, lines_total, CAST(total_amount - lines_total AS DECIMAL(38,2)) AS difference FROM (
  SELECT t.order_id, t.total_amount, CAST(t.services_total + t.materials_total AS DECIMAL(38,2)) AS lines_total
  FROM ({ORDER_LINE_TOTALS_SQL}) t JOIN service_order o USING (order_id) WHERE o.status = 'completed')
WHERE total_amount IS NULL OR total_amount <> lines_total
"""


def material_consumption_monthly(t: Tables) -> DataFrame:
    """Per material and month of use: rows, quantity and cost (unknown materials kept, cost NULL)."""
    return (_costed_usages(t, "usage_date").where(F.col("usage_date").isNotNull())
            .groupBy("material_id", *_ym("usage_date"))
            .agg(F.count(F.lit(1)).alias("usage_rows"), money_sum("quantity_used").alias("quantity"),
                 money_sum("cost").alias("cost")))


MATERIAL_CONSUMPTION_MONTHLY_SQL = """
SELECT u.material_id, CAST(year(u.usage_date) AS INTEGER) AS year, CAST(month(u.usage_date) AS INTEGER) AS month,
       COUNT(*) AS usage_rows, CAST(SUM(u.quantity_used) AS DECIMAL(38,2)) AS quantity,
       CAST(SUM(ROUND(u.quantity_used * m.price_per_unit, 2)) AS DECIMAL(38,2)) AS cost
FROM (SELECT DISTINCT * FROM material_usage) u LEFT JOIN material m ON u.material_id = m.material_id
WHERE u.usage_date IS NOT NULL GROUP BY 1, 2, 3
"""


def material_stock_balance(t: Tables) -> DataFrame:
    """Recorded stock minus everything consumed, with a shortfall flag."""
    consumed = (usage_rows(t.material_usage, "material_id", "quantity_used").groupBy("material_id")
                .agg(money_sum("quantity_used").alias("consumed")))
    remaining = (F.col("stock_quantity") - F.col("consumed")).cast(MONEY)
    return (t.material.select("material_id", "material_name", "stock_quantity")
            .join(consumed, "material_id", "left")
            .withColumn("consumed", F.coalesce("consumed", _zero()))
            .withColumn("remaining", remaining)
            .withColumn("short", F.col("remaining") < 0))


MATERIAL_STOCK_BALANCE_SQL = """
SELECT m.material_id, m.material_name, m.stock_quantity, CAST(COALESCE(c.consumed, 0) AS DECIMAL(38,2)) AS consumed,
       CAST(m.stock_quantity - COALESCE(c.consumed, 0) AS DECIMAL(38,2)) AS remaining,
       m.stock_quantity - COALESCE(c.consumed, 0) < 0 AS short
FROM material m LEFT JOIN (SELECT material_id, SUM(quantity_used) AS consumed FROM (SELECT DISTINCT * FROM material_usage)
                           GROUP BY 1) c USING (material_id)
"""


def unique_norms(t: Tables) -> DataFrame:
    """Consumption norms with a repeated (service, material) pair kept once, lowest key first."""
    pick = F.min(F.struct("service_material_id", "required_quantity", "is_required")).alias("_n")
    return (t.service_material.where(F.col("service_id").isNotNull() & F.col("material_id").isNotNull())
            .groupBy("service_id", "material_id").agg(pick)
            .select("service_id", "material_id", "_n.service_material_id", "_n.required_quantity",
                    "_n.is_required"))


def usage_vs_norms(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Per order and material: quantity the norms expect from the services done vs. quantity used.

    ``orders`` (order_id) restricts the report; by default it covers every order.
    """
    orders = t.dealt(t.service_order.select("order_id") if orders is None else orders,
                     "order_id", "order_service", "material_usage")
    expected = (t.order_service.join(orders, "order_id", "left_semi")
                .join(bounded_broadcast(unique_norms(t)), "service_id", "inner")
                .groupBy("order_id", "material_id")
                .agg(F.sum(F.col("required_quantity") * F.coalesce(F.col("quantity"), F.lit(1)))
                     .cast(T.DecimalType(38, 3)).alias("expected")))
    actual = (usage_rows(t.material_usage.join(orders, "order_id", "left_semi"), "order_id", "material_id", "quantity_used")
              .groupBy("order_id", "material_id").agg(money_sum("quantity_used").alias("actual")))
    out = expected.join(actual, ["order_id", "material_id"], "full")
    exp = F.coalesce("expected", F.lit(0).cast(T.DecimalType(38, 3)))
    act = F.coalesce("actual", _zero())
    return out.select("order_id", "material_id", exp.alias("expected"), act.alias("actual"),
                      (act - exp).cast(T.DecimalType(38, 3)).alias("difference"))


USAGE_VS_NORMS_SQL = """
WITH n AS (SELECT service_id, material_id, arg_min(required_quantity, service_material_id) AS rq
           FROM service_material WHERE service_id IS NOT NULL AND material_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT l.order_id, n.material_id, SUM(n.rq * COALESCE(l.quantity, 1)) AS expected
      FROM order_service l JOIN n ON l.service_id = n.service_id
      WHERE l.order_id IN (SELECT order_id FROM service_order) GROUP BY 1, 2),
a AS (SELECT order_id, material_id, SUM(quantity_used) AS actual FROM (SELECT DISTINCT * FROM material_usage)
      WHERE order_id IN (SELECT order_id FROM service_order) GROUP BY 1, 2)
SELECT COALESCE(e.order_id, a.order_id) AS order_id, COALESCE(e.material_id, a.material_id) AS material_id,
       CAST(COALESCE(e.expected, 0) AS DECIMAL(38,3)) AS expected, CAST(COALESCE(a.actual, 0) AS DECIMAL(38,2)) AS actual,
       CAST(COALESCE(a.actual, 0) - COALESCE(e.expected, 0) AS DECIMAL(38,3)) AS difference
FROM e FULL JOIN a ON e.order_id = a.order_id AND e.material_id = a.material_id
"""


def open_order_needs(t: Tables) -> DataFrame:
    """order_id, material_id and ``needed``: what open orders still need by the norms, where that is more than 0."""
    open_orders = t.service_order.where(F.col("status").isin(*OPEN_STATUSES)).select("order_id")
    return (usage_vs_norms(t, open_orders).where("expected > actual")
            .select("order_id", "material_id", (-F.col("difference")).cast(T.DecimalType(38, 3)).alias("needed")))


def stock_on_hand():
    """The recorded stock, with nothing for a missing or negative one."""
    return F.greatest(F.coalesce("stock_quantity", F.lit(0)), F.lit(0))


def material_purchase_plan(t: Tables) -> DataFrame:
    """What open orders still need of each material by the norms, and what to buy beyond the stock.

    Only open orders reach the joins with lines and usages. An order that has
    used more than its norm needs nothing further and lowers no other order's need.
    """
    quantity = T.DecimalType(38, 3)
    needs = (open_order_needs(t)
             .groupBy("material_id").agg(F.sum("needed").cast(quantity).alias("needed")))
    on_hand = stock_on_hand()
    to_buy = F.greatest(F.col("needed") - on_hand, F.lit(0)).cast(quantity)
    return (t.material.join(needs, "material_id").withColumn("to_buy", to_buy)
            .select("material_id", "material_name", "unit", "supplier", "stock_quantity", "needed", "to_buy",
                    F.round(F.col("to_buy") * F.col("price_per_unit"), 2).cast(MONEY).alias("cost")))


MATERIAL_PURCHASE_PLAN_SQL = f"""
WITH n AS (SELECT v.material_id, SUM(v.expected - v.actual) AS needed FROM ({USAGE_VS_NORMS_SQL}) v
           WHERE v.order_id IN (SELECT order_id FROM service_order WHERE status IN ('pending', 'in_progress'))
             AND v.expected > v.actual GROUP BY 1),
b AS (SELECT m.*, n.needed, GREATEST(n.needed - GREATEST(COALESCE(m.stock_quantity, 0), 0), 0) AS to_buy
      FROM material m JOIN n USING (material_id))
SELECT material_id, material_name, unit, supplier, stock_quantity, CAST(needed AS DECIMAL(38,3)) AS needed,
       CAST(to_buy AS DECIMAL(38,3)) AS to_buy,
       CAST(ROUND(CAST(to_buy AS DECIMAL(20,3)) * price_per_unit, 2) AS DECIMAL(38,2)) AS cost FROM b
"""


def reserve_stock_for_orders(t: Tables) -> DataFrame:
    """Share each material's stock among the open orders that need it, the earliest order first.

    An order gets its need or what is left, and can start when it gets all it needs of every material. The running
    sum of earlier needs is spread over many tasks, since most orders need the everyday materials.
    """
    quantity = T.DecimalType(38, 3)
    dates = t.service_order.where(F.col("status").isin(*OPEN_STATUSES)).select("order_id", "order_date")
    needs = open_order_needs(t).join(dates, "order_id")
    queued = running_total(needs, "material_id", [F.asc_nulls_last("order_date"), F.asc("order_id")], "needed")
    stock = t.small("material").select("material_id", stock_on_hand().alias("stock"))
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("total_before"), F.lit(0))
    reserved = F.least(F.col("needed"), left).cast(quantity)
    # an order needs no more materials than the norms of its services name
    of_order = Window.partitionBy("order_id")
    return (queued.join(stock, "material_id", "left").withColumn("reserved", reserved)
            .select("order_id", "material_id", "needed", "reserved",
                    F.bool_and(F.col("reserved") == F.col("needed")).over(of_order).alias("can_start")))


RESERVE_STOCK_FOR_ORDERS_SQL = f"""
WITH n AS (SELECT v.order_id, v.material_id, o.order_date, v.expected - v.actual AS needed FROM ({USAGE_VS_NORMS_SQL}) v
           JOIN service_order o USING (order_id) WHERE o.status IN ('pending', 'in_progress') AND v.expected > v.actual),
q AS (SELECT n.*, GREATEST(COALESCE(m.stock_quantity, 0), 0) AS stock,
             COALESCE(SUM(needed) OVER (PARTITION BY n.material_id ORDER BY order_date NULLS LAST, order_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM n LEFT JOIN material m ON n.material_id = m.material_id),
r AS (SELECT *, LEAST(needed, GREATEST(stock - earlier, 0)) AS reserved FROM q)
SELECT order_id, material_id, CAST(needed AS DECIMAL(38,3)) AS needed, CAST(reserved AS DECIMAL(38,3)) AS reserved,
       BOOL_AND(reserved = needed) OVER (PARTITION BY order_id) AS can_start FROM r
"""


def services_bought_together(t: Tables) -> DataFrame:
    """Pairs of services on the same order, with how much more often than chance they meet.

    Lines shrink to one set of services per order, no larger than the
    catalogue. One pass counts pairs, single services (paired with themselves)
    and orders (a pair of NULLs); what follows reads only those counts.
    """
    services = F.col("services")
    pairs = F.flatten(F.transform(services, lambda a: F.transform(
        F.filter(services, lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    order = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    counts = cut_lineage(t.order_service.where(F.col("order_id").isNotNull())
                         .groupBy("order_id").agg(F.collect_set("service_id").alias("services"))
                         .select(F.inline(F.concat(pairs, order)))
                         .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    single = counts.where("a = b")
    total = counts.where("a is null").agg(F.sum("n")).first()[0]
    return (counts.where("a < b").select(F.col("a").alias("service_a"), F.col("b").alias("service_b"), F.col("n").alias("orders_together"))
            .join(single.select(F.col("a").alias("service_a"), F.col("n").alias("orders_a")), "service_a")
            .join(single.select(F.col("a").alias("service_b"), F.col("n").alias("orders_b")), "service_b")
            .select("service_a", "service_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.lit(total).cast("double")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


SERVICES_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, service_id FROM order_service WHERE order_id IS NOT NULL AND service_id IS NOT NULL),
c AS (SELECT service_id, COUNT(*) AS n FROM l GROUP BY 1),
p AS (SELECT x.service_id AS a, y.service_id AS b, COUNT(*) AS n FROM l x JOIN l y
      ON x.order_id = y.order_id AND x.service_id < y.service_id GROUP BY 1, 2)
SELECT p.a AS service_a, p.b AS service_b, p.n AS orders_together, ca.n AS orders_a, cb.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM order_service) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.service_id = p.a JOIN c cb ON cb.service_id = p.b
"""


def missing_required_materials(t: Tables) -> DataFrame:
    """Completed orders with a service whose required material was never recorded as used."""
    done = t.service_order.where(is_completed()).select("order_id")
    lines = t.order_service.select("order_id", "service_id").join(done, "order_id", "left_semi").distinct()
    required = (t.service_material.where(F.col("is_required"))
                .select("service_id", "material_id").distinct())
    used = t.material_usage.select("order_id", "material_id")
    return (lines.join(bounded_broadcast(required), "service_id", "inner")
            .join(used, ["order_id", "material_id"], "left_anti")
            .select("order_id", "service_id", "material_id"))


MISSING_REQUIRED_MATERIALS_SQL = """
SELECT DISTINCT l.order_id, l.service_id, n.material_id
FROM order_service l JOIN service_order o ON o.order_id = l.order_id AND o.status = 'completed'
JOIN service_material n ON n.service_id = l.service_id AND n.is_required
WHERE NOT EXISTS (SELECT 1 FROM material_usage u WHERE u.order_id = l.order_id AND u.material_id = n.material_id)
"""


def car_visit_intervals(t: Tables) -> DataFrame:
    """Days between consecutive completed visits of each car.

    A busy car may hold a very large share of the orders, so rows are not
    windowed per car: they are windowed per (car, day), and the first visit
    of a day takes as predecessor the last visit of the car's previous
    visiting day, found by a window over the per-(car, day) summary (one row
    per visiting day, so at most one per calendar day for any car).
    """
    visits = (t.service_order.where(is_completed() & F.col("car_id").isNotNull() & F.col("order_date").isNotNull())
              .select("car_id", "order_id", "order_date", F.to_date("order_date").alias("_day")))
    in_day = Window.partitionBy("car_id", "_day").orderBy("order_date", "order_id")
    prev = F.struct(F.col("order_date").alias("d"), F.col("order_id").alias("id"))
    visits = (visits.withColumn("_prev", F.lag(prev).over(in_day))
              .withColumn("_last_of_day", F.lead("order_id").over(in_day).isNull()))
    # the day's last visit comes from the same sorted window, no separate aggregation
    days = visits.where("_last_of_day").select("car_id", "_day", prev.alias("_last"))
    by_day = Window.partitionBy("car_id").orderBy("_day")
    days = days.select("car_id", "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    p = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    return (visits.join(days, ["car_id", "_day"]).where(p.isNotNull())
            .select("car_id", "order_id", p["id"].alias("prev_order_id"),
                    whole_days_between(p["d"], F.col("order_date")).alias("gap_days")))


CAR_VISIT_INTERVALS_SQL = """
SELECT car_id, order_id, prev_order_id,
       CAST(floor(date_diff('microsecond', prev_date, order_date) / 86400000000.0) AS BIGINT) AS gap_days
FROM (SELECT car_id, order_id, order_date,
             LAG(order_id) OVER (PARTITION BY car_id ORDER BY order_date, order_id) AS prev_order_id,
             LAG(order_date) OVER (PARTITION BY car_id ORDER BY order_date, order_id) AS prev_date
      FROM service_order WHERE status = 'completed' AND car_id IS NOT NULL AND order_date IS NOT NULL)
WHERE prev_order_id IS NOT NULL
"""


def return_time_by_service(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How soon cars come back after each service, as a survival curve that counts cars not back yet.

    A visit lasts until the car's next one, or without one until ``as_of``, and counts for each of its services.
    Visits shrink to counts per service and day before any running figure is taken.
    """
    orders = t.service_order.where(F.col("order_date") < ts_literal(as_of))
    back = (car_visit_intervals(t.with_tables(service_order=orders))
            .select(F.col("prev_order_id").alias("order_id"), F.col("gap_days").alias("day"), F.lit(1).alias("back")))
    newest = F.max(F.struct("order_date", "order_id")).alias("last")
    away = (orders.where(is_completed() & F.col("car_id").isNotNull()).groupBy("car_id").agg(newest)
            .select("last.order_id", whole_days_between(F.col("last.order_date"), ts_literal(as_of)).alias("day"),
                    F.lit(0).alias("back")))
    services = t.order_service.where(F.col("service_id").isNotNull()).select("order_id", "service_id").distinct()
    days = (back.unionByName(away).join(services, "order_id").groupBy("service_id", "day")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("back").alias("returned")))
    by_day = Window.partitionBy("service_id").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("at_risk", F.sum("visits").over(later)).where("returned > 0")
            .select("service_id", F.col("day").cast("int").alias("day"), "at_risk", "returned",
                    F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("not_back")))


RETURN_TIME_BY_SERVICE_SQL = """
WITH v AS (SELECT order_id, LEAD(order_date) OVER (PARTITION BY car_id ORDER BY order_date, order_id) AS next_date, order_date
           FROM service_order WHERE status = 'completed' AND car_id IS NOT NULL AND order_date < TIMESTAMP '2027-01-01'),
d AS (SELECT l.service_id, next_date IS NOT NULL AS back, CAST(floor(date_diff('microsecond', order_date,
             COALESCE(next_date, TIMESTAMP '2027-01-01')) / 86400000000.0) AS INT) AS day
      FROM v JOIN (SELECT DISTINCT order_id, service_id FROM order_service) l USING (order_id)),
c AS (SELECT service_id, day, COUNT(*) FILTER (back) AS returned,
             SUM(COUNT(*)) OVER (PARTITION BY service_id ORDER BY day DESC) AS at_risk FROM d GROUP BY 1, 2)
SELECT a.service_id, a.day, a.at_risk, a.returned, PRODUCT(1 - b.returned / b.at_risk) AS not_back
FROM c a JOIN c b ON a.service_id = b.service_id AND b.day <= a.day WHERE a.returned > 0 GROUP BY 1, 2, 3, 4
"""


def open_orders_aging(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open orders with their age in whole days at ``as_of`` and an age band."""
    age = whole_days_between(F.col("order_date"), ts_literal(as_of))
    band = (F.when(F.col("age_days") <= 6, "0-6").when(F.col("age_days") <= 29, "7-29")
            .when(F.col("age_days") <= 89, "30-89").otherwise("90+"))
    return (t.service_order.where(F.col("status").isin(OPEN_STATUSES) & F.col("order_date").isNotNull())
            .select("order_id", "client_id", "car_id", "employee_id", "status", age.alias("age_days"))
            .withColumn("age_band", band))


OPEN_ORDERS_AGING_SQL = """
SELECT order_id, client_id, car_id, employee_id, status, age_days,
       CASE WHEN age_days <= 6 THEN '0-6' WHEN age_days <= 29 THEN '7-29' WHEN age_days <= 89 THEN '30-89' ELSE '90+' END AS age_band
FROM (SELECT *, CAST(floor(date_diff('microsecond', order_date, TIMESTAMP '2027-01-01') / 86400000000.0) AS BIGINT) AS age_days
      FROM service_order WHERE status IN ('pending', 'in_progress') AND order_date IS NOT NULL)
"""


def cohort_retention(t: Tables) -> DataFrame:
    """Clients by month of first completed order; how many return k months later."""
    visits = (_completed_dated(t).where(F.col("client_id").isNotNull())
              .select("client_id", F.trunc("order_date", "month").alias("_month")).distinct())
    first = visits.groupBy("client_id").agg(F.min("_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    return (visits.join(first, "client_id")
            .groupBy("cohort_month", offset.cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("active_clients"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_clients"))


COHORT_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT client_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM service_order
           WHERE status = 'completed' AND client_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT client_id, MIN(m) AS cohort_month FROM v GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST((year(v.m) - year(f.cohort_month)) * 12 + month(v.m) - month(f.cohort_month) AS INTEGER) AS month_offset,
       s.cohort_size, COUNT(*) AS active_clients
FROM v JOIN f USING (client_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""


def client_rfm(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and spend per client with quintile scores (higher is better).

    Scores come from exact global positions (see ``global_position``), so no
    step funnels all clients through one task. Orders are aggregated once.
    """
    base = cut_lineage(_completed_dated(t).where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 money_sum_or_zero("total_amount").alias("monetary"))
            .select("client_id", whole_days_between(F.col("_last"), ts_literal(as_of)).alias("recency_days"),
                    "frequency", "monetary"))
    n = base.count()
    if n == 0:
        return base.select("*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])

    def score(pos: str):
        return (F.floor((F.col(pos) - 1) * 5 / F.lit(n)) + 1).cast("int")

    r = global_position(base.select("client_id", "recency_days"),
                        [F.desc("recency_days"), F.asc("client_id")], "_r")
    f = global_position(base.select("client_id", "frequency"), [F.asc("frequency"), F.asc("client_id")], "_f")
    m = global_position(base.select("client_id", "monetary"), [F.asc("monetary"), F.asc("client_id")], "_m")
    return (base.join(r.select("client_id", "_r"), "client_id")
            .join(f.select("client_id", "_f"), "client_id")
            .join(m.select("client_id", "_m"), "client_id")
            .select("client_id", "recency_days", "frequency", "monetary",
                    score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score")))


CLIENT_RFM_SQL = """
WITH b AS (SELECT client_id,
                  CAST(floor(date_diff('microsecond', MAX(order_date), TIMESTAMP '2027-01-01') / 86400000000.0) AS BIGINT) AS recency_days,
                  COUNT(*) AS frequency, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS monetary
           FROM service_order WHERE status = 'completed' AND client_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM b)
SELECT client_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY recency_days DESC, client_id) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY frequency, client_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY monetary, client_id) - 1) / n) AS INTEGER) AS m_score
FROM b, n
"""


def top_services_per_brand(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` services sold most often on each brand (ties to the lower service_id).

    Lines are counted per (brand, service) first; the ranking window then runs
    over that summary, whose size per brand is bounded by the catalogue.
    """
    lines = (t.order_service.select("order_id", "service_id")
             .join(t.service_order.select("order_id", "car_id"), "order_id", "inner")
             .join(t.car.select("car_id", "brand"), "car_id", "inner")
             .groupBy("brand", "service_id").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("brand").orderBy(F.desc("lines"), F.asc("service_id"))
    return (lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("brand", F.col("rank").cast("int").alias("rank"), "service_id", "lines"))


TOP_SERVICES_PER_BRAND_SQL = """
SELECT brand, CAST(rank AS INTEGER) AS rank, service_id, lines FROM (
  SELECT brand, service_id, lines, ROW_NUMBER() OVER (PARTITION BY brand ORDER BY lines DESC, service_id) AS rank FROM (
    SELECT c.brand, l.service_id, COUNT(*) AS lines FROM order_service l
    JOIN service_order o ON l.order_id = o.order_id JOIN car c ON o.car_id = c.car_id GROUP BY 1, 2))
WHERE rank <= 3
"""


def usage_date_anomalies(t: Tables, lag: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Usage rows dated before their order, or logged more than ``lag`` after it."""
    orders = t.service_order.select("order_id", "order_date").where(F.col("order_date").isNotNull())
    late = F.col("order_date") + F.expr(f"INTERVAL {int(lag.total_seconds())} SECONDS")
    problem = (F.when(F.col("usage_date") < F.col("order_date"), "before_order")
               .when(F.col("usage_date") > late, "late_entry"))
    return (usage_rows(t.material_usage, "order_id", "usage_date").where(F.col("usage_date").isNotNull())
            .select("usage_id", "order_id", "usage_date")
            .join(orders, "order_id", "inner")
            .withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("usage_id", "order_id", "usage_date", "order_date", "problem",
                    seconds_between(F.col("order_date"), F.col("usage_date")).alias("delay_seconds")))


USAGE_DATE_ANOMALIES_SQL = """
SELECT u.usage_id, u.order_id, u.usage_date, o.order_date,
       CASE WHEN u.usage_date < o.order_date THEN 'before_order' ELSE 'late_entry' END AS problem,
       CAST(trunc(date_diff('microsecond', o.order_date, u.usage_date) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM material_usage) u JOIN service_order o ON u.order_id = o.order_id
WHERE u.usage_date IS NOT NULL AND o.order_date IS NOT NULL
  AND (u.usage_date < o.order_date OR u.usage_date > o.order_date + INTERVAL 7 DAY)
"""


def _shared_values(df: DataFrame, value, value_name: str) -> DataFrame:
    keyed = df.withColumn(value_name, value).where(F.col(value_name).isNotNull())
    sizes = keyed.groupBy(value_name).agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return keyed.join(sizes, value_name, "inner")


def duplicate_plates_normalized(t: Tables) -> DataFrame:
    """Cars whose plates match once case, spaces and Latin look-alike letters are ignored."""
    return (_shared_values(t.car.where(F.col("license_plate").isNotNull()), normalized_plate(), "normalized_plate")
            .select("normalized_plate", "car_id", "license_plate", "client_id", "is_active", "group_size"))


DUPLICATE_PLATES_NORMALIZED_SQL = """
SELECT * FROM (
  SELECT translate(regexp_replace(upper(license_plate), '\\s+', '', 'g'), 'ABEKMHOPCTYX', 'АВЕКМНОРСТУХ') AS normalized_plate,
         car_id, license_plate, client_id, is_active,
         COUNT(*) OVER (PARTITION BY translate(regexp_replace(upper(license_plate), '\\s+', '', 'g'), 'ABEKMHOPCTYX', 'АВЕКМНОРСТУХ')) AS group_size
  FROM car WHERE license_plate IS NOT NULL) WHERE group_size >= 2
"""


def client_phone_duplicates(t: Tables) -> DataFrame:
    """Clients whose phones are the same number once written alike."""
    return (_shared_values(t.client, normalized_phone(), "normalized_phone")
            .select("normalized_phone", "client_id", "phone", "group_size"))


CLIENT_PHONE_DUPLICATES_SQL = """
WITH d AS (SELECT client_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM client),
n AS (SELECT client_id, phone,
             CASE WHEN length(digits) = 11 AND digits LIKE '8%' THEN '7' || substr(digits, 2) ELSE digits END AS normalized_phone
      FROM d WHERE length(digits) > 0)
SELECT * FROM (SELECT normalized_phone, client_id, phone, COUNT(*) OVER (PARTITION BY normalized_phone) AS group_size FROM n)
WHERE group_size >= 2
"""


# ---------------------------------------------------------------------------
# Fleet owners, stock runway and service reminders.

def fleet_clients(t: Tables, min_cars: int = 10) -> DataFrame:
    """Clients owning at least ``min_cars`` cars, with their orders and share of completed revenue."""
    fleet = (t.car.where(F.col("client_id").isNotNull()).groupBy("client_id")
             .agg(F.count(F.lit(1)).alias("cars"), F.count_if(F.col("is_active")).alias("active_cars"))
             .where(F.col("cars") >= min_cars))
    business = (t.service_order.where(F.col("client_id").isNotNull()).groupBy("client_id")
                .agg(F.count(F.lit(1)).alias("orders"),
                     money_sum(F.when(is_completed(), F.col("total_amount"))).alias("completed_revenue")))
    total = t.service_order.where(is_completed()).agg(F.sum("total_amount")).first()[0]
    share = (F.col("completed_revenue").cast("double") / F.lit(float(total))) if total else F.lit(None)
    return (fleet.join(business, "client_id", "left")
            .select("client_id", F.col("cars").cast("long"), F.col("active_cars").cast("long"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("completed_revenue", _zero()).alias("completed_revenue"))
            .withColumn("revenue_share", share.cast("double")))


FLEET_CLIENTS_SQL = """
WITH f AS (SELECT client_id, COUNT(*) AS cars, COUNT(*) FILTER (WHERE is_active) AS active_cars FROM car
           WHERE client_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 10),
b AS (SELECT client_id, COUNT(*) AS orders, SUM(total_amount) FILTER (WHERE status = 'completed') AS rev
      FROM service_order WHERE client_id IS NOT NULL GROUP BY 1),
tot AS (SELECT SUM(total_amount) AS s FROM service_order WHERE status = 'completed')
SELECT f.client_id, f.cars, f.active_cars, COALESCE(b.orders, 0) AS orders,
       CAST(COALESCE(b.rev, 0) AS DECIMAL(38,2)) AS completed_revenue,
       CAST(COALESCE(b.rev, 0) AS DOUBLE) / CAST(tot.s AS DOUBLE) AS revenue_share
FROM f LEFT JOIN b USING (client_id), tot
"""


def material_stock_runway(t: Tables, window_days: int = 90, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days of stock left per material at its average daily use over the last ``window_days``.

    remaining is the recorded stock minus everything consumed; days_left is
    NULL when there was no recent use or the stock is unknown.
    """
    start = as_of - dt.timedelta(days=window_days)
    used = usage_rows(t.material_usage, "material_id", "quantity_used", "usage_date")
    recent = used.where((F.col("usage_date") >= ts_literal(start)) & (F.col("usage_date") < ts_literal(as_of)))
    rate = recent.groupBy("material_id").agg((F.sum("quantity_used").cast("double") / window_days).alias("daily_use"))
    consumed = used.groupBy("material_id").agg(money_sum("quantity_used").alias("consumed"))
    remaining = (F.col("stock_quantity") - F.coalesce(F.col("consumed"), _zero())).cast(MONEY)
    return (t.material.select("material_id", "material_name", "stock_quantity")
            .join(consumed, "material_id", "left").join(rate, "material_id", "left")
            .select("material_id", "material_name", remaining.alias("remaining"),
                    F.coalesce("daily_use", F.lit(0.0)).alias("avg_daily_use"),
                    F.when(F.col("daily_use") > 0, remaining.cast("double") / F.col("daily_use")).alias("days_left")))


MATERIAL_STOCK_RUNWAY_SQL = """
WITH u AS (SELECT DISTINCT * FROM material_usage),
r AS (SELECT material_id, CAST(SUM(quantity_used) AS DOUBLE) / 90 AS daily_use FROM u
      WHERE usage_date >= TIMESTAMP '2026-10-03' AND usage_date < TIMESTAMP '2027-01-01' GROUP BY 1),
c AS (SELECT material_id, SUM(quantity_used) AS consumed FROM u GROUP BY 1)
SELECT m.material_id, m.material_name, CAST(m.stock_quantity - COALESCE(c.consumed, 0) AS DECIMAL(38,2)) AS remaining,
       COALESCE(r.daily_use, 0.0) AS avg_daily_use,
       CASE WHEN r.daily_use > 0 THEN CAST(m.stock_quantity - COALESCE(c.consumed, 0) AS DOUBLE) / r.daily_use END AS days_left
FROM material m LEFT JOIN c USING (material_id) LEFT JOIN r USING (material_id)
"""


def service_reminders(t: Tables, min_days: int = 180, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active cars whose last completed visit is at least ``min_days`` old, with the owner's phone."""
    last = (_completed_dated(t).where(F.col("car_id").isNotNull())
            .groupBy("car_id").agg(F.max("order_date").alias("last_visit")))
    owners = t.client.select("client_id", "phone")
    days = whole_days_between(F.col("last_visit"), ts_literal(as_of))
    return (t.car.where(F.col("is_active")).select("car_id", "client_id")
            .join(last, "car_id", "inner")
            .withColumn("days_since", days).where(F.col("days_since") >= min_days)
            .join(owners, "client_id", "left")
            .select("car_id", "client_id", "phone", "last_visit", "days_since"))


SERVICE_REMINDERS_SQL = """
SELECT c.car_id, c.client_id, k.phone, l.last_visit,
       CAST(floor(date_diff('microsecond', l.last_visit, TIMESTAMP '2027-01-01') / 86400000000.0) AS BIGINT) AS days_since
FROM car c JOIN (SELECT car_id, MAX(order_date) AS last_visit FROM service_order
                 WHERE status = 'completed' AND order_date IS NOT NULL AND car_id IS NOT NULL GROUP BY 1) l USING (car_id)
LEFT JOIN client k ON k.client_id = c.client_id
WHERE c.is_active AND date_diff('microsecond', l.last_visit, TIMESTAMP '2027-01-01') >= 180 * 86400000000
"""
