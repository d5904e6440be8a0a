"""What each service earns after the materials it takes.

Materials are booked on orders, not on services. Each material's cost on an order is
shared among the order's service lines by what the consumption norms expect of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from servicebay.functions.expressions import MONEY, is_completed, line_cost, money_sum, money_sum_or_zero, usage_rows
from servicebay.operators.analytics import unique_norms
from servicebay.sources.tables import Tables, bounded_broadcast


def service_margins(t: Tables) -> DataFrame:
    """Revenue, material cost and margin per service over completed orders.

    Lines share a cost in proportion to quantity times the norm's required quantity. One
    row without a service takes the costs that no line shares, so the material costs of
    all rows add up to all costs. Lines and usages shrink to one row per order, material
    and service before they meet, and all of these joins are keyed by the order.
    """
    orders = t.dealt(t.service_order.where(is_completed()).select("order_id"), "order_id", "order_service", "material_usage")
    lines = t.order_service.where(F.col("service_id").isNotNull()).join(orders, "order_id", "left_semi")
    part = F.col("required_quantity") * F.coalesce(F.col("quantity"), F.lit(1))
    parts = (lines.select("order_id", "service_id", "quantity")
             .join(bounded_broadcast(unique_norms(t)), "service_id")
             .where(part > 0).groupBy("order_id", "material_id", "service_id").agg(F.sum(part).alias("part")))
    # no larger than the order's different services
    per_cost = Window.partitionBy("order_id", "material_id")
    shares = parts.select("order_id", "material_id", "service_id",
                          (F.col("part").cast("double") / F.sum("part").over(per_cost).cast("double")).alias("share"))

    prices = t.small("material").select("material_id", "price_per_unit")
    costs = (usage_rows(t.material_usage.join(orders, "order_id", "left_semi"), "order_id", "material_id", "quantity_used")
             .join(prices, "material_id")
             .groupBy("order_id", "material_id").agg(money_sum(line_cost()).alias("cost")))
    shared = (costs.where(F.col("cost").isNotNull()).join(shares, ["order_id", "material_id"], "left")
              .groupBy("service_id")
              .agg(F.sum(F.col("cost").cast("double") * F.coalesce("share", F.lit(1.0))).alias("material_cost")))

    # the row for costs that nobody takes is there even if there are none
    nobody = t.spark.createDataFrame([(None,)], "service_id long").withColumn("revenue", F.lit(0).cast(MONEY))
    earned = lines.groupBy("service_id").agg(money_sum_or_zero("actual_price").alias("revenue")).unionByName(nobody)
    names = t.service.select("service_id", "service_name")
    cost = F.coalesce("material_cost", F.lit(0.0))
    return (earned.join(shared.withColumnRenamed("service_id", "_service"), F.col("service_id").eqNullSafe(F.col("_service")), "left")
            .join(names, "service_id", "left")
            .select("service_id", "service_name", "revenue", cost.alias("material_cost"),
                    (F.col("revenue").cast("double") - cost).alias("margin")))


SERVICE_MARGINS_SQL = """
WITH o AS (SELECT order_id FROM service_order WHERE status = 'completed'),
l AS (SELECT * FROM order_service WHERE order_id IN (SELECT order_id FROM o)),
n AS (SELECT service_id, material_id, arg_min(required_quantity, service_material_id) AS rq FROM service_material
      WHERE service_id IS NOT NULL AND material_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT l.order_id, n.material_id, l.service_id, n.rq * COALESCE(l.quantity, 1) AS part
      FROM l JOIN n USING (service_id) WHERE n.rq * COALESCE(l.quantity, 1) > 0),
c AS (SELECT u.usage_id, u.order_id, u.material_id, ROUND(u.quantity_used * m.price_per_unit, 2) AS cost
      FROM (SELECT DISTINCT * FROM material_usage) u JOIN material m ON u.material_id = m.material_id
      WHERE u.order_id IN (SELECT order_id FROM o)),
s AS (SELECT w.service_id, c.cost::DOUBLE * COALESCE(w.part::DOUBLE / SUM(w.part::DOUBLE) OVER (PARTITION BY c.usage_id), 1) AS share
      FROM c LEFT JOIN w ON c.order_id = w.order_id AND c.material_id = w.material_id WHERE c.cost IS NOT NULL),
m AS (SELECT service_id, SUM(share) AS material_cost FROM s GROUP BY 1),
r AS (SELECT service_id, COALESCE(SUM(actual_price), 0) AS revenue FROM l GROUP BY 1 UNION ALL SELECT NULL, 0)
SELECT r.service_id, v.service_name, CAST(r.revenue AS DECIMAL(38,2)) AS revenue, COALESCE(m.material_cost, 0) AS material_cost,
       r.revenue::DOUBLE - COALESCE(m.material_cost, 0) AS margin
FROM r LEFT JOIN m ON r.service_id IS NOT DISTINCT FROM m.service_id LEFT JOIN service v ON r.service_id = v.service_id
"""
