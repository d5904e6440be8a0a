"""Approximate answers with stated error bounds, and a repeatable sample.

* distinct clients per month: HyperLogLog++ (``approx_count_distinct``);
* order-total quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter materials: counts per material, whose number the catalogue bounds;
* audit sample: a Bernoulli draw per order from a seeded hash of its key, so
  the same seed always picks the same orders however the data is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from servicebay.functions.expressions import is_completed, usage_rows
from servicebay.sources.tables import Tables


def approx_distinct_clients_monthly(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients served per calendar month (relative std. error ``rsd``)."""
    return (t.service_order.where(F.col("order_date").isNotNull() & F.col("client_id").isNotNull())
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("clients")))


APPROX_DISTINCT_CLIENTS_MONTHLY_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT client_id) AS DOUBLE) AS clients
FROM service_order WHERE order_date IS NOT NULL AND client_id IS NOT NULL GROUP BY 1, 2
"""


def approx_order_total_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of completed order totals (rank error about 1/accuracy)."""
    totals = t.service_order.where(is_completed() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return totals.agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_materials(t: Tables, report_share: float = 0.015) -> DataFrame:
    """Materials holding at least ``report_share`` of the distinct usage rows, with their counts.

    Tasks count before the shuffle, so memory and traffic are bounded by the
    catalogue and the counts have no error.
    """
    counts = (usage_rows(t.material_usage, "material_id").groupBy("material_id")
              .agg(F.count(F.lit(1)).alias("_rows")))
    # one row per material, so a window over all of them stays small
    share = F.col("_rows") / F.sum("_rows").over(Window.partitionBy())
    return (counts.withColumn("_share", share)
            .where(F.col("material_id").isNotNull() & (F.col("_share") >= report_share))
            .select("material_id", F.col("_rows").cast("double").alias("estimated_rows")))


def sample_orders_by_status(t: Tables, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the orders of every status (NULL included), chosen per order.

    Each order is kept when a seeded 64-bit hash of its key, read as a number
    in [0, 1), falls below ``fraction``: independent of every other value, so
    each stratum is sampled at the same rate, and repeatable for a seed.
    """
    u = (F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    return t.service_order.where(u < F.lit(fraction))
