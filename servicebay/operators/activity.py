"""Clients and order totals of any period, answered from daily summaries.

A day's summary holds two sketches that merge: one of its clients, one of its
completed totals. So a client seen on many days counts once, and a question
about years reads a few kilobytes per day instead of the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from servicebay.functions.expressions import is_completed
from servicebay.sources.tables import Tables

# Standard error of the clients: 0.8 %.
CLIENTS_LOG_SIZE = 14
# Rank error of the totals: about 0.3 %.
TOTALS_SIZE = 1000


def daily_activity(t: Tables) -> DataFrame:
    """(day, clients, totals): the sketches of every day that has an order."""
    total = F.when(is_completed(), F.col("total_amount").cast("double"))
    return (t.service_order.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day"))
            .agg(F.hll_sketch_agg("client_id", CLIENTS_LOG_SIZE).alias("clients"),
                 F.kll_sketch_agg_double(total, TOTALS_SIZE).alias("totals")))


def _clients(sketch: str | Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double").alias("clients")


def _median(sketch: str | Column) -> Column:
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))).alias("median_total")


def activity_between(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row: estimated distinct clients and median completed total from ``first_day`` to ``last_day``."""
    return (daily.where(F.col("day").between(first_day, last_day))
            .agg(F.hll_union_agg("clients").alias("clients"), F.kll_merge_agg_double("totals").alias("totals"))
            .select(_clients("clients"), _median("totals")))


def activity_by_period(daily: DataFrame) -> DataFrame:
    """The same for every period from one month with orders to the end of the same or a later one."""
    months = (daily.groupBy(F.trunc("day", "month").alias("month"))
              .agg(F.hll_union_agg("clients").alias("clients"), F.kll_merge_agg_double("totals").alias("totals")))
    # one row per calendar month, so a window over all of them stays small
    first_days = F.collect_list("month").over(Window.partitionBy().orderBy("month"))
    so_far = Window.partitionBy("first_day").orderBy("month")
    return (months.withColumn("first_days", first_days).withColumn("first_day", F.explode("first_days"))
            .select("first_day", F.last_day("month").alias("last_day"),
                    F.hll_union_agg("clients").over(so_far).alias("clients"),
                    F.kll_merge_agg_double("totals").over(so_far).alias("totals"))
            .select("first_day", "last_day", _clients("clients"), _median("totals")))
