"""Models fitted on the workshop's history.

* ``learn_material_norms``: how much of each material one service line
  consumes, as the minimum-norm least-squares fit of the materials used per
  order on the services performed. Spark computes the normal equations
  (X'X and X'y) as aggregates; their size is bounded by the catalogue
  (services x services and services x materials). Only the first reaches the
  driver, for its pseudo-inverse; Spark multiplies it with the second.
* ``client_segments``: k-means (Spark ML) on standardised frequency, spend,
  recency and fleet size.
* ``forecast_monthly_revenue``: one linear trend plus a level per calendar
  month, fitted with Spark aggregates on the monthly series.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from servicebay.functions.expressions import MONEY, is_completed, ts_literal, usage_rows, whole_days_between
from servicebay.schema import DEFAULT_AS_OF
from servicebay.sources.tables import Tables
from servicebay.workspace import cut_lineage

NORM_SCHEMA = T.StructType([
    T.StructField("service_id", T.LongType()),
    T.StructField("material_id", T.LongType()),
    T.StructField("estimated_quantity", T.DoubleType()),
])


def norm_design(t: Tables) -> tuple[DataFrame, DataFrame]:
    """x(o, s): lines per completed order and service; y(o, m): quantity used per order and material."""
    done = t.dealt(t.service_order.where(is_completed()).select("order_id"), "order_id", "order_service", "material_usage")
    x = (t.order_service.where(F.col("service_id").isNotNull()).join(done, "order_id", "left_semi")
         .groupBy("order_id", "service_id").agg(F.count(F.lit(1)).cast("double").alias("x")))
    y = (usage_rows(t.material_usage.join(done, "order_id", "left_semi"), "order_id", "material_id", "quantity_used")
         .where(F.col("material_id").isNotNull())
         .groupBy("order_id", "material_id")
         .agg(F.coalesce(F.sum("quantity_used"), F.lit(0)).cast("double").alias("y")))
    return x, y


def learn_material_norms(t: Tables, rcond: float = 1e-10, max_services: int = 10_000) -> DataFrame:
    """Estimated quantity of each material per service line (minimum-norm least squares).

    The facts are read once. Only X'X, services x services, reaches the driver
    for its pseudo-inverse; a catalogue of over ``max_services`` is refused.
    """
    spark = t.spark
    x, y = (cut_lineage(df) for df in norm_design(t))
    services = [r[0] for r in x.select("service_id").distinct().orderBy("service_id").limit(max_services + 1).collect()]
    if len(services) > max_services:
        raise ValueError(f"more than {max_services} services: X'X is too large to invert on the driver")
    if not services:
        return spark.createDataFrame([], NORM_SCHEMA)
    x = t.dealt(x, "order_id", "order_service", "material_usage")
    xtx = (x.alias("a").join(x.alias("b"), "order_id")
           .groupBy(F.col("a.service_id").alias("s1"), F.col("b.service_id").alias("s2"))
           .agg(F.sum(F.col("a.x") * F.col("b.x")).alias("v"))).toPandas()
    a = np.zeros((len(services), len(services)))
    a[np.searchsorted(services, xtx["s1"]), np.searchsorted(services, xtx["s2"])] = xtx["v"]
    inverse = np.linalg.pinv(a, rcond=rcond, hermitian=True)
    rows = spark.createDataFrame(list(zip(services, inverse.tolist())), "service_id long, weights array<double>")
    # each X'y entry adds to the norms of every service, by its column of the inverse
    xty = x.join(y, "order_id").groupBy("service_id", "material_id").agg(F.sum(F.col("x") * F.col("y")).alias("v"))
    parts = (xty.join(rows, "service_id").select("material_id", "v", F.posexplode("weights").alias("_at", "_w"))
             .select("material_id", "_at", (F.col("v") * F.col("_w")).alias("part")))
    # materials that no service line ever met have norms of 0
    zeros = y.select("material_id").distinct().select(
        "material_id", F.explode(F.sequence(F.lit(0), F.lit(len(services) - 1))).alias("_at"), F.lit(0.0).alias("part"))
    names = spark.createDataFrame(list(enumerate(services)), "_at int, service_id long")
    return (parts.union(zeros).groupBy("material_id", "_at").agg(F.sum("part").alias("estimated_quantity"))
            .join(names, "_at").select("service_id", "material_id", "estimated_quantity"))


def client_features(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per client: completed visits, spend, days since the last visit (or registration) and fleet size."""
    visits = (t.service_order.where(is_completed() & F.col("client_id").isNotNull())
              .groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("frequency"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("spend"),
                   F.max("order_date").alias("_last")))
    fleet = t.car.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count(F.lit(1)).alias("cars"))
    since = F.coalesce(F.col("_last"), F.col("registration_date").cast("timestamp_ntz"))
    return (t.client.select("client_id", "registration_date")
            .join(visits, "client_id", "left").join(fleet, "client_id", "left")
            .select("client_id",
                    F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
                    F.coalesce("spend", F.lit(0).cast(MONEY)).alias("spend"),
                    whole_days_between(since, ts_literal(as_of)).alias("recency_days"),
                    F.coalesce("cars", F.lit(0)).cast("long").alias("fleet_size")))


def client_segments(t: Tables, k: int = 5, seed: int = 11, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Behavioural segments of clients: k-means on standardised features.

    Segments are numbered 0..k-1 by ascending average spend of their members,
    so segment 0 is always the lowest-spending group whatever order k-means
    found the clusters in.
    """
    feats = client_features(t, as_of)
    recency_fill = 10 * 365
    numeric = feats.select(
        "client_id", "frequency", "spend", "recency_days", "fleet_size",
        F.col("frequency").cast("double").alias("_f"), F.col("spend").cast("double").alias("_s"),
        F.coalesce(F.col("recency_days"), F.lit(recency_fill)).cast("double").alias("_r"),
        F.col("fleet_size").cast("double").alias("_c"))
    vec = VectorAssembler(inputCols=["_f", "_s", "_r", "_c"], outputCol="_raw").transform(numeric)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster", maxIter=30).fit(scaled)
    assigned = model.transform(scaled).select("client_id", "_cluster", "frequency", "spend", "recency_days",
                                              "fleet_size")
    # one row per cluster: rank clusters by their members' average spend
    order = assigned.groupBy("_cluster").agg(F.avg("spend").alias("_mean_spend"))
    ranked = order.select("_cluster", (F.row_number().over(
        Window.orderBy("_mean_spend", "_cluster")) - 1).cast("int").alias("segment"))
    return (assigned.join(F.broadcast(ranked), "_cluster")
            .select("client_id", "segment", "frequency", "spend", "recency_days", "fleet_size"))


def monthly_completed_revenue(t: Tables) -> DataFrame:
    """Completed revenue per calendar month as doubles (the forecast's history)."""
    return (t.service_order.where(is_completed() & F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue")))


def forecast_monthly_revenue(t: Tables, horizon: int = 6, history: DataFrame | None = None) -> DataFrame:
    """Completed revenue for the ``horizon`` months after the last month of history.

    revenue(t) = b*t + c[month]: one slope shared by all months and one level
    per calendar month, the least-squares fit with month fixed effects (the
    slope comes from deviations from each month's own means). t counts months
    from the first one; months missing from history count as zero revenue.
    """
    spark = t.spark
    hist = monthly_completed_revenue(t) if history is None else history
    idx = hist.select("year", "month", "revenue", (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
    span = idx.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).first()
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], "year int, month int, forecast decimal(38,2), trend double, seasonal double")
    lo, hi = span["lo"], span["hi"]
    months = spark.range(lo, hi + 1).select(F.col("id").alias("_m"))
    full = months.join(idx.select("_m", "revenue"), "_m", "left").select(
        (F.col("_m") - lo).cast("double").alias("t"), (F.col("_m") % 12 + 1).cast("int").alias("month"),
        F.coalesce("revenue", F.lit(0.0)).alias("y"))
    # one row per calendar month
    means = full.groupBy("month").agg(F.avg("t").alias("mt"), F.avg("y").alias("my"))
    dev = full.join(means, "month").agg(
        F.sum((F.col("t") - F.col("mt")) * (F.col("y") - F.col("my"))).alias("sxy"),
        F.sum((F.col("t") - F.col("mt")) ** 2).alias("sxx"),
        F.avg("t").alias("at"), F.avg("y").alias("ay")).first()
    slope = dev["sxy"] / dev["sxx"] if dev["sxx"] else 0.0
    levels = means.select("month", (F.col("my") - F.lit(slope) * F.col("mt")).alias("level"))
    base = dev["ay"] - slope * dev["at"]
    ahead = spark.range(hi + 1, hi + 1 + horizon).select(
        (F.col("id") - lo).cast("double").alias("t"),
        (F.col("id") / 12).cast("int").alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"))
    level = F.coalesce(F.col("level"), F.lit(base))
    trend = F.lit(base) + F.lit(slope) * F.col("t")
    return (ahead.join(F.broadcast(levels), "month", "left")
            .select("year", "month", (level + F.lit(slope) * F.col("t")).cast(MONEY).alias("forecast"),
                    trend.alias("trend"), (level - F.lit(base)).alias("seasonal"))
            .orderBy("year", "month"))
