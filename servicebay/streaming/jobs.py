"""Structured Streaming jobs over the workshop's event tables.

* ``dedup_material_usage``: re-delivered usage rows dropped by a state store
  keyed by ``usage_id`` (no watermark: late rows are kept), appended to a
  Parquet table by the exactly-once file sink.
* ``order_status_latest``: latest requested status per order, a stateful
  aggregation (newest ``request_seq`` wins whatever the arrival order)
  written in update mode as upserts.
* ``material_daily_consumption`` / ``monthly_revenue``: running aggregates
  kept current in update mode; late rows still count in their own day/month.

Upserts only add: each micro-batch writes the current rows of the keys it
changed to a folder of its own, and readers take the newest row of each key.
A batch costs what it changes, a replay rewrites just its own folder, and a
stop at any moment leaves every earlier row in place. ``compact_upserted``
merges these versions, so that reading costs the table's size.
* ``usage_windows_watermarked``: hourly consumption windows closed by an
  event-time watermark; rows arriving after their window closed are dropped.
* ``register_cars``: registration verdicts and keys identical to the batch
  job; each micro-batch sees the cars accepted by earlier batches.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and runs until its input is drained (``availableNow``) unless a
trigger is given.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicebay.functions.expressions import MONEY, as_utc_instant, as_wall_clock, is_completed
from servicebay.operators.changes import register_cars as register_cars_batch
from servicebay.plans.publish import committed, current_run, publish, run_dir
from servicebay.schema import TABLES
from servicebay.sources.tables import Tables
from servicebay.streaming.source import batch_folder, read_batches, run_to_end


def _start(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def _upsert_sink(out_dir: str, keys: list[str]):
    """foreachBatch writer: add the batch's current rows as a new version beside all earlier ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # the exchange lets a small batch end in few files
        batch.repartition(*keys).write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    return write


def _merged_dir(out_dir: str) -> str:
    # readers of the batches pass over names that begin like this
    return os.path.join(out_dir, "_merged")


def _versions(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The last merged version of an upserted table, and the batches after it."""
    batches, last = read_batches(spark, out_dir, schema), current_run(spark, _merged_dir(out_dir))
    if last is None:
        return batches
    merged = spark.read.schema(schema).parquet(run_dir(_merged_dir(out_dir), last))
    return (batches.where(F.col("batch_id") > int(last))
            .unionByName(merged.withColumn("batch_id", F.lit(int(last)).cast("long"))))


def _newest(versions: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    return (versions.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("newest"))
            .select("newest.*"))


def read_upserted(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest row of every key in a table written by an upserting stream."""
    return _newest(_versions(spark, out_dir, schema), keys, schema)


def compact_upserted(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> bool:
    """Merge the versions of an upserted table into one; False if there is nothing new to merge.

    Readers switch to the merged version when its name is published, and read only later batches beside it. Its
    rows stand for all batches up to the one it is named after, so the stream may go on meanwhile. Merged
    batches are no longer read and may be deleted once no reader from before is left.
    """
    versions = _versions(spark, out_dir, schema)
    last = current_run(spark, _merged_dir(out_dir))
    batches = [r.batch_id for r in versions.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()]
    # only the newest batch can be half written
    if batches and str(batches[0]) != last and not committed(spark, batch_folder(out_dir, batches[0])):
        batches = batches[1:]
    if not batches or str(batches[0]) == last:
        return False
    name = str(batches[0])
    (_newest(versions.where(F.col("batch_id") <= batches[0]), keys, schema)
     .write.mode("overwrite").parquet(run_dir(_merged_dir(out_dir), name)))
    publish(spark, _merged_dir(out_dir), name)
    return True


# ---------------------------------------------------------------------------

def dedup_material_usage(usages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Append each usage row once per usage_id to a Parquet table, late rows kept."""
    query = _start(usages.dropDuplicates(["usage_id"]).writeStream.format("parquet").outputMode("append"),
                   checkpoint, available_now).start(out_dir)
    if available_now:
        run_to_end(query)


def read_dedup_material_usage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated usage table written by the stream."""
    return spark.read.schema(TABLES["material_usage"].schema).parquet(out_dir)


STATUS_KEYS = ["order_id"]
STATUS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("request_seq", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("updates", T.LongType()),
])


def order_status_latest(requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Keep each order's latest requested status (highest request_seq) and its update count."""
    latest = (requests.where((F.col("action") == "status") & F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.max(F.struct("request_seq", "status", "requested_at")).alias("_last"),
                   F.count(F.lit(1)).alias("updates"))
              .select("order_id", "_last.status", "_last.request_seq", "_last.requested_at", "updates"))
    sink = _upsert_sink(out_dir, STATUS_KEYS)
    query = _start(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now).start()
    if available_now:
        run_to_end(query)


def read_order_status_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current latest-status table."""
    return read_upserted(spark, out_dir, STATUS_KEYS, STATUS_SCHEMA)


DAILY_KEYS = ["material_id", "day"]
DAILY_SCHEMA = T.StructType([
    T.StructField("material_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("usage_rows", T.LongType()), T.StructField("quantity", MONEY),
])


def material_daily_consumption(usages: DataFrame, out_dir: str, checkpoint: str,
                               available_now: bool = True) -> None:
    """Keep per-material daily rows and quantity over distinct usage rows."""
    daily = (usages.dropDuplicates(["usage_id"]).where(F.col("usage_date").isNotNull())
             .groupBy("material_id", F.to_date("usage_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("usage_rows"), F.sum("quantity_used").cast(MONEY).alias("quantity")))
    sink = _upsert_sink(out_dir, DAILY_KEYS)
    query = _start(daily.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now).start()
    if available_now:
        run_to_end(query)


def read_material_daily_consumption(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-day consumption table."""
    return read_upserted(spark, out_dir, DAILY_KEYS, DAILY_SCHEMA)


MONTHLY_KEYS = ["year", "month"]
MONTHLY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("orders", T.LongType()), T.StructField("revenue", MONEY),
])


def monthly_revenue(orders: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> None:
    """Keep completed orders and revenue per calendar month over the whole span."""
    monthly = (orders.where(is_completed() & F.col("order_date").isNotNull())
               .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY).alias("revenue")))
    sink = _upsert_sink(out_dir, MONTHLY_KEYS)
    query = _start(monthly.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now).start()
    if available_now:
        run_to_end(query)


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current monthly revenue table."""
    return read_upserted(spark, out_dir, MONTHLY_KEYS, MONTHLY_SCHEMA)


def usage_windows_watermarked(usages: DataFrame, out_dir: str, checkpoint: str, delay: str = "1 day",
                              window: str = "1 hour", available_now: bool = True) -> None:
    """Hourly consumption per material; a window is final once the watermark passes its end.

    The watermark trails the latest usage time seen by ``delay``. Re-delivered
    copies are dropped while their usage time is within the watermark. Since
    two stateful steps are chained, a row counts as late against the watermark
    of the previous micro-batch, so nothing is lost between the two steps.
    """
    windows = (usages.where(F.col("usage_date").isNotNull())
               .withColumn("_ts", as_utc_instant(F.col("usage_date")))
               .withWatermark("_ts", delay)
               .dropDuplicatesWithinWatermark(["usage_id"])
               .groupBy(F.window("_ts", window).alias("w"), "material_id")
               .agg(F.count(F.lit(1)).alias("usage_rows"), F.sum("quantity_used").cast(MONEY).alias("quantity"))
               .select("material_id", as_wall_clock(F.col("w.start")).alias("window_start"),
                       as_wall_clock(F.col("w.end")).alias("window_end"), "usage_rows", "quantity"))
    query = _start(windows.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(out_dir)
    if available_now:
        run_to_end(query)


WINDOW_SCHEMA = T.StructType([
    T.StructField("material_id", T.LongType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("usage_rows", T.LongType()),
    T.StructField("quantity", MONEY),
])


def read_usage_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed hourly windows written so far."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(out_dir)


# ---------------------------------------------------------------------------

VERDICT_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("car_id", T.LongType()),
])


def register_cars(requests: DataFrame, base: Tables, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> None:
    """Register cars batch by batch; plates and keys carry over between batches.

    ``base`` holds the starting ``car`` and ``client`` tables. Accepted cars of
    batch N are written to ``<out>/new_car/batch_id=N``, verdicts and the
    quarantine likewise; batch N reads only batches before N, so a replay
    after a stop produces the same keys and never registers a plate twice.
    """
    spark = base.spark
    base_max = base.car.agg(F.max("car_id")).first()[0] or 0
    new_car_dir = os.path.join(out_dir, "new_car")
    verdict_dir = os.path.join(out_dir, "verdicts")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            earlier = read_batches(spark, new_car_dir, TABLES["car"].schema, before=batch_id).drop("batch_id")
            cars = base.car.unionByName(earlier)
            start = max(base_max, earlier.agg(F.max("car_id")).first()[0] or 0)
            ch = register_cars_batch(base.with_tables(car=cars), requests=batch, start=int(start))
            verdicts = ch.verdicts.persist(StorageLevel.MEMORY_AND_DISK)
            verdicts.write.mode("overwrite").parquet(batch_folder(verdict_dir, batch_id))
            verdicts.where(~F.col("accepted")).write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id))
            ch.tables["new_car"].write.mode("overwrite").parquet(batch_folder(new_car_dir, batch_id))
            verdicts.unpersist()
        finally:
            batch.unpersist()

    query = _start(requests.writeStream.foreachBatch(process), checkpoint, available_now).start()
    if available_now:
        run_to_end(query)


def read_register_cars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Verdicts of every registration request streamed so far."""
    return read_batches(spark, os.path.join(out_dir, "verdicts"), VERDICT_SCHEMA).drop("batch_id")


def read_car_table(base: Tables, out_dir: str) -> DataFrame:
    """The car table with every car the stream has accepted so far."""
    added = read_batches(base.spark, os.path.join(out_dir, "new_car"), TABLES["car"].schema).drop("batch_id")
    return base.car.unionByName(added)


# ---------------------------------------------------------------------------
# DuckDB statements for the final tables, once the whole input has streamed.

STREAM_DEDUP_MATERIAL_USAGE_SQL = "SELECT DISTINCT * FROM material_usage"

STREAM_ORDER_STATUS_LATEST_SQL = """
SELECT order_id, status, request_seq, requested_at, updates FROM (
  SELECT order_id, status, request_seq, requested_at, COUNT(*) OVER (PARTITION BY order_id) AS updates,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY request_seq DESC) AS rn
  FROM order_request WHERE action = 'status' AND order_id IS NOT NULL) WHERE rn = 1
"""

STREAM_MATERIAL_DAILY_CONSUMPTION_SQL = """
SELECT material_id, CAST(usage_date AS DATE) AS day, COUNT(*) AS usage_rows,
       CAST(SUM(quantity_used) AS DECIMAL(38,2)) AS quantity
FROM (SELECT DISTINCT * FROM material_usage) WHERE usage_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM service_order WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1, 2
"""
