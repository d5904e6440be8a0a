"""Runnable jobs: one function per job, each taking ``(spark, root)``.

``root`` is a dataset folder holding one ``<table>.parquet`` per table. Each
function reads the tables it needs, runs its operator and returns the result
DataFrame; jobs that change or publish tables also write them, to a fresh
folder under the session's shared ``spark.checkpoint.dir``, and return their
result read back from what they wrote.

Set ``spark.servicebay.runId`` in the session to name a run: jobs called again
under that name for the same dataset resume their streams and loads and replace
their outputs. Without it every call has a folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.operators import (
    activity,
    analytics,
    approx,
    changes,
    deletes,
    inserts,
    learning,
    linkage,
    lookups,
    margins,
    merging,
    pseudonyms,
    quality,
    rejections,
    removals,
    reports,
)
from servicebay.plans import load, refresh, requests
from servicebay.plans.changes import write_change
from servicebay.schema import TABLES
from servicebay.sources.tables import Tables
from servicebay.streaming import jobs as streams
from servicebay.streaming.source import stream_table
from servicebay.workspace import new_output_dir


def _dataset(root: str) -> str:
    """A folder name that stands for one dataset."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def _run_id(spark: SparkSession) -> str:
    return spark.conf.get("spark.servicebay.runId", None) or uuid.uuid4().hex


def _out(spark: SparkSession, root: str, name: str) -> str:
    """Output folder of job ``name`` for one dataset and run."""
    return os.path.join(new_output_dir(spark, name, _dataset(root)), _run_id(spark))


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- reports ---------------------------------------------------------------

def client_cars(spark: SparkSession, root: str) -> DataFrame:
    """Every client's cars with their order count (any status) and latest order time."""
    return reports.client_cars(_t(spark, root))


def clients_with_cars(spark: SparkSession, root: str) -> DataFrame:
    """Client profiles: fleet, distinct car list, orders and spend, order figures multiplied by fleet size."""
    return reports.clients_with_cars(_t(spark, root))


def clients_with_cars_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Client profiles with true order counts and spend."""
    return reports.clients_with_cars_corrected(_t(spark, root))


def cars_detailed(spark: SparkSession, root: str) -> DataFrame:
    """Each owned car with its owner and its completed-service history."""
    return reports.cars_detailed(_t(spark, root))


def cars_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Fleet statistics per brand as stored: cars, owners, exact average year, models, active counts."""
    return reports.cars_statistics(_t(spark, root))


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per order: services with charged price, materials with quantity and cost."""
    return reports.order_documents(_t(spark, root))


def order_documents_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the documents as JSON lines, one nested document each, and return their arrays as JSON text."""
    docs = reports.order_documents_for_export(_t(spark, root))
    out = _out(spark, root, "order_documents_json")
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return reports.as_json_text(spark.read.schema(docs.schema).json(out))


def top_materials(spark: SparkSession, root: str) -> DataFrame:
    """The five most used materials by usage rows, ties to the lowest id."""
    return reports.top_materials(_t(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per calendar month between 2025-01-01 and 2025-12-31 00:00."""
    return reports.monthly_revenue(_t(spark, root))


# --- data quality ----------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Every NULL in a required column of the nine tables."""
    return quality.check_not_null(_t(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every row breaking a declared row rule as of 2027-01-01 (NULL passes)."""
    return quality.check_rules(_t(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Every row sharing a primary or unique key value with another row."""
    return quality.check_unique(_t(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL reference that matches no parent row."""
    return quality.check_foreign_keys(_t(spark, root))


def check_order_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose car is unknown, someone else's, or not active."""
    return quality.check_order_vehicle(_t(spark, root))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Registration requests fitted to the car table's text lengths, with violations listed."""
    return quality.conform_types(_t(spark, root).car_request)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Order rows built from opening requests, omitted columns filled with their defaults."""
    return inserts.fill_defaults(_t(spark, root).order_request)


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """New car keys for every registration request, in call order after the largest key."""
    t = _t(spark, root)
    start = quality.max_key(t.car, "car_id")
    return quality.assign_keys(t.car_request.select("request_seq"), "request_seq", start, "car_id")


def usage_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct usage row with its cost at the material's current price."""
    return quality.usage_cost(_t(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the violation table, write it partitioned by table_name and return it."""
    report = quality.data_quality_report(_t(spark, root))
    path = quality.write_violations(report, _out(spark, root, "data_quality_report"))
    return spark.read.parquet(path).select(*quality.VIOLATION_COLUMNS)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and rule beside each table's distinct row count."""
    return quality.data_quality_summary(_t(spark, root))


# --- validated ingest --------------------------------------------------------

def _ingest(spark: SparkSession, root: str, name: str) -> DataFrame:
    out_root = _out(spark, root, "ingest")
    return load.ingest_table(spark, root, name, out_root, "run")


def ingest_client(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw clients; write the clean table and the quarantine; return verdicts."""
    return _ingest(spark, root, "client")


def ingest_car(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw cars against clean clients; write clean table and quarantine; return verdicts."""
    return _ingest(spark, root, "car")


def ingest_employee(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw staff; write clean table and quarantine; return verdicts."""
    return _ingest(spark, root, "employee")


def ingest_service(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw service catalogue; write clean table and quarantine; return verdicts."""
    return _ingest(spark, root, "service")


def ingest_material(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw consumables catalogue; write clean table and quarantine; return verdicts."""
    return _ingest(spark, root, "material")


def ingest_service_material(spark: SparkSession, root: str) -> DataFrame:
    """Validate norms against clean services and materials; write split; return verdicts."""
    return _ingest(spark, root, "service_material")


def ingest_service_order(spark: SparkSession, root: str) -> DataFrame:
    """Validate orders against clean clients, cars (ownership) and staff; write split; return verdicts."""
    return _ingest(spark, root, "service_order")


def ingest_order_service(spark: SparkSession, root: str) -> DataFrame:
    """Validate service lines against clean orders, services and staff; write split; return verdicts."""
    return _ingest(spark, root, "order_service")


def ingest_material_usage(spark: SparkSession, root: str) -> DataFrame:
    """Collapse re-delivered usages, validate against clean parents; write split; return verdicts."""
    return _ingest(spark, root, "material_usage")


def load_clean_tables(spark: SparkSession, root: str) -> DataFrame:
    """The whole nightly load, published as the dataset's current clean tables when all nine succeed."""
    out_root = new_output_dir(spark, "load_clean_tables", _dataset(root))
    return load.load_clean_tables(spark, root, out_root, _run_id(spark))


# --- batch changes ---------------------------------------------------------

def _write(spark: SparkSession, root: str, name: str, change, quarantine: bool = False) -> DataFrame:
    return write_change(spark, change, _out(spark, root, name), quarantine)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Insert new clients from the registration log; write the grown table and the refused requests."""
    return _write(spark, root, "append_rows", inserts.register_clients(_t(spark, root)), quarantine=True)


def register_cars(spark: SparkSession, root: str) -> DataFrame:
    """Register requested cars in call order; write the grown car table and a quarantine; return verdicts."""
    return _write(spark, root, "register_cars", changes.register_cars(_t(spark, root)), quarantine=True)


def deactivate_cars(spark: SparkSession, root: str) -> DataFrame:
    """Retire requested cars unless they have open orders; write the car table; return verdicts."""
    return _write(spark, root, "deactivate_cars", changes.deactivate_cars(_t(spark, root)))


def create_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open orders for requests naming a car; write the grown order table; return verdicts."""
    return _write(spark, root, "create_orders", changes.create_orders(_t(spark, root)))


def create_orders_default_car(spark: SparkSession, root: str) -> DataFrame:
    """Open orders on each client's first active car; write the order table; return verdicts."""
    return _write(spark, root, "create_orders_default_car", changes.create_orders_default_car(_t(spark, root)))


def open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open all requested orders as one keyed batch; write orders and a quarantine; return verdicts."""
    return _write(spark, root, "open_orders", changes.open_orders(_t(spark, root)), quarantine=True)


def set_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Apply status requests in call order with the car rule re-checked; write orders; return verdicts."""
    return _write(spark, root, "set_order_status", changes.set_order_status(_t(spark, root)))


# --- deletes ---------------------------------------------------------------

def delete_clients_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested clients with their cars, orders (both paths), lines and usages."""
    return _write(spark, root, "delete_clients_cascade", deletes.delete_cascade(_t(spark, root), "client"))


def delete_cars_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested cars with their orders, lines and usages."""
    return _write(spark, root, "delete_cars_cascade", deletes.delete_cascade(_t(spark, root), "car"))


def delete_orders_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested orders with their lines and usages."""
    return _write(spark, root, "delete_orders_cascade", deletes.delete_cascade(_t(spark, root), "service_order"))


def delete_services_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested services with their lines and norms."""
    return _write(spark, root, "delete_services_cascade", deletes.delete_cascade(_t(spark, root), "service"))


def delete_materials_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested materials with their usages and norms."""
    return _write(spark, root, "delete_materials_cascade", deletes.delete_cascade(_t(spark, root), "material"))


def delete_employees_set_null(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested staff, blanking their id on orders, lines and usages."""
    return _write(spark, root, "delete_employees_set_null", deletes.delete_employees_set_null(_t(spark, root)))


def cascade_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per client, the rows a delete of that client alone would remove from each table."""
    return deletes.cascade_impact(_t(spark, root))


# --- lookups ---------------------------------------------------------------

def lookup_clients_by_phone(spark: SparkSession, root: str) -> DataFrame:
    """Look up the callers of the registration log by their phone strings."""
    t = _t(spark, root)
    return lookups.lookup_clients_by_phone(t, lookups.phone_probes_from_requests(t))


def lookup_cars_by_plate(spark: SparkSession, root: str) -> DataFrame:
    """For each registration request, existing cars bearing exactly its plate."""
    return lookups.lookup_cars_by_plate(_t(spark, root))


def lookup_cars_by_client(spark: SparkSession, root: str) -> DataFrame:
    """All cars of the clients named in the registration log."""
    return lookups.lookup_cars_by_client(_t(spark, root))


def lookup_orders_by_client_car(spark: SparkSession, root: str) -> DataFrame:
    """Existing orders for the client and car pairs in opening requests."""
    return lookups.lookup_orders_by_client_car(_t(spark, root))


def lookup_orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is pending or in_progress."""
    return lookups.lookup_orders_by_status(_t(spark, root))


# --- analytics -------------------------------------------------------------

def revenue_by_brand_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and orders per car brand and calendar month."""
    return analytics.revenue_by_brand_month(_t(spark, root))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per day with its running total."""
    return analytics.daily_revenue_running_total(_t(spark, root))


def status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders per month and status as stored, flagging invalid variants."""
    return analytics.status_by_month(_t(spark, root))


def employee_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    """Orders, completed orders and completed revenue per employee and month."""
    return analytics.employee_monthly_workload(_t(spark, root))


def service_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct orders and revenue per catalogue service."""
    return analytics.service_popularity(_t(spark, root))


def service_price_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Service lines charged off the catalogue price, with the relative deviation."""
    return analytics.service_price_deviation(_t(spark, root))


def client_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Each client's completed orders, spend, first and last visit and cars serviced."""
    return analytics.client_lifetime_value(_t(spark, root))


def employee_material_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows, orders and material cost per employee."""
    return analytics.employee_material_usage(_t(spark, root))


def order_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per order: value of service lines and of materials beside the billed total."""
    return analytics.order_line_totals(_t(spark, root))


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders whose billed total differs from lines plus materials."""
    return analytics.order_total_mismatch(_t(spark, root))


def material_consumption_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, rows and cost of each material per month of use."""
    return analytics.material_consumption_monthly(_t(spark, root))


def material_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Recorded stock against everything consumed, flagging shortfalls."""
    return analytics.material_stock_balance(_t(spark, root))


def usage_vs_norms(spark: SparkSession, root: str) -> DataFrame:
    """Per order and material, quantity expected by the norms against quantity used."""
    return analytics.usage_vs_norms(_t(spark, root))


def missing_required_materials(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders lacking any use of a material their services require."""
    return analytics.missing_required_materials(_t(spark, root))


def car_visit_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Whole days between consecutive completed visits of each car."""
    return analytics.car_visit_intervals(_t(spark, root))


def open_orders_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open orders with their age at 2027-01-01 and age band."""
    return analytics.open_orders_aging(_t(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Clients by month of first completed order and their return in later months."""
    return analytics.cohort_retention(_t(spark, root))


def client_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend per client with quintile scores."""
    return analytics.client_rfm(_t(spark, root))


def top_services_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """The three most sold services on each car brand."""
    return analytics.top_services_per_brand(_t(spark, root))


def usage_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows dated before their order or logged over a week after it."""
    return analytics.usage_date_anomalies(_t(spark, root))


def duplicate_plates_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Cars whose plates match once case, spaces and look-alike letters are ignored."""
    return analytics.duplicate_plates_normalized(_t(spark, root))


def client_phone_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose phones are the same number written differently."""
    return analytics.client_phone_duplicates(_t(spark, root))


def fleet_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients with at least ten cars, their orders and share of completed revenue."""
    return analytics.fleet_clients(_t(spark, root))


def material_stock_runway(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock left per material at its recent daily use."""
    return analytics.material_stock_runway(_t(spark, root))


def service_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Active cars not serviced for at least 180 days, with the owner's phone."""
    return analytics.service_reminders(_t(spark, root))


# --- approximations, sampling, linkage and models ---------------------------

def approx_distinct_clients_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients served per month (HyperLogLog)."""
    return approx.approx_distinct_clients_monthly(_t(spark, root))


def activity_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Write a summary per day; estimate clients and median order total of every span of months from these alone."""
    out = _out(spark, root, "activity_by_period")
    daily = activity.daily_activity(_t(spark, root))
    daily.write.mode("overwrite").parquet(out)
    return activity.activity_by_period(spark.read.schema(daily.schema).parquet(out))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed totals."""
    return approx.approx_order_total_quantiles(_t(spark, root))


def material_purchase_plan(spark: SparkSession, root: str) -> DataFrame:
    """What open orders still need of each material, and what to buy beyond the stock."""
    return analytics.material_purchase_plan(_t(spark, root))


def service_margins(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each service less its share of the materials its completed orders used."""
    return margins.service_margins(_t(spark, root))


def reserve_stock_for_orders(spark: SparkSession, root: str) -> DataFrame:
    """The stock shared among open orders by date, and which orders can start."""
    return analytics.reserve_stock_for_orders(_t(spark, root))


def orders_after_retirement(spark: SparkSession, root: str) -> DataFrame:
    """Orders of retired cars, telling those taken after the retirement from legal history."""
    return changes.orders_after_retirement(_t(spark, root))


def return_time_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Share of cars still away by days since each service, counting those not back yet."""
    return analytics.return_time_by_service(_t(spark, root))


def find_cars_by_misread_plate(spark: SparkSession, root: str) -> DataFrame:
    """Cars that may be meant by plates with one wrong character; each car's plate gives one such reading."""
    t = _t(spark, root)
    return lookups.find_misread_plates(t, lookups.sample_misreadings(t))


def pseudonymised_copy(spark: SparkSession, root: str) -> DataFrame:
    """Write all business tables without names, phones, emails and plates; return the replacements.

    The secret is the setting ``spark.servicebay.pseudonymSecret``; without it every run draws a new one.
    """
    t, out = _t(spark, root), _out(spark, root, "pseudonymised_copy")
    secret = spark.conf.get("spark.servicebay.pseudonymSecret", None) or secrets.token_hex(32)
    copy = pseudonyms.pseudonymised(t, secret)
    for name in TABLES:
        copy.get(name).write.mode("overwrite").parquet(os.path.join(out, name))
    return pseudonyms.replacements(Tables(spark, **{
        name: spark.read.schema(TABLES[name].schema).parquet(os.path.join(out, name)) for name in pseudonyms.PERSONAL}))


def services_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of services on the same order and how much more often than chance they meet."""
    return analytics.services_bought_together(_t(spark, root))


def approx_top_materials(spark: SparkSession, root: str) -> DataFrame:
    """Materials with a large share of usage rows, from bounded per-task summaries."""
    return approx.approx_top_materials(_t(spark, root))


def sample_orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable one-percent sample of orders within every status."""
    return approx.sample_orders_by_status(_t(spark, root))


def client_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of client records linked by a shared phone or email."""
    return linkage.client_duplicate_groups(_t(spark, root))


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behavioural client segments by k-means on visits, spend, recency and fleet."""
    return learning.client_segments(_t(spark, root))


def learn_material_norms(spark: SparkSession, root: str) -> DataFrame:
    """Material per service line estimated by least squares from completed orders."""
    return learning.learn_material_norms(_t(spark, root))


def forecast_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue forecast for the next six months."""
    return learning.forecast_monthly_revenue(_t(spark, root))


# --- whole-log and whole-report jobs ----------------------------------------

def apply_request_logs(spark: SparkSession, root: str) -> DataFrame:
    """Apply all request logs, publish the next state of the nine tables, and count what changed in each."""
    out_root = new_output_dir(spark, "apply_request_logs", _dataset(root))
    return requests.apply_request_logs(spark, root, out_root, _run_id(spark))


def merge_duplicate_clients(spark: SparkSession, root: str) -> DataFrame:
    """Merge client records of the same customer; write clients, cars, orders and where each merged record went."""
    merge, out = merging.merge_duplicate_clients(_t(spark, root)), _out(spark, root, "merge_duplicate_clients")
    for name, df in {**merge.tables, "merged_client": merge.merged}.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    written = Tables(spark, **{name: spark.read.schema(TABLES[name].schema).parquet(os.path.join(out, name))
                               for name in merge.tables})
    return merging.merged_client_report(written, spark.read.schema(merge.merged.schema).parquet(os.path.join(out, "merged_client")))


def rejection_causes(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly load unpublished; list the faulty rows behind its rejections and how many rows each holds back."""
    out_root, run_id = new_output_dir(spark, "rejection_causes", _dataset(root)), _run_id(spark)
    load.load_clean_tables(spark, root, out_root, run_id, publish_run=False)
    return rejections.rejection_causes({name: spark.read.parquet(load.quarantine_path(out_root, run_id, name)) for name in TABLES})


def apply_removal_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the removal log in call order and write every resulting table."""
    return _write(spark, root, "apply_removal_requests", removals.apply_removal_requests(_t(spark, root)))


def refresh_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all reports as tables in a new published run; return their row counts."""
    out_root = new_output_dir(spark, "refresh_report_tables", _dataset(root))
    return refresh.refresh_report_tables(spark, root, out_root, uuid.uuid4().hex)


# --- streaming ---------------------------------------------------------------

def _stream_dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = _out(spark, root, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_dedup_material_usage(spark: SparkSession, root: str) -> DataFrame:
    """Stream usage rows, dropping re-delivered copies, into an append-only table."""
    out, ck = _stream_dirs(spark, root, "stream_dedup_material_usage")
    streams.dedup_material_usage(stream_table(spark, root, "material_usage"), out, ck)
    return streams.read_dedup_material_usage(spark, out)


def stream_order_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream status requests into a keyed table of each order's latest status."""
    out, ck = _stream_dirs(spark, root, "stream_order_status_latest")
    streams.order_status_latest(stream_table(spark, root, "order_request"), out, ck)
    return streams.read_order_status_latest(spark, out)


def stream_material_daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Stream usages into running per-day consumption per material."""
    out, ck = _stream_dirs(spark, root, "stream_material_daily_consumption")
    streams.material_daily_consumption(stream_table(spark, root, "material_usage"), out, ck)
    return streams.read_material_daily_consumption(spark, out)


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream orders into running completed revenue per month."""
    out, ck = _stream_dirs(spark, root, "stream_monthly_revenue")
    streams.monthly_revenue(stream_table(spark, root, "service_order"), out, ck)
    return streams.read_monthly_revenue(spark, out)


def compact_streamed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bring the three keyed stream tables up to date, merge their versions, and count rows and the input behind them."""
    counts = []
    for name, source, job, keys, schema, inputs in (
            ("stream_order_status_latest", "order_request", streams.order_status_latest,
             streams.STATUS_KEYS, streams.STATUS_SCHEMA, "updates"),
            ("stream_material_daily_consumption", "material_usage", streams.material_daily_consumption,
             streams.DAILY_KEYS, streams.DAILY_SCHEMA, "usage_rows"),
            ("stream_monthly_revenue", "service_order", streams.monthly_revenue,
             streams.MONTHLY_KEYS, streams.MONTHLY_SCHEMA, "orders")):
        out, ck = _stream_dirs(spark, root, name)
        job(stream_table(spark, root, source), out, ck)
        streams.compact_upserted(spark, out, keys, schema)
        counts.append(streams.read_upserted(spark, out, keys, schema).agg(
            F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(inputs), F.lit(0)).cast("long").alias("input_rows"))
            .select(F.lit(name).alias("table_name"), "row_count", "input_rows"))
    return reduce(DataFrame.unionByName, counts)


def stream_register_cars(spark: SparkSession, root: str) -> DataFrame:
    """Register cars continuously from the request stream, keys and plates carried across batches."""
    out, ck = _stream_dirs(spark, root, "stream_register_cars")
    streams.register_cars(stream_table(spark, root, "car_request"), _t(spark, root), out, ck)
    return streams.read_register_cars(spark, out)


def stream_usage_windows_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Hourly consumption windows closed by a one-day watermark."""
    out, ck = _stream_dirs(spark, root, "stream_usage_windows_watermarked")
    streams.usage_windows_watermarked(stream_table(spark, root, "material_usage"), out, ck)
    return streams.read_usage_windows(spark, out)
