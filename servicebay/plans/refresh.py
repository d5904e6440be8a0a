"""Rebuild every standing report as a table in one run.

Each report is written under the run's folder; the run is published (one
committed append to the manifest) only after all reports are written, so
readers switch from the previous set of tables to the new one at once and a
failed run leaves the previous tables readable. Rerunning a run id skips the
reports it already committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.operators import reports
from servicebay.plans.publish import committed, publish, run_dir
from servicebay.sources.tables import Tables

REPORTS = {
    "client_cars": lambda t: reports.client_cars(t, ordered=False),
    "clients_with_cars": lambda t: reports.clients_with_cars(t, ordered=False),
    "clients_with_cars_corrected": lambda t: reports.clients_with_cars_corrected(t, ordered=False),
    "cars_detailed": lambda t: reports.cars_detailed(t, ordered=False),
    "cars_statistics": lambda t: reports.cars_statistics(t, ordered=False),
    "order_documents": reports.order_documents,
    "top_materials": reports.top_materials,
    "monthly_revenue": reports.monthly_revenue,
}


def refresh_report_tables(spark: SparkSession, raw_root: str, out_root: str, run_id: str) -> DataFrame:
    """Write every report under ``run_id``, publish the run, and return row counts per report."""
    t = Tables(spark, raw_root)
    base = run_dir(out_root, run_id)
    for name, build in REPORTS.items():
        path = os.path.join(base, name)
        if not committed(spark, path):
            build(t).write.mode("overwrite").parquet(path)
    publish(spark, out_root, run_id)
    frames = [spark.read.parquet(os.path.join(base, name)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report_name"), "row_count") for name in REPORTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


REFRESH_REPORT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, COUNT(*) AS row_count FROM ({sql})" for name, sql in [
        ("client_cars", reports.CLIENT_CARS_SQL),
        ("clients_with_cars", "SELECT client_id FROM client"),
        ("clients_with_cars_corrected", reports.CLIENTS_WITH_CARS_CORRECTED_SQL),
        ("cars_detailed", "SELECT car_id FROM car WHERE client_id IN (SELECT client_id FROM client)"),
        ("cars_statistics", reports.CARS_STATISTICS_SQL),
        ("order_documents", reports.ORDER_DOCUMENTS_SQL),
        ("top_materials", "SELECT material_id FROM material LIMIT 5"),
        ("monthly_revenue", "SELECT DISTINCT monthname(order_date) FROM service_order "
                            "WHERE status = 'completed' AND order_date >= '2025-01-01' AND order_date <= '2025-12-31'"),
    ])
