import datetime as dt

import pytest

from servicebay.operators import analytics as A
from servicebay.operators import lookups as L
from servicebay.operators import margins as M
from servicebay.schema import TABLES
from servicebay.sources import Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


def misread(t):
    return L.find_misread_plates(t, L.sample_misreadings(t))


CASES = [
    (A.revenue_by_brand_month, A.REVENUE_BY_BRAND_MONTH_SQL),
    (A.daily_revenue_running_total, A.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    (A.status_by_month, A.STATUS_BY_MONTH_SQL),
    (A.employee_monthly_workload, A.EMPLOYEE_MONTHLY_WORKLOAD_SQL),
    (A.service_popularity, A.SERVICE_POPULARITY_SQL),
    (A.service_price_deviation, A.SERVICE_PRICE_DEVIATION_SQL),
    (A.client_lifetime_value, A.CLIENT_LIFETIME_VALUE_SQL),
    (A.employee_material_usage, A.EMPLOYEE_MATERIAL_USAGE_SQL),
    (A.material_purchase_plan, A.MATERIAL_PURCHASE_PLAN_SQL),
    (A.reserve_stock_for_orders, A.RESERVE_STOCK_FOR_ORDERS_SQL),
    (A.return_time_by_service, A.RETURN_TIME_BY_SERVICE_SQL),
    (misread, L.FIND_MISREAD_PLATES_SQL),
    (M.service_margins, M.SERVICE_MARGINS_SQL),
    (A.services_bought_together, A.SERVICES_BOUGHT_TOGETHER_SQL),
    (A.order_line_totals, A.ORDER_LINE_TOTALS_SQL),
    (A.order_total_mismatch, A.ORDER_TOTAL_MISMATCH_SQL),
    (A.material_consumption_monthly, A.MATERIAL_CONSUMPTION_MONTHLY_SQL),
    (A.material_stock_balance, A.MATERIAL_STOCK_BALANCE_SQL),
    (A.usage_vs_norms, A.USAGE_VS_NORMS_SQL),
    (A.missing_required_materials, A.MISSING_REQUIRED_MATERIALS_SQL),
    (A.car_visit_intervals, A.CAR_VISIT_INTERVALS_SQL),
    (A.open_orders_aging, A.OPEN_ORDERS_AGING_SQL),
    (A.cohort_retention, A.COHORT_RETENTION_SQL),
    (A.client_rfm, A.CLIENT_RFM_SQL),
    (A.top_services_per_brand, A.TOP_SERVICES_PER_BRAND_SQL),
    (A.usage_date_anomalies, A.USAGE_DATE_ANOMALIES_SQL),
    (A.duplicate_plates_normalized, A.DUPLICATE_PLATES_NORMALIZED_SQL),
    (A.client_phone_duplicates, A.CLIENT_PHONE_DUPLICATES_SQL),
    (A.fleet_clients, A.FLEET_CLIENTS_SQL),
    (A.material_stock_runway, A.MATERIAL_STOCK_RUNWAY_SQL),
    (A.service_reminders, A.SERVICE_REMINDERS_SQL),
    (lambda t: L.lookup_clients_by_phone(t, L.phone_probes_from_requests(t)), L.LOOKUP_CLIENTS_BY_PHONE_SQL),
    (L.lookup_cars_by_plate, L.LOOKUP_CARS_BY_PLATE_SQL),
    (L.lookup_cars_by_client, L.LOOKUP_CARS_BY_CLIENT_SQL),
    (L.lookup_orders_by_client_car, L.LOOKUP_ORDERS_BY_CLIENT_CAR_SQL),
    (L.lookup_orders_by_status, L.LOOKUP_ORDERS_BY_STATUS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[getattr(c[0], "__name__", "lookup") for c in CASES])
def test_analytics_match_sql(t, duck01, fn, sql):
    assert_same(fn(t), duck01, sql)


@pytest.mark.parametrize("fn,sql", CASES[:29], ids=[c[0].__name__ for c in CASES[:29]])
def test_analytics_on_odd_rows(spark, odd, duck_odd, fn, sql):
    assert_same(fn(Tables(spark, odd)), duck_odd, sql)


def test_phone_probe_list(spark, t):
    probes = spark.createDataFrame([("+79990000000",), (None,), ("+79990000000",)], "phone string")
    assert L.lookup_clients_by_phone(t, probes).count() <= 1
    assert L.lookup_clients_by_phone(t, probes.limit(0)).count() == 0


def test_plate_normalization_laws(spark):
    # made-up plates: the same plate written with Latin look-alikes, spaces and lower case
    rows = [(1, 1, "b", "m", 2020, None, "А123ВС777", True, None), (2, 2, "b", "m", 2020, None, "a 123 bc777", True, None),
            (3, 3, "b", "m", 2020, None, "Х555НН77", True, None), (4, 4, "b", "m", 2020, None, None, True, None)]
    t = Tables(spark, None, car=spark.createDataFrame(rows, TABLES["car"].schema))
    got = {r.car_id: (r.normalized_plate, r.group_size) for r in A.duplicate_plates_normalized(t).collect()}
    assert got == {1: ("А123ВС777", 2), 2: ("А123ВС777", 2)}


def test_visit_intervals_split_across_days(spark):
    s = TABLES["service_order"].schema
    d = dt.datetime(2025, 3, 1, 9)
    rows = [(1, 1, 7, None, d, "completed", None), (2, 1, 7, None, d + dt.timedelta(hours=3), "completed", None),
            (3, 1, 7, None, d + dt.timedelta(days=10), "completed", None), (4, 1, 7, None, d, "completed", None),
            (5, 1, 7, None, d + dt.timedelta(days=10, hours=-1), "cancelled", None)]
    t = Tables(spark, None, service_order=spark.createDataFrame(rows, s))
    got = {r.order_id: (r.prev_order_id, r.gap_days) for r in A.car_visit_intervals(t).collect()}
    assert got == {4: (1, 0), 2: (4, 0), 3: (2, 9)}
