import datetime as dt

import pytest

from servicebay.operators import changes as C
from servicebay.schema import REQUEST_SCHEMAS, TABLES
from servicebay.sources import Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


@pytest.mark.parametrize("fn,sql", [
    (lambda t: C.register_cars(t).verdicts, C.REGISTER_CARS_SQL),
    (lambda t: C.deactivate_cars(t).verdicts, C.DEACTIVATE_CARS_SQL),
    (lambda t: C.create_orders(t).verdicts, C.CREATE_ORDERS_SQL),
    (lambda t: C.create_orders_default_car(t).verdicts, C.CREATE_ORDERS_DEFAULT_CAR_SQL),
    (lambda t: C.open_orders(t).verdicts, C.OPEN_ORDERS_SQL),
    (lambda t: C.set_order_status(t).verdicts, C.SET_ORDER_STATUS_SQL),
    (C.orders_after_retirement, C.ORDERS_AFTER_RETIREMENT_SQL),
])
def test_change_matches_sql(t, duck01, fn, sql):
    assert_same(fn(t), duck01, sql)


def _req(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMAS["car_request"])


def test_plate_goes_to_first_otherwise_valid_request(spark):
    # made-up clients and plates for the test
    client = spark.createDataFrame([(1, "a", "p", None, None, None, None)], TABLES["client"].schema)
    car = spark.createDataFrame([(10, 1, "b", "m", 2020, None, "OLD1", True, None)], TABLES["car"].schema)
    at = dt.datetime(2026, 12, 1)
    reqs = _req(spark, [(1, 1, "b", "m", 1989, None, "P1", at), (2, 1, "b", "m", 2020, None, "P1", at),
                        (3, 1, "b", "m", 2020, None, "P1", at), (4, 9, "b", "m", 2020, None, "P2", at),
                        (5, 1, "b", "m", 2020, None, "OLD1", at), (6, 1, None, "m", 2020, None, "P3", at)])
    ch = C.register_cars(Tables(spark, None, client=client, car=car), reqs)
    got = {r.request_seq: (r.reason, r.car_id) for r in ch.verdicts.collect()}
    assert got == {1: ("valid_year", None), 2: (None, 11), 3: ("plate_taken", None), 4: ("client_not_found", None),
                   5: ("plate_taken", None), 6: ("required_missing", None)}
    assert ch.tables["car"].count() == 2


def test_default_car_ties_and_nulls(spark):
    s = TABLES["car"].schema
    d = dt.datetime(2025, 1, 1)
    car = spark.createDataFrame([(5, 1, "b", "m", 2020, None, "A", True, None), (4, 1, "b", "m", 2020, None, "B", True, d),
                                 (3, 1, "b", "m", 2020, None, "C", True, d), (2, 1, "b", "m", 2020, None, "D", False, d),
                                 (9, 2, "b", "m", 2020, None, "E", None, d)], s)
    got = {r.client_id: r._default_car for r in C.first_active_cars(car).collect()}
    assert got == {1: 3}
