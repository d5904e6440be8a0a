import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from servicebay.operators import inserts as N
from servicebay.operators import quality as Q
from servicebay.schema import REQUEST_SCHEMAS, TABLES
from servicebay.sources import Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


@pytest.mark.parametrize("fn,sql", [
    (lambda t: Q.check_not_null(t), Q.CHECK_NOT_NULL_SQL),
    (lambda t: Q.check_rules(t), Q.CHECK_RULES_SQL),
    (lambda t: Q.check_unique(t), Q.CHECK_UNIQUE_SQL),
    (lambda t: Q.check_foreign_keys(t), Q.CHECK_FOREIGN_KEYS_SQL),
    (lambda t: Q.check_order_vehicle(t), Q.CHECK_ORDER_VEHICLE_SQL),
    (lambda t: Q.conform_types(t.car_request), Q.CONFORM_TYPES_SQL),
    (lambda t: N.fill_defaults(t.order_request), N.FILL_DEFAULTS_SQL),
    (lambda t: Q.assign_keys(t.car_request.select("request_seq"), "request_seq",
                             Q.max_key(t.car, "car_id"), "car_id"), Q.ASSIGN_KEYS_SQL),
    (lambda t: Q.usage_cost(t), Q.USAGE_COST_SQL),
    (lambda t: Q.data_quality_report(t), Q.DATA_QUALITY_REPORT_SQL),
    (lambda t: Q.data_quality_summary(t), Q.DATA_QUALITY_SUMMARY_SQL),
])
def test_check_matches_sql(t, duck01, fn, sql):
    assert_same(fn(t), duck01, sql)


def test_checks_on_odd_rows(spark, odd, duck_odd):
    t = Tables(spark, odd)
    assert_same(Q.data_quality_report(t), duck_odd, Q.DATA_QUALITY_REPORT_SQL)
    assert_same(Q.usage_cost(t), duck_odd, Q.USAGE_COST_SQL)


def test_assign_keys_independent_of_split(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("request_seq"))
    a = {r.request_seq: r.k for r in Q.assign_keys(df.repartition(7), "request_seq", 100, "k").collect()}
    b = {r.request_seq: r.k for r in Q.assign_keys(df.coalesce(1), "request_seq", 100, "k").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))
    assert [a[s] for s in sorted(a)] == list(range(101, 5101))


def test_rule_boundaries(spark):
    schema = TABLES["client"].schema
    rows = [(i, "n", f"p{i}", None, None, None, Decimal(d) if d is not None else None)
            for i, d in enumerate(["0", "50", None, "-0.01", "50.01"], 1)]
    t = Tables(spark, None, client=spark.createDataFrame(rows, schema))
    bad = {r.row_key for r in Q.row_violations(t, kinds=("rule",), tables=["client"]).collect()}
    assert bad == {4, 5}
    car_rows = [(i, 1, "b", "m", y, None, f"X{i}", True, None) for i, y in enumerate([1990, 2028, 1989, 2029, None], 1)]
    t = Tables(spark, None, car=spark.createDataFrame(car_rows, TABLES["car"].schema))
    bad = {(r.row_key, r.rule) for r in Q.row_violations(t, tables=["car"]).collect()}
    assert bad == {(3, "valid_year"), (4, "valid_year"), (5, "year_null")}


def test_lengths_ignore_trailing_spaces(spark):
    schema = TABLES["service"].schema
    rows = [(1, "x" * 100 + "   ", None, None), (2, "x" * 101, None, None), (3, None, None, None)]
    t = Tables(spark, None, service=spark.createDataFrame(rows, schema))
    assert {(r.row_key, r.rule) for r in Q.check_lengths(t, tables=["service"]).collect()} == \
        {(2, "service_name_too_long")}


def test_unique_nulls_never_collide(spark):
    schema = TABLES["client"].schema
    rows = [(1, "a", "p1", None, None, None, None), (2, "b", "p2", None, None, None, None),
            (3, "c", "p3", "x@y", None, None, None), (4, "d", "p4", "x@y", None, None, None),
            (5, "e", "p3", "X@y", None, None, None)]
    t = Tables(spark, None, client=spark.createDataFrame(rows, schema))
    got = {(r.row_key, r.rule) for r in Q.check_unique(t, tables=["client"]).collect()}
    assert got == {(3, "email_unique"), (4, "email_unique"), (3, "phone_unique"), (5, "phone_unique")}


def test_conform_cuts_only_space_excess(spark):
    schema = REQUEST_SCHEMAS["car_request"]
    rows = [(1, 1, "B" * 50 + "   ", "m", 2020, None, "A" * 15, dt.datetime(2026, 12, 1)),
            (2, 1, "B" * 51, "m", 2020, None, "A" * 14 + " x", dt.datetime(2026, 12, 1)),
            (3, 1, None, None, None, None, None, dt.datetime(2026, 12, 1))]
    got = {r.request_seq: r for r in Q.conform_types(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].brand == "B" * 50 and got[1].violations == []
    assert got[2].brand == "B" * 51 and got[2].violations == ["brand_too_long", "license_plate_too_long"]
    assert got[3].violations == [] and got[3].brand is None
