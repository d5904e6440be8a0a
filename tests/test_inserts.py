import datetime as dt
from decimal import Decimal

import pytest

from servicebay.operators.inserts import append_rows, apply_defaults, register_clients
from servicebay.schema import TABLES
from servicebay.sources import Tables

AS_OF = dt.datetime(2026, 1, 15, 12, 0, 0)


def _clients(spark):
    # made-up existing clients
    return spark.createDataFrame([(1, "Иванов", "+7000", "a@x", None, True, Decimal("10.00")),
                                  (2, "Петрова", "+7001", None, None, False, Decimal("0.00"))],
                                 TABLES["client"].schema)


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, "x", "+1", None)], "request_seq long, full_name string, phone string, is_regular boolean")
    got = apply_defaults(rows, "client", AS_OF).first()
    assert got.registration_date == dt.date(2026, 1, 15)
    assert got.is_regular is None  # explicit NULL stays NULL
    assert got.discount_percent == Decimal("0.00") and got.email is None
    orders = apply_defaults(spark.createDataFrame([(1, 5, 6)], "request_seq long, client_id long, car_id long"),
                            "service_order", AS_OF).first()
    assert (orders.status, orders.total_amount, orders.order_date) == ("pending", Decimal("0.00"), AS_OF)


def test_append_clients_checks_and_keys(spark):
    t = Tables(spark, None, client=_clients(spark))
    # made-up new clients: one reuses an existing phone, two share a new phone, one breaks the discount rule,
    # one has an over-long name, one misses its phone, one rounds a discount to two places
    rows = spark.createDataFrame([
        (10, "A", "+7000", None, "5"), (11, "B", "+7100", None, "0"), (12, "C", "+7100", None, "0"),
        (13, "D", "+7200", None, "50.01"), (14, "E" * 101, "+7300", None, "0"), (15, "F", None, None, "0"),
        (16, "G", "+7400", "a@x", "0"), (17, "H", "+7500", None, "12.345")],
        "request_seq long, full_name string, phone string, email string, discount_percent string")
    ch = append_rows(t, "client", rows, AS_OF)
    got = {r.request_seq: (r.accepted, r.reasons, r.client_id) for r in ch.verdicts.collect()}
    assert got == {10: (False, ["phone_unique"], None), 11: (True, [], 3), 12: (False, ["phone_unique"], None),
                   13: (False, ["valid_discount"], None), 14: (False, ["full_name_too_long"], None),
                   15: (False, ["phone_null"], None), 16: (False, ["email_unique"], None), 17: (True, [], 4)}
    table = {r.client_id: r for r in ch.tables["client"].collect()}
    assert table[4].discount_percent == Decimal("12.35") and table[3].is_regular is False
    assert len(table) == 4


def test_append_orders_checks_vehicle_and_references(spark):
    cars = spark.createDataFrame([(7, 1, "b", "m", 2020, None, "P7", True, None),
                                  (8, 1, "b", "m", 2020, None, "P8", False, None)], TABLES["car"].schema)
    orders = spark.createDataFrame([(100, 1, 7, None, AS_OF, "completed", Decimal("5"))], TABLES["service_order"].schema)
    staff = spark.createDataFrame([(3, "S", "tech", "+1", None, None, Decimal("1"), True)], TABLES["employee"].schema)
    t = Tables(spark, None, client=_clients(spark), car=cars, service_order=orders, employee=staff)
    rows = spark.createDataFrame([(1, 1, 7, 3), (2, 1, 8, None), (3, 2, 7, None), (4, 1, 7, 99)],
                                 "request_seq long, client_id long, car_id long, employee_id long")
    ch = append_rows(t, "service_order", rows, AS_OF)
    got = {r.request_seq: (r.reasons, r.order_id) for r in ch.verdicts.collect()}
    assert got == {1: ([], 101), 2: (["order_vehicle_invalid"], None), 3: (["order_vehicle_invalid"], None),
                   4: (["employee_id_fk"], None)}
    new = ch.tables["new_service_order"].first()
    assert (new.status, new.total_amount, new.order_date) == ("pending", Decimal("0.00"), AS_OF)


def test_rejected_request_holds_no_value(spark):
    # made-up requests: the second is refused for its phone, so its email stays free for the third,
    # which in turn keeps the fourth from getting that email
    rows = spark.createDataFrame([(1, "A", "+71", None), (2, "B", "+71", "b@x"), (3, "C", "+72", "b@x"),
                                  (4, "D", "+73", "b@x"), (5, "E", "+73", None), (6, "F", "+74", "a@x"),
                                  (7, "G", "+74", None)],
                                 "request_seq long, full_name string, phone string, email string")
    got = {r.request_seq: r.reasons for r in
           append_rows(Tables(spark, None, client=_clients(spark)), "client", rows, AS_OF).verdicts.collect()}
    assert got == {1: [], 2: ["phone_unique"], 3: [], 4: ["email_unique"], 5: [], 6: ["email_unique"], 7: []}


def _one_at_a_time(clients, requests):
    """The registration log applied row by row."""
    phones, emails = {c.phone for c in clients}, {c.email for c in clients if c.email is not None}
    last, out = max((c.client_id for c in clients), default=0), {}
    for r in sorted(requests, key=lambda r: r.request_seq):
        fits = {}
        for name, limit in (("full_name", 100), ("phone", 20), ("email", 100)):
            value = r[name]
            fits[name] = value[:limit] if value and len(value.rstrip(" ")) <= limit else value
        if any(v and len(v) > n for v, n in zip(fits.values(), (100, 20, 100))):
            reason = "value_too_long"
        elif fits["full_name"] is None or fits["phone"] is None:
            reason = "required_missing"
        elif r.discount_percent is not None and not 0 <= r.discount_percent <= 50:
            reason = "valid_discount"
        elif fits["phone"] in phones:
            reason = "phone_unique"
        elif fits["email"] in emails:
            reason = "email_unique"
        else:
            reason, last = None, last + 1
            phones.add(fits["phone"])
            emails |= {fits["email"]} - {None}
        out[r.request_seq] = (reason is None, reason, None if reason else last,
                              None if reason else r.requested_at.date())
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_registration_log_matches_row_by_row_inserts(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    expected = _one_at_a_time(t.client.collect(), t.client_request.collect())
    change = register_clients(t)
    assert {r.request_seq: tuple(r)[1:] for r in change.verdicts.collect()} == expected
    assert change.tables["client"].count() == t.client.count() + sum(v[0] for v in expected.values())
