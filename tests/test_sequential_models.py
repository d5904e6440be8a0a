"""Call-order jobs against one-request-at-a-time Python models of the same rules."""

import os

import pytest

from servicebay.operators import changes as C
from servicebay.sources import Tables

STATUSES = {"pending", "in_progress", "completed", "cancelled"}
LIMITS = {"brand": 50, "model": 50, "color": 30, "license_plate": 15}


def _too_long(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def register_model(clients, cars, requests):
    plates = {c["license_plate"] for c in cars if c["license_plate"] is not None}
    next_key = max([c["car_id"] for c in cars], default=0)
    out = {}
    for q in sorted(requests, key=lambda r: r["request_seq"]):
        if q["client_id"] is None or q["client_id"] not in clients:
            reason = "client_not_found"
        elif q["license_plate"] is not None and q["license_plate"] in plates:
            reason = "plate_taken"
        elif any(_too_long(q[c], n) for c, n in LIMITS.items()):
            reason = "value_too_long"
        elif any(q[c] is None for c in ("brand", "model", "year", "license_plate")):
            reason = "required_missing"
        elif not 1990 <= q["year"] <= 2028:
            reason = "valid_year"
        else:
            reason = None
        if reason is None:
            next_key += 1
            plates.add(q["license_plate"])
            out[q["request_seq"]] = (True, None, next_key)
        else:
            out[q["request_seq"]] = (False, reason, None)
    return out


def open_model(cars, employees, orders, requests):
    by_id = {c["car_id"]: c for c in cars}
    first = {}
    for c in sorted((c for c in cars if c["is_active"] is True and c["client_id"] is not None),
                    key=lambda c: (c["created_at"] is None, c["created_at"] or 0, c["car_id"])):
        first.setdefault(c["client_id"], c["car_id"])
    next_key = max([o["order_id"] for o in orders], default=0)
    out = {}
    for q in sorted((r for r in requests if r["action"] == "open"), key=lambda r: r["request_seq"]):
        if q["car_id"] is not None:
            car_id = q["car_id"]
            c = by_id.get(car_id)
            ok = c is not None and q["client_id"] is not None and c["client_id"] == q["client_id"] and c["is_active"] is True
            reason = None if ok else "order_vehicle_invalid"
        else:
            car_id = first.get(q["client_id"])
            reason = None if car_id is not None else "no_active_car"
        if reason is None and q["employee_id"] is not None and q["employee_id"] not in employees:
            reason = "employee_not_found"
        if reason is None:
            next_key += 1
            out[q["request_seq"]] = (True, None, car_id, next_key)
        else:
            out[q["request_seq"]] = (False, reason, car_id, None)
    return out


def status_model(cars, orders, requests):
    by_car = {c["car_id"]: c for c in cars}
    state = {o["order_id"]: dict(o) for o in orders}
    out = {}
    for q in sorted((r for r in requests if r["action"] == "status"), key=lambda r: r["request_seq"]):
        o = state.get(q["order_id"]) if q["order_id"] is not None else None
        if _too_long(q["status"], 20):
            reason = "value_too_long"
        elif o is not None and not (o["car_id"] in by_car and by_car[o["car_id"]]["client_id"] == o["client_id"]
                                    and o["client_id"] is not None and by_car[o["car_id"]]["is_active"] is True):
            reason = "order_vehicle_invalid"
        elif q["status"] is not None and q["status"] not in STATUSES:
            reason = "valid_status"
        else:
            reason = None
            if o is not None:
                o["status"] = q["status"]
        out[q["request_seq"]] = (reason is None, reason)
    return out, state


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_register_cars_matches_model(t):
    clients = {r["client_id"] for r in _rows(t.client.select("client_id"))}
    want = register_model(clients, _rows(t.car), _rows(t.car_request))
    got = {r.request_seq: (r.accepted, r.reason, r.car_id) for r in C.register_cars(t).verdicts.collect()}
    assert got == want


def test_open_orders_matches_model(t):
    employees = {r["employee_id"] for r in _rows(t.employee.select("employee_id"))}
    want = open_model(_rows(t.car), employees, _rows(t.service_order.select("order_id")), _rows(t.order_request))
    got = {r.request_seq: (r.accepted, r.reason, r.car_id, r.order_id) for r in C.open_orders(t).verdicts.collect()}
    assert got == want


def test_set_order_status_matches_model(t):
    want, state = status_model(_rows(t.car), _rows(t.service_order), _rows(t.order_request))
    ch = C.set_order_status(t)
    got = {r.request_seq: (r.accepted, r.reason) for r in ch.verdicts.collect()}
    assert got == want
    final = {r["order_id"]: r for r in _rows(ch.tables["service_order"])}
    assert final == state
