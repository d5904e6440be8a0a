"""Estimates from daily summaries stay within their errors of the exact figures."""

import datetime as dt

import pytest

from servicebay import entrypoints
from servicebay.operators.activity import activity_between, daily_activity
from servicebay.sources import Tables


def check(orders, first, last, clients, median):
    held = [o for o in orders if first <= o[0].date() <= last]
    exact = len({o[1] for o in held} - {None})
    assert abs(clients - exact) <= 0.05 * exact
    totals = [float(o[3]) for o in held if o[2] == "completed" and o[3] is not None]
    if not totals:
        assert median is None
        return
    assert median in totals
    assert sum(v < median for v in totals) <= 0.51 * len(totals) and sum(v <= median for v in totals) >= 0.49 * len(totals)


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_every_period(spark, data, request):
    duck = request.getfixturevalue({"sf01": "duck01", "odd": "duck_odd"}[data])
    orders = duck.execute("SELECT order_date, client_id, status, total_amount FROM service_order WHERE order_date IS NOT NULL").fetchall()
    got = entrypoints.activity_by_period(spark, request.getfixturevalue(data)).collect()
    months = {o[0].date().replace(day=1) for o in orders}
    assert len(got) == len(months) * (len(months) + 1) // 2 == len({(r.first_day, r.last_day) for r in got})
    assert {r.first_day for r in got} == months == {r.last_day.replace(day=1) for r in got}
    assert all((r.last_day + dt.timedelta(1)).day == 1 for r in got)
    for r in got:
        check(orders, r.first_day, r.last_day, r.clients, r.median_total)


def test_any_range_of_days(spark, sf01, duck01):
    orders = duck01.execute("SELECT order_date, client_id, status, total_amount FROM service_order WHERE order_date IS NOT NULL").fetchall()
    daily = daily_activity(Tables(spark, sf01))
    for first, last in ((dt.date(2025, 3, 5), dt.date(2025, 3, 5)), (dt.date(2025, 2, 17), dt.date(2026, 1, 9))):
        check(orders, first, last, *activity_between(daily, first, last).first())
    assert tuple(activity_between(daily, dt.date(1999, 1, 1), dt.date(1999, 1, 2)).first()) == (0.0, None)
