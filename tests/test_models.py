import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from servicebay.operators import approx as AP
from servicebay.operators import learning as LR
from servicebay.operators import linkage as LK
from servicebay.sources import Tables


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


def test_distinct_clients_within_five_percent(t, duck01):
    exact = {(r[0], r[1]): r[2] for r in duck01.execute(AP.APPROX_DISTINCT_CLIENTS_MONTHLY_SQL).fetchall()}
    got = {(r.year, r.month): r.clients for r in AP.approx_distinct_clients_monthly(t).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_rank_error(t, duck01):
    values = sorted(r[0] for r in duck01.execute(
        "SELECT total_amount FROM service_order WHERE status = 'completed' AND total_amount IS NOT NULL").fetchall())
    n = len(values)
    row = AP.approx_order_total_quantiles(t).first()
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert any(float(x) == v for x in values)
        below = sum(1 for x in values if float(x) < v)
        at_most = sum(1 for x in values if float(x) <= v)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_heavy_materials_bounds(t, duck01):
    exact = dict(duck01.execute(
        "SELECT material_id, COUNT(*) FROM (SELECT DISTINCT * FROM material_usage) GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.material_id: r.estimated_rows for r in AP.approx_top_materials(t).collect()}
    assert 1 in got
    for m, c in exact.items():
        if c >= 0.02 * n:
            assert m in got
        if c < 0.01 * n:
            assert m not in got
    assert all(got[m] == exact[m] for m in got)


def test_heavy_materials_over_many_partitions(spark):
    # made-up usage rows: one material takes 40%, the rest are spread thin
    rows = [(i, i, 1 if i % 5 < 2 else 100 + i, None, None, None) for i in range(20000)]
    from servicebay.schema import TABLES
    df = spark.createDataFrame(rows, TABLES["material_usage"].schema).repartition(4)
    got = {r.material_id: r.estimated_rows for r in AP.approx_top_materials(Tables(spark, None, material_usage=df)).collect()}
    assert got == {1: 8000}


def test_sample_bounds_and_repeatable(t, duck01):
    sizes = dict(duck01.execute("SELECT status, COUNT(*) FROM service_order GROUP BY 1").fetchall())
    a = AP.sample_orders_by_status(t)
    got = Counter(r.status for r in a.collect())
    for s, n in sizes.items():
        assert abs(got.get(s, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    b = AP.sample_orders_by_status(Tables(t.spark, None, service_order=t.service_order.repartition(5)))
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())


def _norm_phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if not d:
        return None
    return "7" + d[1:] if len(d) == 11 and d.startswith("8") else d


def test_duplicate_groups_match_union_find(t, duck01):
    rows = duck01.execute("SELECT client_id, phone, email FROM client").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, phone, email in rows:
        find(cid)
        for key in (("p", _norm_phone(phone)), ("e", email.strip().lower() if email is not None else None)):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = cid
    groups = defaultdict(list)
    for cid, _, _ in rows:
        groups[find(cid)].append(cid)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    got = {r.client_id: (r.group_id, r.group_size) for r in LK.client_duplicate_groups(t).collect()}
    assert got == want and len(got) > 0


def test_norms_match_least_squares(t):
    x, y = LR.norm_design(t)
    xs, ys = x.collect(), y.collect()
    orders = sorted({r.order_id for r in xs} | {r.order_id for r in ys})
    svc = sorted({r.service_id for r in xs})
    mat = sorted({r.material_id for r in ys})
    oi = {o: i for i, o in enumerate(orders)}
    X = np.zeros((len(orders), len(svc)))
    Y = np.zeros((len(orders), len(mat)))
    for r in xs:
        X[oi[r.order_id], svc.index(r.service_id)] = r.x
    for r in ys:
        Y[oi[r.order_id], mat.index(r.material_id)] = r.y
    B = np.linalg.lstsq(X, Y, rcond=None)[0]
    got = {(r.service_id, r.material_id): r.estimated_quantity for r in LR.learn_material_norms(t).collect()}
    assert len(got) == len(svc) * len(mat)
    for (s, m), v in got.items():
        assert abs(v - B[svc.index(s), mat.index(m)]) <= 1e-6 * max(1.0, abs(B[svc.index(s), mat.index(m)]))


def test_segments_cover_every_client(t):
    seg = LR.client_segments(t, k=4)
    rows = seg.collect()
    assert len(rows) == t.client.count() == len({r.client_id for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    again = {r.client_id: r.segment for r in LR.client_segments(t, k=4).collect()}
    assert again == {r.client_id: r.segment for r in rows}
    mean_spend = {}
    for s in {r.segment for r in rows}:
        members = [float(r.spend) for r in rows if r.segment == s]
        mean_spend[s] = sum(members) / len(members)
    assert [mean_spend[s] for s in sorted(mean_spend)] == sorted(mean_spend.values())


def test_forecast_recovers_trend_and_season(spark, t):
    season = [5, -3, 0, 2, -4, 1, 0, 0, 3, -2, -1, -1]
    hist = [(2020 + m // 12, m % 12 + 1, 100.0 + 2.0 * m + season[m % 12]) for m in range(36)]
    df = spark.createDataFrame(hist, "year int, month int, revenue double")
    got = [(r.year, r.month, float(r.forecast)) for r in LR.forecast_monthly_revenue(t, 3, history=df).collect()]
    assert [(y, m) for y, m, _ in got] == [(2023, 1), (2023, 2), (2023, 3)]
    for (_, m, f), k in zip(got, range(36, 39)):
        assert abs(f - (100 + 2 * k + season[k % 12])) < 0.02
    real = LR.forecast_monthly_revenue(t).collect()
    assert len(real) == 6 and all(r.forecast is not None for r in real)


def test_long_chain_of_links_is_one_group(spark):
    # made-up clients linked in a chain of 300: odd ones share a phone with the next, even ones an email
    from servicebay.schema import TABLES
    rows = [(i, "n", f"+7{(i + 1) // 2:09d}", f"c{i // 2}@x", None, None, None) for i in range(1, 301)]
    t = Tables(spark, None, client=spark.createDataFrame(rows, TABLES["client"].schema))
    got = {r.client_id: (r.group_id, r.group_size) for r in LK.client_duplicate_groups(t).collect()}
    assert got == {i: (1, 300) for i in range(1, 301)}
