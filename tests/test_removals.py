from collections import defaultdict

import pytest

from servicebay.operators.removals import apply_removal_requests
from servicebay.plans.refresh import REFRESH_REPORT_TABLES_SQL, REPORTS, refresh_report_tables
from servicebay.plans.publish import current_run
from servicebay.schema import TABLES
from servicebay.sources import Tables

OPEN = {"pending", "in_progress"}


def simulate(tables, requests):
    """Apply removal requests one at a time, as one-row routines would."""
    st = {n: {r[TABLES[n].key]: dict(r) for r in rows} for n, rows in tables.items()}
    out = {}
    retired = set()
    for q in sorted(requests, key=lambda r: r["request_seq"]):
        seq, action, entity, eid = q["request_seq"], q["action"], q["entity"], q["entity_id"]
        if action == "deactivate" and entity == "car":
            if any(o["car_id"] == eid and o["status"] in OPEN for o in st["service_order"].values()):
                out[seq] = (False, "has_open_orders", 0)
                continue
            n = 0
            if eid in st["car"] and eid not in retired:
                st["car"][eid]["is_active"] = False
                retired.add(eid)
                n = 1
            out[seq] = (True, None, n)
        elif action == "delete" and entity in ("client", "car", "service_order", "service", "material"):
            gone = defaultdict(set)
            if eid is not None:
                gone[entity].add(eid)
                if entity == "client":
                    gone["car"] |= {k for k, r in st["car"].items() if r["client_id"] == eid}
                if entity in ("client", "car"):
                    gone["service_order"] |= {k for k, r in st["service_order"].items()
                                              if (entity == "client" and r["client_id"] == eid)
                                              or r["car_id"] in gone["car"]}
                for child, col, parent in (("order_service", "order_id", "service_order"),
                                           ("material_usage", "order_id", "service_order"),
                                           ("order_service", "service_id", "service"),
                                           ("service_material", "service_id", "service"),
                                           ("material_usage", "material_id", "material"),
                                           ("service_material", "material_id", "material")):
                    gone[child] |= {k for k, r in st[child].items() if r[col] in gone[parent]}
            n = 0
            for name, keys in gone.items():
                for k in keys:
                    if k in st[name]:
                        del st[name][k]
                        n += 1
            out[seq] = (True, None, n)
        elif action == "delete" and entity == "employee":
            mine = [o for o in st["service_order"].values() if o["employee_id"] == eid and eid is not None]
            bad = any(not (o["car_id"] in st["car"] and st["car"][o["car_id"]]["client_id"] == o["client_id"]
                           and st["car"][o["car_id"]]["is_active"] is True) for o in mine)
            if bad:
                out[seq] = (False, "order_vehicle_invalid", 0)
                continue
            n = 0
            for name in ("service_order", "order_service", "material_usage"):
                for r in st[name].values():
                    if eid is not None and r["employee_id"] == eid:
                        r["employee_id"] = None
                        n += 1
            if eid in st["employee"]:
                del st["employee"][eid]
                n += 1
            out[seq] = (True, None, n)
        else:
            out[seq] = (False, "unsupported_request", 0)
    return out, st


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_removal_log_matches_one_at_a_time(spark, root_name):
    import os
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], root_name))
    tables = {n: _rows(t.get(n).distinct() if n == "material_usage" else t.get(n)) for n in TABLES}
    requests = _rows(t.removal_request)
    want, state = simulate(tables, requests)
    ch = apply_removal_requests(t)
    got = {r.request_seq: (r.accepted, r.reason, r.rows_affected) for r in ch.verdicts.collect()}
    assert got == want
    for name in ("car", "service_order", "employee", "material_usage"):
        key = TABLES[name].key
        final = {r[key]: r for r in _rows(ch.tables[name].distinct())}
        assert set(final) == set(state[name])
        for k, r in state[name].items():
            assert final[k] == r


def test_refresh_publishes_all_reports(spark, sf01, duck01, scratch):
    counts = {r.report_name: r.row_count for r in refresh_report_tables(spark, sf01, scratch, "a").collect()}
    assert counts == dict(duck01.execute(REFRESH_REPORT_TABLES_SQL).fetchall())
    assert set(counts) == set(REPORTS) and counts["top_materials"] == 5
    assert current_run(spark, scratch) == "a"
    again = {r.report_name: r.row_count for r in refresh_report_tables(spark, sf01, scratch, "b").collect()}
    assert again == counts and current_run(spark, scratch) == "b"
