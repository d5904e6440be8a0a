"""The run over all request logs against models that take one request at a time."""

import os

import pytest

from servicebay.operators.inserts import register_clients
from servicebay.plans import requests as R
from servicebay.plans.publish import current_run, read_published, run_dir
from servicebay.schema import TABLES
from servicebay.sources import Tables
from tests.test_removals import simulate
from tests.test_sequential_models import open_model, register_model, status_model


def _rows(df):
    return [r.asDict() for r in df.collect()]


def model(t):
    """The tables, by key, after every phase in turn."""
    at = {name: {r["request_seq"]: r for r in _rows(t.get(name))} for name in ("car_request", "order_request")}
    state = {name: _rows(t.get(name).distinct()) for name in TABLES}
    # the registration of clients has its own model
    state["client"] = _rows(register_clients(t).tables["client"])
    found = register_model({c["client_id"] for c in state["client"]}, state["car"], at["car_request"].values())
    for seq, (accepted, _, car_id) in found.items():
        if accepted:
            q = at["car_request"][seq]
            limits = {"brand": 50, "model": 50, "color": 30, "license_plate": 15}
            cut = {c: q[c] if q[c] is None or len(q[c]) <= n else q[c][:n] for c, n in limits.items()}
            state["car"].append({"car_id": car_id, "client_id": q["client_id"], "year": q["year"], "is_active": True,
                                 "created_at": q["requested_at"], **cut})
    found = open_model(state["car"], {e["employee_id"] for e in state["employee"]}, state["service_order"], at["order_request"].values())
    for seq, (accepted, _, car_id, order_id) in found.items():
        if accepted:
            q = at["order_request"][seq]
            state["service_order"].append({"order_id": order_id, "client_id": q["client_id"], "car_id": car_id,
                                           "employee_id": q["employee_id"], "order_date": q["requested_at"],
                                           "status": "pending", "total_amount": 0})
    state["service_order"] = status_model(state["car"], state["service_order"], at["order_request"].values())[1].values()
    removals = _rows(t.removal_request)
    for action, entity in [("deactivate", "car"), *[("delete", e) for e in
                           ("car", "client", "service_order", "service", "material", "employee")]]:
        phase = [q for q in removals if (q["action"], q["entity"]) == (action, entity)]
        state = {name: rows.values() for name, rows in simulate(state, phase)[1].items()}
    return {name: {r[TABLES[name].key]: r for r in rows} for name, rows in state.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_and_counts_match_the_models(spark, scratch, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = Tables(spark, root)
    counts = {r.table_name: (r.added, r.changed, r.removed, r.total)
              for r in R.apply_request_logs(spark, root, scratch, "a").collect()}
    want = model(t)
    for name, spec in TABLES.items():
        before = {r[spec.key]: r for r in _rows(t.get(name))}
        after = {r[spec.key]: r for r in _rows(read_published(spark, scratch, name))}
        assert after == want[name], name
        assert counts[name] == (len(after.keys() - before.keys()), sum(after[k] != before[k] for k in after.keys() & before.keys()),
                                len(before.keys() - after.keys()), len(after)), name
    for name, _ in R.PHASES:
        assert {"request_seq"} < set(spark.read.parquet(f"{run_dir(scratch, 'a')}/verdicts/{name}").columns)


def test_a_stopped_run_publishes_nothing_and_starts_again(spark, scratch, odd, monkeypatch):
    def stop(t):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(R, "PHASES", [*R.PHASES[:2], ("stop", stop)])
        with pytest.raises(RuntimeError):
            R.apply_request_logs(spark, odd, scratch, "a")
    assert current_run(spark, scratch) is None
    first = spark.read.parquet(f"{run_dir(scratch, 'a')}/verdicts/register_cars").collect()
    monkeypatch.setattr(R, "PHASES", R.PHASES[:2])
    R.apply_request_logs(spark, odd, scratch, "a")
    assert current_run(spark, scratch) == "a"
    again = spark.read.parquet(f"{run_dir(scratch, 'a')}/verdicts/register_cars").collect()
    assert sorted(first, key=str) == sorted(again, key=str)


def test_changes_tell_null_from_values(spark):
    # made-up rows: 1 stays, 2 moves its value to the other column, 3 loses it, 4 goes, 5 comes; 1 is stored twice
    kind = "k long, a long, b long"
    before = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 7, None), (3, 7, 7), (4, 1, 1)], kind)
    after = spark.createDataFrame([(1, 1, None), (2, None, 7), (3, 7, None), (5, 1, 1)], kind)
    assert tuple(R.table_changes(before, after, "k").first()) == (1, 2, 1, 4)
