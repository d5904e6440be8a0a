import os

import pytest

from servicebay.operators.linkage import client_duplicate_groups
from servicebay.operators.merging import merge_duplicate_clients, merged_client_report
from servicebay.schema import TABLES
from servicebay.sources import Tables


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_a_plain_one(spark, folder):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    group = {r.client_id: r.group_id for r in client_duplicate_groups(t).collect()}
    want = {}
    for c in sorted(_rows(t.client), key=lambda c: c["client_id"]):
        kept = want.setdefault(group.get(c["client_id"], c["client_id"]), {**c, "merged_rows": 0, "cars": 0, "orders": 0})
        kept["merged_rows"] += 1
        for name, value in c.items():
            kept[name] = value if kept[name] is None else kept[name]
    for name, count in (("car", "cars"), ("service_order", "orders")):
        for r in _rows(t.get(name)):
            owner = group.get(r["client_id"], r["client_id"])
            if owner in want:
                want[owner][count] += 1
    merge = merge_duplicate_clients(t)
    after = t.with_tables(**merge.tables)
    got = {r["client_id"]: r for r in _rows(merged_client_report(after, merge.merged))}
    assert got == want
    assert {r.client_id: r.survivor for r in merge.merged.collect()} == {c: g for c, g in group.items() if c != g}
    for name in ("car", "service_order"):
        key = TABLES[name].key
        moved = {r[key]: {**r, "client_id": group.get(r["client_id"], r["client_id"])} for r in _rows(t.get(name))}
        assert {r[key]: r for r in _rows(after.get(name))} == moved
    assert merge_duplicate_clients(after).merged.isEmpty()
