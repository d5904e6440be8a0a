"""Distributed numbering against plain sorted numbering, for random inputs and splits."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from servicebay.functions.ranking import global_position, running_total
from servicebay.operators.quality import assign_keys

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(seqs=st.sets(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300),
       start=st.integers(min_value=0, max_value=10**9), parts=st.integers(min_value=1, max_value=9))
def test_assign_keys_numbers_in_call_order(spark, seqs, start, parts):
    df = spark.createDataFrame([(s,) for s in seqs], "request_seq long").repartition(parts)
    got = {r.request_seq: r.k for r in assign_keys(df, "request_seq", start, "k").collect()}
    assert got == {s: start + i for i, s in enumerate(sorted(seqs), 1)}


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=200),
       parts=st.integers(min_value=1, max_value=7))
def test_global_position_with_heavy_ties(spark, values, parts):
    # most rows share one of four values; the id breaks ties
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(parts)
    got = {r.id: r.pos for r in global_position(df, [F.desc("v"), F.asc("id")], "pos").collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i for i, r in enumerate(order, 1)}


def test_assign_keys_with_a_dense_cluster(spark):
    # a third of the requests sit in one narrow run of numbers, the rest spread far apart
    seqs = list(range(10**6, 10**6 + 3000)) + [i * 10**9 for i in range(1, 6001)]
    df = spark.createDataFrame([(s,) for s in seqs], "request_seq long").repartition(8)
    got = {r.request_seq: r.k for r in assign_keys(df, "request_seq", 0, "k").collect()}
    assert got == {s: i for i, s in enumerate(sorted(seqs), 1)}


def test_running_total_of_a_key_with_most_rows(spark):
    rng = random.Random(4)
    rows = [(1 if rng.random() < 0.8 else rng.randrange(2, 9), k, rng.randrange(5)) for k in range(3000)]
    seen, want = {}, {}
    for key, k, value in sorted(rows, key=lambda r: r[1]):
        want[k] = seen.get(key, 0)
        seen[key] = want[k] + value
    table = spark.createDataFrame(rows, "key long, k long, value long").repartition(6)
    got = {r.k: r.total_before for r in running_total(table, "key", [F.asc("k")], "value").collect()}
    assert got == want
