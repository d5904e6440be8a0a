"""The curve against its defining properties, and exact cuts of odd tables."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from servicebay.llm import sharding


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2)])
def test_curve_visits_every_cell_in_unit_steps(spark, dims, bits):
    names = [f"x{k}" for k in range(dims)]
    points = spark.createDataFrame(list(product(range(1 << bits), repeat=dims)), ", ".join(f"{n} int" for n in names))
    index = sharding.hilbert_index([F.col(n) for n in names], bits)
    path = [tuple(r)[1:] for r in sorted(points.select(index.alias("h"), *names).collect())]
    assert len(path) == (1 << bits) ** dims
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_runs_prune_on_every_dimension(spark):
    rows = spark.range(4096).select("id", (F.col("id") % 64).alias("a"), F.expr("id div 64").alias("b"))
    runs = sharding.hilbert_runs(rows, [F.col("a"), F.col("b")], 16, [F.col("id")])
    boxes = runs.groupBy("run").agg(*[(F.max(c) - F.min(c)).alias(c) for c in "ab"]).collect()
    assert len(boxes) == 16 and all(r.a < 40 and r.b < 40 for r in boxes)


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "x", 3), (1, "x", 3), *((k, "x", 3) for k in range(20))]
    df = spark.createDataFrame(rows, "id long, curve string, slot long")
    out = sharding.hilbert_runs(sharding.ranked(df, "curve"), [F.col("slot"), F.col("curve")], 4, [F.col("id")])
    assert sorted(out.columns) == ["curve", "id", "run", "slot"]
    sizes = Counter(r.run for r in out.collect())
    assert sum(sizes.values()) == 23 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.run, r.slot) for r in out.collect()) == [(r, s) for r in range(4) for s in range(sizes[r])]
    assert sharding.hilbert_runs(df.where("id < 0"), [F.col("slot")], 4, [F.col("id")]).count() == 0


def test_values_with_a_common_start_are_told_apart(spark):
    names = [f"https://{c}.example" for c in "dbca"]
    df = spark.createDataFrame([(n,) for n in [*names, names[0], None]], "source string")
    assert sorted((r.source or 0) for r in sharding.ranked(df, "source").collect()) == [0, 1, 2, 3, 4, 4]


def test_documents_fill_equal_shards(spark, odd):
    out = sharding.document_shards(spark, odd).collect()
    sizes = Counter(r.shard for r in out)
    assert len(out) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in out} == {(s, k) for s in range(8) for k in range(sizes[s])}
