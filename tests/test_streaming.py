import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from servicebay.sources import Tables
from servicebay.streaming import jobs as J
from tests.compare import assert_same


def split_table(df, folder, parts, order_col):
    """Write a table as `parts` files, in order of `order_col`, so a stream sees several batches."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return [os.path.join(folder, f"part{i:03d}") for i in range(parts)]


def _flatten(spark, dirs, dest):
    """Copy single-file part folders into one folder, one Parquet file per part, in order."""
    import glob
    import shutil
    os.makedirs(dest, exist_ok=True)
    for i, d in enumerate(dirs):
        f = glob.glob(os.path.join(d, "*.parquet"))[0]
        shutil.copy(f, os.path.join(dest, f"{i:03d}.parquet"))
        os.utime(os.path.join(dest, f"{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


@pytest.fixture(scope="module")
def usage_parts(spark, t, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("usage"))
    dirs = split_table(t.material_usage, os.path.join(base, "raw"), 4, "order_id")
    _flatten(spark, dirs, os.path.join(base, "files"))
    return os.path.join(base, "files")


def _copy_parts(src_files, dest, names):
    import shutil
    os.makedirs(dest, exist_ok=True)
    for n in names:
        shutil.copy2(os.path.join(src_files, n), os.path.join(dest, n))


def test_upsert_replaces_by_key_and_replays_cleanly(spark, scratch):
    sink = J._upsert_sink(scratch, J.MONTHLY_KEYS)
    from decimal import Decimal
    first = spark.createDataFrame([(2025, m, m, Decimal(m)) for m in range(1, 13)], J.MONTHLY_SCHEMA)
    second = spark.createDataFrame([(2025, 3, 30, Decimal("300.00")), (2026, 1, 1, Decimal("1.00"))], J.MONTHLY_SCHEMA)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # a replay after a stop writes the same values again
    got = {(r.year, r.month): (r.orders, r.revenue) for r in J.read_monthly_revenue(spark, scratch).collect()}
    assert len(got) == 13
    assert got[(2025, 3)] == (30, Decimal("300.00")) and got[(2026, 1)] == (1, Decimal("1.00"))
    assert got[(2025, 4)] == (4, Decimal("4.00"))
