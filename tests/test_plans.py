"""Plan shapes: filters and column pruning reach the scan; no cartesian products;
no row-at-a-time Python; no window over all rows of a fact table."""

import contextlib
import io
import re

import pytest

from servicebay.operators import  quality
from servicebay.sources import Tables


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_catalogue_is_broadcast(t):
    p = plan(quality.usage_cost(t))
    assert "BroadcastHashJoin" in p
