"""Jobs called again under one run name resume or replace what they wrote."""

import os

import pytest

from servicebay import entrypoints as E
from servicebay.workspace import shared_root


@pytest.fixture()
def named_run(spark):
    name = os.urandom(8).hex()
    spark.conf.set("spark.servicebay.runId", name)
    yield name
    spark.conf.unset("spark.servicebay.runId")


def _folders(spark, job, run):
    base = os.path.join(shared_root(spark).removeprefix("file:"), "servicebay", job)
    return [os.path.join(base, d, run) for d in os.listdir(base) if os.path.isdir(os.path.join(base, d, run))]


def test_ingest_replaces_its_outputs(spark, odd, named_run):
    first = E.ingest_client(spark, odd).count()
    assert E.ingest_client(spark, odd).count() == first
    [folder] = _folders(spark, "ingest", named_run)
    found = [d for d, _, files in os.walk(folder) if "_SUCCESS" in files]
    assert len(found) == 2  # one clean table, one quarantine
    assert sum(spark.read.parquet(d).count() for d in found) == first


def test_stream_resumes_without_repeating_rows(spark, odd, named_run):
    first = sorted(map(str, E.stream_order_status_latest(spark, odd).collect()))
    again = sorted(map(str, E.stream_order_status_latest(spark, odd).collect()))
    assert first == again and first
    [folder] = _folders(spark, "stream_order_status_latest", named_run)
    assert len([d for d in os.listdir(f"{folder}/out") if d.startswith("batch_id=")]) == 1
