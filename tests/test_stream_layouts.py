"""Streams read a table alike whether it is one file or a folder of files."""

import pytest

from servicebay import entrypoints
from tests.compare import spark_rows


@pytest.mark.parametrize("job,table", [
    ("stream_monthly_revenue", "service_order"), ("stream_order_status_latest", "order_request"),
    ("stream_dedup_material_usage", "material_usage")])
def test_folder_and_file_give_the_same_rows(spark, sf01, scratch, job, table):
    spark.read.parquet(f"{sf01}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one = spark_rows(getattr(entrypoints, job)(spark, sf01))
    assert one and spark_rows(getattr(entrypoints, job)(spark, scratch)) == one
