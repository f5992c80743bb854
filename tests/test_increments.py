"""Incremental loads end with what one full load gives, keep keys, and survive a stop."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from souk.sinks import Warehouse
from souk.sources.feeds import read_table

FEEDS = {"raw_orders": "ingested_at", "raw_customers": "exported_at", "catalog_feeds": "received_at"}
ENDS = [dt.datetime(2024, 3, 1), dt.datetime(2025, 9, 15), dt.datetime(9999, 1, 1)]


def test_only_files_with_replaced_rows_are_written_anew(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="souk-test-"))
    wh.replace("t", spark.range(100).withColumn("v", F.lit("old")).repartitionByRange(5, "id"))
    wh.append("t", spark.range(100, 110).withColumn("v", F.lit("old")))
    before = set(wh.read("t").inputFiles())
    new = spark.createDataFrame([(3, "new"), (200, "new")], "id long, v string")
    version = wh.replace_rows("t", new.select("id"), new)
    after = set(wh.read("t").inputFiles())
    assert len(before - after) == 1 and version.row_count == 111
    assert {r.id for r in wh.read("t").where("v = 'new'").collect()} == {3, 200}
    nothing = new.where("id < 0")
    assert wh.replace_rows("t", nothing.select("id"), nothing).seq == version.seq
