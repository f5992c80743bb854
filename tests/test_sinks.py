import os
import tempfile

import pytest
from souk.sinks import Warehouse


def fresh_root():
    return tempfile.mkdtemp(prefix="souk-test-")


def test_replace_and_append_publish_whole_versions(spark):
    wh = Warehouse(spark, fresh_root())
    wh.replace("t", spark.range(3))
    wh.append("t", spark.range(10, 12))
    assert sorted(r.id for r in wh.read("t").collect()) == [0, 1, 2, 10, 11]
    wh.replace("t", spark.range(1))
    assert wh.read("t").count() == 1 and wh.current("t").row_count == 1
    other = Warehouse(spark, wh.root)
    assert other.current("t").row_count == 1


def test_snapshots_are_compressed_with_zstd(spark):
    wh = Warehouse(spark, fresh_root())
    wh.replace("t", spark.range(3))
    assert all(f.endswith(".zstd.parquet") for f in wh.read("t").inputFiles())


def test_unpublished_snapshot_is_invisible(spark):
    wh = Warehouse(spark, fresh_root())
    wh.replace("t", spark.range(2))
    spark.range(100).write.parquet(f"{wh.root}/tables/t/half-written")
    assert Warehouse(spark, wh.root).read("t").count() == 2


def rows_scanned(df):
    """Rows that the scan of a query returned, before any filter on single rows."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_unreadable_manifest_is_an_error(spark, tmp_path):
    (tmp_path / "_manifest").mkdir()
    (tmp_path / "_manifest" / "part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception):
        Warehouse(spark, str(tmp_path)).versions()
