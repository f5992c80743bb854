"""Withdrawn order files, checked publication and stored customer activity."""

from pyspark.sql import functions as F

from souk.plans import activity, publication
from souk.plans.build import StarBuilder
from souk.sinks import Warehouse


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_faulty_batches_stay_out_until_mended(spark, small_tables, tmp_path):
    b = StarBuilder(spark, small_tables)
    staged = b.fact_build.staged.where("prix_unitaire < 1000").limit(60)
    spark.createDataFrame(staged.collect(), staged.schema).write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines").withColumn("source_file", F.concat(F.lit("f"), F.crc32(F.col("id_commande").cast("binary")) % 3))
    wh = Warehouse(spark, f"{tmp_path}/wh")
    # Made up: every line of one file has a courier code that is too long.
    bad = lines.withColumn("id_livreur", F.when(F.col("source_file") == "f1", F.lit("x" * 21)).otherwise(F.col("id_livreur")))
    report = {r.source_file: r for r in publication.publish_batches(wh, bad).collect()}
    assert {f: r.publie for f, r in report.items()} == {"f0": True, "f1": False, "f2": True}
    assert report["f1"].contraintes == ["length id_livreur"] and report["f1"].lignes_visibles == report["f0"].nb_lignes
    assert wh.read("fact_commandes").where("source_file = 'f1'").isEmpty()
    again = publication.publish_batches(wh, lines).collect()  # the mended file is new, the others are held
    assert [r.source_file for r in again] == ["f1"] and again[0].lignes_visibles == 60
    assert publication.publish_batches(wh, lines).isEmpty()
    stored = wh.read("fact_commandes")
    assert stored.count() == stored.select("id_fait").distinct().count() == 60


def test_activity_grows_by_new_lines_alone(spark, small_tables, tmp_path):
    b = StarBuilder(spark, small_tables)
    whole, grown = Warehouse(spark, f"{tmp_path}/whole"), Warehouse(spark, f"{tmp_path}/grown")
    activity.add_activity(whole, b.fact_rows, b.dim_date, b.dim_region, b.calendar_rows)
    early = F.col("id_temps") < 20240615
    for part in (early, ~early, ~early):  # the last part arrives twice
        activity.add_activity(grown, b.fact_rows.where(part), b.dim_date, b.dim_region, b.calendar_rows)
    assert same(activity.rolling_active_customers(whole, b.dim_region), activity.rolling_active_customers(grown, b.dim_region))
    empty = Warehouse(spark, f"{tmp_path}/empty")
    activity.add_activity(empty, b.fact_rows.limit(0), b.dim_date, b.dim_region, b.calendar_rows)
    assert activity.rolling_active_customers(empty, b.dim_region).isEmpty()
