from collections import Counter

from pyspark.sql import functions as F

from souk.operators.keys import UNIQUE_KEY_BUCKETS, assign_dense_keys, assign_unique_keys
from souk.operators.ranking import global_ordinal


def _rows(spark, n=500):
    return spark.range(n).select(F.format_string("k%04d", (F.col("id") * 7919) % n).alias("k"),
                                 (F.col("id") % 13).alias("v"))


def test_dense_keys_are_exactly_start_plus_one_to_n(spark):
    df = _rows(spark)
    keys = sorted(r.sk for r in assign_dense_keys(df, "sk", 40, buckets=16).collect())
    assert keys == list(range(41, 541))


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = _rows(spark)
    a = {(r.k, r.v): r.sk for r in assign_dense_keys(df.repartition(1), "sk", 0, buckets=16).collect()}
    b = {(r.k, r.v): r.sk for r in assign_dense_keys(df.repartition(7), "sk", 0, buckets=16).collect()}
    assert a == b


def test_unique_keys_are_unique_and_above_start(spark):
    df = _rows(spark)
    keys = [r.sk for r in assign_unique_keys(df, "sk", 1000, buckets=16).collect()]
    assert len(keys) == len(set(keys)) == 500 and min(keys) > 1000


def test_unique_keys_are_reproducible_and_spread_over_many_buckets(spark):
    df = _rows(spark, 20000)
    a, b = ({r.k: r.sk for r in assign_unique_keys(df.repartition(n), "sk", 7).collect()} for n in (1, 7))
    fullest = max(Counter((k - 8) % UNIQUE_KEY_BUCKETS for k in a.values()).values())
    assert a == b and len(set(a.values())) == 20000 and fullest <= 6


def test_global_ordinal_follows_the_order(spark):
    df = _rows(spark).repartition(5)
    ranked = global_ordinal(df, [F.col("v").desc(), F.col("k").asc()], "r").collect()
    expected = sorted(((r.v, r.k) for r in ranked), key=lambda t: (-t[0], t[1]))
    got = [(r.v, r.k) for r in sorted(ranked, key=lambda r: r.r)]
    assert got == expected and sorted(r.r for r in ranked) == list(range(1, 501))


def test_project_available_skips_and_fills(spark):
    from souk.operators.projection import project_available
    df = spark.createDataFrame([(1, "a")], "x int, nom string")
    out = project_available(df, ["nom", "absent", "x", "canal"], renames={"nom": "nom_produit"},
                            fill_missing={"canal": "string"})
    assert out.columns == ["nom_produit", "x", "canal"] and out.first().canal is None
