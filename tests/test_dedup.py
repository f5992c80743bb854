from pyspark.sql import functions as F

from souk.operators.dedup import keep_first, keep_first_of_many, without_beaten
from souk.plans.quality import duplicate_order_conflicts
from souk.sources.feeds import ORDER_TEXT_COLUMNS


def _copies(spark):
    """3,000 rows, a third of which share a blank key; every other key occurs once or twice."""
    key = F.when(F.col("id") % 3 == 0, "").otherwise(F.concat(F.lit("k"), (F.col("id") % 1700).cast("string")))
    return spark.range(3000, numPartitions=5).select(key.alias("k"), (F.col("id") * 7 % 11).cast("string").alias("f"), (-F.col("id")).alias("n"))


def test_first_of_many_equals_the_first_of_each_key(spark):
    rows = _copies(spark)
    expected = keep_first(rows, ["k"], [F.col("f").asc(), F.col("n").asc()])
    got = keep_first_of_many(rows, "k", ["f", "n"])
    assert got.columns == rows.columns and sorted(got.collect()) == sorted(expected.collect())


def test_a_frequent_key_is_trimmed_before_the_shuffle(spark):
    assert without_beaten(_copies(spark), "k", ["f", "n"]).where("k = ''").count() == 1


def test_first_of_many_sorts_no_whole_input_before_its_shuffle(spark):
    plan = keep_first_of_many(_copies(spark), "k", ["f", "n"])._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("hashpartitioning(__kb", 1)
    sorts = [[line for line in part.splitlines() if "Sort [" in line and "f#" in line] for part in (above, below)]
    assert sorts[0] and not sorts[1]


def _shuffled_by(plan, key):
    """What the plan does before it shuffles by the key."""
    return [part.split("Exchange ")[0] for part in plan.split(f"hashpartitioning({key}")[1:]]


def test_conflicts_of_rare_and_frequent_numbers_shuffle_no_texts(spark):
    rows = (spark.range(400, numPartitions=3)
            .select(F.when(F.col("id") % 4 == 0, "").otherwise(F.concat(F.lit("n"), (F.col("id") % 170).cast("string"))).alias("id_commande"),
                    *[F.lit("x").alias(c) for c in ORDER_TEXT_COLUMNS[1:9]],
                    F.when(F.col("id") % 3 > 0, "12").alias("mode_paiement"), F.when(F.col("id") % 3 == 0, "12").alias("id_livreur"),
                    (F.col("id") % 7).cast("string").alias("source_file"), F.col("id").alias("line_no")))
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.id_commande, []).append(((r.source_file, r.line_no), (r.mode_paiement, r.id_livreur)))
    expected = {(k, len(v), len({p[0] for p, _ in v}), len({t for _, t in v}), len({t for _, t in v}) > 1, *min(p for p, _ in v))
                for k, v in expected.items() if len(v) > 1}
    got = duplicate_order_conflicts(rows)
    assert {tuple(r) for r in got.collect()} == expected
    assert "named_struct(id_commande" not in got._jdf.queryExecution().optimizedPlan().toString()
