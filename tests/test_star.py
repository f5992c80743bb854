import datetime as dt

from pyspark.sql import functions as F

from souk.plans import star
from souk.plans.build import StarBuilder


def test_calendar(spark):
    d = star.dim_date(spark)
    agg = d.agg(F.count(F.lit(1)), F.sum("est_weekend"), F.sum("est_ramadan")).first()
    assert tuple(agg) == (4383, 1252, 89)
    rows = {r.date_complete: r for r in d.where(F.col("date_complete").isin(dt.date(2024, 12, 30),
                                                                           dt.date(2021, 1, 3))).collect()}
    a, b = rows[dt.date(2024, 12, 30)], rows[dt.date(2021, 1, 3)]
    assert (a.id_temps, a.semaine, a.annee, a.jour_semaine, a.nom_jour, a.nom_mois) == \
        (20241230, 1, 2024, 1, "Monday", "December")
    assert (b.semaine, b.jour_semaine, b.est_weekend) == (53, 7, 1)


def test_fact_invariants(spark, small_tables):
    b = StarBuilder(spark, small_tables)
    clean = b.clean_orders.count()
    fact = b.fact.cache()
    n, keys = fact.count(), fact.select(F.count_distinct("id_fait")).first()[0]
    assert n == keys and n + b.fact_build.quarantine.count() == clean
    assert fact.where(F.col("id_fait") <= 0).count() == 0
    regions = {r.id_region for r in b.dim_region.collect()}
    assert {r.id_region for r in fact.select("id_region").distinct().collect()} <= regions | {-1}


def test_views_reconcile(spark, small_tables):
    from souk.jobs import marts
    rec = marts.view_reconciliation(spark, small_tables)
    assert rec.where(F.col("difference") != 0).count() == 0 and rec.count() > 0


def test_flag_periods_from_a_table_matches_the_literal_list(spark):
    from souk.rules import RAMADAN_PERIODS
    periods = spark.createDataFrame(RAMADAN_PERIODS + [(dt.date(2024, 3, 20), dt.date(2024, 3, 25))],
                                    "start date, end date")
    cal = star.dim_date(spark)
    flagged = star.flag_periods(cal.drop("est_ramadan"), "date_complete", periods, "flag")
    assert flagged.count() == cal.count()
    both = flagged.join(cal.select("id_temps", "est_ramadan"), "id_temps")
    assert both.where(F.col("flag") != F.col("est_ramadan")).count() == 0


def test_fact_keys_take_no_shuffle_of_their_own(spark, small_tables):
    fact = star.fact_from_staged(StarBuilder(spark, small_tables).fact_build.staged, start_key=5)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(__kb") == 1
