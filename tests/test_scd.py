import datetime as dt

from pyspark.sql import functions as F

from souk.operators import scd

D = dt.date


def history(spark):
    return spark.createDataFrame(
        [("c1", 1, "Rabat", "Standard", D(2019, 1, 1), None, True),
         ("c2", 1, "Fès", "Standard", D(2019, 1, 1), None, True)],
        "id_client string, version int, ville string, segment string, date_debut_validite date, "
        "date_fin_validite date, est_courant boolean")


def changes(spark, rows):
    return spark.createDataFrame(rows, "id_client string, effective_date date, exported_at timestamp, "
                                       "ville string, segment string")


def rows_of(df):
    return sorted((r.id_client, r.version, r.ville, r.segment, r.date_debut_validite, r.date_fin_validite,
                   r.est_courant) for r in df.collect())


def test_changes_open_and_close_versions(spark):
    ts = dt.datetime(2023, 1, 1)
    ch = changes(spark, [
        ("c1", D(2023, 5, 1), ts, "Tanger", None),          # city change
        ("c1", D(2023, 6, 1), ts, None, "VIP"),             # segment change, city kept
        ("c1", D(2023, 7, 1), ts, "Tanger", "VIP"),         # no change
        ("c2", D(2024, 1, 1), ts, None, None),              # nothing given
        ("zz", D(2024, 1, 1), ts, "Oujda", "VIP"),          # unknown customer: ignored
    ])
    out = scd.apply_type2(history(spark), ch, ["ville", "segment"])
    assert rows_of(out) == [
        ("c1", 1, "Rabat", "Standard", D(2019, 1, 1), D(2023, 5, 1), False),
        ("c1", 2, "Tanger", "Standard", D(2023, 5, 1), D(2023, 6, 1), False),
        ("c1", 3, "Tanger", "VIP", D(2023, 6, 1), None, True),
        ("c2", 1, "Fès", "Standard", D(2019, 1, 1), None, True),
    ]


def test_last_change_of_a_day_wins_and_late_changes_take_their_place(spark):
    ch = changes(spark, [
        ("c1", D(2023, 5, 1), dt.datetime(2023, 5, 2, 10), "Tanger", None),
        ("c1", D(2023, 5, 1), dt.datetime(2023, 5, 2, 11), "Oujda", None),
        ("c1", D(2023, 3, 1), dt.datetime(2023, 9, 1), None, "VIP"),   # arrives late, dated earlier
    ])
    out = scd.apply_type2(history(spark), ch, ["ville", "segment"]).where("id_client = 'c1'")
    assert [(r.version, r.ville, r.segment, r.date_debut_validite) for r in out.orderBy("version").collect()] == [
        (1, "Rabat", "Standard", D(2019, 1, 1)), (2, "Rabat", "VIP", D(2023, 3, 1)), (3, "Oujda", "VIP", D(2023, 5, 1))]


def test_reapplying_the_same_changes_changes_nothing(spark):
    ch = changes(spark, [("c1", D(2023, 5, 1), dt.datetime(2023, 5, 2), "Tanger", "VIP"),
                         ("c2", D(2022, 5, 1), dt.datetime(2023, 5, 2), None, "Premium")])
    once = scd.apply_type2(history(spark), ch, ["ville", "segment"])
    twice = scd.apply_type2(once, ch, ["ville", "segment"])
    assert rows_of(once) == rows_of(twice)


def test_a_late_change_to_a_stored_history_equals_all_changes_at_once(spark):
    moved = [("c1", D(2023, 5, 1), dt.datetime(2023, 5, 2), "Tanger", None)]
    late = [("c1", D(2023, 3, 1), dt.datetime(2023, 9, 1), None, "VIP")]
    stored = scd.apply_type2(history(spark), changes(spark, moved), ["ville", "segment"])
    stepwise = scd.apply_type2(stored, changes(spark, late), ["ville", "segment"])
    assert rows_of(stepwise) == rows_of(scd.apply_type2(history(spark), changes(spark, moved + late), ["ville", "segment"]))
    assert [r.segment for r in stepwise.where("id_client = 'c1'").orderBy("version").collect()] == ["Standard", "VIP", "VIP"]


def test_as_of_and_attach_version(spark):
    ch = changes(spark, [("c1", D(2023, 5, 1), dt.datetime(2023, 5, 2), "Tanger", None)])
    h = scd.apply_type2(history(spark), ch, ["ville", "segment"])
    snap = {r.id_client: r.ville for r in scd.as_of(h, D(2023, 4, 30)).collect()}
    assert snap == {"c1": "Rabat", "c2": "Fès"}
    facts = spark.createDataFrame([("o1", "c1", D(2023, 4, 30)), ("o2", "c1", D(2023, 5, 1)),
                                   ("o3", "c9", D(2023, 5, 1)), ("o4", "c2", D(2018, 1, 1))],
                                  "id_commande string, id_client string, d date")
    j = scd.attach_version(facts, h.select("id_client", "date_debut_validite", "date_fin_validite", "version",
                                           "ville"), "id_client", "d", ["version", "ville"])
    assert sorted((r.id_commande, r.version, r.ville) for r in j.collect()) == [
        ("o1", 1, "Rabat"), ("o2", 2, "Tanger"), ("o3", None, None), ("o4", None, None)]


def entries(spark, rows):
    return spark.createDataFrame(rows, "id_produit string, prix double, received_at timestamp, feed_id long, "
                                       "position int")


def test_type1_upsert_keeps_keys_and_latest_values(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = scd.apply_type1(None, entries(spark, [("p1", 10.0, t1, 1, 0), ("p2", 20.0, t1, 1, 1)]), ["prix"])
    keys = {r.id_produit: r.sk_produit for r in first.collect()}
    second = scd.apply_type1(first, entries(spark, [("p1", 11.0, t2, 2, 0), ("p3", 30.0, t2, 2, 1),
                                                    ("p2", 5.0, dt.datetime(2023, 1, 1), 0, 0)]), ["prix"])
    got = {r.id_produit: (r.sk_produit, r.prix, r.last_feed_id) for r in second.collect()}
    assert got["p1"] == (keys["p1"], 11.0, 2)
    assert got["p2"] == (keys["p2"], 20.0, 1)          # an older document does not overwrite
    assert got["p3"][0] > max(keys.values())
    again = scd.apply_type1(second, entries(spark, [("p1", 11.0, t2, 2, 0), ("p3", 30.0, t2, 2, 1)]), ["prix"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))
    assert second.select(F.count_distinct("sk_produit")).first()[0] == 3
