import json
import os
import tempfile

from souk.plans import cleaning
from souk.sources.feeds import scan_orders_feed
from souk.sources.files import read_catalog_json, read_cities_csv, read_orders_csv, read_csv_feed

HEADER = ("id_commande,id_client,id_produit,date_commande,date_livraison,quantite,prix_unitaire,statut,"
          "ville_livraison,mode_paiement,id_livreur")


def test_orders_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="souk-csv-")
    # made-up order lines for the test, with a blank field, NA text and a doubled quote
    lines = [HEADER,
             'A,C1,P1,2024-01-05,,2,10.00,livree,"Casa ""centre""",carte,',
             "A,C1,P1,2024-01-06,,3,10.00,livree,casa,carte,L1",
             "B,C2,P2,05/01/2024,NA,1,5,OK,fez,especes,L2"]
    with open(os.path.join(folder, "commandes_20240105_lot01.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = read_orders_csv(spark, folder)
    feed = scan_orders_feed(raw)
    rows = {(r.id_commande, r.quantite): r for r in feed.collect()}
    assert rows[("A", "2")].ville_livraison == 'Casa "centre"' and rows[("A", "2")].id_livreur == ""
    assert rows[("B", "1")].date_livraison == "NA"
    first = {r.id_commande: r.quantite for r in cleaning.dedup_orders_first(feed).collect()}
    assert first == {"A": "2", "B": "1"}


def test_cities_csv_requires_columns(spark):
    folder = tempfile.mkdtemp(prefix="souk-csv-")
    with open(os.path.join(folder, "villes.csv"), "w", encoding="utf-8") as f:
        f.write("code_ville,nom_ville_standard,province,region_admin,zone_geo,population,code_postal\n"
                "CAS,Casablanca,P,R,Z,100,20000\n")
    rows = read_cities_csv(spark, folder).collect()
    assert rows[0].nom_ville_standard == "Casablanca" and rows[0].line_no >= 2


def test_catalog_json_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="souk-json-")
    with open(os.path.join(folder, "catalogue_1.json"), "w", encoding="utf-8") as f:
        json.dump({"produits": [{"id_produit": "P1", "nom": "x", "prix_catalogue": 12.5, "actif": True},
                                {"id_produit": "P2", "nom": "y", "prix_catalogue": None, "actif": "oui"}]}, f)
    with open(os.path.join(folder, "catalogue_2.json"), "w", encoding="utf-8") as f:
        json.dump({"autre": []}, f)
    docs = read_catalog_json(spark, folder)
    got = {r.source_file: r.produits for r in docs.collect()}
    assert got["catalogue_2.json"] is None
    entries = got["catalogue_1.json"]
    assert [(e.id_produit, e.prix_catalogue, e.actif) for e in entries] == [("P1", "12.5", "true"), ("P2", None, "oui")]


def test_csv_columns_are_bound_by_name_and_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n1,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("y,x\nb,2\n")
    got = read_csv_feed(spark, str(tmp_path), ["x", "y"], "seen_at", multi_line=True)
    assert {(r.x, r.y) for r in got.collect()} == {("1", "two\nlines"), ("2", "b")}
