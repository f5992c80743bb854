import datetime as dt

from souk.operators.cities import city_alias_table, harmonize_city
from souk.plans import cleaning
from souk.sources.feeds import scan_cities, scan_customers_feed, scan_orders_feed

ORDER_SCHEMA = ("id_commande string, id_client string, id_produit string, date_commande string, "
                "date_livraison string, quantite string, prix_unitaire string, statut string, ville_livraison string, "
                "mode_paiement string, id_livreur string, source_file string, line_no long, ingested_at timestamp_ntz")
CUSTOMER_SCHEMA = ("id_client string, nom string, prenom string, email string, sexe string, date_naissance string, "
                   "ville string, date_inscription string, canal_acquisition string, source_file string, line_no long, "
                   "exported_at timestamp_ntz")


def cities(spark):
    # made-up city reference for the test
    return scan_cities(spark.createDataFrame([
        ("CAS", "Casablanca", "P1", "R1", "Z1", "100", "20000", 2),
        ("TNG", "Tanger", "P2", "R2", "Z2", "n/d", "", 3),
        ("FES", "Fès", "P3", "R3", "Z3", "50", "30000", 4),
        ("TAN", "Tan-Tan", "P4", "R4", "Z4", "10", "80000", 5),
    ], "code_ville string, nom_ville_standard string, province string, region_admin string, zone_geo string, "
       "population string, code_postal string, line_no long"))


def order(i, line, qty="2", price="10.00", date="2024-01-05", city="Casablanca", courier="L1", status="livree",
          file="f1.csv"):
    return (i, "C1", "P1", date, "", qty, price, status, city, "carte", courier, file, line, None)


def test_dedup_runs_before_validation(spark):
    raw = spark.createDataFrame([order("A", 2, qty="-1"), order("A", 3, qty="2"), order("B", 4)], ORDER_SCHEMA)
    out = cleaning.clean_orders(scan_orders_feed(raw), city_alias_table(cities(spark))).collect()
    assert [r.id_commande for r in out] == ["B"]


def test_clean_order_rules(spark):
    raw = spark.createDataFrame([
        order("A", 2, courier="", city=" TNG "), order("B", 3, courier=" ", city="fez"),
        order("C", 4, qty="3", price="19.99", city="TAN"), order("D", 5, price="0.125", qty="1", city=""),
        order("E", 6, price="1.015", qty="1", city="beni mellal", status=" KO "), order("F", 7, date="n/a"),
        order("G", 8, price="abc"), order("H", 9, qty="2.5", city=" ", status="RETOURNEE"),
    ], ORDER_SCHEMA)
    out = {r.id_commande: r for r in cleaning.clean_orders(scan_orders_feed(raw),
                                                           city_alias_table(cities(spark))).collect()}
    assert sorted(out) == ["A", "B", "C", "D", "E", "H"]
    assert (out["A"].id_livreur, out["A"].ville_livraison) == ("INCONNU", "Tanger")
    assert (out["B"].id_livreur, out["B"].ville_livraison) == (" ", "Fès")
    assert (out["C"].ville_livraison, out["C"].montant_ligne) == ("Tan-Tan", 59.97)
    assert (out["D"].ville_livraison, out["D"].montant_ligne) == ("Inconnue", 0.12)
    assert (out["E"].ville_livraison, out["E"].montant_ligne, out["E"].statut) == ("Beni Mellal", 1.01, "annulee")
    assert (out["H"].ville_livraison, out["H"].quantite, out["H"].a_retour) == ("", 2.5, 1)
    assert out["A"].date_commande == dt.date(2024, 1, 5)


def test_alias_variants_attach_by_containment(spark):
    aliases = {r.alias: r.nom_ville_standard for r in city_alias_table(cities(spark)).collect()}
    assert aliases["tng"] == "Tanger" and aliases["tan"] == "Tan-Tan" and aliases["casa"] == "Casablanca"
    assert aliases["fes"] == "Fès" and aliases["fès"] == "Fès" and "tnja" not in aliases


def test_harmonize_reports_matches(spark):
    df = spark.createDataFrame([("Tanja",), ("Tnja",), ("",), (" ",), (None,)], "v string")
    out = harmonize_city(df, "v", city_alias_table(cities(spark)), out="ville", matched_col="m").collect()
    assert [(r.ville, r.m) for r in out] == [("Tanger", True), ("Tnja", False), ("Inconnue", False), ("", False),
                                             ("Inconnue", False)]


def customer(i, email, signup, line, birth="1990-08-15", nom=" ali ", prenom="", sexe="H", ville="casa"):
    return (i, nom, prenom, email, sexe, birth, ville, signup, "web", "c.csv", line, None)


def test_customer_dedup_and_cleaning(spark):
    raw = spark.createDataFrame([
        customer("C1", "A@x.ma", "2023-01-01", 2), customer("C2", " a@x.ma", "2024-01-01", 3),
        customer("C3", "", "2024-01-01", 4), customer("C4", "", "2022-01-01", 5), customer("C5", "", "", 6),
        customer("C6", "b@x.ma", "", 7, birth="2026-04-30"), customer("C7", "c@x.ma", "2020-01-01", 8),
        customer("C8", "f@x.ma", "", 9, birth="1906-04-30"),
        customer("C9", "d@x.ma", "x", 10, birth="2026-05-01"), customer("C10", "e@x.ma", "x", 11, birth="1906-04-29"),
    ], CUSTOMER_SCHEMA)
    c = cities(spark)
    out = {r.id_client: r for r in cleaning.clean_customers(scan_customers_feed(raw), city_alias_table(c), c,
                                                            dt.date(2026, 4, 30)).collect()}
    assert sorted(out) == ["C10", "C2", "C3", "C6", "C7", "C8", "C9"]
    assert out["C2"].email == " a@x.ma" and out["C2"].age == 36 and out["C2"].sexe == "M"
    assert (out["C2"].nom, out["C2"].prenom, out["C2"].nom_complet) == ("Ali", "", " Ali")
    assert (out["C2"].ville, out["C2"].region_admin, out["C2"].zone_geo) == ("Casablanca", "R1", "Z1")
    assert out["C6"].age == 0 and out["C9"].age is None and out["C9"].date_naissance is None
    assert out["C10"].date_naissance is None and out["C8"].age == 120


def test_product_entries(spark):
    entries = spark.createDataFrame([
        (1, 0, None, "P1", "n", "  ÉLECTRONIQUE ", "h&m ma", "o'neil", "3m abc", "maroc", None, "2024-01-01", "True"),
        (1, 1, None, "P2", "n", "x", "y", "z", "w", "v", "0", "01/01/2024", "FALSE"),
        (1, 2, None, "P3", "n", "x", "y", "z", "w", "v", "99.99", "", "false"),
        (1, 3, None, "P4", "n", "x", "y", "z", "w", "v", "-15.0", "", None),
        (1, 4, None, "P5", "n", None, "y", "z", "w", "v", "5000", "", "oui"),
    ], "feed_id long, position int, received_at timestamp_ntz, id_produit string, nom string, categorie string, "
       "sous_categorie string, marque string, fournisseur string, origine_pays string, prix_catalogue string, "
       "date_creation string, actif string")
    out = {r.id_produit: r for r in cleaning.clean_product_entries(entries).collect()}
    assert (out["P1"].categorie, out["P1"].sous_categorie, out["P1"].marque, out["P1"].fournisseur) == \
        ("Électronique", "H&M Ma", "O'Neil", "3M Abc")
    assert (out["P1"].prix_catalogue, out["P1"].prix_manquant, out["P1"].tranche_prix, out["P1"].actif) == \
        (0.0, 1, "Non renseigné", True)
    assert (out["P2"].prix_manquant, out["P2"].tranche_prix, out["P2"].actif, out["P2"].date_creation) == \
        (0, "Non renseigné", None, None)
    assert (out["P3"].tranche_prix, out["P3"].actif) == ("< 100 MAD", False)
    assert (out["P4"].tranche_prix, out["P4"].prix_catalogue) == (None, -15.0)
    assert (out["P5"].categorie, out["P5"].tranche_prix) == (None, "> 5000 MAD")
