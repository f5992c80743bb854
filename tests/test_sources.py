import pytest

from souk.sources.feeds import MissingColumnsError, catalog_entries, catalog_quarantine, scan_orders_feed


def test_missing_required_column_fails_before_reading(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/raw_orders.parquet").drop("statut")
    with pytest.raises(MissingColumnsError):
        scan_orders_feed(raw)


def test_scan_keeps_text_and_blanks(spark):
    # made-up rows for the test
    raw = spark.createDataFrame(
        [("CMD1", None, "P", " 2024-01-01 ", "", "NA", "null", " OK ", "casa", "", " ", "f.csv", 2, None)],
        "id_commande string, id_client string, id_produit string, date_commande string, date_livraison string, "
        "quantite string, prix_unitaire string, statut string, ville_livraison string, mode_paiement string, "
        "id_livreur string, source_file string, line_no long, ingested_at timestamp_ntz")
    r = scan_orders_feed(raw).first()
    assert (r.id_client, r.date_commande, r.quantite, r.prix_unitaire, r.statut, r.id_livreur) == \
        ("", " 2024-01-01 ", "NA", "null", " OK ", " ")


def test_catalog_documents_without_root_key_are_quarantined(spark):
    docs = spark.createDataFrame(
        [(1, "a.json", None, [("P1", "x", None, None, None, None, "1.0", None, None, "true"),
                              ("P2", "y", None, None, None, None, None, None, None, None)]),
         (2, "b.json", None, None), (3, "c.json", None, [])],
        "feed_id long, source_file string, received_at timestamp_ntz, produits array<struct<id_produit:string,"
        "nom:string,categorie:string,sous_categorie:string,marque:string,fournisseur:string,prix_catalogue:string,"
        "origine_pays:string,date_creation:string,actif:string>>")
    assert [(r.feed_id, r.position, r.id_produit) for r in catalog_entries(docs).orderBy("position").collect()] == \
        [(1, 0, "P1"), (1, 1, "P2")]
    assert [r.feed_id for r in catalog_quarantine(docs).collect()] == [2]
