"""Copies of the star tables for analysts, without personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.pseudonyms import pseudonym, secret_pads
from souk.rules import UNKNOWN_COURIER
from souk.sinks import Warehouse

PERSONAL = ["nom", "prenom", "nom_complet", "email", "ville", "ville_livraison"]  # cities may hold a pasted address


def export_pseudonymized(wh: Warehouse, fact: DataFrame, customers: DataFrame, secret: str) -> DataFrame:
    """Write fact_commandes and dim_client to `wh` with pseudonyms in the place of customer
    and courier ids, and without names and addresses. Returns the written order lines.

    Equal ids have equal pseudonyms in both tables and in every export with the same secret;
    without the secret nobody can compute them. A missing id stays null, and the code for an
    unknown courier stays as it is.
    """
    pads = secret_pads(fact.sparkSession, secret)
    courier = F.when(F.col("id_livreur") == UNKNOWN_COURIER, F.col("id_livreur")).otherwise(pseudonym(F.col("id_livreur"), pads))
    replaced = {"id_client": pseudonym(F.col("id_client"), pads).alias("client_pseudo"), "id_livreur": courier.alias("livreur_pseudo")}
    for name, df in (("dim_client", customers), ("fact_commandes", fact)):
        wh.replace(name, df.select(*[replaced.get(c, F.col(c)) for c in df.columns if c not in PERSONAL]))
    return wh.read("fact_commandes")
