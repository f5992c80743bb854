"""Business rules of the marketplace feeds: vocabularies, formats, bands and sentinels.

Every value here is a cleaning rule; changing one changes results.
"""

from __future__ import annotations

import datetime as _dt

# Reference date for ages and for the start of validity of the first customer load.
DEFAULT_AS_OF = _dt.date(2026, 4, 30)

# Calendar span of the date dimension, both ends included.
CALENDAR_START = _dt.date(2019, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)

# Start of validity of version 1 of each customer in the type-2 history.
HISTORY_START = _dt.date(2019, 1, 1)

# Order and delivery date formats, tried in this order; the first that matches the
# whole text wins. Each Spark pattern has a guard fixing how many digits each field
# may have (month and day one or two, year exactly four).
ORDER_DATE_FORMATS: list[tuple[str, str]] = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^[A-Za-z]{3} \d{1,2} \d{4}$", "MMM d yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
]

# Strict ISO date used for signup, birth and catalogue creation dates.
ISO_DATE_FORMAT: tuple[str, str] = (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")

# Order status vocabulary: lower-cased, stripped raw text -> standard code.
STATUS_CODES: dict[str, str] = {
    "livree": "livree", "ok": "livree", "done": "livree", "oui": "livree", "1": "livree", "validated": "livree",
    "annulee": "annulee", "ko": "annulee",
    "en_cours": "en_cours", "retournee": "retournee", "en_preparation": "en_preparation", "expedie": "expedie",
}
UNKNOWN_STATUS = "inconnu"
RETURNED_STATUS = "retournee"

# Gender vocabulary: lower-cased, stripped raw text -> M or F.
GENDER_CODES: dict[str, str] = {
    "h": "M", "m": "M", "1": "M", "homme": "M", "male": "M",
    "f": "F", "0": "F", "2": "F", "femme": "F", "female": "F", "fe": "F",
}
UNKNOWN_GENDER = "Inconnu"

# Known city spelling variants: a variant becomes an alias of every city whose
# lower-case standard name contains the base.
CITY_VARIANTS: dict[str, list[str]] = {
    "casablanca": ["casa", "casbla"],
    "tanger": ["tng", "tanja", "tnger"],
    "fès": ["fes", "fez", "fès"],
    "meknès": ["meknes"],
    "kénitra": ["kenitra"],
    "salé": ["sale"],
    "tétouan": ["tetouan"],
}

# Price bands of the catalogue, left-closed, in MAD; 0 means the price is unknown.
PRICE_BAND_UNKNOWN = "Non renseigné"
PRICE_BANDS: list[tuple[float, float | None, str]] = [
    (0.0, 100.0, "< 100 MAD"),
    (100.0, 500.0, "100-500 MAD"),
    (500.0, 1000.0, "500-1000 MAD"),
    (1000.0, 5000.0, "1000-5000 MAD"),
    (5000.0, None, "> 5000 MAD"),
]

# Ramadan periods, inclusive.
RAMADAN_PERIODS: list[tuple[_dt.date, _dt.date]] = [
    (_dt.date(2023, 3, 22), _dt.date(2023, 4, 20)),
    (_dt.date(2024, 3, 11), _dt.date(2024, 4, 9)),
    (_dt.date(2025, 3, 1), _dt.date(2025, 3, 29)),
]

# Sentinels for missing or unmatched values.
UNKNOWN_COURIER = "INCONNU"
UNKNOWN_CITY = "Inconnue"
UNKNOWN_REGION = "Autre Maroc"
UNKNOWN_ZONE = "Inconnue"
UNKNOWN_NAME = "Inconnu"
UNKNOWN_REGION_KEY = -1
DEFAULT_SEGMENT = "Standard"

# Upper bound (exclusive) of a decimal(10,2) column.
DECIMAL_10_2_LIMIT = 10.0 ** 8

# Character limits of the warehouse text columns.
COLUMN_LENGTH_LIMITS: dict[str, int] = {
    "id_commande": 20, "id_client": 20, "id_produit": 20, "code_ville": 20, "id_livreur": 20,
    "sexe": 10,
    "tranche_prix": 30,
    "nom_mois": 20, "nom_jour": 20,
    "zone_geo": 50, "segment": 50, "canal_acquisition": 50, "statut_commande": 50, "mode_paiement": 50,
    "nom_ville_standard": 100, "nom": 100, "prenom": 100, "ville": 100, "ville_livraison": 100,
    "categorie": 100, "sous_categorie": 100, "marque": 100, "origine_pays": 100,
    "province": 150, "region_admin": 150, "fournisseur": 150,
    "nom_complet": 200, "email": 200,
    "nom_produit": 300,
}

# Warehouse table and view names.
STAR_TABLES = ["dim_temps", "dim_region", "dim_client", "dim_produit", "fact_commandes"]
KPI_VIEWS = ["mv_ventes_region", "mv_perf_categorie", "mv_perf_mensuelle"]
