"""Jobs without reference SQL, checked against plain-Python versions on the small tables."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from souk.jobs import estimates, history, marts, star

UNKNOWN_CITY = "Inconnue"


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rfm_quintiles(spark, data_root, folder):
    small_tables = f"{data_root}/{folder}"
    summary = marts.customer_order_summary(spark, small_tables).collect()
    got = {r.id_client: (r.recence_jours, r.r_score, r.f_score, r.m_score, r.rfm)
           for r in marts.rfm_scores(spark, small_tables).collect()}
    as_of = dt.date(2026, 4, 30)
    n = len(summary)
    q, rem = divmod(n, 5)

    def groups(order):
        out, start = {}, 0
        for g in range(5):
            size = q + (1 if g < rem else 0)
            for r in order[start:start + size]:
                out[r.id_client] = g + 1
            start += size
        return out
    rec = groups(sorted(summary, key=lambda r: (-(as_of - r.last_order).days, r.id_client)))
    freq = groups(sorted(summary, key=lambda r: (r.nb_commandes, r.id_client)))
    mon = groups(sorted(summary, key=lambda r: (r.chiffre_affaires, r.id_client)))
    for r in summary:
        c = r.id_client
        assert got[c] == ((as_of - r.last_order).days, rec[c], freq[c], mon[c], rec[c] * 100 + freq[c] * 10 + mon[c])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters(spark, data_root, folder):
    small_tables = f"{data_root}/{folder}"
    rows = table(small_tables, "raw_customers")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    first_by_key = {}
    for r in rows:
        cid = r["id_client"]
        find(cid)
        keys = []
        email = (r["email"] or "").strip().lower()
        if email:
            keys.append(("e", email))
        nom, prenom = (r["nom"] or "").strip().lower(), (r["prenom"] or "").strip().lower()
        birth = r["date_naissance"] or ""
        try:
            ok = len(birth) == 10 and birth[4] == "-" and birth[7] == "-" and dt.date.fromisoformat(birth)
        except ValueError:
            ok = False
        if nom and prenom and ok:
            keys.append(("p", nom, prenom, birth))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], cid)
            else:
                first_by_key[k] = cid
    sizes = defaultdict(int)
    for cid in list(parent):
        sizes[find(cid)] += 1
    got = {r.id_client: (r.cluster_id, r.cluster_size) for r in estimates.customer_identity_clusters(
        spark, small_tables).collect()}
    assert got == {cid: (find(cid), sizes[find(cid)]) for cid in parent}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_price_changes(spark, data_root, folder):
    small_tables = f"{data_root}/{folder}"
    entries = star.clean_products(spark, small_tables).collect()
    by_product = defaultdict(list)
    for e in entries:
        if e.id_produit is not None:
            by_product[e.id_produit].append(e)
    expected = set()
    for pid, es in by_product.items():
        es.sort(key=lambda e: (e.received_at, e.feed_id, e.position))
        for prev, cur in zip(es, es[1:]):
            if prev.prix_catalogue != cur.prix_catalogue:
                expected.add((pid, cur.feed_id, cur.position, prev.prix_catalogue, cur.prix_catalogue))
    got = {(r.id_produit, r.feed_id, r.position, r.old_price, r.new_price)
           for r in history.product_price_changes(spark, small_tables).collect()}
    assert got == expected


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_city_fuzzy_match(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    cities = sorted({r["nom_ville_standard"] for r in table(d, "ref_cities")})
    got = {r.ville: (r.suggestion, r.distance) for r in estimates.city_fuzzy_match(spark, d).collect()}
    for v, (sugg, dist) in got.items():
        best = min((lev(v.lower(), c.lower()), c) for c in cities)
        assert (sugg, dist) == ((best[1], best[0]) if best[0] <= 2 else (None, None)), v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_attached_to_facts_and_moves(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    hist = history.scd2_customer_history(spark, d).collect()
    by_id = defaultdict(list)
    for h in hist:
        by_id[h.id_client].append(h)
    got = {r.id_commande: (r.version, r.ville_client, r.segment)
           for r in history.fact_with_customer_version(spark, d).collect()}
    facts = star.fact_orders(spark, d).select("id_commande", "id_client", "id_temps").collect()
    assert len(got) == len(facts)
    for f in facts:
        day = dt.date(f.id_temps // 10000, f.id_temps // 100 % 100, f.id_temps % 100)
        match = [h for h in by_id.get(f.id_client, [])
                 if h.date_debut_validite <= day and (h.date_fin_validite is None or day < h.date_fin_validite)]
        assert len(match) <= 1
        assert got[f.id_commande] == ((match[0].version, match[0].ville, match[0].segment) if match
                                      else (None, None, None))
    moves = defaultdict(set)
    for cid, hs in by_id.items():
        hs.sort(key=lambda h: h.version)
        for prev, cur in zip(hs, hs[1:]):
            if prev.region_admin != cur.region_admin:
                moves[(cur.date_debut_validite.replace(day=1), prev.region_admin, cur.region_admin)].add(cid)
    got_moves = {(r.mois, r.region_depart, r.region_arrivee): r.nb_clients
                 for r in history.customer_region_moves(spark, d).collect()}
    assert got_moves == {k: len(v) for k, v in moves.items()}
