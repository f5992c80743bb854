-- @base
SELECT f.id_commande, f.id_client, f.id_produit, d.date_complete, d.annee, d.mois, d.est_ramadan,
       r.nom_ville_standard, r.region_admin, r.zone_geo, p.categorie, p.sous_categorie, p.marque, p.tranche_prix,
       f.quantite, f.montant_ligne, f.statut_commande, f.a_retour
FROM fact_rows f JOIN dim_date d USING (id_temps) JOIN dim_region r USING (id_region) JOIN dim_product p USING (id_produit)
