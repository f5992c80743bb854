SELECT lower(@strip(coalesce(email, ''))) AS email_key, id_client, nom, prenom, email, sexe, date_naissance, ville,
       date_inscription, canal_acquisition, source_file, line_no
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY lower(@strip(coalesce(email, '')))
                           ORDER BY @isodate(date_inscription) DESC NULLS LAST, source_file, line_no) = 1
