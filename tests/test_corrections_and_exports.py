"""In-place status refresh, pseudonymized exports and the demand forecast."""

import hashlib
import hmac

from pyspark.sql import functions as F

from souk.functions.pseudonyms import pseudonym, secret_pads
from souk.jobs import estimates, loads
from souk.plans.build import StarBuilder


def test_pseudonyms_equal_hmac_and_hide_the_secret(spark, capfd):
    # Made-up secrets, one longer than a hash block.
    for secret in ("not a real secret é", "long" * 40):
        ids = ["CLI1", "CLI2", "é", "", None]
        df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pseudonym(F.col("id"), secret_pads(spark, secret)).alias("p"))
        expected = {i: hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() if i else None for i in ids}
        assert dict(map(tuple, df.collect())) == expected
        df.explain("extended")
        df.explain("codegen")
        shown = capfd.readouterr().out
        inner = bytes(b ^ 0x36 for b in secret.encode()[:8])
        assert "Subquery" in shown and secret[:8] not in shown and inner.hex() not in shown.lower() and inner.decode("latin1") not in shown


def test_exported_orders_match_the_fact_table(spark, small_tables):
    b = StarBuilder(spark, small_tables)
    exported = loads.pseudonymized_export(spark, small_tables, "made-up secret")
    assert exported.exceptAll(loads.pseudonymized_export(spark, small_tables, "made-up secret")).isEmpty()
    assert not {"id_client", "id_livreur", "ville_livraison"} & set(exported.columns)

    def counts(df, column):
        return sorted(df.groupBy(column).agg(F.count("*").alias("n"), F.sum("montant_ligne").alias("s")).select("n", "s").collect())
    assert counts(exported, "client_pseudo") == counts(b.fact_rows, "id_client")
    assert counts(exported, "livreur_pseudo") == counts(b.fact_rows, "id_livreur")


def test_demand_forecast(spark, data_root):
    rows = estimates.customer_demand_forecast(spark, f"{data_root}/sf0.01").collect()
    assert len({r.id_client for r in rows}) == len(rows) and all(0 <= r.prevision < float("inf") for r in rows)
    assert sum(abs(r.prevision - r.reel) for r in rows) <= 0.6 * sum(r.reel for r in rows)
