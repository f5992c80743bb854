"""Publication of order batches that meet the fact table's constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.keys import assign_unique_keys
from souk.plans.quality import row_checks
from souk.plans.star import FACT_COLUMNS, to_money
from souk.sinks import Warehouse

log = logging.getLogger(__name__)

REPORT = "rapport_publication"


def publish_batches(wh: Warehouse, lines: DataFrame, batch: str = "source_file") -> DataFrame:
    """Publish the batches without faulty lines in fact_commandes, and refuse the others whole.

    `lines` are staged order lines (amounts still as doubles) with the name of their batch.
    The published table keeps that name, so batches that it holds are skipped when offered
    again. Readers see all accepted batches of a call at once, and refused lines never.

    Returns one row per offered batch, in the order of their names: nb_lignes, lignes_fautives,
    publie, the broken constraints, and lignes_visibles, the table's lines up to and with this
    batch. The report of the last call is stored as rapport_publication. It is written before
    the lines, so that a run that stopped in between reports the same when repeated.
    """
    held, visible, top = wh.current("fact_commandes"), 0, 0
    if held:
        published = wh.read("fact_commandes")
        visible, top = held.row_count, published.agg(F.coalesce(F.max("id_fait"), F.lit(0))).first()[0]
        lines = lines.join(published.select(batch).distinct(), batch, "left_anti")
    wh.replace("_offered_lines", lines)
    offered = wh.read("_offered_lines")
    checks = {f"{kind} {column}": F.coalesce(broken, F.lit(False)) for kind, column, broken in row_checks("fact_commandes", offered)}
    measured = offered.groupBy(batch).agg(
        F.count(F.lit(1)).alias("nb_lignes"), F.count_if(F.greatest(*checks.values())).alias("lignes_fautives"),
        F.array_compact(F.array(*[F.when(F.max(broken), F.lit(name)) for name, broken in checks.items()])).alias("contraintes"))
    judged = measured.withColumn("publie", F.col("lignes_fautives") == 0)
    shown = F.sum(F.when(F.col("publie"), F.col("nb_lignes")).otherwise(0)).over(Window.orderBy(batch))  # one row a batch
    wh.replace(REPORT, judged.withColumn("lignes_visibles", shown + visible))
    report = wh.read(REPORT)
    accepted = offered.join(report.where("publie").select(batch), batch, "left_semi")
    typed = accepted.withColumns({c: to_money(F.col(c)) for c in ("prix_unitaire", "montant_ligne")})
    wh.append("fact_commandes", assign_unique_keys(typed, "id_fait", top, order_cols=["id_commande"]).select(*FACT_COLUMNS, batch))
    log.info("refused %d batches", report.where("NOT publie").count())
    return report
