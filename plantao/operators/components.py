"""Connected components of a bipartite name/number graph by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(names: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every (company_id, nome) with the smallest nome of its component.

    ``edges`` links (company_id, nome) to (company_id, matricula).  Each
    round moves the smallest label across both sides of every edge with two
    joins and aggregations, then lets every name take the label of its
    label (pointer jumping), so a chain of n names resolves in about log2(n)
    rounds.  Labels only ever decrease, so rounds repeat until none changes;
    there is no round limit.  Each round's labels are checkpointed to cut the
    lineage.
    """
    key = ["company_id", "nome"]
    labels = names.select(*key, F.col("nome").alias("cluster"))
    while True:
        per_number = (edges.join(labels, key)
                      .groupBy("company_id", "matricula").agg(F.min("cluster").alias("_m")))
        per_name = (edges.join(per_number, ["company_id", "matricula"])
                    .groupBy(*key).agg(F.min("_m").alias("_n")))
        moved = (labels.join(per_name, key, "left")
                 .select(*key, F.col("cluster").alias("_old"),
                         F.least(F.col("cluster"), F.coalesce("_n", F.col("cluster")))
                         .alias("cluster")))
        of_label = moved.select("company_id", F.col("nome").alias("cluster"),
                                F.col("cluster").alias("_jump"))
        nxt = (moved.join(of_label, ["company_id", "cluster"], "left")
               .select(*key, F.least(F.col("cluster"), F.coalesce("_jump", F.col("cluster")))
                       .alias("cluster"), "_old")
               .checkpoint())
        changed = nxt.filter(F.col("cluster") != F.col("_old")).limit(1).count()
        labels = nxt.drop("_old")
        if changed == 0:
            return labels
