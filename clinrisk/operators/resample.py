"""Minority oversampling (SMOTE, Chawla et al. 2002) between exact nearest neighbours.

Synthetic rows are x + u (y - x) for a neighbour y, with the neighbour choice
and u drawn from key hashes, so the output is reproducible.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions.clinical import key_uniform
from clinrisk.operators.neighbours import exact_neighbours
from clinrisk.operators.transforms import global_index


def smote(train: DataFrame, label: str, id_col: str = "hadm_id", vec_col: str = "features", k: int = 5,
          ratio: float = 0.5, seed: int = config.SEED) -> DataFrame:
    """Training rows plus synthetic minority rows until the minority is ``ratio`` x the majority.

    Returns (id, synthetic, label, features array). Synthetic rows carry the
    id of the minority row they were grown from.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select(F.col(id_col).cast("long").alias(id_col), F.lit(False).alias("synthetic"),
                        F.col(label).cast("int").alias(label), F.col(vec_col).alias("features"))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    m, big = counts[minority], counts[majority]
    n_new = math.ceil(ratio * big) - m
    if n_new <= 0 or m < 2:
        return base
    minor = train.filter(F.col(label) == minority).select(F.col(id_col).cast("long").alias("id"),
                                                          F.col(vec_col).alias("x"))
    nn = exact_neighbours(minor, "id", "x", k)
    order = global_index(minor.select("id", key_uniform("id", seed).alias("_u")), ["_u", "id"], "_pos")
    per, extra = divmod(n_new, m)
    plan = (order.select("id", (F.lit(per) + F.when(F.col("_pos") < extra, 1).otherwise(0)).alias("_n"))
            .filter(F.col("_n") > 0).join(nn, "id"))
    draws = plan.select("id", "nn_ids", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_j"))
    draw_key = F.concat_ws(":", F.col("id").cast("string"), F.col("_j").cast("string"))
    pick = F.pmod(F.xxhash64(F.lit(seed), draw_key), F.size("nn_ids")) + 1
    draws = draws.select("id", F.element_at("nn_ids", pick.cast("int")).alias("nb"),
                         key_uniform(draw_key, seed).alias("u"))
    xs = minor.withColumnRenamed("id", "xid")
    ys = minor.select(F.col("id").alias("nb"), F.col("x").alias("y"))
    synth = (draws.join(xs, draws["id"] == xs["xid"]).join(ys, "nb")
             .select(F.col("id").alias(id_col), F.lit(True).alias("synthetic"), F.lit(int(minority)).alias(label),
                     F.zip_with("x", "y", lambda a, b: a + F.col("u") * (b - a)).alias("features")))
    return base.unionByName(synth)

