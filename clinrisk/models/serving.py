"""Scoring requests with a saved bundle: align request features to the model's inputs, then score.

Every step is a row-wise projection, so a request scores the same alone or in
any batch, and the same code serves batch jobs and streams.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.functions.clinical import risk_level
from clinrisk.models import bundle as BN
from clinrisk.operators import predictions as P

# Values for model features a request does not carry.
ABSENT_DEFAULTS = {"age": 50.0, "los_days": 5.0, "stay_length": 5.0}


def aligned_frame(b: BN.Bundle, requests: DataFrame, keep=("id",)) -> DataFrame:
    """Valid requests (with a parsed ``req`` column) as the bundle's assembled ``features`` vector."""
    feats = P.request_feature_frame(requests, keep=keep, raw_text=True)
    codes, imputer, assembler = b.model.stages[0], b.model.stages[1], b.model.stages[-2]
    cat_inputs = set(codes.getInputCols())
    cols = set(feats.columns)
    absent_cat = [c for c in cat_inputs if c not in cols]
    absent_num = [f for f in b.features if f not in cat_inputs and f not in cols]
    frame = feats.withColumns({c: F.lit(None).cast("string") for c in absent_cat})
    frame = frame.withColumns({c: F.lit(ABSENT_DEFAULTS.get(c, 0.0)) for c in absent_num})
    frame = codes.transform(frame)
    frame = frame.withColumns({BN.input_column(c): F.lit(0) for c in absent_cat})
    frame = imputer.transform(frame)
    return assembler.transform(frame)


def aligned_requests(b: BN.Bundle, predictions: DataFrame) -> DataFrame:
    """(id, features array) for every valid request, in the bundle's feature order."""
    return aligned_frame(b, P.parsed_requests(predictions)).select(
        "id", vector_to_array("features").alias("features"))


def score_requests(b: BN.Bundle, requests: DataFrame, keep=("id", "patient_id")) -> DataFrame:
    """(keep..., probability, prediction, risk_level, model) for the valid requests of a parsed frame."""
    assembled = aligned_frame(b, requests, keep=keep)
    scored = b.classifier.transform(assembled)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("probability")).select(
        *keep, "probability", (F.col("probability") >= F.lit(b.threshold)).alias("prediction"),
        risk_level("probability").alias("risk_level"), F.lit(b.name).alias("model"))
