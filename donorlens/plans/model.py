"""Donor propensity model: will a registered voter give?

Trains a logistic regression (Spark ML, fitted on the executors) on the
second model table.  Features are those known before anyone gives: age,
registered party, and turnout and ballot choice in each general and primary
election.  Columns derived from giving (dollars, occupation, profession)
reveal the label and are left out.  Rows are split into training and
held-out sets by a hash of the voter key, so a rerun gives the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.session import materialize

HOLDOUT_PERCENT = 20
PARTIES = ["R", "D"]


def model_features(model_input: DataFrame) -> DataFrame:
    """Numeric features per voter key, plus label and split."""
    history = [c for c in model_input.columns if c.startswith(("GENERAL_", "PRIMARY_"))]
    cols = [F.coalesce(F.col("voter_age").cast("double"), F.lit(0.0)).alias("f_age"),
            F.col("voter_age").isNull().cast("double").alias("f_age_missing"),
            F.coalesce(F.col("voter_party_affiliation"), F.lit("NONE")).alias("party")]
    cols += [F.col(c).isNotNull().cast("double").alias(f"f_{c}") for c in history]
    cols += [(F.col(c) == p).cast("double").alias(f"f_{c}_{p}")
             for c in history if c.startswith("PRIMARY_") for p in PARTIES]
    bucket = F.pmod(F.xxhash64("donor_id"), F.lit(100))
    return model_input.select(
        "donor_id", *cols, F.col("donor_status").cast("double").alias("label"),
        F.when(bucket < HOLDOUT_PERCENT, "holdout").otherwise("train").alias("split")
    ).fillna(0.0)


def donor_propensity_model(model_input: DataFrame, reg_param: float = 0.01):
    """Fit on the training split and score every voter key.

    Returns (scores, holdout_auc): scores has donor_id, score (probability of
    being a donor), label (NULL where the donor label is undefined) and split.
    """
    feats = materialize(model_features(model_input), "features")
    numeric = [c for c in feats.columns if c.startswith("f_")]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="party", outputCol="party_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["party_idx"], outputCols=["party_vec"]),
        VectorAssembler(inputCols=numeric + ["party_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50),
    ])
    train = feats.where((F.col("split") == "train") & F.col("label").isNotNull())
    fitted = pipeline.fit(train)
    scored = fitted.transform(feats).withColumn("score", vector_to_array("probability")[1])
    holdout = scored.where((F.col("split") == "holdout") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(holdout)
    out = scored.select("donor_id", "score", F.col("label").cast("int").alias("label"), "split")
    return out, auc
