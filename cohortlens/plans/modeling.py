"""Shared steps of the scoring reports: a stable holdout split and a fitted classifier.

Splitting by a hash of the row's key (not by a random draw) puts every row on
the same side when a partition is recomputed after a lost executor or when the
report is rerun, so held-out metrics never see training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5


def holdout_split(label: F.Column, *key: str) -> F.Column:
    """``score`` where the label is unknown, else ``holdout`` for one hash bucket in five, else ``train``."""
    holdout = F.pmod(F.xxhash64(*key), F.lit(HOLDOUT_BUCKETS)) == 0
    return (F.when(label.isNull(), F.lit("score"))
            .when(holdout, F.lit("holdout")).otherwise(F.lit("train")))


def score_binary(data: DataFrame, label: str, numeric: Sequence[str],
                 categorical: Sequence[str], probability: str, reg_param: float = 0.01,
                 max_iter: int = 100) -> DataFrame:
    """Fit a logistic regression on ``split = 'train'`` rows and score every row.

    ``label`` is a boolean column, null on rows to score only. Adds
    ``probability`` (of the label being true) and ``holdout_auc``; both are null
    when the training rows lack one of the two outcomes.
    """
    target = F.col(label)
    train = data.where(F.col("split") == "train").withColumn("_label", target.cast("double"))
    classes = train.agg(F.count_if(target).alias("yes"), F.count_if(~target).alias("no")).first()
    if not classes["yes"] or not classes["no"]:
        return data.select("*", F.lit(None).cast("double").alias(probability),
                           F.lit(None).cast("double").alias("holdout_auc"))
    indexed = [f"_{c}_index" for c in categorical]
    encoded = [f"_{c}_vec" for c in categorical]
    stages = []
    if categorical:
        stages += [StringIndexer(inputCols=list(categorical), outputCols=indexed,
                                 handleInvalid="keep"),
                   OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]
    stages += [VectorAssembler(inputCols=list(numeric) + encoded, outputCol="_features"),
               LogisticRegression(featuresCol="_features", labelCol="_label",
                                  regParam=reg_param, maxIter=max_iter,
                                  probabilityCol="_probability", predictionCol="_prediction",
                                  rawPredictionCol="_raw")]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data).withColumn(probability, vector_to_array("_probability")[1])
    holdout = scored.where(F.col("split") == "holdout").withColumn("_label", target.cast("double"))
    counts = holdout.agg(F.count_if(target).alias("yes"), F.count_if(~target).alias("no")).first()
    auc = None
    if counts["yes"] and counts["no"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol="_label",
                                            metricName="areaUnderROC").evaluate(holdout)
    return scored.select(*data.columns, probability,
                         F.lit(auc).cast("double").alias("holdout_auc"))
