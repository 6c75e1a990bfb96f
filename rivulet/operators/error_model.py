"""Predict server errors (status 500 to 599) of well-formed requests from method, path, referer and hour.

Features are hashed (``FeatureHasher`` for method, referer and hour,
``HashingTF`` for path segments), so no vocabulary is gathered on the driver
and the feature space does not grow with the data.  The model is a logistic
regression trained with Spark ML's distributed optimiser; errors are
up-weighted by the inverse class share so a rare error class still counts.
Requests are split into training and held-out sets by a hash of the event,
which keeps the split the same however the data is partitioned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.logs import with_log_time

HASH_FEATURES = 1 << 16


def request_features(records: DataFrame) -> DataFrame:
    """Model inputs from :func:`rivulet.operators.logs.access_log_records` rows with ``tokens``.

    ``method`` is the 6th token without its opening quote, ``path`` the 7th,
    ``hour`` the UTC hour of the log time (the arrival time when the log time
    does not parse), and ``is_error`` whether the status is 500 to 599.
    """
    timed = with_log_time(records)
    when = F.coalesce(F.col("log_time"), F.col("received_at"))
    hour = (F.floor(F.unix_micros(when) / F.lit(3_600_000_000)) % 24).cast("int")
    path = F.coalesce(F.get(F.col("tokens"), 6), F.lit(""))
    return timed.select(
        "feed",
        "received_at",
        "referer",
        "responseCode",
        F.regexp_replace(F.coalesce(F.get(F.col("tokens"), 5), F.lit("")), '^"', "").alias("method"),
        path.alias("path"),
        hour.alias("hour"),
        F.split(F.lower(path), "[/?&=.]+").alias("path_terms"),
        F.col("responseCode").between(500, 599).cast("double").alias("is_error"),
        F.xxhash64("feed", "received_at", "referer", "path").alias("_h"),
    )


def split_column(holdout_share: float = 0.2):
    """'train' or 'holdout', from the event hash."""
    buckets = 1000
    return F.when(F.pmod(F.col("_h"), F.lit(buckets)) < int(holdout_share * buckets), "holdout").otherwise("train")


def pipeline(reg: float = 0.01, iterations: int = 30) -> Pipeline:
    cats = FeatureHasher(
        inputCols=["method", "referer", "hour"], categoricalCols=["hour"], outputCol="cat_vec", numFeatures=HASH_FEATURES
    )
    paths = HashingTF(inputCol="path_terms", outputCol="path_vec", numFeatures=HASH_FEATURES)
    assembled = VectorAssembler(inputCols=["cat_vec", "path_vec"], outputCol="features")
    lr = LogisticRegression(labelCol="is_error", weightCol="weight", regParam=reg, maxIter=iterations, featuresCol="features")
    return Pipeline(stages=[cats, paths, assembled, lr])


def fit(features: DataFrame, reg: float = 0.01, iterations: int = 30) -> PipelineModel:
    """Fit on the rows of the training split; errors weighted by the inverse of their share."""
    train = features.where(split_column() == "train")
    share = train.agg(F.avg("is_error").alias("p")).first()["p"] or 0.0
    pos_w = 0.5 / share if share > 0 else 1.0
    neg_w = 0.5 / (1.0 - share) if share < 1 else 1.0
    weighted = train.withColumn("weight", F.when(F.col("is_error") > 0, pos_w).otherwise(neg_w))
    return pipeline(reg, iterations).fit(weighted)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every request with its error probability, the 0.5-threshold prediction, and its split."""
    scored = model.transform(features.withColumn("weight", F.lit(1.0)))
    return scored.select(
        "feed",
        "received_at",
        "referer",
        "method",
        "path",
        "hour",
        "responseCode",
        F.col("is_error").cast("boolean").alias("is_error"),
        vector_to_array("probability")[1].alias("error_probability"),
        (F.col("prediction") > 0).alias("predicted_error"),
        split_column().alias("split"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out split."""
    held = scored.where(F.col("split") == "holdout").select(
        F.col("is_error").cast("double").alias("label"), F.col("error_probability").alias("raw")
    )
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw").evaluate(held)
