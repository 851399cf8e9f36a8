"""Learned fraud probability per order, trained on earlier review outcomes.

A gradient-boosted tree model from Spark MLlib, trained on the labelled
orders placed before a cut-off date and applied to every order. Features are
the order's own columns from the enriched fact (flags, amounts, counts, rule
score and a few categorical attributes); the label never enters its own
order's features.
"""

from __future__ import annotations

import datetime as _dt
import sys

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.dedup import keep_earliest
from riskgrid.session import scratch_path

LARGEST = sys.float_info.max
TRAIN_BEFORE = _dt.datetime(2024, 3, 11)

NUMERIC_FEATURES = (
    "risk_score", "gross_amount", "net_amount", "discount_amount", "coupon_discount_pct", "total_qty",
    "gross_amount_check", "item_count", "discount_pct", "coupon_count", "payment_fail_count",
    "device_reuse_count", "pincode_reuse_count", "order_value_zscore", "orders_per_session", "order_hour",
    "high_discount_flag", "multi_coupon_user_flag", "payment_fail_before_success", "high_value_flag",
    "qty_outlier_flag", "new_user_flag", "cod_flag", "late_night_flag", "multi_order_session_flag",
    "account_age_days",
)
CATEGORICAL_FEATURES = ("payment_method", "shipping_city_tier", "channel", "device_type", "user_type",
                        "app_platform", "order_status")


def order_features(fact: DataFrame) -> DataFrame:
    """One row per distinct order with numeric, finite feature columns; infinities become the largest numbers."""
    orders = keep_earliest(fact, "order_id", "ingested_ts")
    age = F.timestamp_diff("HOUR", F.col("signup_ts"), F.col("order_ts")) / 24.0
    out = orders.withColumn("account_age_days", age)
    for c in NUMERIC_FEATURES:
        v = F.col(c).cast("double")
        out = out.withColumn(c, F.when(F.isnan(v) | v.isNull(), F.lit(0.0))
                             .otherwise(F.least(F.greatest(v, F.lit(-LARGEST)), F.lit(LARGEST))))
    for c in CATEGORICAL_FEATURES:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("(none)")))
    return out


def fraud_model_scores(fact: DataFrame, outcomes: DataFrame, train_before: _dt.datetime = TRAIN_BEFORE,
                       seed: int = 7) -> DataFrame:
    """fraud_probability in [0, 1] for every distinct order of the fact.

    The features and the labelled training rows are written to the checkpoint folder once; scoring and
    the many passes of training read them from there.
    """
    spark, path = fact.sparkSession, scratch_path(fact.sparkSession, "fraud-features")
    order_features(fact).select("order_id", "order_ts", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES).write.parquet(path)
    features = spark.read.parquet(path)
    labels = outcomes.select("order_id", F.col("is_fraud").cast("double").alias("label"))
    labelled = features.join(labels, "order_id", "inner").where(F.col("order_ts") < F.lit(train_before))
    training = scratch_path(spark, "fraud-training")
    labelled.write.parquet(training)
    train = spark.read.parquet(training)
    indexed = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    indexer = StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, *indexed],
                                outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1,
                        subsamplingRate=0.8, maxBins=64, seed=seed)
    model = Pipeline(stages=[indexer, assembler, gbt]).fit(train)
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("order_id", F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
                         .alias("fraud_probability"))


def auc(scores: DataFrame, score_col: str, label_col: str = "label") -> float:
    """Area under the ROC curve of ``score_col`` against a 0/1 label (ties count half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC")
    return ev.evaluate(scores.select(F.col(score_col).cast("double").alias(score_col),
                                     F.col(label_col).cast("double").alias(label_col)))
