"""The learned fraud score, measured on reviewed orders it was not trained on."""

import os

from pyspark.sql import functions as F

from riskgrid.plans.context import RiskData
from riskgrid.plans.fraud_model import TRAIN_BEFORE, auc, fraud_model_scores


def test_learned_score_beats_rule_score_on_later_orders(spark, data_root):
    d = RiskData.from_folder(spark, os.path.join(data_root, "sf0.01"))
    fact = d.fact.persist()
    scores = fraud_model_scores(fact, d.raw["fraud_outcomes"])
    later = (fact.where(F.col("order_ts") >= F.lit(TRAIN_BEFORE))
             .groupBy("order_id").agg(F.max("risk_score").alias("risk_score"))
             .join(d.raw["fraud_outcomes"].select("order_id", F.col("is_fraud").alias("label")), "order_id")
             .join(scores, "order_id"))
    assert later.count() > 50
    assert scores.count() == fact.select("order_id").distinct().count()
    model_auc = auc(later, "fraud_probability")
    rule_auc = auc(later, "risk_score")
    fact.unpersist()
    assert model_auc > rule_auc
    assert model_auc > 0.6
