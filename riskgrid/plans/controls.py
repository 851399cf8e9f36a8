"""Fraud-control measurements: hold thresholds, cohorts, coupon caps and experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.functions.columns import week_start

HOLD_THRESHOLDS = (60, 65, 70, 75, 80)
# Pass criteria of the hold experiment: loss covered and false-positive rate.
MIN_LOSS_COVERED = 50_000.0
MAX_FPR = 0.05

# Observation window of each experiment, in days from assignment.
EXPERIMENT_DAYS = {"hold_high_risk": 30, "cod_otp": 21, "coupon_cap": 14}
# Relative change of the primary metric that counts as success.
EXPERIMENT_TARGETS = {"cod_otp": -0.2, "coupon_cap": -0.3}
COD_OTP_MIN_GROSS = 2000.0
WEEKLY_COUPON_CAP = 2


def hold_threshold_sweep(fact: DataFrame, outcomes: DataFrame,
                         thresholds: Sequence[int] = HOLD_THRESHOLDS) -> DataFrame:
    """Held orders, tp / fp / tn, loss covered, precision and FPR per threshold.

    Orders are first reduced to one row per distinct score (scores are few),
    then each score row is expanded over the thresholds; no join of orders with
    thresholds is needed.
    """
    orders = fact.select("order_id", "risk_score", "gross_amount").distinct()
    labelled = orders.join(outcomes.select("order_id", "is_fraud"), "order_id", "left")
    fraud, clear = F.col("is_fraud") == 1, F.col("is_fraud") == 0
    per_score = labelled.groupBy("risk_score").agg(
        F.count("*").alias("n"),
        F.count(F.when(fraud, 1)).alias("frauds"),
        F.count(F.when(clear, 1)).alias("clears"),
        F.coalesce(F.sum(F.when(fraud, F.col("gross_amount"))), F.lit(0.0)).alias("fraud_gross"))
    t = F.col("threshold")
    held = F.col("risk_score") >= t
    swept = (per_score.select("*", F.explode(F.array(*[F.lit(int(x)) for x in thresholds])).alias("threshold"))
             .groupBy("threshold")
             .agg(F.sum(F.when(held, F.col("n")).otherwise(0)).cast("bigint").alias("held"),
                  F.sum(F.when(held, F.col("frauds")).otherwise(0)).cast("bigint").alias("tp"),
                  F.sum(F.when(held, F.col("clears")).otherwise(0)).cast("bigint").alias("fp"),
                  F.sum(F.when(~held, F.col("clears")).otherwise(0)).cast("bigint").alias("tn"),
                  F.sum(F.when(held, F.col("fraud_gross")).otherwise(0.0)).alias("loss_covered")))
    every = fact.sparkSession.createDataFrame([(int(x),) for x in thresholds], "threshold int")
    swept = every.join(swept, "threshold", "left").fillna(0)  # an empty fact has its rows too
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    fpr = F.try_divide(F.col("fp"), F.col("fp") + F.col("tn")).cast("double")
    return (swept.withColumn("precision", precision).withColumn("fpr", fpr)
            .withColumn("passes", F.when((F.col("loss_covered") >= MIN_LOSS_COVERED) & (F.col("fpr") < MAX_FPR), 1)
                        .otherwise(0).cast("int"))
            .select(F.col("threshold").cast("int"), "held", "tp", "fp", "tn", "loss_covered", "precision", "fpr",
                    "passes"))


def band_fraud_rates(fact: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Confirmed fraud rate per band among labelled orders (the no-band rows too)."""
    return (fact.select("order_id", "risk_band").distinct()
            .join(outcomes.select("order_id", "is_fraud"), "order_id", "inner")
            .groupBy("risk_band")
            .agg(F.count("*").alias("labelled"), F.count(F.when(F.col("is_fraud") == 1, 1)).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("labelled")))


def cod_otp_cohort(orders: DataFrame, rto: DataFrame, min_gross: float = COD_OTP_MIN_GROSS) -> DataFrame:
    """RTO rate of COD orders above ``min_gross`` against the other COD orders."""
    cod = (orders.where(F.col("payment_method") == "COD").select("order_id", "gross_amount")
           .join(rto.withColumn("_rto", F.lit(1)), "order_id", "left"))
    above = F.col("gross_amount") > min_gross
    is_rto = F.col("_rto").isNotNull()
    counts = cod.agg(F.count(F.when(above, 1)).alias("a_orders"), F.count(F.when(above & is_rto, 1)).alias("a_rto"),
                     F.count(F.when(~F.coalesce(above, F.lit(False)), 1)).alias("o_orders"),
                     F.count(F.when(~F.coalesce(above, F.lit(False)) & is_rto, 1)).alias("o_rto"))
    out = counts.selectExpr("stack(2, 'above_2000', a_orders, a_rto, 'other_cod', o_orders, o_rto) "
                            "as (cohort, orders, rto)")
    return out.withColumn("rto_rate", F.try_divide(F.col("rto"), F.col("orders")).cast("double"))


def coupon_cap_violations(orders: DataFrame, cap: int = WEEKLY_COUPON_CAP) -> DataFrame:
    """Coupon redemptions numbered above ``cap`` within each user-week.

    Redemptions are numbered by (order_ts, order_id), null times last. To keep
    a very busy user-week from landing in one task, the week is split into
    one-second slices: each slice is numbered on its own and offset by the
    redemptions of the earlier slices, which gives the same numbering. The
    offsets window sees one row per slice, so at most 604,800 rows per
    user-week however many orders it holds, and each numbering window holds
    one user's redemptions within one second.
    """
    r = (orders.where(F.col("coupon_id") != "NO_COUPON")
         .select("order_id", "user_id", "order_ts", week_start(F.col("order_ts")).alias("week_start"))
         .withColumn("_slice", F.date_trunc("second", "order_ts")))
    per_slice = r.groupBy("user_id", "week_start", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("user_id", "week_start").orderBy(F.asc_nulls_last("_slice")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("user_id", "week_start", "_slice").orderBy(F.asc_nulls_last("order_ts"), "order_id")
    o = offsets.select(F.col("user_id").alias("_u"), F.col("week_start").alias("_w"), F.col("_slice").alias("_s"),
                       "_offset")
    k = r.withColumn("_k", F.row_number().over(within))
    same = (k["user_id"].eqNullSafe(o["_u"]) & k["week_start"].eqNullSafe(o["_w"]) & k["_slice"].eqNullSafe(o["_s"]))
    numbered = k.join(o, same, "inner").withColumn("redemption_no", (F.col("_k") + F.col("_offset")).cast("int"))
    return numbered.where(F.col("redemption_no") > cap).select("order_id", "user_id", "week_start", "redemption_no")


def assignments(arms: DataFrame) -> DataFrame:
    """Earliest assignment per (user, experiment); same-time ties go to control."""
    best = F.min(F.struct(F.col("assigned_ts"), F.when(F.col("arm") == "control", 0).otherwise(1), F.col("arm")))
    return (arms.where(F.col("user_id").isNotNull() & F.col("experiment").isNotNull())
            .groupBy("user_id", "experiment").agg(best.alias("_a"))
            .select("user_id", "experiment", F.col("_a.assigned_ts").alias("assigned_ts"), F.col("_a.arm").alias("arm")))


def experiment_readout(arms: DataFrame, orders: DataFrame, rto: DataFrame, outcomes: DataFrame,
                       days: dict[str, int] = EXPERIMENT_DAYS) -> DataFrame:
    """Per experiment and arm: users, window orders, primary metric, relative change, success."""
    assigned = assignments(arms).where(F.col("experiment").isin(*days))
    window_days = F.create_map(*[x for e, d in days.items() for x in (F.lit(e), F.lit(d))])
    win = (assigned.withColumn("_days", window_days[F.col("experiment")])
           .join(orders.select("order_id", "user_id", "order_ts", "gross_amount", "payment_method", "coupon_id"),
                 "user_id", "inner")
           .where((F.col("order_ts") >= F.col("assigned_ts"))
                  & (F.col("order_ts") < F.col("assigned_ts") + F.make_dt_interval(F.col("_days"))))
           .join(outcomes.select("order_id", "is_fraud"), "order_id", "left")
           .join(rto.withColumn("_rto", F.lit(1)), "order_id", "left"))
    cod_big = (F.col("payment_method") == "COD") & (F.col("gross_amount") > COD_OTP_MIN_GROSS)
    per_arm = win.groupBy("experiment", "arm").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("gross_amount"))), F.lit(0.0)).alias("_fraud_gross"),
        F.try_divide(F.count(F.when(cod_big & F.col("_rto").isNotNull(), 1)), F.count(F.when(cod_big, 1)))
        .cast("double").alias("_cod_rto_share"))
    weekly = (win.where(F.col("coupon_id") != "NO_COUPON")
              .groupBy("experiment", "arm", "user_id", week_start(F.col("order_ts")).alias("w"))
              .agg(F.count("*").alias("_n"))
              .groupBy("experiment", "arm", "user_id").agg(F.max("_n").alias("_max_week")))
    buyers = (win.select("experiment", "arm", "user_id").distinct()
              .join(weekly, ["experiment", "arm", "user_id"], "left")
              .groupBy("experiment", "arm")
              .agg((F.count(F.when(F.col("_max_week") > WEEKLY_COUPON_CAP, 1)) / F.count("*")).alias("_cap_share")))
    users = assigned.groupBy("experiment", "arm").agg(F.count("*").alias("users"))
    df = (users.join(per_arm, ["experiment", "arm"], "left").join(buyers, ["experiment", "arm"], "left")
          .withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")))
    metric = (F.when(F.col("experiment") == "hold_high_risk", F.coalesce(F.col("_fraud_gross"), F.lit(0.0)))
              .when(F.col("experiment") == "cod_otp", F.col("_cod_rto_share"))
              .otherwise(F.col("_cap_share")))
    df = df.withColumn("metric", metric.cast("double"))
    control = F.max(F.when(F.col("arm") == "control", F.col("metric"))).over(Window.partitionBy("experiment"))
    rel = F.when((F.col("arm") == "treatment") & (control != 0), F.col("metric") / control - 1)
    df = df.withColumn("relative_change", rel.cast("double"))
    target = F.create_map(*[x for e, v in EXPERIMENT_TARGETS.items() for x in (F.lit(e), F.lit(v))])[F.col("experiment")]
    success = (F.when(F.col("experiment") == "hold_high_risk", F.lit(None))
               .when((F.col("arm") == "treatment") & (F.col("relative_change") <= target), F.lit(1))
               .otherwise(F.lit(0)))
    return df.select("experiment", "arm", "users", "orders", "metric", "relative_change",
                     success.cast("int").alias("success"))


def conversion_guardrail(arms: DataFrame, sessions: DataFrame, orders: DataFrame,
                         experiment: str = "hold_high_risk", max_drop: float = 0.02) -> DataFrame:
    """Daily session conversion of treatment against control, with an alert flag."""
    assigned = assignments(arms).where(F.col("experiment") == experiment).select("user_id", "arm", "assigned_ts")
    converted = orders.where(F.col("session_id").isNotNull()).select("session_id").distinct() \
        .withColumn("_conv", F.lit(1))
    s = (sessions.select("session_id", "user_id", "session_ts")
         .join(assigned, "user_id", "inner")
         .where(F.col("session_ts") >= F.col("assigned_ts"))
         .join(converted, "session_id", "left"))
    ctl, trt = F.col("arm") == "control", F.col("arm") == "treatment"
    conv = F.col("_conv").isNotNull()
    daily = (s.groupBy(F.to_date("session_ts").alias("day"))
             .agg(F.count(F.when(ctl, 1)).alias("control_sessions"),
                  F.count(F.when(trt, 1)).alias("treatment_sessions"),
                  F.count(F.when(ctl & conv, 1)).alias("_cc"), F.count(F.when(trt & conv, 1)).alias("_tc"))
             .where((F.col("control_sessions") > 0) & (F.col("treatment_sessions") > 0)))
    return (daily.withColumn("control_rate", F.col("_cc") / F.col("control_sessions"))
            .withColumn("treatment_rate", F.col("_tc") / F.col("treatment_sessions"))
            .withColumn("relative_change", F.when(F.col("control_rate") != 0,
                                                  F.col("treatment_rate") / F.col("control_rate") - 1))
            .withColumn("alert", F.when(F.col("relative_change") < -max_drop, 1).otherwise(0).cast("int"))
            .select("day", "control_sessions", "treatment_sessions", "control_rate", "treatment_rate",
                    "relative_change", "alert"))
