"""Runnable jobs: each takes a Spark session and a folder of raw tables.

The folder holds one Parquet input per table (``users.parquet``,
``shop_orders.parquet``, ...). Every function returns a lazy DataFrame; jobs
that write outputs say so in their docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.plans import cleaning, features as feat, marts
from riskgrid.plans.context import RiskData
from riskgrid.plans.scoring import reasons_by_weight as _reasons_by_weight
from riskgrid.session import apply_job_conf


def load(spark: SparkSession, tables_dir: str) -> RiskData:
    apply_job_conf(spark)
    return RiskData.from_folder(spark, tables_dir)


# ---- cleaning --------------------------------------------------------------

def orders_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders: one row per order_id, earliest arrival, coupon and discount defaults."""
    return load(spark, tables_dir).orders


def users_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean users: one row per user_id, earliest arrival, lower-cased email."""
    return load(spark, tables_dir).users


def sessions_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sessions: one row per session_id, earliest arrival."""
    return load(spark, tables_dir).sessions


def products_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue export flattened to one row per catalogue row."""
    return cleaning.flatten_products(load(spark, tables_dir).raw["products"])


def raw_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, null keys, distinct keys and repeated rows of each raw input."""
    return cleaning.load_report(load(spark, tables_dir).raw)


def order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows set aside as unscorable, one row per (order, arrival, reason)."""
    return cleaning.quarantine_orders(load(spark, tables_dir).raw["shop_orders"])


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarantine reason: raw order rows set aside, distinct orders and their gross."""
    return cleaning.quarantine_summary(load(spark, tables_dir).raw["shop_orders"])


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate, null, orphan and implausible key and value counts."""
    d = load(spark, tables_dir)
    r = d.raw
    return cleaning.data_quality_report(r["users"], r["sessions"], r["shop_orders"], r["order_items"],
                                        r["payments"], r["refunds"], r["coupons"], r["products"], d.orders)


# ---- order features --------------------------------------------------------

def order_base_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows: each clean order with its user, session and coupon."""
    return load(spark, tables_dir).base.select(*feat.BASE_COLUMNS)


def order_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.item_stats(load(spark, tables_dir).raw["order_items"])


def order_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = load(spark, tables_dir)
    return feat.top_category(d.raw["order_items"], d.raw["products"])


def user_coupon_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.user_coupon_counts(load(spark, tables_dir).orders)


def order_payment_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.payment_failures(load(spark, tables_dir).raw["payments"])


def failures_before_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.failures_before_success(load(spark, tables_dir).raw["payments"])


def device_type_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.device_type_counts(load(spark, tables_dir).sessions)


def pincode_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.pincode_counts(load(spark, tables_dir).order_coupon_rows)


def session_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.session_counts(load(spark, tables_dir).order_coupon_rows)


def outlier_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.outlier_thresholds(load(spark, tables_dir).base_with_qty)


def approx_outlier_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based cut-offs, rank error at most 1/10,000 of the rows."""
    return feat.outlier_thresholds(load(spark, tables_dir).base_with_qty, approx=True)


def order_value_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = feat.with_value_zscore(load(spark, tables_dir).base_with_category)
    return z.select("order_id", "top_category", "gross_amount", "order_value_zscore")


def effective_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.discount_columns(load(spark, tables_dir).orders).select(
        "order_id", "coupon_discount_pct", "high_discount_flag")


def shipping_city_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.tier_column(load(spark, tables_dir).orders).select(
        "order_id", "shipping_pincode", "shipping_city_tier")


def order_time_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.time_columns(load(spark, tables_dir).orders).select(
        "order_id", "order_hour", "late_night_flag", "week_start")


def new_user_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = load(spark, tables_dir)
    joined = d.orders.select("order_id", "user_id", "order_ts").join(
        d.users.select("user_id", "signup_ts", "user_type"), "user_id", "left")
    return feat.new_user_columns(joined).select("order_id", "new_user_flag", "days_since_signup", "new_by_age_flag")


def suspicious_email_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).suspicious_users


def order_features_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the history of its buyer and device as known when it was placed."""
    from riskgrid.plans import order_history
    d = load(spark, tables_dir)
    return order_history.order_features_at_order_time(d.orders, d.sessions, d.raw["payments"], d.raw["shipments"], d.raw["refunds"])


# ---- scoring and facts -----------------------------------------------------

def order_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).fact.select(
        "order_id", "payment_fail_count", "risk_score", "risk_band", "top_risk_reasons")


def fact_orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched order fact (one row per base row)."""
    return load(spark, tables_dir).fact


def fact_user_risk_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).weekly()


def user_week_refunds_attributed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-week fact with refunds and RTO counted in the week of their order."""
    d = load(spark, tables_dir)
    return marts.user_week_risk_attributed(d.fact, marts.refunds_by_order_week(d.refund_totals, d.orders),
                                           marts.rto_by_order_week(d.orders, d.rto))


def investigation_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).queue()


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = load(spark, tables_dir)
    return marts.run_summary(d.fact, d.raw["refunds"])


def evidence_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.evidence_queue(load(spark, tables_dir).fact)


def reasons_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reasons_by_weight(load(spark, tables_dir).fact)


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order from placement to return or refund, with the money lost on it."""
    from riskgrid.plans import order_lifecycle as lifecycle
    d = load(spark, tables_dir)
    return lifecycle.order_lifecycle(d.orders, d.raw["payments"], d.raw["shipments"], d.raw["refunds"])


# ---- refunds and returns ---------------------------------------------------

def order_refund_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).refund_totals


def user_refund_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).user_refunds


def refunds_by_order_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = load(spark, tables_dir)
    return marts.refunds_by_order_week(d.refund_totals, d.orders)


def rto_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).rto


def rto_by_order_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned-to-origin clean orders per user and week of the order."""
    d = load(spark, tables_dir)
    return marts.rto_by_order_week(d.orders, d.rto)


def user_rto_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir).user_rto


# ---- alternative scoring profiles ------------------------------------------

def _profile_features(d: RiskData, needs: tuple[str, ...]) -> DataFrame:
    from riskgrid.functions.columns import days_since
    df = d.fact
    if "failures_before_success" in needs:
        fbs = feat.failures_before_success(d.raw["payments"]).select("order_id", "failures_before_success")
        df = df.join(fbs, "order_id", "left")
    if "suspicious_email_flag" in needs:
        df = df.join(d.suspicious_users, "user_id", "left")
    if "real_coupon_count" in needs:
        df = df.join(feat.user_real_coupon_counts(d.orders), "user_id", "left")
    if "days_since_signup" in needs:
        df = df.withColumn("days_since_signup", days_since(F.col("signup_ts"), F.col("order_ts")))
    return df


def score_documented_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row scored by the ten-signal documented model, reasons by weight."""
    from riskgrid.plans.scoring import DOCUMENTED, score_orders
    d = load(spark, tables_dir)
    scored = score_orders(_profile_features(d, DOCUMENTED.extra_inputs), DOCUMENTED)
    return scored.select("order_id", F.col("risk_score").alias("score"), F.col("risk_band").alias("band"),
                         F.col("top_risk_reasons").alias("reasons"))


def score_four_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row scored by the six-signal, four-band model."""
    from riskgrid.plans.scoring import FOUR_BAND
    d = load(spark, tables_dir)
    df = _profile_features(d, FOUR_BAND.extra_inputs).withColumn("score", FOUR_BAND.score())
    return df.select("order_id", "score", FOUR_BAND.band(F.col("score")).alias("band"))


# ---- reports ---------------------------------------------------------------

def risk_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.risk_band_summary(load(spark, tables_dir).fact)


def band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.band_distribution(load(spark, tables_dir).fact)


def category_refund_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    d = load(spark, tables_dir)
    return reports.category_refund_risk(d.fact, d.refund_totals)


def risk_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.risk_kpis(load(spark, tables_dir).fact)


def business_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    d = load(spark, tables_dir)
    return reports.business_kpis(d.orders, d.refund_totals, d.rto, feat.payment_failures(d.raw["payments"]),
                                 d.queue(sort=False))


def daily_kpi_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily business rates, overall and per city tier, with alerts against the four weeks before."""
    from riskgrid.plans import reports
    d = load(spark, tables_dir)
    return reports.daily_kpi_alerts(d.orders, d.refund_totals, d.rto, feat.payment_failures(d.raw["payments"]),
                                    d.queue(sort=False))


def monthly_fraud_prevented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud loss caught and missed by the investigation queue per month."""
    from riskgrid.plans import reports
    d = load(spark, tables_dir)
    return reports.monthly_fraud_prevented(d.fact, d.raw["fraud_outcomes"])


def fraud_signal_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate and lift of every combination of up to three risk signals."""
    from riskgrid.plans import signal_patterns
    d = load(spark, tables_dir)
    return signal_patterns.fraud_signal_patterns(d.fact, d.raw["fraud_outcomes"])


def signal_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.signal_prevalence(load(spark, tables_dir).fact)


def fraud_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.fraud_patterns(load(spark, tables_dir).fact)


def pattern_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.pattern_concentration(load(spark, tables_dir).fact)


def top_risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.top_risk_segments(load(spark, tables_dir).fact)


def segment_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.segment_heatmap(load(spark, tables_dir).fact)


def risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.risk_trend(load(spark, tables_dir).fact, "day")


def weekly_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, mean score and High share per Monday-to-Sunday week of order time."""
    from riskgrid.plans import reports
    return reports.risk_trend(load(spark, tables_dir).fact, "week")


def queue_action_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.queue_action_mix(load(spark, tables_dir).queue(sort=False))


def queue_top_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    return reports.queue_top_reasons(load(spark, tables_dir).queue(sort=False))


def monthly_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    d = load(spark, tables_dir)
    return reports.monthly_loss(d.orders, d.refund_totals, d.rto)


def impact_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import reports
    d = load(spark, tables_dir)
    loss = reports.monthly_loss(d.orders, d.refund_totals, d.rto)
    queued = (d.fact.where(F.col("risk_band").isin("Medium", "High") & F.col("order_ts").isNotNull())
              .select(F.trunc(F.to_date("order_ts"), "month").alias("month_start")))
    return reports.impact_scenarios(loss, queued)


# ---- fraud controls --------------------------------------------------------

def hold_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import controls
    d = load(spark, tables_dir)
    return controls.hold_threshold_sweep(d.fact, d.raw["fraud_outcomes"])


def band_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import controls
    d = load(spark, tables_dir)
    return controls.band_fraud_rates(d.fact, d.raw["fraud_outcomes"])


def cod_otp_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import controls
    d = load(spark, tables_dir)
    return controls.cod_otp_cohort(d.orders, d.rto)


def coupon_cap_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import controls
    return controls.coupon_cap_violations(load(spark, tables_dir).orders)


def experiment_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import controls
    d = load(spark, tables_dir)
    return controls.experiment_readout(d.raw["experiment_arms"], d.orders, d.rto, d.raw["fraud_outcomes"])


def conversion_guardrail(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import controls
    d = load(spark, tables_dir)
    return controls.conversion_guardrail(d.raw["experiment_arms"], d.sessions, d.orders)


def experiment_guardrails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guardrail metric of each experiment and arm, with the margin of its change."""
    from riskgrid.plans import guardrails
    d = load(spark, tables_dir)
    return guardrails.experiment_guardrails(d.raw["experiment_arms"], d.sessions, d.orders)


# ---- accounts and devices --------------------------------------------------

def shared_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import accounts
    return accounts.shared_devices(load(spark, tables_dir).sessions)


def shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IP addresses used by more than one account, with account and session counts."""
    from riskgrid.plans import accounts
    return accounts.shared_ips(load(spark, tables_dir).sessions)


def approx_device_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import accounts
    return accounts.approx_device_user_counts(load(spark, tables_dir).sessions)


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import accounts
    return accounts.linked_account_groups(load(spark, tables_dir).sessions)


def account_suspicion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicion of each account, spread from confirmed fraud over shared devices."""
    from riskgrid.plans.suspicion import account_suspicion as spread
    d = load(spark, tables_dir)
    return spread(d.sessions, d.orders, d.raw["fraud_outcomes"])


# ---- learned score ---------------------------------------------------------

def fraud_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskgrid.plans import fraud_model
    d = load(spark, tables_dir)
    return fraud_model.fraud_model_scores(d.fact, d.raw["fraud_outcomes"])


# ---- batch run -------------------------------------------------------------

def order_risk_batch_run(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the whole batch job and publish its outputs.

    ``output_root`` defaults to a new folder under the session's checkpoint
    folder. Returns rows read (users, sessions, shop_orders) and rows written.
    """
    from riskgrid.plans.batch_run import run_batch
    from riskgrid.session import scratch_path
    return run_batch(load(spark, tables_dir), output_root or scratch_path(spark, "order-risk-run"))


def publish_run_outputs(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish a run's nine outputs as one set of tables and CSV files; return their rows."""
    from riskgrid.plans import batch_run
    from riskgrid.session import scratch_path
    return batch_run.publish_run_outputs(load(spark, tables_dir), output_root or scratch_path(spark, "run-outputs"))


# ---- streams ---------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    from riskgrid.session import scratch_path
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def orders_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order headers into the clean order table; return the table."""
    from riskgrid.streaming import jobs as s
    apply_job_conf(spark)
    out, ckpt = _stream_paths(spark, "orders-ingest")
    s.start_orders_ingest(s.table_stream(spark, tables_dir, "shop_orders"), out, ckpt)
    return s.read_clean_orders(spark, out)


def payment_failure_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream payment callbacks into per-order failure counts; return the counts."""
    from riskgrid.streaming import jobs as s
    apply_job_conf(spark)
    out, ckpt = _stream_paths(spark, "payment-failures")
    s.start_payment_failure_counts(s.table_stream(spark, tables_dir, "payments"), out, ckpt)
    return s.read_payment_failure_counts(spark, out)


def user_week_stream_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream order headers and return the per user-week order count and net revenue."""
    from riskgrid.streaming import jobs as s
    apply_job_conf(spark)
    out, ckpt = _stream_paths(spark, "user-week-rollup")
    s.start_orders_ingest(s.table_stream(spark, tables_dir, "shop_orders"), out, ckpt)
    return s.read_user_week_rollup(spark, out)


def payment_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payments and report devices with many failures in quick succession."""
    from riskgrid.streaming import jobs as s, payment_bursts
    d = load(spark, tables_dir)
    out, ckpt = _stream_paths(spark, "payment-bursts")
    devices = d.orders.select("order_id", "user_id", "session_id").join(
        d.sessions.select("session_id", "device_id").where("device_id is not null"), "session_id").drop("session_id")
    devices.write.parquet(f"{out}/order_devices")  # so that no batch cleans the orders again
    payment_bursts.start_payment_bursts(s.table_stream(spark, tables_dir, "payments"),
                                        spark.read.parquet(f"{out}/order_devices"), out, ckpt)
    return payment_bursts.read_payment_bursts(spark, out)
