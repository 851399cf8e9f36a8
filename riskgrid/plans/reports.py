"""Reports over the enriched order fact and the investigation queue.

Each report aggregates the fact once; totals used for shares are taken with a
window over the (tiny) aggregated result rather than a second pass, and
one-row indicator sets are unpivoted with ``stack`` rather than unioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.functions.columns import city_tier, flag

# Fraud patterns (name, condition); they overlap.
FRAUD_PATTERNS = (
    ("Payment Failures", "payment_fail_before_success = 1"),
    ("Late Night Orders", "late_night_flag = 1"),
    ("High Discount Abuse", "high_discount_flag = 1"),
    ("New User + COD", "new_user_flag = 1 AND cod_flag = 1"),
    ("High Value Orders", "high_value_flag = 1"),
)
# Loss proxy per order of each pattern, in rupees, in the order above.
PATTERN_UNIT_LOSS = (150.0, 150.0, 300.0, 300.0, 1000.0)

CONCENTRATION_DIMENSIONS = ("payment_method", "shipping_city_tier", "user_type", "channel")

# Named high-risk segments (name, condition).
RISK_SEGMENTS = (
    ("new_user_cod_tier3", "new_user_flag = 1 AND cod_flag = 1 AND shipping_city_tier = 'Tier 3'"),
    ("late_night_card", "late_night_flag = 1 AND payment_method = 'Card'"),
    ("multi_coupon_high_discount", "multi_coupon_user_flag = 1 AND high_discount_flag = 1"),
)

SIGNAL_FLAGS = ("high_discount_flag", "multi_coupon_user_flag", "payment_fail_before_success", "qty_outlier_flag",
                "new_user_flag", "cod_flag", "late_night_flag", "high_value_flag", "multi_order_session_flag")

def _all_rows() -> Window:
    """One window over every row; used only on small aggregated results."""
    return Window.partitionBy()


def _share_of_total(count_col: str) -> Column:
    """count / total over a small aggregated result."""
    return F.col(count_col) / F.sum(count_col).over(_all_rows())


def _stack(df: DataFrame, names: Sequence[str], label: str, cols: Sequence[str]) -> DataFrame:
    """Unpivot a one-row result: one output row per name, columns from ``cols`` suffixes."""
    n = len(names)
    parts = []
    for name in names:
        parts.append(f"'{name}'")
        parts.extend(f"`{name}__{c}`" for c in cols)
    expr = f"stack({n}, {', '.join(parts)}) as ({label}, {', '.join(cols)})"
    return df.selectExpr(expr)


def risk_band_summary(fact: DataFrame) -> DataFrame:
    """Per band: rows (named order_id), mean score (risk_score), gross total (gross_amount)."""
    return (fact.where(F.col("risk_band").isNotNull())
            .groupBy("risk_band")
            .agg(F.count("*").alias("order_id"), F.avg("risk_score").alias("risk_score"),
                 F.sum("gross_amount").alias("gross_amount")))


def band_distribution(fact: DataFrame) -> DataFrame:
    """Count and share of fact rows per band, the no-band rows included."""
    return (fact.groupBy("risk_band").agg(F.count("*").alias("orders"))
            .withColumn("share", _share_of_total("orders")))


def category_refund_risk(fact: DataFrame, refund_totals: DataFrame) -> DataFrame:
    """Per top category: distinct orders, refunded ones, rate, overall rate, flag."""
    orders = fact.where(F.col("top_category").isNotNull()).select("order_id", "top_category").distinct()
    refunded = refund_totals.select("order_id", F.lit(1).alias("_refunded"))
    per_cat = (orders.join(refunded, "order_id", "left")
               .groupBy("top_category")
               .agg(F.count("*").alias("orders"), F.count("_refunded").alias("refunded_orders")))
    overall = F.sum("refunded_orders").over(_all_rows()) / F.sum("orders").over(_all_rows())
    return (per_cat.withColumn("refund_rate", F.col("refunded_orders") / F.col("orders"))
            .withColumn("overall_rate", overall)
            .withColumn("high_refund_risk_flag", flag(F.col("refund_rate") > F.col("overall_rate"))))


def risk_kpis(fact: DataFrame) -> DataFrame:
    """One row of risk indicators over fact rows."""
    cod = F.col("cod_flag") == 1
    return fact.agg(
        F.avg(flag(F.col("risk_score") > 60)).alias("high_risk_rate"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count(F.when(F.col("risk_band").isin("Medium", "High"), 1)).alias("queue_size"),
        F.try_divide(F.count(F.when(cod & (F.col("risk_band") == "High"), 1)), F.count(F.when(cod, 1)))
        .cast("double").alias("cod_high_risk_share"),
        F.avg(flag(F.col("payment_fail_count") > 0)).alias("payment_failure_rate"))


def _order_outcomes(orders: DataFrame, refund_totals: DataFrame, rto: DataFrame, failures: DataFrame,
                    queue: DataFrame) -> DataFrame:
    """Each order with marks of its refund, return, failed payment and place in the queue."""
    queued = queue.select("order_id").distinct().withColumn("_queued", F.lit(1))
    return (orders.join(refund_totals.select("order_id", "refund_amount"), "order_id", "left")
            .join(rto.withColumn("_rto", F.lit(1)), "order_id", "left")
            .join(failures.select("order_id", F.lit(1).alias("_failed")), "order_id", "left")
            .join(queued, "order_id", "left"))


def _outcome_rates() -> dict[str, Column]:
    """The business rates, as aggregates over rows of ``_order_outcomes``."""
    cod = F.col("payment_method") == "COD"
    n = F.count("*")
    return {"refund_rate": F.try_divide(F.count("refund_amount"), n),
            "cod_rto_rate": F.try_divide(F.count(F.when(cod & F.col("_rto").isNotNull(), 1)), F.count(F.when(cod, 1))).cast("double"),
            "coupon_use_rate": F.try_divide(F.count(F.when(F.col("coupon_id") != "NO_COUPON", 1)), n),
            "payment_failure_rate": F.try_divide(F.count("_failed"), n),
            "suspicious_order_rate": F.try_divide(F.count("_queued"), n)}


def business_kpis(orders: DataFrame, refund_totals: DataFrame, rto: DataFrame, failures: DataFrame,
                  queue: DataFrame) -> DataFrame:
    """One row of business indicators over clean orders; rates are null when there are none."""
    df = _order_outcomes(orders.select("order_id", "payment_method", "coupon_id"), refund_totals, rto, failures, queue)
    rates = {name: rate.alias(name) for name, rate in _outcome_rates().items()}
    return df.agg(F.count("*").alias("orders"), rates.pop("refund_rate"),
                  F.coalesce(F.sum("refund_amount"), F.lit(0.0)).alias("refund_amount"), *rates.values())


def daily_kpi_alerts(orders: DataFrame, refund_totals: DataFrame, rto: DataFrame, failures: DataFrame, queue: DataFrame,
                     days: int = 28, min_days: int = 7, deviations: float = 3.0) -> DataFrame:
    """The business rates per day, over all orders and per city tier, with an alert where one departs from the days before.

    The baseline of a day is the mean and sample deviation of the same rate on the
    ``days`` calendar days before it. Days without a value are skipped, and with fewer
    than ``min_days`` values there is neither baseline nor alert. Orders are aggregated
    first, so the moving window sees one row per day.
    """
    df = _order_outcomes(orders.where(F.col("order_ts").isNotNull())
                         .select("order_id", "payment_method", "coupon_id", F.to_date("order_ts").alias("day"),
                                 city_tier(F.col("shipping_pincode")).alias("city_tier")),
                         refund_totals, rto, failures, queue)
    rates = _outcome_rates()
    daily = (df.groupingSets([["day", "city_tier"], ["day"]], "day", "city_tier")
             .agg(*[rate.cast("double").alias(name) for name, rate in rates.items()])
             .withColumn("city_tier", F.coalesce("city_tier", F.lit("All")))
             .unpivot(["day", "city_tier"], list(rates), "kpi", "value").where(F.col("value").isNotNull()))
    before = (Window.partitionBy("city_tier", "kpi").orderBy(F.unix_date("day")).rangeBetween(-days, -1))
    enough = F.count("value").over(before) >= min_days
    gap = F.abs(F.col("value") - F.col("baseline_mean"))
    return (daily.withColumn("baseline_mean", F.when(enough, F.avg("value").over(before)))
            .withColumn("baseline_sd", F.when(enough, F.stddev_samp("value").over(before)))
            .withColumn("alert", flag((gap > deviations * F.col("baseline_sd")) & (gap > 1e-9))))


def signal_prevalence(fact: DataFrame) -> DataFrame:
    """Share of fact rows per signal, plus the COD share among new users."""
    aggs = []
    for name in SIGNAL_FLAGS:
        aggs += [F.count("*").alias(f"{name}__rows"), F.avg(name).cast("double").alias(f"{name}__share")]
    new = F.col("new_user_flag") == 1
    aggs += [F.count(F.when(new, 1)).alias("cod_among_new_users__rows"),
             F.avg(F.when(new, F.col("cod_flag"))).cast("double").alias("cod_among_new_users__share")]
    return _stack(fact.agg(*aggs), list(SIGNAL_FLAGS) + ["cod_among_new_users"], "signal", ["rows", "share"])


def fraud_patterns(fact: DataFrame, unit_loss: Sequence[float] = PATTERN_UNIT_LOSS) -> DataFrame:
    """Rows matching each pattern, all five present, and a loss proxy."""
    aggs = []
    for (name, cond), loss in zip(FRAUD_PATTERNS, unit_loss):
        aggs += [F.count(F.when(F.expr(cond), 1)).alias(f"{name}__orders"),
                 F.lit(float(loss)).alias(f"{name}__unit_loss")]
    out = _stack(fact.agg(*aggs), [n for n, _ in FRAUD_PATTERNS], "pattern", ["orders", "unit_loss"])
    return out.withColumn("loss_proxy", F.col("orders") * F.col("unit_loss"))


def _pattern_names() -> Column:
    return F.array_compact(F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in FRAUD_PATTERNS]))


def pattern_concentration(fact: DataFrame, k: int = 3,
                          dimensions: Sequence[str] = CONCENTRATION_DIMENSIONS) -> DataFrame:
    """Top ``k`` values per pattern and dimension by matching rows; ties by value."""
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                     for d in dimensions])
    matched = fact.select(F.explode(_pattern_names()).alias("pattern"), dims.alias("_dims"))
    totals = matched.groupBy("pattern").agg(F.count("*").alias("_pattern_rows"))
    cells = (matched.select("pattern", F.explode("_dims").alias("d"))
             .select("pattern", "d.dimension", "d.value")
             .where(F.col("value").isNotNull())
             .groupBy("pattern", "dimension", "value").agg(F.count("*").alias("orders")))
    w = Window.partitionBy("pattern", "dimension").orderBy(F.desc("orders"), F.asc("value"))
    return (cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .join(totals, "pattern", "inner")
            .select("pattern", "dimension", "value", "orders",
                    (F.col("orders") / F.col("_pattern_rows")).alias("share"), F.col("rank").cast("int")))


def top_risk_segments(fact: DataFrame) -> DataFrame:
    """Mean score of each named segment (all present), ranked highest first."""
    aggs = []
    for name, cond in RISK_SEGMENTS:
        aggs += [F.count(F.when(F.expr(cond), 1)).alias(f"{name}__orders"),
                 F.avg(F.when(F.expr(cond), F.col("risk_score"))).cast("double").alias(f"{name}__avg_risk_score")]
    out = _stack(fact.agg(*aggs), [n for n, _ in RISK_SEGMENTS], "segment", ["orders", "avg_risk_score"])
    w = Window.partitionBy().orderBy(F.desc_nulls_last("avg_risk_score"), F.asc("segment"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def segment_heatmap(fact: DataFrame) -> DataFrame:
    """Count and mean score by tier and payment method, with margins (a cube)."""
    return (fact.cube("shipping_city_tier", "payment_method")
            .agg(F.grouping("shipping_city_tier").cast("int").alias("tier_total"),
                 F.grouping("payment_method").cast("int").alias("method_total"),
                 F.count("*").alias("orders"), F.avg("risk_score").alias("avg_risk_score"))
            .select("shipping_city_tier", "payment_method", "tier_total", "method_total", "orders",
                    "avg_risk_score"))


def risk_trend(fact: DataFrame, grain: str = "day") -> DataFrame:
    """Rows, mean score and High share per day (or week) of order time."""
    if grain not in ("day", "week"):
        raise ValueError("grain must be 'day' or 'week'")
    period = F.to_date("order_ts") if grain == "day" else F.col("week_start")
    return (fact.where(F.col("order_ts").isNotNull())
            .groupBy(period.alias("period_start"))
            .agg(F.count("*").alias("orders"), F.avg("risk_score").alias("avg_risk_score"),
                 (F.count(F.when(F.col("risk_band") == "High", 1)) / F.count("*")).alias("high_share")))


def queue_action_mix(queue: DataFrame) -> DataFrame:
    return (queue.groupBy("recommended_action").agg(F.count("*").alias("orders"))
            .withColumn("share", _share_of_total("orders")))


def queue_top_reasons(queue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reason labels in the queue; ties by label."""
    labels = (queue.select(F.explode(F.split("top_risk_reasons", r" \| ")).alias("reason"))
              .groupBy("reason").agg(F.count("*").alias("orders")))
    w = Window.partitionBy().orderBy(F.desc("orders"), F.asc("reason"))
    return labels.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def monthly_loss(orders: DataFrame, refund_totals: DataFrame, rto: DataFrame, rto_loss_rate: float = 1.0) -> DataFrame:
    """Refund loss and COD return loss per calendar month of the order."""
    df = (orders.select("order_id", "order_ts", "payment_method", "net_amount")
          .where(F.col("order_ts").isNotNull())
          .join(refund_totals.select("order_id", "refund_amount"), "order_id", "left")
          .join(rto.withColumn("_rto", F.lit(1)), "order_id", "left"))
    cod_rto = (F.col("payment_method") == "COD") & F.col("_rto").isNotNull()
    return (df.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month_start"))
            .agg(F.count("*").alias("orders"),
                 F.coalesce(F.sum("refund_amount"), F.lit(0.0)).alias("refund_loss"),
                 (F.coalesce(F.sum(F.when(cod_rto, F.col("net_amount"))), F.lit(0.0)) * F.lit(float(rto_loss_rate)))
                 .alias("rto_loss"))
            .withColumn("total_loss", F.col("refund_loss") + F.col("rto_loss")))


# Effectiveness scenarios of the risk controls.
SCENARIOS = (("worst", 0.2), ("base", 0.5), ("best", 0.8))
REVIEW_COST = 15.0
SETUP_COST = 25_000.0


def impact_scenarios(loss: DataFrame, queue_months: DataFrame, scenarios=SCENARIOS,
                     review_cost: float = REVIEW_COST, setup_cost: float = SETUP_COST) -> DataFrame:
    """Savings, cost, ROI and payback per month and scenario.

    ``queue_months`` has one row per queued order with its ``month_start``.
    Scenarios are few and fixed, so each month row is expanded with
    ``explode`` instead of a join.
    """
    reviews = queue_months.groupBy("month_start").agg(F.count("*").alias("reviews"))
    cases = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(e)).alias("effectiveness"))
                      for n, e in scenarios])
    df = (loss.join(reviews, "month_start", "left")
          .withColumn("reviews", F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint"))
          .select("month_start", "total_loss", "reviews", F.explode(cases).alias("s"))
          .select("month_start", "s.scenario", "s.effectiveness", "total_loss", "reviews"))
    prevented = F.col("total_loss") * F.col("effectiveness")
    return (df.withColumn("prevented", prevented)
            .withColumn("review_cost", F.col("reviews") * F.lit(review_cost))
            .withColumn("net_savings", F.col("prevented") - F.col("review_cost"))
            .withColumn("total_cost", F.col("review_cost") + F.lit(setup_cost))
            .withColumn("roi", (F.col("prevented") - F.col("total_cost")) / F.col("total_cost"))
            .withColumn("payback_days", F.when(F.col("net_savings") > 0,
                                               F.lit(30.0) * F.col("total_cost") / F.col("net_savings")))
            .select("month_start", "scenario", "effectiveness", "prevented", "reviews", "review_cost",
                    "net_savings", "total_cost", "roi", "payback_days"))


def monthly_fraud_prevented(fact: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per month of the order: fraud loss that the investigation queue caught and missed, and its precision.

    Only reviewed orders can be known as fraud, so orders without an outcome count in
    orders and queued alone.
    """
    orders = (fact.where(F.col("order_ts").isNotNull())
              .groupBy("order_id", F.trunc(F.to_date("order_ts"), "month").alias("month_start"))
              .agg(F.max("gross_amount").alias("gross"), F.max(flag(F.col("risk_band").isin("Medium", "High"))).alias("in_queue")))
    judged = orders.join(outcomes.select("order_id", "is_fraud", F.lit(1).alias("judged")), "order_id", "left")
    queued, fraud = F.col("in_queue") == 1, F.col("is_fraud") == 1
    return (judged.groupBy("month_start")
            .agg(F.count("*").alias("orders"), F.count_if(queued).alias("queued"),
                 F.count_if(queued & F.col("judged").isNotNull()).alias("reviewed"), F.count_if(queued & fraud).alias("confirmed"),
                 F.coalesce(F.sum(F.when(queued & fraud, F.col("gross"))), F.lit(0.0)).alias("loss_prevented"),
                 F.coalesce(F.sum(F.when(~queued & fraud, F.col("gross"))), F.lit(0.0)).alias("loss_missed"))
            .select("month_start", "orders", "queued", "reviewed", "confirmed",
                    F.try_divide("confirmed", "reviewed").cast("double").alias("investigation_precision"),
                    "loss_prevented", "loss_missed"))
