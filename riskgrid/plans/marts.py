"""The enriched order fact, the user-week fact, the queue and their companions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.columns import week_start
from riskgrid.plans import features as feat
from riskgrid.plans.cleaning import NO_COUPON
from riskgrid.plans.scoring import DEFAULT, ScoringProfile, default_flags, recommended_action, score_orders

ORDER_COLUMNS = ["order_id", "user_id", "session_id", "order_ts", "coupon_id", "discount_amount", "gross_amount",
                 "net_amount", "payment_method", "shipping_pincode", "order_status", "app_platform", "ingested_ts"]

FACT_FEATURE_COLUMNS = [
    "signup_ts", "user_type", "device_type", "channel", "ip_address", "user_agent", "total_qty",
    "gross_amount_check", "item_count", "top_category", "discount_pct", "coupon_discount_pct",
    "shipping_city_tier", "high_discount_flag", "coupon_count", "multi_coupon_user_flag", "payment_fail_count",
    "payment_fail_before_success", "device_reuse_count", "pincode_reuse_count", "order_value_zscore",
    "high_value_flag", "qty_outlier_flag", "new_user_flag", "cod_flag", "order_hour", "late_night_flag",
    "orders_per_session", "multi_order_session_flag", "risk_score", "risk_band", "top_risk_reasons", "week_start",
]

QUEUE_COLUMNS = ["order_id", "risk_score", "risk_band", "top_risk_reasons", "recommended_action", "user_id",
                 "gross_amount", "net_amount", "payment_method", "shipping_pincode", "device_type", "channel",
                 "top_category"]


def fact_aggregates(orders: DataFrame, sessions: DataFrame, coupons: DataFrame, order_items: DataFrame, products: DataFrame,
                    payments: DataFrame) -> dict[str, tuple[str, DataFrame, Callable[[DataFrame], DataFrame]]]:
    """The keyed aggregates behind the fact: name to (key, rows it is computed from, computation).

    A key's result depends on the rows with that key alone, so it can be computed for some keys only.
    """
    rows = feat.order_coupon_rows(orders, coupons)
    return {
        "item_stats": ("order_id", order_items, feat.item_stats),
        "top_category": ("order_id", order_items, lambda lines: feat.top_category(lines, products)),
        "payment_failures": ("order_id", payments, feat.payment_failures),
        "pincode_counts": ("shipping_pincode", rows, feat.pincode_counts),
        "session_counts": ("session_id", rows, feat.session_counts),
        "user_coupon_counts": ("user_id", orders, feat.user_coupon_counts),
        "device_type_counts": ("device_type", sessions, feat.device_type_counts),
    }


def enrich_orders(orders: DataFrame, users: DataFrame, sessions: DataFrame, coupons: DataFrame,
                  order_items: DataFrame, products: DataFrame, payments: DataFrame,
                  profile: ScoringProfile = DEFAULT, by_week: bool = False) -> DataFrame:
    """Build the enriched order fact: one row per base row (see ``features.base_rows``)."""
    parts = fact_aggregates(orders, sessions, coupons, order_items, products, payments)
    return assemble_fact(orders, users, sessions, coupons, {name: compute(rows) for name, (_, rows, compute) in parts.items()},
                         profile, by_week)


def _by_order(orders: DataFrame, key: str, *tables: DataFrame) -> DataFrame:
    """Per order with a ``key``: what ``tables``, with one row per key, hold for it."""
    found = orders.where(F.col(key).isNotNull()).select("order_id", key)
    for table in tables:
        found = found.join(table, key, "left")
    return found.drop(key)


def assemble_fact(orders: DataFrame, users: DataFrame, sessions: DataFrame, coupons: DataFrame,
                  aggregates: dict[str, DataFrame], profile: ScoringProfile = DEFAULT, by_week: bool = False) -> DataFrame:
    """The enriched order fact from the clean tables and the results of ``fact_aggregates``.

    What belongs to an order's pincode, user and session is looked up with its id
    alone, so the wide order rows are exchanged once, by order. The outlier cut-offs
    and category statistics are taken on narrow rows too. The few rows per device type
    and category are broadcast.

    With ``by_week`` the rows of a week are brought together, for a table written by
    week. That happens before the columns that follow from the row itself are added,
    so they are never exchanged.
    """
    feat.check_collisions(orders, [*FACT_FEATURE_COLUMNS, "days_since_signup", "new_by_age_flag"])
    rows = feat.order_coupon_rows(orders, coupons)
    stats = aggregates["item_stats"]
    amounts = rows.select("order_id", "gross_amount")
    thresholds = feat.outlier_values(amounts.join(stats, "order_id", "left"))
    category_stats = feat.category_value_stats(amounts.join(aggregates["top_category"], "order_id", "left"))
    extras = [c for c in orders.columns if c not in ORDER_COLUMNS]
    df = rows
    for found in (stats, aggregates["top_category"], aggregates["payment_failures"],
                  _by_order(orders, "shipping_pincode", aggregates["pincode_counts"]),
                  _by_order(orders, "user_id", aggregates["user_coupon_counts"], users.select("user_id", *feat.USER_COLUMNS)),
                  _by_order(orders, "session_id", aggregates["session_counts"],
                            sessions.select("session_id", *feat.SESSION_COLUMNS))):
        df = df.join(found, "order_id", "left")
    if by_week:
        df = df.withColumn("week_start", week_start(F.col("order_ts"))).hint("rebalance", "week_start")
    df = df.join(F.broadcast(aggregates["device_type_counts"]), "device_type", "left")
    df = feat.discount_columns(df)
    df = feat.tier_column(df)
    df = feat.with_value_zscore(df, category_stats)
    df = default_flags(df, thresholds)
    df = feat.new_user_columns(df)
    df = feat.time_columns(df)
    df = score_orders(df, profile)
    return df.select(*ORDER_COLUMNS, *extras, *FACT_FEATURE_COLUMNS)


def order_refund_totals(refunds: DataFrame) -> DataFrame:
    """Per order named in refunds: total refunded (0 if all null) and refund rows."""
    return (refunds.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.coalesce(F.sum("refund_amount"), F.lit(0.0)).alias("refund_amount"),
                 F.count("*").alias("n_refunds")))


def user_refund_totals(refund_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Per user: refunded clean orders and their refund total; orphan refunds dropped."""
    return (refund_totals.join(orders.select("order_id", "user_id"), "order_id", "inner")
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("order_id").alias("refunds_count"), F.sum("refund_amount").alias("refund_amount")))


def refunds_by_order_week(refund_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunds attributed to the user and week of the refunded order."""
    return (refund_totals.join(orders.select("order_id", "user_id", "order_ts"), "order_id", "inner")
            .where(F.col("user_id").isNotNull())
            .withColumn("week_start", week_start(F.col("order_ts")))
            .groupBy("user_id", "week_start")
            .agg(F.count_distinct("order_id").alias("refunds_count"), F.sum("refund_amount").alias("refund_amount")))


def rto_orders(shipments: DataFrame) -> DataFrame:
    """Distinct orders with any shipment row whose status is exactly 'RTO'."""
    return shipments.where((F.col("status") == "RTO") & F.col("order_id").isNotNull()).select("order_id").distinct()


def user_rto_counts(orders: DataFrame, rto: DataFrame) -> DataFrame:
    """Per user, clean orders returned to origin, under any payment method."""
    return (orders.join(rto, "order_id", "left_semi")
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count("*").alias("rto_count")))


WEEK_MEASURES = ["orders_count", "net_revenue", "coupon_orders_count", "avg_discount_pct", "cod_orders_count",
                 "payment_failures_count", "risk_score_avg"]


def _week_rollup(fact: DataFrame) -> DataFrame:
    """Per (user_id, week_start) with a fact row: order counts, revenue and risk measures."""
    return (fact.where(F.col("user_id").isNotNull() & F.col("week_start").isNotNull())
            .groupBy("user_id", "week_start")
            .agg(F.count("*").alias("orders_count"),
                 F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("net_revenue"),
                 F.count(F.when(F.col("coupon_id") != NO_COUPON, 1)).alias("coupon_orders_count"),
                 F.avg("coupon_discount_pct").alias("avg_discount_pct"),
                 F.sum("cod_flag").cast("bigint").alias("cod_orders_count"),
                 F.sum("payment_fail_count").cast("bigint").alias("payment_failures_count"),
                 F.avg("risk_score").alias("risk_score_avg")))


def _with_loss_columns(weekly: DataFrame, refunds: DataFrame, rto: DataFrame, keys: list[str]) -> DataFrame:
    return (weekly.join(refunds, keys, "left")
            .join(rto, keys, "left")
            .select("user_id", "week_start", *WEEK_MEASURES,
                    F.coalesce(F.col("refunds_count"), F.lit(0)).cast("bigint").alias("refunds_count"),
                    F.coalesce(F.col("refund_amount"), F.lit(0.0)).alias("refund_amount"),
                    F.coalesce(F.col("rto_count"), F.lit(0)).cast("bigint").alias("rto_count")))


def user_week_risk(fact: DataFrame, user_refunds: DataFrame, user_rto: DataFrame) -> DataFrame:
    """Roll the fact up to user and week, with each user's lifetime refund and RTO totals.

    The refund and RTO columns repeat the user's lifetime totals on every week;
    summing them across weeks double-counts.
    """
    return _with_loss_columns(_week_rollup(fact), user_refunds, user_rto, ["user_id"])


def rto_by_order_week(orders: DataFrame, rto: DataFrame) -> DataFrame:
    """Returned-to-origin clean orders counted in the user and week of the order."""
    return (orders.join(rto, "order_id", "left_semi")
            .where(F.col("user_id").isNotNull())
            .withColumn("week_start", week_start(F.col("order_ts")))
            .where(F.col("week_start").isNotNull())
            .groupBy("user_id", "week_start").agg(F.count("*").alias("rto_count")))


def user_week_risk_attributed(fact: DataFrame, refunds_by_week: DataFrame, rto_by_week: DataFrame) -> DataFrame:
    """The user-week rollup with refunds and RTO counted in the week of their order.

    Unlike :func:`user_week_risk`, the refund and RTO columns here belong to
    the week, so they can be summed across weeks; the sum over a user's weeks
    is the user's total over orders with a known order time.
    """
    return _with_loss_columns(_week_rollup(fact), refunds_by_week, rto_by_week, ["user_id", "week_start"])


def investigation_queue(fact: DataFrame, sort: bool = True) -> DataFrame:
    """Medium and High orders with a recommended action, riskiest first.

    The sort is a range exchange plus per-partition sorts; order_id breaks ties
    so reruns write identical files.
    """
    q = (fact.where(F.col("risk_band").isin("Medium", "High"))
         .withColumn("recommended_action", recommended_action(F.col("risk_score")))
         .select(*QUEUE_COLUMNS))
    return q.orderBy(F.desc("risk_score"), F.asc("order_id")) if sort else q


def run_summary(fact: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row: orders scored, High and Medium counts, mean score, total refunded."""
    total_refunds = refunds.agg(F.coalesce(F.sum("refund_amount"), F.lit(0.0))).scalar()
    return fact.agg(F.count("*").alias("total_orders"),
                    F.count(F.when(F.col("risk_band") == "High", 1)).alias("high_risk_orders"),
                    F.count(F.when(F.col("risk_band") == "Medium", 1)).alias("medium_risk_orders"),
                    F.avg("risk_score").alias("avg_risk_score")).withColumn("total_refund_loss", total_refunds)


def evidence_queue(fact: DataFrame) -> DataFrame:
    """Review sheet for High orders: three reason columns, action and evidence text."""
    fails = F.col("payment_fail_count")
    pct = F.format_string("%.1f", F.round(F.col("coupon_discount_pct"), 1))
    evidence = F.concat(F.lit("discount="), pct, F.lit("%, fails="), fails.cast("string"),
                        F.lit(", tier="), F.col("shipping_city_tier"))
    return (fact.where(F.col("risk_band") == "High")
            .select("order_id", "risk_score", "risk_band",
                    F.regexp_replace("top_risk_reasons", r"New User \+ COD", "New User + COD Risk")
                    .alias("risk_reason_1"),
                    F.col("risk_band").alias("risk_reason_2"),
                    F.when(fails > 0, F.concat(fails.cast("string"), F.lit(" fails"))).otherwise(F.lit(""))
                    .alias("risk_reason_3"),
                    recommended_action(F.col("risk_score")).alias("recommended_action"),
                    evidence.alias("evidence_fields"))
            .orderBy(F.desc("risk_score"), F.asc("order_id")))
