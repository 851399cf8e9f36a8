"""Cleaning of the raw inputs, and load and data-quality checks.

Orders, users and sessions keep one row per key: the earliest arrival
(``ingested_ts``), ties broken by the row's other columns in table order with
nulls first. Orders then get the coupon and discount defaults; users get
lower-cased email. Nothing else is trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.columns import PINCODE_PATTERN, effective_discount_pct
from riskgrid.operators.dedup import keep_earliest
from riskgrid.sources.schemas import KEYS

NO_COUPON = "NO_COUPON"


def apply_order_defaults(orders: DataFrame) -> DataFrame:
    """A missing coupon becomes 'NO_COUPON' and a missing discount 0."""
    return (orders.withColumn("coupon_id", F.coalesce(F.col("coupon_id"), F.lit(NO_COUPON)))
            .withColumn("discount_amount", F.coalesce(F.col("discount_amount"), F.lit(0.0))))


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order: the earliest-arriving version, with defaults applied."""
    return apply_order_defaults(keep_earliest(raw_orders, "order_id", "ingested_ts"))


def clean_users(raw_users: DataFrame) -> DataFrame:
    """One row per user, the earliest arrival, email lower-cased but not trimmed."""
    return keep_earliest(raw_users, "user_id", "ingested_ts").withColumn("email", F.lower("email"))


def clean_sessions(raw_sessions: DataFrame) -> DataFrame:
    """One row per session, the earliest arrival, every column unchanged."""
    return keep_earliest(raw_sessions, "session_id", "ingested_ts")


def flatten_products(products: DataFrame) -> DataFrame:
    """One flat row per catalogue row; repeated SKUs stay repeated."""
    return products.select(
        "sku", "category",
        F.col("details.brand").alias("brand"),
        F.col("details.price_band").alias("price_band"),
        F.col("details.weight_g").cast("bigint").alias("weight_g"),
        F.size("tags").cast("int").alias("n_tags"))


def _quarantine_reasons() -> F.Column:
    pin = F.col("shipping_pincode")
    return F.array_compact(F.array(
        F.when(pin.isNotNull() & ~F.trim(pin).rlike(PINCODE_PATTERN), F.lit("bad_pincode")),
        F.when(F.col("gross_amount").isNull(), F.lit("null_gross")),
        F.when(F.col("discount_amount") > F.col("gross_amount"), F.lit("discount_over_gross"))))


def quarantine_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that cannot be scored, one row per (order, arrival, reason)."""
    return (raw_orders.select("order_id", "ingested_ts", "shipping_pincode",
                              F.explode(_quarantine_reasons()).alias("reason"))
            .groupBy("order_id", "ingested_ts", "reason")
            .agg(F.min("shipping_pincode").alias("shipping_pincode"), F.count("*").alias("n_rows"))
            .select("order_id", "ingested_ts", "reason", "shipping_pincode", "n_rows"))


def quarantine_summary(raw_orders: DataFrame) -> DataFrame:
    """Per quarantine reason: raw rows set aside, distinct orders and their gross amount.

    A load check to read next to the raw load report. A row with several
    problems counts once under each of its reasons; gross_amount sums the
    non-null gross of the rows (0 for 'null_gross').
    """
    return (raw_orders.select("order_id", "gross_amount", F.explode(_quarantine_reasons()).alias("reason"))
            .groupBy("reason")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("order_id").alias("n_orders"),
                 F.coalesce(F.sum("gross_amount"), F.lit(0.0)).alias("gross_amount")))


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, null keys, distinct keys and repeated rows per raw input table.

    Each table is grouped once by all of its columns, which combines exact
    repeats map-side; the counts then come from that grouped table in one
    aggregate. The result stays lazy: nothing runs until it is written.
    """
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        whole = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("_n"))
        counts = whole.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                           F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
                           F.count_distinct(key).alias("distinct_keys"),
                           F.count("*").alias("distinct_rows"))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
                                   F.col("null_keys").cast("bigint").alias("null_keys"),
                                   F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                                   (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _duplicate_keys(df: DataFrame, key: str, check: str) -> DataFrame:
    k = F.col(key)
    return df.where(k.isNotNull()).agg(
        (F.count("*") - F.count_distinct(k)).alias("bad_rows")).select(F.lit(check).alias("check_name"), "bad_rows")


def _orphans(child: DataFrame, orders: DataFrame, check: str) -> DataFrame:
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (child.join(order_ids, "order_id", "left_anti")
            .agg(F.count("*").alias("bad_rows")).select(F.lit(check).alias("check_name"), "bad_rows"))


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count("*").alias("bad_rows")).select(F.lit(check).alias("check_name"), "bad_rows")


def data_quality_report(users: DataFrame, sessions: DataFrame, shop_orders: DataFrame,
                        order_items: DataFrame, payments: DataFrame, refunds: DataFrame,
                        coupons: DataFrame, products: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Counts of duplicate, null, orphan and implausible keys and values; every check present."""
    item_orders = order_items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    skus = products.select("sku").where(F.col("sku").isNotNull()).distinct()
    checks = [
        _duplicate_keys(users, "user_id", "duplicate_user_id"),
        _duplicate_keys(sessions, "session_id", "duplicate_session_id"),
        _duplicate_keys(shop_orders, "order_id", "duplicate_order_id"),
        _duplicate_keys(coupons, "coupon_id", "duplicate_coupon_id"),
        _duplicate_keys(products, "sku", "duplicate_sku"),
        _count(shop_orders.where(F.col("session_id").isNull()), "null_session_id"),
        _orphans(order_items, shop_orders, "orphan_order_items"),
        _orphans(payments, shop_orders, "orphan_payments"),
        _orphans(refunds, shop_orders, "orphan_refunds"),
        _count(orders_clean.join(item_orders, "order_id", "left_anti"), "orders_without_items"),
        _count(order_items.where(F.col("sku").isNotNull()).join(skus, "sku", "left_anti"), "unknown_sku"),
        _count(orders_clean.where(effective_discount_pct(F.col("discount_amount"), F.col("gross_amount")) > 100),
               "discount_over_100pct"),
    ]
    out = checks[0]
    for part in checks[1:]:
        out = out.unionByName(part)
    return out
