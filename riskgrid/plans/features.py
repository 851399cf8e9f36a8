"""Order-level features: the base join and every population signal.

Each signal is an aggregate computed from the narrowest input that has the
right rows, then joined back by its key. Aggregates combine map-side, so busy
keys (a reseller account, a shared pincode, a best-selling SKU) are reduced
before any shuffle; adaptive execution turns joins against small results
(device types, categories, pincodes) into broadcasts once their size is known
and splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.columns import (
    city_tier, days_since, effective_discount_pct, flag, late_night, week_start,
)
from riskgrid.operators.quantiles import approx_quantiles, exact_quantiles, quantile_row
from riskgrid.sources.readers import ABSENT

BASE_COLUMNS = ["order_id", "user_id", "session_id", "coupon_id", "signup_ts", "user_type", "device_type",
                "channel", "ip_address", "user_agent", "discount_pct"]
USER_COLUMNS = ["signup_ts", "user_type"]
SESSION_COLUMNS = ["device_type", "channel", "ip_address", "user_agent"]


class ColumnCollisionError(ValueError):
    """An order column has the name of a column the enrichment adds."""


def order_coupon_rows(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Clean orders with their coupon's nominal discount: the base row set.

    A coupon id listed twice in the coupon master yields two rows for its
    orders; later signals keep these repeats. The coupon master is small next
    to the orders, so adaptive execution turns this join into a broadcast once
    its measured size is under the broadcast threshold; a larger master stays
    a shuffle join, with skewed coupon partitions split.
    """
    c = coupons.select("coupon_id", "discount_pct")
    return (orders.join(c, "coupon_id", "left")
            .withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0.0)))
            .select(*orders.columns, "discount_pct"))


def attach_user_session(rows: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the user's signup time and type and the session's device, channel, IP and agent.

    Clean users and sessions have one row per key, so these left joins keep
    the row count; population counts can therefore be taken before them.
    """
    u = users.select("user_id", *USER_COLUMNS)
    s = sessions.select("session_id", *SESSION_COLUMNS)
    order_cols = [c for c in rows.columns if c != "discount_pct"]
    return (rows.join(u, "user_id", "left").join(s, "session_id", "left")
            .select(*order_cols, *USER_COLUMNS, *SESSION_COLUMNS, "discount_pct"))


def check_collisions(orders: DataFrame, added: Sequence[str] = (*USER_COLUMNS, *SESSION_COLUMNS, "discount_pct")) -> None:
    clash = sorted(set(added) & set(orders.columns))
    if clash:
        raise ColumnCollisionError(f"order columns collide with enrichment columns: {', '.join(clash)}")


def base_rows(orders: DataFrame, users: DataFrame, sessions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Every clean order with its user, session and coupon; left joins, exact keys."""
    check_collisions(orders)
    return attach_user_session(order_coupon_rows(orders, coupons), users, sessions)


def item_stats(order_items: DataFrame) -> DataFrame:
    """Per order: total quantity, sum of unit prices (not times quantity), priced lines."""
    return (order_items.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_qty"),
                 F.coalesce(F.sum("unit_price"), F.lit(0.0)).alias("gross_amount_check"),
                 F.count("unit_price").alias("item_count")))


def top_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, the category on most lines; ties to the smallest; 'Unknown' if none.

    The catalogue is small next to the order lines, so adaptive execution
    broadcasts it once its measured size is under the broadcast threshold, and
    the best-selling SKU then causes no skew; a catalogue above the threshold
    stays a shuffle join whose skewed SKU partitions are split. ``mode`` keeps
    a small count map per order and combines map-side.
    """
    lines = order_items.where(F.col("order_id").isNotNull()).select("order_id", "sku")
    cats = products.select("sku", "category")
    return (lines.join(cats, "sku", "left")
            .groupBy("order_id")
            .agg(F.coalesce(F.mode("category", True), F.lit("Unknown")).alias("top_category")))


def user_coupon_counts(orders: DataFrame) -> DataFrame:
    """Per user, distinct coupon ids over all history ('NO_COUPON' counts) and the flag."""
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("coupon_id").alias("coupon_count"))
            .withColumn("multi_coupon_user_flag", flag(F.col("coupon_count") > 3)))


def user_real_coupon_counts(orders: DataFrame, no_coupon: str = "NO_COUPON") -> DataFrame:
    """Per user, distinct coupon ids other than the 'no coupon' marker."""
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct(F.when(F.col("coupon_id") != no_coupon, F.col("coupon_id")))
                 .alias("real_coupon_count")))


def payment_failures(payments: DataFrame) -> DataFrame:
    """Per order, payment rows with status exactly 'failed'; orders without any are absent."""
    return (payments.where((F.col("status") == "failed") & F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count("*").alias("payment_fail_count")))


def failures_before_success(payments: DataFrame) -> DataFrame:
    """Per order, distinct failed payments strictly before the first success."""
    p = payments.where(F.col("order_id").isNotNull())
    first = p.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "success", F.col("attempt_ts"))).alias("first_success_ts"))
    fails = (p.where((F.col("status") == "failed") & F.col("attempt_ts").isNotNull())
             .select("order_id", "payment_id", "attempt_ts"))
    counted = (fails.join(first.where(F.col("first_success_ts").isNotNull()), "order_id", "inner")
               .where(F.col("attempt_ts") < F.col("first_success_ts"))
               .groupBy("order_id").agg(F.count_distinct("payment_id").alias("failures_before_success")))
    return (first.join(counted, "order_id", "left")
            .select("order_id", "first_success_ts",
                    F.coalesce(F.col("failures_before_success"), F.lit(0)).cast("bigint")
                    .alias("failures_before_success")))


def device_type_counts(sessions: DataFrame) -> DataFrame:
    """Clean sessions per device type (the type, not the device)."""
    return (sessions.where(F.col("device_type").isNotNull())
            .groupBy("device_type").agg(F.count("*").alias("device_reuse_count")))


def pincode_counts(base: DataFrame) -> DataFrame:
    """Base rows per exact shipping pincode text."""
    return (base.where(F.col("shipping_pincode").isNotNull())
            .groupBy("shipping_pincode").agg(F.count("*").alias("pincode_reuse_count")))


def session_counts(base: DataFrame) -> DataFrame:
    """Base rows per session id, and whether the session has more than one."""
    return (base.where(F.col("session_id").isNotNull())
            .groupBy("session_id").agg(F.count("*").alias("orders_per_session"))
            .withColumn("multi_order_session_flag", flag(F.col("orders_per_session") > 1)))


THRESHOLD_SPECS = {"gross_p90": ("gross_amount", 0.9), "qty_p95": ("total_qty", 0.95)}


def outlier_values(base_with_qty: DataFrame, approx: bool = False) -> dict:
    """p90 of gross_amount and p95 of total_qty over base rows, as numbers (an action)."""
    return (approx_quantiles if approx else exact_quantiles)(base_with_qty, THRESHOLD_SPECS)


def outlier_thresholds(base_with_qty: DataFrame, approx: bool = False) -> DataFrame:
    """One row: p90 of gross_amount and p95 of total_qty over base rows."""
    return quantile_row(base_with_qty, THRESHOLD_SPECS, approx=approx)


def category_value_stats(base_with_category: DataFrame) -> DataFrame:
    """Per top category: mean and sample deviation of gross_amount over base rows."""
    return (base_with_category.where(F.col("top_category").isNotNull() & F.col("gross_amount").isNotNull())
            .groupBy("top_category")
            .agg(F.avg("gross_amount").alias("_cat_mean"), F.stddev_samp("gross_amount").alias("_cat_sd")))


def with_value_zscore(base_with_category: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Add order_value_zscore: standard score of gross_amount within the top category.

    ``stats`` are the ``category_value_stats`` of the same orders, where narrower rows give them.
    """
    stats = category_value_stats(base_with_category) if stats is None else stats
    g = F.col("gross_amount")
    z = (F.when(F.col("top_category").isNull() | g.isNull(), F.lit(0.0))
         .when(F.col("_cat_sd").isNull() | (F.col("_cat_sd") == 0), F.lit(0.0))
         .otherwise((g - F.col("_cat_mean")) / F.col("_cat_sd")))
    return (base_with_category.join(F.broadcast(stats), "top_category", "left")
            .withColumn("order_value_zscore", z)
            .drop("_cat_mean", "_cat_sd"))


def discount_columns(df: DataFrame) -> DataFrame:
    pct = effective_discount_pct(F.col("discount_amount"), F.col("gross_amount"))
    return (df.withColumn("coupon_discount_pct", pct)
            .withColumn("high_discount_flag", flag(F.col("coupon_discount_pct") > 30)))


def time_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("order_hour", F.hour("order_ts").cast("int"))
            .withColumn("late_night_flag", late_night(F.col("order_hour")))
            .withColumn("week_start", week_start(F.col("order_ts"))))


def tier_column(df: DataFrame) -> DataFrame:
    return df.withColumn("shipping_city_tier", city_tier(F.col("shipping_pincode")))


def new_user_columns(df: DataFrame) -> DataFrame:
    """new_user_flag by recorded type; days_since_signup and new_by_age_flag by account age.

    Where the user table has no column user_type, the account age decides new_user_flag too.
    """
    untyped = ABSENT in df.schema["user_type"].metadata
    return (df.withColumn("days_since_signup", days_since(F.col("signup_ts"), F.col("order_ts")))
            .withColumn("new_by_age_flag", flag(F.col("days_since_signup") <= 7))
            .withColumn("new_user_flag", F.col("new_by_age_flag") if untyped else flag(F.col("user_type") == "new")))
