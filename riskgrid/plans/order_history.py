"""What was known about an order's buyer and device when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.history import totals_before

BUYER_MEASURES = ("orders_before", "failed_payments_before", "rto_before", "refund_amount_before", "coupons_before")


def buyer_events(orders: DataFrame, payments: DataFrame, shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """(user_id, order_ts, measures): what counts in a buyer's history, each from the time it counts.

    What happens to an order belongs to the history of later orders only, so it counts
    from the later of its own time and its order's. A coupon counts from its first use.
    """
    def event(df: DataFrame, measure: str, value=F.lit(1)) -> DataFrame:
        return df.withColumns({m: value if m == measure else F.lit(0) for m in BUYER_MEASURES})

    failed = (payments.where("status = 'failed' and attempt_ts is not null and payment_id is not null")
              .groupBy("order_id", "payment_id").agg(F.min("attempt_ts").alias("ts")).drop("payment_id"))
    returned = shipments.where("status = 'RTO' and status_ts is not null").groupBy("order_id").agg(F.min("status_ts").alias("ts"))
    refunded = refunds.where("refund_ts is not null and refund_amount is not null")
    to_orders = (event(failed, "failed_payments_before").unionByName(event(returned, "rto_before"))
                 .unionByName(event(refunded.select("order_id", F.col("refund_ts").alias("ts"), "refund_amount"),
                                    "refund_amount_before", F.col("refund_amount")).drop("refund_amount"))
                 .join(orders.select("order_id", "user_id", "order_ts"), "order_id")
                 .select("user_id", F.greatest("order_ts", "ts").alias("order_ts"), *BUYER_MEASURES))
    return (event(orders.select("user_id", "order_ts"), "orders_before").unionByName(to_orders)
            .unionByName(event(first_coupon_uses(orders), "coupons_before").drop("coupon_id")))


def first_coupon_uses(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id", "coupon_id").agg(F.min("order_ts").alias("order_ts"))


def order_features_at_order_time(orders: DataFrame, sessions: DataFrame, payments: DataFrame, shipments: DataFrame,
                                 refunds: DataFrame) -> DataFrame:
    """Per order, its buyer's earlier orders, failures, returns, refunds and coupons, and the accounts on its device.

    Only events before the order's own time count (for the device, up to that time), by
    the time they happened, not by when they were loaded. So a model trained on these
    columns sees what it will see in use.
    """
    first = first_coupon_uses(orders).withColumnRenamed("order_ts", "first_use")
    placed = (orders.select("order_id", "user_id", "order_ts", "coupon_id").join(first, ["user_id", "coupon_id"], "left")
              .select("order_id", "user_id", "order_ts", (F.col("first_use") < F.col("order_ts")).alias("used_before")))
    buyers = totals_before(placed, buyer_events(orders, payments, shipments, refunds), "user_id", "order_ts", BUYER_MEASURES)
    buyers = buyers.withColumn("coupon_count", F.col("coupons_before") + F.when(F.col("used_before"), 0).otherwise(1))

    on_device = (sessions.where("device_id is not null and user_id is not null").groupBy("device_id", "user_id")
                 .agg(F.min("session_ts").alias("order_ts")).withColumn("device_accounts", F.lit(1)))
    used = (orders.select("order_id", "session_id", "order_ts")
            .join(sessions.select("session_id", "device_id").where("device_id is not null"), "session_id").drop("session_id"))
    devices = totals_before(used, on_device, "device_id", "order_ts", ["device_accounts"], inclusive=True)
    return (orders.select("order_id").join(buyers.drop("user_id", "order_ts"), "order_id", "left")
            .join(devices.select("order_id", "device_accounts"), "order_id", "left")
            .select("order_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
                ("orders_before", "long"), ("failed_payments_before", "long"), ("rto_before", "long"),
                ("refund_amount_before", "double"))],
                F.coalesce("coupon_count", F.lit(1)).cast("long").alias("coupon_count"),
                F.coalesce("device_accounts", F.lit(0)).cast("long").alias("device_accounts")))
