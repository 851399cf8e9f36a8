"""Every order from placement through payment and shipping to return or refund."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_lifecycle(orders: DataFrame, payments: DataFrame, shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order: when it was paid, last moved, returned and refunded, and the money lost on it.

    The loss is what was refunded, plus the net amount of a cash-on-delivery order that
    came back unpaid. What hasn't happened is null.
    """
    paid = payments.where("status = 'success'").groupBy("order_id").agg(F.min("attempt_ts").alias("paid_ts"))
    last = F.max(F.when(F.col("status").isNotNull(), F.struct("status_ts", "shipment_id", "status")))
    moved = shipments.groupBy("order_id").agg(
        last.alias("last"), F.min(F.when(F.col("status") == "RTO", F.col("status_ts"))).alias("returned_ts"))
    repaid = refunds.groupBy("order_id").agg(F.min("refund_ts").alias("first_refund_ts"), F.sum("refund_amount").alias("refunded"))
    unpaid = F.when((F.col("payment_method") == "COD") & F.col("returned_ts").isNotNull(), F.col("net_amount"))
    return (orders.join(paid, "order_id", "left").join(moved, "order_id", "left").join(repaid, "order_id", "left")
            .withColumn("refund_amount", F.coalesce("refunded", F.lit(0.0)))
            .select("order_id", "order_ts", "paid_ts", F.col("last.status").alias("last_status"),
                    F.col("last.status_ts").alias("last_status_ts"), "returned_ts", "first_refund_ts", "refund_amount",
                    (F.col("refund_amount") + F.coalesce(unpaid, F.lit(0.0))).alias("loss")))
