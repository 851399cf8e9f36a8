"""Declared schema of every raw input table.

Columns bind by name. ``REQUIRED`` lists the columns a table must carry; the
rest of its declared columns are optional and read as null when absent.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("user_id", S), ("signup_ts", TS), ("email", S), ("user_type", S),
        ("home_city_class", S), ("ingested_ts", TS)),
    "sessions": _schema(
        ("session_id", S), ("user_id", S), ("device_id", S), ("device_type", S), ("channel", S),
        ("session_ts", TS), ("ip_address", S), ("user_agent", S), ("ingested_ts", TS)),
    "shop_orders": _schema(
        ("order_id", S), ("user_id", S), ("session_id", S), ("order_ts", TS), ("coupon_id", S),
        ("discount_amount", D), ("gross_amount", D), ("net_amount", D), ("payment_method", S),
        ("shipping_pincode", S), ("order_status", S), ("app_platform", S), ("ingested_ts", TS)),
    "order_items": _schema(
        ("order_id", S), ("line_no", I), ("sku", S), ("quantity", L), ("unit_price", D)),
    "payments": _schema(
        ("payment_id", L), ("order_id", S), ("attempt_ts", TS), ("status", S),
        ("payment_method", S), ("amount", D), ("gateway_code", S)),
    "shipments": _schema(
        ("shipment_id", L), ("order_id", S), ("status", S), ("carrier", S), ("status_ts", TS)),
    "refunds": _schema(
        ("refund_id", L), ("order_id", S), ("refund_amount", D), ("refund_ts", TS), ("reason", S)),
    "coupons": _schema(
        ("coupon_id", S), ("discount_pct", D), ("max_discount", D), ("campaign", S),
        ("valid_from", TS), ("valid_to", TS)),
    "products": T.StructType([
        T.StructField("sku", S, True),
        T.StructField("category", S, True),
        T.StructField("details", T.StructType([
            T.StructField("brand", S, True),
            T.StructField("price_band", S, True),
            T.StructField("weight_g", L, True)]), True),
        T.StructField("tags", T.ArrayType(S, True), True)]),
    "experiment_arms": _schema(
        ("user_id", S), ("experiment", S), ("arm", S), ("assigned_ts", TS)),
    "fraud_outcomes": _schema(
        ("order_id", S), ("outcome", S), ("is_fraud", I), ("decided_ts", TS)),
}

# Columns without which a table cannot be processed; the remaining declared
# columns are optional.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("user_id", "signup_ts", "ingested_ts"),
    "sessions": ("session_id", "device_type", "channel", "ingested_ts"),
    "shop_orders": ("order_id", "user_id", "session_id", "order_ts", "coupon_id", "discount_amount",
                    "gross_amount", "net_amount", "payment_method", "shipping_pincode", "ingested_ts"),
    "order_items": ("order_id", "sku", "quantity", "unit_price"),
    "payments": ("order_id", "status"),
    "shipments": ("order_id",),
    "refunds": ("order_id", "refund_amount"),
    "coupons": ("coupon_id",),
    "products": ("sku", "category"),
    "experiment_arms": ("user_id", "experiment", "arm", "assigned_ts"),
    "fraud_outcomes": ("order_id", "is_fraud"),
}

# The key column of each table: its first declared column.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
