"""Build small raw tables inside a test."""

from __future__ import annotations

import datetime as dt

from riskgrid.plans.context import RiskData
from riskgrid.sources.schemas import SCHEMAS, TABLES

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(data, schema)


def order(order_id, user_id="U1", session_id=None, order_ts=T0, coupon_id=None, discount_amount=0.0,
          gross_amount=100.0, net_amount=None, payment_method="UPI", shipping_pincode="400001",
          ingested_ts=None, **extra):
    row = dict(order_id=order_id, user_id=user_id, session_id=session_id, order_ts=order_ts, coupon_id=coupon_id,
               discount_amount=discount_amount, gross_amount=gross_amount,
               net_amount=gross_amount if net_amount is None else net_amount, payment_method=payment_method,
               shipping_pincode=shipping_pincode, order_status="placed", app_platform="web",
               ingested_ts=ingested_ts or order_ts)
    row.update(extra)
    return row


def user(user_id, user_type="returning", signup_ts=dt.datetime(2023, 1, 1), email=None, ingested_ts=None):
    return dict(user_id=user_id, signup_ts=signup_ts, email=email, user_type=user_type, home_city_class="Urban",
                ingested_ts=ingested_ts or dt.datetime(2023, 1, 1))


def session(session_id, user_id="U1", device_type="mobile", channel="organic", device_id=None, ip_address=None,
            session_ts=dt.datetime(2024, 1, 1), ingested_ts=None):
    return dict(session_id=session_id, user_id=user_id, device_id=device_id, device_type=device_type,
                channel=channel, session_ts=session_ts, ip_address=ip_address, user_agent="agent",
                ingested_ts=ingested_ts or session_ts)


def data(spark, **tables) -> RiskData:
    """A RiskData over the given rows; tables not given are empty."""
    return RiskData(spark, {name: table(spark, name, tables.get(name, [])) for name in TABLES})
