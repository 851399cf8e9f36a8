"""Weekly trend, week-attributed user losses, shared IPs and the quarantine summary, checked by brute force."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from riskgrid.plans import accounts, cleaning, marts, reports
from riskgrid.plans.context import RiskData
from tests.builders import data, order, session, table

SCALES = ["sf0.001", "odd"]


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def monday(ts):
    return (ts - pd.to_timedelta(ts.dt.dayofweek, unit="D")).dt.normalize().dt.date


@pytest.fixture(scope="module", params=SCALES)
def scored(request, spark, data_root):
    d = RiskData.from_folder(spark, os.path.join(data_root, request.param))
    fact = d.fact.persist()
    yield d, fact, fact.toPandas()
    fact.unpersist()


def test_weekly_risk_trend(scored):
    _, fact, pdf = scored
    got = {r.period_start: r for r in reports.risk_trend(fact, "week").collect()}
    timed = pdf[pdf.order_ts.notna()].assign(period=lambda x: monday(pd.to_datetime(x.order_ts)))
    expected = timed.groupby("period")
    assert set(got) == set(expected.groups)
    for period, rows in expected:
        r = got[period]
        assert r.orders == len(rows)
        assert close(r.avg_risk_score, rows.risk_score.mean())
        assert close(r.high_share, (rows.risk_band == "High").mean())


def test_user_week_refunds_attributed(scored):
    d, fact, pdf = scored
    got = {(r.user_id, r.week_start): r for r in marts.user_week_risk_attributed(
        fact, marts.refunds_by_order_week(d.refund_totals, d.orders),
        marts.rto_by_order_week(d.orders, d.rto)).collect()}
    orders = d.orders.select("order_id", "user_id", "order_ts").toPandas()
    orders = orders[orders.user_id.notna() & orders.order_ts.notna()]
    orders["week_start"] = monday(pd.to_datetime(orders.order_ts))
    refunds = d.raw["refunds"].toPandas()
    refunds = refunds[refunds.order_id.notna()]
    per_order = refunds.groupby("order_id").refund_amount.sum(min_count=0).fillna(0.0)
    refunded = orders[orders.order_id.isin(per_order.index)].assign(
        amount=lambda x: x.order_id.map(per_order))
    ship = d.raw["shipments"].toPandas()
    rto_ids = set(ship[(ship.status == "RTO") & ship.order_id.notna()].order_id)
    returned = orders[orders.order_id.isin(rto_ids)]

    keyed = pdf[pdf.user_id.notna() & pdf.week_start.notna()]
    assert set(got) == set(zip(keyed.user_id, keyed.week_start))
    for (user_id, week), rows in keyed.groupby(["user_id", "week_start"]):
        r = got[(user_id, week)]
        assert r.orders_count == len(rows)
        ref = refunded[(refunded.user_id == user_id) & (refunded.week_start == week)]
        assert r.refunds_count == ref.order_id.nunique()
        assert close(r.refund_amount, float(ref.amount.sum()))
        ret = returned[(returned.user_id == user_id) & (returned.week_start == week)]
        assert r.rto_count == len(ret)


def test_attributed_refunds_sum_to_user_totals(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 10, 10)
    d = data(
        spark,
        shop_orders=[
            order("O1", "U1", order_ts=t1), order("O2", "U1", order_ts=t2), order("O3", "U1", order_ts=t2),
            order("O4", "U2", order_ts=t1), order("O5", "U1", order_ts=None)],
        refunds=[
            dict(refund_id=1, order_id="O1", refund_amount=30.0, refund_ts=t2, reason="damaged"),
            dict(refund_id=2, order_id="O1", refund_amount=20.0, refund_ts=t2, reason="damaged"),
            dict(refund_id=3, order_id="O3", refund_amount=None, refund_ts=t2, reason="late"),
            dict(refund_id=4, order_id="O5", refund_amount=5.0, refund_ts=t2, reason="late"),
            dict(refund_id=5, order_id="GHOST", refund_amount=9.0, refund_ts=t2, reason="late")],
        shipments=[
            dict(shipment_id=1, order_id="O2", status="RTO", carrier="c", status_ts=t2),
            dict(shipment_id=2, order_id="O2", status="RTO", carrier="c", status_ts=t2),
            dict(shipment_id=3, order_id="O4", status="DELIVERED", carrier="c", status_ts=t2)])
    rows = marts.user_week_risk_attributed(d.fact, marts.refunds_by_order_week(d.refund_totals, d.orders),
                                           marts.rto_by_order_week(d.orders, d.rto)).collect()
    got = {(r.user_id, str(r.week_start)): (r.orders_count, r.refunds_count, r.refund_amount, r.rto_count)
           for r in rows}
    assert got == {("U1", "2024-01-01"): (1, 1, 50.0, 0), ("U1", "2024-01-08"): (2, 1, 0.0, 1),
                   ("U2", "2024-01-01"): (1, 0, 0.0, 0)}


def test_shared_ips(spark):
    rows = [session("S1", "U1", ip_address="ip1"), session("S2", "U1", ip_address="ip1"),
            session("S3", "U2", ip_address="ip2"), session("S4", "U3", ip_address="ip2"),
            session("S5", None, ip_address="ip2"), session("S6", "U4", ip_address=None),
            session("S7", "U5", ip_address=None), session("S8", "U6", ip_address="ip3"),
            session("S8", "U6", ip_address="ip3")]
    rows += [session(f"H{i}", f"V{i % 40}", ip_address="hot") for i in range(200)]
    got = {r.ip_address: (r.n_users, r.n_sessions)
           for r in accounts.shared_ips(table(spark, "sessions", rows)).collect()}
    expected = {}
    for ip in {r["ip_address"] for r in rows if r["ip_address"] is not None}:
        on = [r for r in rows if r["ip_address"] == ip]
        users = {r["user_id"] for r in on if r["user_id"] is not None}
        if len(users) > 1:
            expected[ip] = (len(users), len(on))
    assert got == expected == {"ip2": (2, 3), "hot": (40, 200)}


def test_quarantine_summary(spark):
    rows = [order("O1", shipping_pincode="40A001"), order("O1", shipping_pincode="40A001"),
            order("O2", gross_amount=None, net_amount=0.0), order("O3", discount_amount=150.0, gross_amount=100.0),
            order("O4", shipping_pincode="x", discount_amount=300.0, gross_amount=200.0),
            order("O5", shipping_pincode=" 400001.0 "), order("O6", shipping_pincode=None)]
    got = {r.reason: (r.n_rows, r.n_orders, r.gross_amount)
           for r in cleaning.quarantine_summary(table(spark, "shop_orders", rows)).collect()}
    assert got == {"bad_pincode": (3, 2, 400.0), "null_gross": (1, 1, 0.0),
                   "discount_over_gross": (2, 2, 300.0)}
