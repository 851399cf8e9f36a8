"""A refreshed fact equals one built from all rows, and leaves untouched aggregates alone."""

import datetime as dt
import re

from riskgrid.plans.context import RiskData
from riskgrid.plans.fact_refresh import publish_fact, refresh_fact
from tests.builders import T0, data, order, session, table, user

LATER = T0 + dt.timedelta(days=3)
HISTORY = dict(
    users=[user("U1"), user("U2", "new")],
    sessions=[session("S1", device_type="mobile"), session("S2", device_type="desktop")],
    shop_orders=[order("O1", session_id="S1", coupon_id="C1"), order("O2", "U2", "S2", gross_amount=900.0),
                 order("O3", session_id="S2", shipping_pincode="110001"), order("O4", "U2", gross_amount=50.0)],
    order_items=[dict(order_id=f"O{i}", line_no=1, sku=f"K{i % 2}", quantity=i, unit_price=5.0) for i in range(1, 6)],
    payments=[dict(payment_id=1, order_id="O1", status="failed"), dict(payment_id=2, order_id="O3", status="success")],
    products=[dict(sku="K0", category="A"), dict(sku="K1", category="B")],
    coupons=[dict(coupon_id="C1", discount_pct=5.0), dict(coupon_id="C1", discount_pct=7.0)])
ADDED = dict(
    shop_orders=[order("O5", session_id="S1", coupon_id="C2", ingested_ts=LATER), order("O1", ingested_ts=LATER),
                 order("O2", "U2", "S1", gross_amount=10.0, shipping_pincode="110001", ingested_ts=T0 - dt.timedelta(days=1)),
                 order("O6", None, None, shipping_pincode=None, ingested_ts=LATER)],
    sessions=[session("S3", device_type="mobile"), session("S2", device_type="tablet", ingested_ts=dt.datetime(2023, 1, 1))],
    users=[user("U1", "new", ingested_ts=LATER)],
    order_items=[dict(order_id="O3", line_no=2, sku="K0", quantity=40, unit_price=1.0), dict(order_id="O3", line_no=3, sku="K0")],
    payments=[dict(payment_id=3, order_id="O4", status="failed"), dict(payment_id=4, order_id="O1", status="failed")])


def rows_of(df):
    return sorted((tuple(r[c] for c in sorted(df.columns)) for r in df.collect()), key=str)


def grown(spark, history, added):
    return data(spark, **{name: history.get(name, []) + added.get(name, []) for name in {*history, *added}})


def test_refresh_equals_a_full_build(spark, tmp_path):
    root = str(tmp_path / "fact")
    publish_fact(data(spark, **HISTORY), root)
    now = grown(spark, HISTORY, ADDED)
    new = {name: table(spark, name, rows) for name, rows in ADDED.items()}
    assert rows_of(refresh_fact(now, new, root)) == rows_of(now.fact)
    assert rows_of(refresh_fact(now, {}, root)) == rows_of(now.fact)


def test_untouched_keys_are_not_computed_again(spark, tmp_path):
    root = str(tmp_path / "fact")
    publish_fact(data(spark, **HISTORY), root)
    added = [dict(order_id="O3", line_no=2, sku="K0", quantity=1, unit_price=1.0)]
    now = grown(spark, HISTORY, dict(order_items=added))
    items = now.raw["order_items"].where("order_id <> 'O1'")  # would show if O1 were summed up again
    fact = refresh_fact(RiskData(spark, {**now.raw, "order_items": items}), {"order_items": table(spark, "order_items", added)}, root)
    assert {r.order_id: r.total_qty for r in fact.collect()} == {"O1": 1, "O2": 2, "O3": 4, "O4": 4}


def test_published_fact_keeps_its_types_without_any_order_time(spark, tmp_path):
    d = data(spark, shop_orders=[order("O1", order_ts=None)])
    types = dict(publish_fact(d, str(tmp_path / "fact")).dtypes)
    assert types == dict(d.fact.dtypes)


def test_wide_order_rows_are_exchanged_only_by_coupon_and_order(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        data(spark, **HISTORY).fact.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    wide = re.findall(r"\) Exchange\nInput \[\d+\]: .*net_amount.*\nArguments: hashpartitioning\((\w+)#", capsys.readouterr().out)
    assert sorted(wide) == ["coupon_id", "order_id"]
