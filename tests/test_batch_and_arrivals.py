"""The published batch run, scoring at arrival, and inputs with missing or extra columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskgrid.plans.batch_run import publish_run_outputs, run_batch
from riskgrid.plans.context import RiskData
from riskgrid.plans.features import ColumnCollisionError
from riskgrid.sources.readers import conform
from riskgrid.sources.sinks import latest_committed_run, read_published
from tests.builders import T0, data, order, table, user


def test_batch_run_publishes_every_output(spark, tmp_path):
    root = str(tmp_path / "out")
    assert latest_committed_run(spark, root) is None
    pays = [dict(payment_id=i, order_id="O1", status="failed") for i in range(5)]
    orders = [order("O1", shipping_pincode="4000\n01", payment_method="COD"), order("O1"), order("O2", gross_amount=900.0)]
    d = data(spark, shop_orders=orders, users=[user("U1", "new"), user("U1", "new")], payments=pays)
    counts = {r.table_name: r["rows"] for r in run_batch(d, root, csv_copies=True).collect()}
    assert counts == {"users": 2, "sessions": 0, "shop_orders": 3, "fact_orders_enriched": 2,
                      "fact_user_risk_weekly": 1, "investigation_queue": 1}
    rows = {"users_clean": 1, "sessions_clean": 0, "orders_clean": 2, "order_quarantine": 1, "data_quality_report": 12}
    assert {name: read_published(spark, root, name).count() for name in rows} == rows
    csv = {"investigation_queue": 1, "fact_orders_enriched_csv": 2, "fact_user_risk_weekly_csv": 1, "evidence_queue": 0}
    assert {name: read_published(spark, root, name, "csv").count() for name in csv} == csv


def test_run_outputs_hold_their_rows_and_are_replaced_together(spark, tmp_path):
    root = str(tmp_path / "out")
    odd = [' 560103', '4000\n01', 'a,"b"\\', "400001"]
    pays = [dict(payment_id=i, order_id=f"O{i % 4}", status="failed") for i in range(20)]
    d = data(spark, users=[user("U1", "new"), user("U1", "new")], payments=pays,
             shop_orders=[order(f"O{i}", shipping_pincode=pin, payment_method="COD") for i, pin in enumerate(odd)])
    first = publish_run_outputs(d, root).collect()
    rows = {r.output: r["rows"] for r in first}
    assert rows == {"orders_clean": 4, "users_clean": 1, "sessions_clean": 0, "order_quarantine": 2, "data_quality_report": 12,
                    "fact_orders_enriched": 4, "fact_user_risk_weekly": 1, "investigation_queue": 4, "evidence_queue": 0}
    for name in ("fact_orders_enriched", "investigation_queue"):
        assert {r.order_id: r.shipping_pincode for r in read_published(spark, root, name, "csv").collect()} == {
            f"O{i}": pin for i, pin in enumerate(odd)}
    assert read_published(spark, root, "fact_orders_enriched", "csv").columns == d.fact.columns
    assert read_published(spark, root, "evidence_queue", "csv").columns[-1] == "evidence_fields"  # no rows, but a header
    before = latest_committed_run(spark, root)
    facts = [f for name in ("fact_orders_enriched", "fact_user_risk_weekly")
             for f in read_published(spark, root, name, "csv").inputFiles()]
    assert facts and all(f.endswith(".csv.gz") for f in facts)
    assert publish_run_outputs(d, root).collect() == first and latest_committed_run(spark, root) > before


def test_account_age_decides_new_users_without_user_type(spark):
    d = data(spark, shop_orders=[order("O1"), order("O2", user_id="U2")],
             users=[user("U1", signup_ts=T0 - dt.timedelta(days=3)), user("U2")])
    users = conform(d.raw["users"].drop("user_type"), "users")
    fact = RiskData(spark, {**d.raw, "users": users}).fact
    assert {r.order_id: r.new_user_flag for r in fact.collect()} == {"O1": 1, "O2": 0}


def test_extra_order_column_named_like_a_feature_is_refused(spark):
    d = data(spark, shop_orders=[order("O1")])
    orders = d.raw["shop_orders"].withColumn("total_qty", F.lit(1))
    with pytest.raises(ColumnCollisionError, match="total_qty"):
        RiskData(spark, {**d.raw, "shop_orders": orders}).fact
