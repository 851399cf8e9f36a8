"""Reports with expected values worked out by hand."""

import datetime as dt

import pytest

from riskgrid.plans import cleaning, controls, guardrails, reports
from tests.builders import T0, data, order, session, user

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_impact_of_a_month_with_known_loss_and_reviews(spark):
    loss = spark.createDataFrame([(JAN, 430_000.0), (FEB, 100.0)], "month_start date, total_loss double")
    queued = spark.createDataFrame([(JAN,)] * 840 + [(FEB,)] * 10, "month_start date")
    got = by(reports.impact_scenarios(loss, queued), "month_start", "scenario")
    assert {s: (got[JAN, s].prevented, got[JAN, s].review_cost, got[JAN, s].net_savings) for s in ("worst", "base", "best")} == {
        "worst": (86_000.0, 12_600.0, 73_400.0), "base": (215_000.0, 12_600.0, 202_400.0), "best": (344_000.0, 12_600.0, 331_400.0)}
    assert got[JAN, "base"].total_cost == 37_600.0
    assert got[JAN, "base"].roi == pytest.approx(4.718, abs=1e-3)
    assert got[JAN, "base"].payback_days == pytest.approx(30 * 37_600 / 202_400)
    assert got[FEB, "base"].net_savings == -100.0 and got[FEB, "base"].payback_days is None


def test_business_kpis_and_monthly_loss(spark):
    d = data(spark,
             shop_orders=[order("O1", payment_method="COD", coupon_id="C", net_amount=90.0), order("O2", payment_method="COD"),
                          order("O3", order_ts=dt.datetime(2024, 2, 5)), order("O4", payment_method="cod")],
             refunds=[dict(refund_id=1, order_id="O1", refund_amount=10.0), dict(refund_id=2, order_id="O1", refund_amount=5.0),
                      dict(refund_id=3, order_id="O3", refund_amount=None), dict(refund_id=4, order_id="gone", refund_amount=99.0)],
             shipments=[dict(shipment_id=i, order_id=o, status="RTO") for i, o in enumerate(("O1", "O1", "O4"))])
    failures = spark.createDataFrame([("O2", 3), ("gone", 1)], "order_id string, payment_fail_count long")
    queue = spark.createDataFrame([("O1",), ("O1",), ("O4",)], "order_id string")
    kpis = reports.business_kpis(d.orders, d.refund_totals, d.rto, failures, queue).collect()
    assert [tuple(r) for r in kpis] == [(4, 0.5, 15.0, 0.5, 0.25, 0.25, 0.5)]
    loss = by(reports.monthly_loss(d.orders, d.refund_totals, d.rto, rto_loss_rate=0.5), "month_start")
    assert tuple(loss[JAN]) == (JAN, 3, 15.0, 45.0, 60.0) and tuple(loss[FEB]) == (FEB, 1, 0.0, 0.0, 0.0)


FACT = "order_id string, risk_score int, risk_band string, gross_amount double, top_category string"


def test_bands_and_categories(spark):
    fact = spark.createDataFrame(
        [("O1", 20, "Low", 10.0, "A"), ("O2", 30, "Low", None, "A"), ("O3", 70, "High", 5.0, "B"), ("O3", 70, "High", 5.0, "B"),
         ("O4", 0, None, 1.0, None)], FACT)
    assert {k: tuple(r)[1:] for k, r in by(reports.risk_band_summary(fact), "risk_band").items()} == {
        "Low": (2, 25.0, 10.0), "High": (2, 70.0, 10.0)}
    refunds = spark.createDataFrame([("O2", 1.0), ("O4", 1.0)], "order_id string, refund_amount double")
    risk = by(reports.category_refund_risk(fact, refunds), "top_category")
    assert tuple(risk["A"])[1:] == (2, 1, 0.5, pytest.approx(1 / 3), 1) and tuple(risk["B"])[1:] == (1, 0, 0.0, pytest.approx(1 / 3), 0)
    outcomes = spark.createDataFrame([("O1", 0), ("O2", 1), ("O3", 1), ("O4", 0), ("gone", 1)], "order_id string, is_fraud int")
    rates = by(controls.band_fraud_rates(fact, outcomes), "risk_band")
    assert {k: tuple(r)[1:] for k, r in rates.items()} == {"Low": (2, 1, 0.5), "High": (1, 1, 1.0), None: (1, 0, 0.0)}


def test_top_risk_segments(spark):
    columns = ("new_user_flag int, cod_flag int, shipping_city_tier string, late_night_flag int, payment_method string, "
               "multi_coupon_user_flag int, high_discount_flag int, risk_score int")
    fact = spark.createDataFrame([(1, 1, "Tier 3", 0, "COD", 0, 0, 40), (1, 1, "Tier 3", 0, "COD", 0, 1, 50),
                                  (1, 1, "Tier 1", 1, "Card", 0, 0, 60), (0, 0, "Tier 3", 1, "UPI", 1, 0, 90)], columns)
    got = by(reports.top_risk_segments(fact), "segment")
    assert {k: (r.orders, r.avg_risk_score, r["rank"]) for k, r in got.items()} == {
        "late_night_card": (1, 60.0, 1), "new_user_cod_tier3": (2, 45.0, 2), "multi_coupon_high_discount": (0, None, 3)}


def arms(spark, experiment, groups):
    return spark.createDataFrame([(u, experiment, arm, T0) for arm, users in groups.items() for u in users],
                                 "user_id string, experiment string, arm string, assigned_ts timestamp_ntz")


def test_conversion_guardrail(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    sessions = [session(f"C{i}", "U1", session_ts=day(1)) for i in range(4)] + [session(f"T{i}", "U2", session_ts=day(1)) for i in range(4)]
    sessions += [session("C9", "U1", session_ts=day(2)), session("T9", "U2", session_ts=day(3)), session("T8", "U2", session_ts=day(-1))]
    d = data(spark, sessions=sessions, shop_orders=[order("O1", "U1", "C0"), order("O2", "U1", "C1"), order("O3", "U2", "T0"),
                                                    order("O4", "U2", "T0")])
    rows = controls.conversion_guardrail(arms(spark, "hold_high_risk", {"control": ["U1"], "treatment": ["U2"]}), d.sessions, d.orders)
    assert [tuple(r)[1:] for r in rows.collect()] == [(4, 4, 0.5, 0.25, -0.5, 1)]


def test_experiment_guardrails(spark):
    visits = {"U1": (4, 2), "U2": (2, 2), "U3": (5, 1), "U4": (5, 3)}  # sessions, and those with an order
    later = T0 + dt.timedelta(days=3)
    sessions = [session(f"{u}-{i}", u, session_ts=later) for u, (n, _) in visits.items() for i in range(n)]
    orders = [order(f"O{u}-{i}", u, f"{u}-{i}") for u, (_, h) in visits.items() for i in range(h)]
    d = data(spark, sessions=sessions + [session("late", "U1", session_ts=T0 + dt.timedelta(days=30))], shop_orders=orders)
    assigned = arms(spark, "hold_high_risk", {"control": ["U1", "U2", "U9"], "treatment": ["U3", "U4"]})
    got = by(guardrails.experiment_guardrails(assigned, d.sessions, d.orders), "arm")
    # control: 4 of 6, users off by 2 - 4 * 2/3 = -2/3 and 2 - 2 * 2/3 = 2/3; treatment: 4 of 10, off by -1 and 1
    control, treated = (2 * 8 / 9) ** 0.5 / 6, (2 * 2) ** 0.5 / 10
    assert tuple(got["control"])[2:] == (6, pytest.approx(2 / 3), pytest.approx(control), None, None)
    margin = 1.96 * (treated ** 2 + (0.6 * control) ** 2) ** 0.5 / (2 / 3)
    assert tuple(got["treatment"])[2:] == (10, pytest.approx(0.4), pytest.approx(treated), pytest.approx(-0.4), pytest.approx(margin))


def test_kpi_alerts_with_missing_days(spark):
    # coupon use per day of January; days 4 and 5 have no order
    shares = {1: 1, 2: 0, 3: 1, 6: 0, 7: 1, 8: 0, 9: 1, 10: 0, 30: 2, 31: 2}
    orders = [order(f"O{day}-{i}", order_ts=dt.datetime(2024, 1, day, 9), coupon_id="C" if i < n else None)
              for day, n in shares.items() for i in range(2)]
    d = data(spark, shop_orders=orders)
    none = spark.createDataFrame([], "order_id string, payment_fail_count long")
    rows = reports.daily_kpi_alerts(d.orders, d.refund_totals, d.rto, none, none, days=28, min_days=7, deviations=1.5)
    got = {r.day.day: r for r in rows.where("kpi = 'coupon_use_rate' and city_tier = 'All'").collect()}
    assert sorted(got) == sorted(shares) and got[9].value == 0.5
    assert got[8].baseline_mean is None and got[9].baseline_mean is None and got[9].alert == 0  # five and six days before
    assert got[10].baseline_mean == pytest.approx(2 / 7)                                        # 1, 2, 3, 6, 7, 8 and 9 January
    assert got[30].baseline_mean == pytest.approx(1.5 / 7) and got[30].alert == 1               # from 2 January on
    assert rows.where("kpi = 'cod_rto_rate'").count() == 0


def test_data_quality_counts(spark):
    d = data(spark, users=[user("U1"), user("U1"), user("U2"), user(None)], sessions=[session("S1"), session("S1"), session("S1")],
             shop_orders=[order("O1", session_id="S1", discount_amount=150.0), order("O1"), order("O2")],
             order_items=[dict(order_id="O1", sku="K1"), dict(order_id="gone", sku="K9"), dict(order_id="O1", sku=None)],
             payments=[dict(payment_id=1, order_id="gone", status="x")], refunds=[dict(refund_id=1, order_id="O1", refund_amount=1.0)],
             coupons=[dict(coupon_id="C"), dict(coupon_id="C")], products=[dict(sku="K1"), dict(sku="K2")])
    r = d.raw
    report = cleaning.data_quality_report(r["users"], r["sessions"], r["shop_orders"], r["order_items"], r["payments"], r["refunds"],
                                          r["coupons"], r["products"], d.orders)
    assert {x.check_name: x.bad_rows for x in report.collect()} == {
        "duplicate_user_id": 1, "duplicate_session_id": 2, "duplicate_order_id": 1, "duplicate_coupon_id": 1, "duplicate_sku": 0,
        "null_session_id": 2, "orphan_order_items": 1, "orphan_payments": 1, "orphan_refunds": 0, "orders_without_items": 1,
        "unknown_sku": 1, "discount_over_100pct": 0}
