"""Fraud-control measurements against brute-force versions on rows built here."""

import datetime as dt
import random

import pytest

from riskgrid.plans import controls
from tests.builders import data, order

T0 = dt.datetime(2024, 1, 1)


def _brute_force_cap(rows):
    def monday(ts):
        return None if ts is None else (ts - dt.timedelta(days=ts.weekday())).date()
    groups = {}
    for r in rows:
        if r["coupon_id"] is None:
            continue
        groups.setdefault((r["user_id"], monday(r["order_ts"])), []).append(r)
    want = []
    for members in groups.values():
        members.sort(key=lambda r: (r["order_ts"] is None, r["order_ts"] or T0, r["order_id"]))
        want += [(r["order_id"], i + 1) for i, r in enumerate(members) if i + 1 > controls.WEEKLY_COUPON_CAP]
    return sorted(want)


def test_coupon_cap_violations_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        user = rnd.choice(["HOT"] * 8 + ["U1", "U2", "U3", "U4"])
        ts = None if rnd.random() < 0.05 else T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        coupon = rnd.choice([None, "C1", "C2"])
        rows.append(order(f"O{i:04d}", user_id=user, order_ts=ts, coupon_id=coupon, ingested_ts=T0))
    rows.append(order("O9998", user_id="U1", order_ts=T0 + dt.timedelta(hours=5), coupon_id="C1", ingested_ts=T0))
    rows.append(order("O9999", user_id="U1", order_ts=T0 + dt.timedelta(hours=5), coupon_id="C2", ingested_ts=T0))
    d = data(spark, shop_orders=rows)
    got = sorted((r.order_id, r.redemption_no) for r in controls.coupon_cap_violations(d.orders).collect())
    assert got == _brute_force_cap(rows)


def test_coupon_cap_numbering_across_sub_second_times(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        user = rnd.choice(["HOT"] * 6 + ["U1", "U2"])
        ts = T0 + dt.timedelta(days=rnd.randint(0, 9), seconds=rnd.randint(0, 3),
                               microseconds=rnd.choice([0, 1, 499_999, 500_000, 999_999]))
        rows.append(order(f"S{rnd.randint(0, 10**6):07d}-{i}", user_id=user, order_ts=ts,
                          coupon_id=rnd.choice(["C1", "C2", "C3"]), ingested_ts=T0))
    d = data(spark, shop_orders=rows)
    got = sorted((r.order_id, r.redemption_no) for r in controls.coupon_cap_violations(d.orders).collect())
    assert got == _brute_force_cap(rows)


def test_hold_threshold_sweep_matches_brute_force(spark):
    rnd = random.Random(9)
    fact_rows, outcome_rows = [], []
    for i in range(300):
        score = rnd.choice(range(0, 101, 5))
        fact_rows.append((f"O{i}", score, float(rnd.randint(100, 5000))))
        label = rnd.choice([0, 1, None])
        if label is not None:
            outcome_rows.append((f"O{i}", "reviewed", label))
    fact = spark.createDataFrame(fact_rows, "order_id string, risk_score int, gross_amount double")
    outcomes = spark.createDataFrame(outcome_rows, "order_id string, outcome string, is_fraud int")
    got = {r.threshold: r for r in controls.hold_threshold_sweep(fact, outcomes).collect()}
    labels = {o: y for o, _, y in outcome_rows}
    for t in controls.HOLD_THRESHOLDS:
        held = [f for f in fact_rows if f[1] >= t]
        tp = sum(1 for f in held if labels.get(f[0]) == 1)
        fp = sum(1 for f in held if labels.get(f[0]) == 0)
        tn = sum(1 for f in fact_rows if f[1] < t and labels.get(f[0]) == 0)
        loss = sum(f[2] for f in held if labels.get(f[0]) == 1)
        r = got[t]
        assert (r.held, r.tp, r.fp, r.tn) == (len(held), tp, fp, tn)
        assert r.loss_covered == pytest.approx(loss)
        assert r.precision == pytest.approx(tp / (tp + fp)) and r.fpr == pytest.approx(fp / (fp + tn))


def test_cod_otp_cohort(spark):
    rows = [order("O1", payment_method="COD", gross_amount=2500.0),
            order("O2", payment_method="COD", gross_amount=2000.0),   # not above the edge
            order("O3", payment_method="COD", gross_amount=None),     # unknown amount: other COD
            order("O4", payment_method="COD", gross_amount=3000.0),
            order("O5", payment_method="UPI", gross_amount=9000.0)]
    d = data(spark, shop_orders=rows)
    rto = spark.createDataFrame([("O1",), ("O3",), ("O5",)], "order_id string")
    got = {r.cohort: (r.orders, r.rto, r.rto_rate) for r in controls.cod_otp_cohort(d.orders, rto).collect()}
    assert got == {"above_2000": (2, 1, 0.5), "other_cod": (2, 1, 0.5)}


def test_experiment_windows_and_relative_change(spark):
    arms = spark.createDataFrame(
        [("U1", "cod_otp", "control", T0), ("U2", "cod_otp", "treatment", T0),
         ("U1", "cod_otp", "treatment", T0 + dt.timedelta(days=1))],  # later re-assignment is ignored
        "user_id string, experiment string, arm string, assigned_ts timestamp_ntz")
    rows = [order("O1", user_id="U1", payment_method="COD", gross_amount=2500.0, order_ts=T0 + dt.timedelta(days=1)),
            order("O2", user_id="U1", payment_method="COD", gross_amount=2500.0, order_ts=T0 + dt.timedelta(days=2)),
            order("O3", user_id="U2", payment_method="COD", gross_amount=2500.0, order_ts=T0 + dt.timedelta(days=1)),
            order("O4", user_id="U2", payment_method="COD", gross_amount=2500.0, order_ts=T0 + dt.timedelta(days=2)),
            order("O5", user_id="U2", payment_method="COD", gross_amount=2500.0,
                  order_ts=T0 + dt.timedelta(days=25))]  # outside the 21-day window
    d = data(spark, shop_orders=rows)
    rto = spark.createDataFrame([("O1",), ("O2",), ("O3",), ("O5",)], "order_id string")
    outcomes = spark.createDataFrame([], "order_id string, outcome string, is_fraud int")
    got = {r.arm: r for r in controls.experiment_readout(arms, d.orders, rto, outcomes).collect()}
    assert got["control"].orders == 2 and got["control"].metric == 1.0
    assert got["treatment"].orders == 2 and got["treatment"].metric == 0.5
    assert got["treatment"].relative_change == pytest.approx(-0.5) and got["treatment"].success == 1


def test_hold_threshold_sweep_of_no_orders_keeps_its_rows(spark):
    fact = spark.createDataFrame([], "order_id string, risk_score int, gross_amount double")
    rows = controls.hold_threshold_sweep(fact, spark.createDataFrame([], "order_id string, is_fraud int")).collect()
    assert rows and all((r.held, r.loss_covered, r.precision) == (0, 0.0, None) for r in rows)
