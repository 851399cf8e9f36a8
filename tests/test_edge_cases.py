"""Hand-computed cases for the semantics that are easy to get subtly wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskgrid.functions.columns import city_tier, effective_discount_pct, week_start
from riskgrid.plans import features as feat
from riskgrid.plans import marts
from riskgrid.plans.features import ColumnCollisionError
from riskgrid.plans.scoring import DEFAULT, DOCUMENTED, FOUR_BAND, recommended_action
from tests.builders import T0, data, order, session, user


def by_id(df, key="order_id"):
    return {r[key]: r for r in df.collect()}


def test_bands_leave_zero_unbanded(spark):
    df = spark.createDataFrame([(s,) for s in (0, 5, 30, 35, 60, 65)], "s int")
    got = [r[0] for r in df.select(DEFAULT.band(F.col("s"))).collect()]
    assert got == [None, "Low", "Low", "Medium", "Medium", "High"]


def test_no_coupon_counts_as_a_coupon_id(spark):
    d = data(spark, shop_orders=[order("O1", coupon_id="A"), order("O2", coupon_id="B"),
                                 order("O3", coupon_id="C"), order("O4", coupon_id=None)],
             users=[user("U1")])
    counts = feat.user_coupon_counts(d.orders).collect()
    assert [(r.coupon_count, r.multi_coupon_user_flag) for r in counts] == [(4, 1)]
    fact = by_id(d.fact)
    assert all(fact[o].multi_coupon_user_flag == 1 for o in ("O1", "O2", "O3", "O4"))


def test_failure_count_and_penalty(spark):
    pays = ([dict(payment_id=1, order_id="O1", status="failed")]
            + [dict(payment_id=10 + i, order_id="O2", status="failed") for i in range(4)]
            + [dict(payment_id=20 + i, order_id="O3", status="failed") for i in range(5)]
            + [dict(payment_id=99, order_id="O3", status="FAILED")])
    # Order O4 carries the high amounts so the others are not value outliers.
    orders = [order(o, session_id=f"S{o}", order_ts=T0) for o in ("O1", "O2", "O3")]
    orders.append(order("O4", session_id="S4", gross_amount=1000.0))
    d = data(spark, shop_orders=orders, users=[user("U1")], payments=pays)
    fact = by_id(d.fact)
    assert [fact[o].risk_score for o in ("O1", "O2", "O3")] == [20, 35, 35]
    assert fact["O1"].top_risk_reasons == "Multiple Payment Failures"


def test_profile_example_scores(spark):
    # One failure before success, high discount, COD, late night, returning 30-day-old account.
    ts = dt.datetime(2024, 1, 31, 23, 30)
    orders = [order("O1", session_id="S1", order_ts=ts, discount_amount=40.0, gross_amount=100.0,
                    payment_method="COD"),
              order("O2", user_id="U2", session_id="S2", gross_amount=500.0)]
    pays = [dict(payment_id=1, order_id="O1", status="failed", attempt_ts=ts),
            dict(payment_id=2, order_id="O1", status="success", attempt_ts=ts + dt.timedelta(minutes=2))]
    users = [user("U1", signup_ts=ts - dt.timedelta(days=30)), user("U2")]
    d = data(spark, shop_orders=orders, users=users, payments=pays)
    fact = d.fact.where("order_id = 'O1'")
    assert fact.first().risk_score == 45
    extra = (fact.join(feat.failures_before_success(d.raw["payments"]).select("order_id", "failures_before_success"),
                       "order_id", "left")
             .join(d.suspicious_users, "user_id", "left")
             .join(feat.user_real_coupon_counts(d.orders), "user_id", "left")
             .withColumn("days_since_signup", F.lit(30)))
    doc = extra.select(DOCUMENTED.score().alias("s"), DOCUMENTED.band(DOCUMENTED.score()).alias("b")).first()
    assert (doc.s, doc.b) == (40, "Medium")
    four = extra.select(FOUR_BAND.score().alias("s"), FOUR_BAND.band(FOUR_BAND.score()).alias("b")).first()
    assert (four.s, four.b) == (20, "Low")


def test_device_reuse_counts_sessions_per_type(spark):
    d = data(spark, shop_orders=[order("O1", session_id="S1")], users=[user("U1")],
             sessions=[session("S1"), session("S2"), session("S3"), session("S4", device_type=None)])
    assert by_id(d.fact)["O1"].device_reuse_count == 3


def test_item_stats_ignore_quantity_in_price_sum(spark):
    d = data(spark, order_items=[dict(order_id="O1", line_no=1, sku="A", quantity=2, unit_price=10.0),
                                 dict(order_id="O1", line_no=2, sku="B", quantity=3, unit_price=None),
                                 dict(order_id="O2", line_no=1, sku="A", quantity=None, unit_price=None)])
    got = by_id(feat.item_stats(d.raw["order_items"]))
    assert (got["O1"].total_qty, got["O1"].gross_amount_check, got["O1"].item_count) == (5, 10.0, 1)
    assert (got["O2"].total_qty, got["O2"].gross_amount_check, got["O2"].item_count) == (0, 0.0, 0)


def test_refund_totals_repeat_on_every_week(spark):
    orders = [order("O1", order_ts=dt.datetime(2024, 1, 2)), order("O2", order_ts=dt.datetime(2024, 1, 9))]
    refunds = [dict(refund_id=1, order_id="O1", refund_amount=10.0), dict(refund_id=2, order_id="O1", refund_amount=15.0),
               dict(refund_id=3, order_id="OX", refund_amount=7.0)]
    d = data(spark, shop_orders=orders, users=[user("U1")], refunds=refunds)
    weeks = d.weekly().collect()
    assert sorted((str(r.week_start), r.refunds_count, r.refund_amount) for r in weeks) == [
        ("2024-01-01", 1, 25.0), ("2024-01-08", 1, 25.0)]
    assert marts.run_summary(d.fact, d.raw["refunds"]).first().total_refund_loss == 32.0


def test_late_night_edges(spark):
    stamps = [dt.datetime(2024, 1, 1, 22, 59, 59), dt.datetime(2024, 1, 1, 23, 0, 0),
              dt.datetime(2024, 1, 2, 5, 59, 59), dt.datetime(2024, 1, 2, 6, 0, 0)]
    d = data(spark, shop_orders=[order(f"O{i}", order_ts=t) for i, t in enumerate(stamps)])
    got = by_id(feat.time_columns(d.orders))
    assert [got[f"O{i}"].late_night_flag for i in range(4)] == [0, 1, 1, 0]


def test_score_is_clipped_at_100(spark):
    ts = dt.datetime(2024, 1, 10, 23, 30)
    coupons = ["A", "B", "C", "D"]
    orders = [order(f"O{i}", session_id="S1", order_ts=ts, coupon_id=c, discount_amount=50.0, gross_amount=100.0,
                    payment_method="COD") for i, c in enumerate(coupons)]
    orders.append(order("O9", session_id="S1", order_ts=ts, coupon_id="A", discount_amount=5000.0,
                        gross_amount=10000.0, payment_method="COD"))
    items = [dict(order_id="O9", line_no=1, sku="X", quantity=500, unit_price=1.0)]
    items += [dict(order_id=f"O{i}", line_no=1, sku="X", quantity=1, unit_price=1.0) for i in range(4)]
    pays = [dict(payment_id=i, order_id="O9", status="failed") for i in range(4)]
    d = data(spark, shop_orders=orders, users=[user("U1", user_type="new")], order_items=items, payments=pays)
    row = by_id(d.fact)["O9"]
    flags = [row.high_discount_flag, row.multi_coupon_user_flag, row.payment_fail_before_success,
             row.qty_outlier_flag, row.new_user_flag, row.cod_flag, row.late_night_flag, row.high_value_flag,
             row.multi_order_session_flag]
    assert flags == [1] * 9
    assert row.risk_score == 100 and row.risk_band == "High"


def test_effective_discount_special_cases(spark):
    rows = [(30.0, 100.0), (31.0, 100.0), (0.0, 0.0), (5.0, 0.0), (5.0, None), (-5.0, 0.0)]
    df = spark.createDataFrame(rows, "d double, g double")
    got = df.select(effective_discount_pct(F.col("d"), F.col("g")).alias("p")).collect()
    pct = [r.p for r in got]
    assert pct[:3] == [30.0, 31.0, 0.0] and pct[3] == float("inf") and pct[4] == 0.0 and pct[5] == float("-inf")
    assert [1 if p > 30 else 0 for p in pct] == [0, 1, 0, 1, 0, 0]


def test_top_category_ties_unknowns_and_missing_lines(spark):
    d = data(spark, shop_orders=[order("O1"), order("O2"), order("O3")],
             order_items=[dict(order_id="O1", line_no=1, sku="SB"), dict(order_id="O1", line_no=2, sku="SA"),
                          dict(order_id="O2", line_no=1, sku="NOPE"), dict(order_id="O2", line_no=2, sku=None)],
             products=[dict(sku="SA", category="A", details=None, tags=[]),
                       dict(sku="SB", category="B", details=None, tags=[])])
    got = by_id(feat.top_category(d.raw["order_items"], d.raw["products"]))
    assert got["O1"].top_category == "A" and got["O2"].top_category == "Unknown" and "O3" not in got
    assert by_id(d.fact)["O3"].top_category is None


def test_repeated_sku_counts_its_line_twice(spark):
    d = data(spark, order_items=[dict(order_id="O1", line_no=1, sku="S1"), dict(order_id="O1", line_no=2, sku="S2")],
             products=[dict(sku="S1", category="Z", details=None, tags=[]),
                       dict(sku="S1", category="Z", details=None, tags=[]),
                       dict(sku="S2", category="A", details=None, tags=[])])
    assert by_id(feat.top_category(d.raw["order_items"], d.raw["products"]))["O1"].top_category == "Z"


def test_account_age_in_whole_days(spark):
    signup = dt.datetime(2024, 1, 1)
    stamps = {"O1": signup + dt.timedelta(days=7, hours=23), "O2": signup + dt.timedelta(days=8),
              "O3": signup - dt.timedelta(hours=1)}
    orders = [order(o, order_ts=t) for o, t in stamps.items()] + [order("O4", user_id="U2")]
    d = data(spark, shop_orders=orders, users=[user("U1", signup_ts=signup), user("U2", signup_ts=None)])
    joined = d.orders.join(d.users.select("user_id", "signup_ts", "user_type"), "user_id", "left")
    got = by_id(feat.new_user_columns(joined))
    assert [got[o].days_since_signup for o in ("O1", "O2", "O3", "O4")] == [7, 8, -1, None]
    assert [got[o].new_by_age_flag for o in ("O1", "O2", "O3", "O4")] == [1, 0, 1, 0]


def test_null_session_matches_nothing(spark):
    d = data(spark, shop_orders=[order("O1", session_id=None), order("O2", session_id=None)], users=[user("U1")],
             sessions=[session(None)])
    fact = by_id(d.fact)
    for o in ("O1", "O2"):
        assert fact[o].device_type is None and fact[o].orders_per_session is None
        assert fact[o].multi_order_session_flag == 0


def test_earliest_arrival_wins(spark):
    d = data(spark, shop_orders=[order("O1", gross_amount=20.0, ingested_ts=dt.datetime(2024, 1, 11)),
                                 order("O1", gross_amount=10.0, ingested_ts=dt.datetime(2024, 1, 10)),
                                 order("O1", gross_amount=5.0, ingested_ts=dt.datetime(2024, 1, 10),
                                       payment_method="Wallet")])
    got = d.orders.collect()
    # Same arrival time: the tie goes to the row whose columns sort lowest ("UPI" < "Wallet" is not reached:
    # gross 5.0 vs 10.0 is compared first because gross comes before the payment method).
    assert len(got) == 1 and got[0].gross_amount == 5.0


def test_duplicate_coupon_fans_out_and_flags_session(spark):
    d = data(spark, shop_orders=[order("O1", session_id="S1", coupon_id="C1")], users=[user("U1")],
             coupons=[dict(coupon_id="C1", discount_pct=10.0), dict(coupon_id="C1", discount_pct=20.0)])
    rows = d.fact.collect()
    assert len(rows) == 2 and all(r.multi_order_session_flag == 1 for r in rows)
    assert sorted(r.discount_pct for r in rows) == [10.0, 20.0]


@pytest.mark.parametrize("pin,tier", [("110001", "Tier 1"), ("500001", "Tier 2"), ("990001", "Tier 3"),
                                      ("011001", "Tier 1"), (None, "Unknown"), ("560103.0", "Tier 1"),
                                      (" 560103", "Tier 1"), ("N/A", "Unknown"), ("-", "Unknown"),
                                      ("56O103", "Unknown"), ("000000", "Tier 3"), ("5", "Tier 3"),
                                      ("560103\n", "Unknown"), ("560103.", "Unknown")])
def test_city_tier(spark, pin, tier):
    df = spark.createDataFrame([(pin,)], "p string")
    assert df.select(city_tier(F.col("p"))).first()[0] == tier


def test_cod_alone_scores_but_reads_low_risk(spark):
    d = data(spark, shop_orders=[order("O1", session_id="S1", payment_method="COD"),
                                 order("O2", user_id="U2", session_id="S2", gross_amount=1000.0)],
             users=[user("U1"), user("U2")])
    row = by_id(d.fact)["O1"]
    assert (row.risk_score, row.top_risk_reasons) == (10, "Low Risk")


def test_action_ladder(spark):
    df = spark.createDataFrame([(s,) for s in (35, 40, 55, 60, 70, 75)], "s int")
    got = [r[0] for r in df.select(recommended_action(F.col("s"))).collect()]
    assert got == ["STANDARD PROCESS", "ENHANCED MONITORING", "ENHANCED MONITORING", "CALL VERIFICATION",
                   "CALL VERIFICATION", "HOLD - Manual Review"]


def test_extra_column_colliding_with_enrichment_is_rejected(spark):
    d = data(spark, shop_orders=[order("O1")])
    orders = d.orders.withColumn("device_type", F.lit("x"))
    with pytest.raises(ColumnCollisionError):
        feat.base_rows(orders, d.users, d.sessions, d.raw["coupons"])


def test_later_order_changes_earlier_flags(spark):
    base = [order("O1", coupon_id="A", session_id="S1"), order("O2", coupon_id="B", session_id="S2"),
            order("O3", coupon_id="C", session_id="S3")]
    later = order("O4", coupon_id="D", session_id="S4", order_ts=T0 + dt.timedelta(days=3))
    before = by_id(data(spark, shop_orders=base, users=[user("U1")]).fact)
    after = by_id(data(spark, shop_orders=base + [later], users=[user("U1")]).fact)
    for o in ("O1", "O2", "O3"):
        assert after[o].risk_score == before[o].risk_score + 10


def test_percentile_interpolates_and_flags_strictly_above(spark):
    orders = [order(f"O{i}", session_id=f"S{i}", gross_amount=g) for i, g in enumerate((1.0, 2.0, 3.0, 10.0))]
    d = data(spark, shop_orders=orders, users=[user("U1")])
    th = feat.outlier_thresholds(d.base_with_qty).first()
    assert th.gross_p90 == pytest.approx(7.9)
    fact = by_id(d.fact)
    assert [fact[f"O{i}"].high_value_flag for i in range(4)] == [0, 0, 0, 1]


def test_value_zscore_within_category(spark):
    orders = [order("O1", gross_amount=10.0), order("O2", gross_amount=20.0), order("O3", gross_amount=30.0),
              order("O4", gross_amount=99.0)]
    items = [dict(order_id=o, line_no=1, sku="SA") for o in ("O1", "O2", "O3")] + [
        dict(order_id="O4", line_no=1, sku="SB")]
    products = [dict(sku="SA", category="A", details=None, tags=[]), dict(sku="SB", category="B", details=None, tags=[])]
    d = data(spark, shop_orders=orders, order_items=items, products=products)
    z = by_id(feat.with_value_zscore(d.base_with_category))
    assert [round(z[o].order_value_zscore, 9) for o in ("O1", "O2", "O3", "O4")] == [-1.0, 0.0, 1.0, 0.0]


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, 59),), (dt.datetime(2024, 1, 8),)], "t timestamp_ntz")
    assert [str(r[0]) for r in df.select(week_start(F.col("t"))).collect()] == ["2024-01-01", "2024-01-08"]


def test_empty_queue_keeps_its_columns(spark):
    d = data(spark, shop_orders=[order("O1", session_id="S1"), order("O2", session_id="S2")], users=[user("U1")])
    q = d.queue()
    assert q.count() == 0 and len(q.columns) == 13
