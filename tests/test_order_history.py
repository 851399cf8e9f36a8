"""Running totals against a scan of all events, with a busy key spread over many slices."""

import datetime as dt
import random

from riskgrid.operators.history import totals_before
from riskgrid.plans.order_history import order_features_at_order_time
from tests.builders import T0, data, order, session


def test_totals_match_a_scan_of_all_events(spark):
    rnd = random.Random(5)
    time = lambda: T0 + dt.timedelta(seconds=rnd.randrange(0, 7200, 20))
    key = lambda: rnd.choice(["busy"] * 8 + ["a", "b", None])
    events = [(key(), time(), rnd.randint(1, 5), 1) for _ in range(400)] + [("a", None, 1, 1)]
    moments = [(i, key(), time()) for i in range(200)] + [(200, "only asked", T0)]
    e = spark.createDataFrame(events, "k string, at timestamp_ntz, amount int, n int").repartition(4)
    m = spark.createDataFrame(moments, "id int, k string, at timestamp_ntz")
    for inclusive in (False, True):
        for seconds in (60, 3600):
            got = totals_before(m, e, "k", "at", ["amount", "n"], inclusive, seconds).collect()
            want = {i: tuple(sum(x[c] for x in events if x[0] == k and x[1] and (x[1] < t or inclusive and x[1] == t))
                             for c in (2, 3)) for i, k, t in moments if k}
            assert {r.id: (r.amount, r.n) for r in got} == want and len(got) == len(want)


def test_only_what_was_known_at_the_order_counts(spark):
    hours = lambda n: T0 + dt.timedelta(hours=n)
    d = data(
        spark,
        shop_orders=[order("O1", "U1", "S1", hours(0), coupon_id="C1"), order("O2", "U1", "S2", hours(10)),
                     order("O3", "U1", None, hours(20), coupon_id="C1"), order("O4", "U2", "S9", hours(30)),
                     order("O5", "U1", "S2", hours(10), coupon_id="C2")],
        sessions=[session("S1", "U1", device_id="D", session_ts=hours(0)), session("S2", "U1", device_id="D", session_ts=hours(9)),
                  session("S3", "U2", device_id="D", session_ts=hours(10)), session("S4", "U3", device_id="D", session_ts=hours(11))],
        payments=[dict(payment_id=1, order_id="O1", status="failed", attempt_ts=hours(1)),
                  dict(payment_id=1, order_id="O1", status="failed", attempt_ts=hours(1)),
                  dict(payment_id=2, order_id="O1", status="failed", attempt_ts=hours(10)),
                  dict(payment_id=3, order_id="O2", status="failed", attempt_ts=hours(9)),
                  dict(payment_id=4, order_id="O3", status="failed", attempt_ts=hours(19))],
        shipments=[dict(shipment_id=1, order_id="O1", status="RTO", status_ts=hours(12)),
                   dict(shipment_id=2, order_id="O1", status="RTO", status_ts=hours(13))],
        refunds=[dict(refund_id=1, order_id="O1", refund_amount=5.0, refund_ts=hours(5)),
                 dict(refund_id=2, order_id="O1", refund_amount=None, refund_ts=hours(5)),
                 dict(refund_id=3, order_id="O2", refund_amount=7.0, refund_ts=hours(15))])
    rows = order_features_at_order_time(d.orders, d.sessions, d.raw["payments"], d.raw["shipments"], d.raw["refunds"]).collect()
    assert {r.order_id: tuple(r)[1:] for r in rows} == {
        "O1": (0, 0, 0, 0.0, 1, 1), "O2": (1, 1, 0, 5.0, 2, 2), "O5": (1, 1, 0, 5.0, 2, 2),
        "O3": (3, 3, 1, 12.0, 3, 0), "O4": (0, 0, 0, 0.0, 1, 0)}
