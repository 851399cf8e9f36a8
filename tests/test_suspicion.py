"""Account suspicion against a dense solution of the same random walk."""

import random

import numpy as np
import pytest

from riskgrid.plans.suspicion import account_suspicion
from tests.builders import data, order, session


def dense(pairs, known, restart=0.15):
    users, devices = sorted({u for u, _ in pairs}), sorted({d for _, d in pairs})
    uses = np.zeros((len(users), len(devices)))
    for u, d in pairs:
        uses[users.index(u), devices.index(d)] = 1
    step = (uses / uses.sum(axis=1, keepdims=True)) @ (uses / uses.sum(axis=0)).T
    start = np.array([u in known for u in users], dtype=float)
    if not start.any():
        return dict.fromkeys(users, 0.0)
    start /= start.sum()
    return dict(zip(users, restart * np.linalg.solve(np.eye(len(users)) - (1 - restart) * step.T, start)))


def check(spark, pairs, known, more_orders=()):
    sessions = [session(f"S{i}", u, device_id=d) for i, (u, d) in enumerate(pairs)]
    orders = [order(f"O{u}", u) for u in {u for u, _ in pairs} | known if u]
    outcomes = [dict(order_id=f"O{u}", outcome="x", is_fraud=int(u in known)) for u, _ in pairs if u]
    d = data(spark, sessions=sessions, shop_orders=[*orders, *more_orders], fraud_outcomes=outcomes)
    rows = account_suspicion(d.sessions, d.orders, d.raw["fraud_outcomes"]).collect()
    want = dense([(u, x) for u, x in pairs if u and x], known)
    assert {r.user_id: r.known_fraud for r in rows} == {u: int(u in known) for u in want}
    for r in rows:
        assert r.suspicion == pytest.approx(want[r.user_id], rel=1e-2, abs=1e-9)
    return {r.user_id: r.suspicion for r in rows}


def test_matches_the_dense_solution_with_a_busy_device(spark):
    rnd = random.Random(11)
    pairs = [(f"U{i:03d}", f"own{i}") for i in range(60)]                             # devices of one account each
    pairs += [(f"U{rnd.randrange(60):03d}", f"d{rnd.randrange(15)}") for _ in range(50)]  # links in all directions
    pairs += [(f"V{i:03d}", "busy") for i in range(250)] + [("U001", "busy"), ("V007", "d3")]
    pairs += [("W1", "far"), ("W2", "far"), ("W3", "alone"), (None, "busy"), ("W4", None), ("U001", "busy")]
    got = check(spark, pairs, {"U001", "U030", "V100", "W3"})
    assert sum(got.values()) == pytest.approx(1, abs=1e-6)
    assert got["W1"] == got["W2"] == 0


def test_long_chain_and_no_known_fraud(spark):
    chain = [(f"U{i:02d}", f"d{j}") for i in range(30) for j in (i, i + 1)]
    check(spark, chain, {"U00"})
    assert set(check(spark, chain[:6], set()).values()) == {0.0}
