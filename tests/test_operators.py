"""Quantiles and deduplication against brute-force versions on generated rows."""

import datetime as dt
import random

import numpy as np
import pytest

from riskgrid.operators.dedup import keep_earliest
from riskgrid.operators.quantiles import approx_quantiles, exact_quantiles


def _values(n, seed, dup_every=0, null_every=0):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        if null_every and i % null_every == 0:
            out.append(None)
        elif dup_every and i % dup_every == 0:
            out.append(42.0)
        else:
            out.append(round(rnd.lognormvariate(5, 1.5), 2))
    return out


@pytest.mark.parametrize("n,dup,nulls", [(1, 0, 0), (2, 0, 0), (7, 0, 2), (1000, 0, 0), (5000, 3, 11),
                                         (20000, 0, 0), (3000, 1, 0)])
def test_exact_quantiles_equal_numpy_linear(spark, n, dup, nulls):
    vals = _values(n, seed=n, dup_every=dup, null_every=nulls)
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    specs = {f"q{int(q * 100)}": ("x", q) for q in (0.0, 0.5, 0.9, 0.95, 1.0)}
    got = exact_quantiles(df, specs)
    present = np.array([v for v in vals if v is not None])
    for name, (_, q) in specs.items():
        if len(present) == 0:
            assert got[name] is None
        else:
            assert got[name] == pytest.approx(float(np.percentile(present, q * 100)), rel=1e-12, abs=1e-9)


def test_exact_quantiles_of_all_nulls_are_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, {"p": ("x", 0.9)}) == {"p": None}


def test_exact_quantiles_with_one_value_holding_a_third_of_rows(spark):
    vals = [500.0] * 3000 + [float(i) for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(8)
    got = exact_quantiles(df, {"p90": ("x", 0.9), "p30": ("x", 0.3)})
    assert got["p90"] == pytest.approx(float(np.percentile(vals, 90)))
    assert got["p30"] == pytest.approx(float(np.percentile(vals, 30)))


def test_approx_quantiles_within_rank_error(spark):
    vals = _values(20000, seed=3)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = approx_quantiles(df, {"p90": ("x", 0.9)})["p90"]
    ranks = np.sort(np.array(vals))
    rank = np.searchsorted(ranks, got, side="right") / len(ranks)
    assert abs(rank - 0.9) <= 1 / 10_000 + 1 / len(ranks)


def test_keep_earliest_matches_brute_force(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = rnd.choice(["A"] * 200 + [f"K{j}" for j in range(60)] + [None] * 10)
        arrival = None if rnd.random() < 0.05 else t0 + dt.timedelta(hours=rnd.randint(0, 5))
        rows.append((key, arrival, rnd.choice(["x", "y", None]), rnd.randint(0, 3)))
    rows += [rows[5], rows[6]]  # exact repeats
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, a string, b int").repartition(7)
    got = sorted(tuple(r) for r in keep_earliest(df, "k", "ts").collect())

    def order_key(r):  # nulls first, field by field
        return tuple((v is not None, v) for v in (r[1], r[2], r[3]))
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or order_key(r) < order_key(best[r[0]]):
            best[r[0]] = r
    assert got == sorted(best.values())


@pytest.mark.parametrize("accuracy", [10, 100])
def test_exact_quantiles_take_several_turns_with_a_coarse_sketch(spark, accuracy):
    rnd = random.Random(accuracy)
    vals = [rnd.random() * 1e6 for _ in range(30000)] + [123.0] * 500 + [None] * 40
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(6)
    specs = {"p90": ("x", 0.9), "p95": ("x", 0.95), "p0": ("x", 0.0), "p50": ("x", 0.5), "p100": ("x", 1.0)}
    got = exact_quantiles(df, specs, accuracy=accuracy)
    present = np.array([v for v in vals if v is not None])
    for name, (_, q) in specs.items():
        assert got[name] == pytest.approx(float(np.percentile(present, q * 100)), rel=1e-12, abs=1e-9)
