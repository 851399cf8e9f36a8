"""Reports recomputed by brute force in pandas from the fact they summarise."""

import math
import os

import pandas as pd
import pytest

from riskgrid import jobs
from riskgrid.plans import reports
from riskgrid.plans.context import RiskData

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scored(request, spark, data_root):
    d = RiskData.from_folder(spark, os.path.join(data_root, request.param))
    fact = d.fact.persist()
    yield d, fact, fact.toPandas()
    fact.unpersist()


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_band_distribution(scored):
    _, fact, pdf = scored
    got = {r.risk_band: (r.orders, r.share) for r in reports.band_distribution(fact).collect()}
    counts = pdf["risk_band"].value_counts(dropna=False)
    assert sum(n for n, _ in got.values()) == len(pdf)
    for band, n in counts.items():
        key = None if pd.isna(band) else band
        assert got[key][0] == n and close(got[key][1], n / len(pdf))


def test_risk_kpis(scored):
    _, fact, pdf = scored
    r = reports.risk_kpis(fact).collect()[0]
    cod = pdf[pdf.cod_flag == 1]
    assert close(r.high_risk_rate, (pdf.risk_score > 60).mean())
    assert close(r.avg_risk_score, pdf.risk_score.mean())
    assert r.queue_size == pdf.risk_band.isin(["Medium", "High"]).sum()
    assert close(r.cod_high_risk_share, (cod.risk_band == "High").mean() if len(cod) else None)
    assert close(r.payment_failure_rate, (pdf.payment_fail_count > 0).mean())


def test_signal_prevalence(scored):
    _, fact, pdf = scored
    got = {r.signal: r for r in reports.signal_prevalence(fact).collect()}
    for name in reports.SIGNAL_FLAGS:
        assert got[name].rows == len(pdf) and close(got[name].share, pdf[name].mean())
    new = pdf[pdf.new_user_flag == 1]
    assert got["cod_among_new_users"].rows == len(new)
    assert close(got["cod_among_new_users"].share, new.cod_flag.mean() if len(new) else None)


def test_fraud_patterns(scored):
    _, fact, pdf = scored
    got = {r.pattern: r for r in reports.fraud_patterns(fact).collect()}
    masks = [pdf.payment_fail_before_success == 1, pdf.late_night_flag == 1, pdf.high_discount_flag == 1,
             (pdf.new_user_flag == 1) & (pdf.cod_flag == 1), pdf.high_value_flag == 1]
    for (name, _), mask, loss in zip(reports.FRAUD_PATTERNS, masks, reports.PATTERN_UNIT_LOSS):
        assert got[name].orders == mask.sum() and close(got[name].loss_proxy, mask.sum() * loss)


def test_pattern_concentration(scored):
    _, fact, pdf = scored
    got = sorted((r.pattern, r.dimension, r.value, r.orders, r.rank)
                 for r in reports.pattern_concentration(fact, k=3).collect())
    masks = dict(zip([n for n, _ in reports.FRAUD_PATTERNS],
                     [pdf.payment_fail_before_success == 1, pdf.late_night_flag == 1, pdf.high_discount_flag == 1,
                      (pdf.new_user_flag == 1) & (pdf.cod_flag == 1), pdf.high_value_flag == 1]))
    want = []
    for name, mask in masks.items():
        sub = pdf[mask]
        for dim in reports.CONCENTRATION_DIMENSIONS:
            vc = sub[dim].dropna().astype(str).value_counts()
            ranked = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
            want += [(name, dim, v, n, i + 1) for i, (v, n) in enumerate(ranked)]
    assert got == sorted(want)


def test_segment_heatmap_margins_add_up(scored):
    _, fact, pdf = scored
    rows = reports.segment_heatmap(fact).collect()
    grand = [r for r in rows if r.tier_total == 1 and r.method_total == 1]
    assert len(grand) == 1 and grand[0].orders == len(pdf)
    cells = [r for r in rows if r.tier_total == 0 and r.method_total == 0]
    assert sum(r.orders for r in cells) == len(pdf)
    by_cell = pdf.groupby(["shipping_city_tier", "payment_method"], dropna=False).size()
    assert len(cells) == len(by_cell)


def test_queue_action_mix_and_reasons(scored):
    d, fact, pdf = scored
    queue = d.queue(fact, sort=False)
    mix = {r.recommended_action: r.orders for r in reports.queue_action_mix(queue).collect()}
    queued = pdf[pdf.risk_band.isin(["Medium", "High"])]
    assert sum(mix.values()) == len(queued)
    labels = queued.top_risk_reasons.str.split(" | ", regex=False).explode().value_counts()
    ranked = sorted(labels.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r.reason, r.orders) for r in reports.queue_top_reasons(queue).orderBy("rank").collect()]
    assert got == ranked


def test_risk_trend_by_week(scored):
    _, fact, pdf = scored
    got = {r.period_start: r for r in reports.risk_trend(fact, "week").collect()}
    sub = pdf[pdf.order_ts.notna()]
    for week, grp in sub.groupby("week_start"):
        r = got[week]
        assert r.orders == len(grp) and close(r.avg_risk_score, grp.risk_score.mean())
        assert close(r.high_share, (grp.risk_band == "High").mean())


def test_monthly_loss_reconciles_with_order_refunds(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    d = RiskData.from_folder(spark, tables)
    loss = jobs.monthly_loss(spark, tables).toPandas()
    orders = d.orders.where("order_ts is not null").select("order_id").toPandas()
    refunds = d.refund_totals.toPandas()
    kept = refunds[refunds.order_id.isin(orders.order_id)]
    assert close(loss.refund_loss.sum(), kept.refund_amount.fillna(0).sum())
    assert loss.orders.sum() == len(orders)
