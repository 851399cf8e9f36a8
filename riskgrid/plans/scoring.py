"""Rule scoring: weights, penalty, clip, bands, reasons and actions.

A ``ScoringProfile`` holds every setting of a rule model, so the three models
in use share one feature table and differ only in configuration:

* ``DEFAULT`` - nine weighted flags plus a payment-failure penalty, clipped to
  100; a score of 0 has no band; reasons in fixed order.
* ``DOCUMENTED`` - the ten-signal model of the scoring guide: failures must
  precede a success, a disposable email domain counts, coupon counting skips
  the 'no coupon' marker and "new" means an account at most seven days old;
  reasons ranked by weight.
* ``FOUR_BAND`` - six signals, 5 points per failed attempt without cap, no
  clip, and a fourth 'Critical' band.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.columns import band, flag, reasons_by_rank, reasons_in_order


@dataclass(frozen=True)
class Signal:
    name: str          # reason label
    weight: int
    condition: str     # SQL condition over the feature table


@dataclass(frozen=True)
class ScoringProfile:
    name: str
    signals: tuple[Signal, ...]
    # Points per failed attempt and their cap (None: no cap); 0 disables the penalty.
    failure_points: int = 0
    failure_cap: int | None = None
    clip: int | None = 100
    # (low, high, label); intervals are (low, high] unless closed_low.
    bands: tuple[tuple[float, float, str], ...] = ()
    bands_closed_low: bool = False
    # Reason labels in fixed order, or None to rank the signals by weight.
    reason_rules: tuple[tuple[str, str], ...] | None = None
    score_type: str = "int"
    extra_inputs: tuple[str, ...] = field(default_factory=tuple)

    def score(self) -> Column:
        total = sum((F.when(F.expr(s.condition), F.lit(s.weight)).otherwise(F.lit(0)) for s in self.signals),
                    F.lit(0))
        if self.failure_points:
            fails = F.coalesce(F.col("payment_fail_count"), F.lit(0)) * self.failure_points
            fails = F.greatest(fails, F.lit(0))
            if self.failure_cap is not None:
                fails = F.least(fails, F.lit(self.failure_cap))
            total = total + fails
        if self.clip is not None:
            total = F.least(F.greatest(total, F.lit(0)), F.lit(self.clip))
        return total.cast(self.score_type)

    def band(self, score: Column) -> Column:
        return band(score, self.bands, self.bands_closed_low)

    def reasons(self, k: int = 3) -> Column:
        if self.reason_rules is not None:
            return reasons_in_order([(label, F.expr(cond)) for label, cond in self.reason_rules], k)
        return reasons_by_rank([(s.name, s.weight, F.expr(s.condition)) for s in self.signals], k)


DEFAULT = ScoringProfile(
    name="default",
    signals=(
        Signal("High Discount Usage", 10, "high_discount_flag = 1"),
        Signal("Repeat Coupon User", 10, "multi_coupon_user_flag = 1"),
        Signal("Multiple Payment Failures", 15, "payment_fail_before_success = 1"),
        Signal("Unusual Quantity", 10, "qty_outlier_flag = 1"),
        Signal("New User Account", 5, "new_user_flag = 1"),
        Signal("COD Payment", 10, "cod_flag = 1"),
        Signal("Late Night Order", 5, "late_night_flag = 1"),
        Signal("High Value Order", 10, "high_value_flag = 1"),
        Signal("Multi-order Session", 10, "multi_order_session_flag = 1"),
    ),
    failure_points=5, failure_cap=20, clip=100,
    bands=((0, 30, "Low"), (30, 60, "Medium"), (60, 100, "High")),
    # Reason labels of the default model, in the order they are listed.
    reason_rules=(
        ("Multiple Payment Failures", "payment_fail_before_success = 1"),
        ("High Discount Usage", "high_discount_flag = 1"),
        ("Repeat Coupon User", "multi_coupon_user_flag = 1"),
        ("Unusual Quantity", "qty_outlier_flag = 1"),
        ("New User + COD", "new_user_flag = 1 AND cod_flag = 1"),
        ("Late Night Order", "late_night_flag = 1"),
        ("High Value Order", "high_value_flag = 1"),
        ("Multiple Orders Same Session", "multi_order_session_flag = 1"),
    ),
)

# The default model's signals ranked by weight, ties in this listed order.
DEFAULT_BY_WEIGHT = (
    Signal("Multiple Payment Failures", 15, "payment_fail_before_success = 1"),
    Signal("High Discount Usage", 10, "high_discount_flag = 1"),
    Signal("Repeat Coupon User", 10, "multi_coupon_user_flag = 1"),
    Signal("Unusual Quantity", 10, "qty_outlier_flag = 1"),
    Signal("High Value Order", 10, "high_value_flag = 1"),
    Signal("COD Payment", 10, "cod_flag = 1"),
    Signal("Multi-order Session", 10, "multi_order_session_flag = 1"),
    Signal("Late Night Order", 5, "late_night_flag = 1"),
    Signal("New User Account", 5, "new_user_flag = 1"),
)

DOCUMENTED = ScoringProfile(
    name="documented",
    signals=(
        Signal("Multiple Payment Failures", 15, "coalesce(failures_before_success, 0) > 0"),
        Signal("Suspicious Email Domain", 15, "suspicious_email_flag = 1"),
        Signal("High Discount Usage", 10, "high_discount_flag = 1"),
        Signal("Repeat Coupon User", 10, "coalesce(real_coupon_count, 0) > 3"),
        Signal("Unusual Quantity", 10, "qty_outlier_flag = 1"),
        Signal("High Value Order", 10, "high_value_flag = 1"),
        Signal("COD Payment", 10, "cod_flag = 1"),
        Signal("Multi-order Session", 10, "multi_order_session_flag = 1"),
        Signal("Late Night Order", 5, "late_night_flag = 1"),
        Signal("New User Account", 5, "days_since_signup <= 7"),
    ),
    clip=100,
    bands=((0, 30, "Low"), (31, 60, "Medium"), (61, 100, "High")),
    bands_closed_low=True,
    extra_inputs=("failures_before_success", "suspicious_email_flag", "real_coupon_count", "days_since_signup"),
)

FOUR_BAND = ScoringProfile(
    name="four_band",
    signals=(
        Signal("High Discount Usage", 10, "high_discount_flag = 1"),
        Signal("Repeat Coupon User", 10, "coalesce(real_coupon_count, 0) > 3"),
        Signal("New User + COD", 15, "new_user_flag = 1 AND cod_flag = 1"),
        Signal("Late Night Order", 5, "late_night_flag = 1"),
        Signal("Unusual Quantity", 10, "qty_outlier_flag = 1"),
    ),
    failure_points=5, failure_cap=None, clip=None,
    bands=((-1e18, 25, "Low"), (25, 50, "Medium"), (50, 75, "High"), (75, 1e18, "Critical")),
    score_type="bigint",
    extra_inputs=("real_coupon_count",),
)

PROFILES = {p.name: p for p in (DEFAULT, DOCUMENTED, FOUR_BAND)}


def score_orders(features: DataFrame, profile: ScoringProfile = DEFAULT) -> DataFrame:
    """Add risk_score, risk_band and top_risk_reasons under ``profile``."""
    scored = features.withColumn("risk_score", profile.score())
    return (scored.withColumn("risk_band", profile.band(F.col("risk_score")))
            .withColumn("top_risk_reasons", profile.reasons()))


def default_flags(df: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Flags of the default model that derive from columns already on the row.

    ``thresholds`` holds the outlier cut-offs ``gross_p90`` and ``qty_p95``; a
    missing cut-off (no values at all) sets no flag.
    """
    out = (df.withColumn("payment_fail_count", F.coalesce(F.col("payment_fail_count"), F.lit(0)).cast("bigint"))
           .withColumn("payment_fail_before_success", flag(F.col("payment_fail_count") > 0))
           .withColumn("cod_flag", flag(F.col("payment_method") == "COD"))
           .withColumn("multi_order_session_flag",
                       F.coalesce(F.col("multi_order_session_flag"), F.lit(0)).cast("int"))
           .withColumn("multi_coupon_user_flag", F.coalesce(F.col("multi_coupon_user_flag"), F.lit(0)).cast("int")))
    if thresholds is not None:
        p90 = F.lit(thresholds.get("gross_p90")).cast("double")
        p95 = F.lit(thresholds.get("qty_p95")).cast("double")
        out = (out.withColumn("high_value_flag", flag(F.col("gross_amount") > p90))
               .withColumn("qty_outlier_flag", flag(F.col("total_qty") > p95)))
    return out


def recommended_action(score: Column) -> Column:
    """Action ladder; its edges differ from the band edges on purpose."""
    return (F.when(score >= 75, F.lit("HOLD - Manual Review"))
            .when(score >= 60, F.lit("CALL VERIFICATION"))
            .when(score >= 40, F.lit("ENHANCED MONITORING"))
            .otherwise(F.lit("STANDARD PROCESS")))


def reasons_by_weight(fact: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` active default-model signals, heaviest first."""
    rules = [(s.name, s.weight, F.expr(s.condition)) for s in DEFAULT_BY_WEIGHT]
    return fact.select("order_id", reasons_by_rank(rules, k).alias("reasons"))
