"""Whether the fraud-control experiments spare honest customers, and how certain that is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.functions.columns import week_start
from riskgrid.plans.cleaning import NO_COUPON
from riskgrid.plans.controls import EXPERIMENT_DAYS, WEEKLY_COUPON_CAP, assignments

NORMAL_95 = 1.96  # standard errors on each side of a 95% margin


def in_window(assigned: DataFrame, events: DataFrame, at: str) -> DataFrame:
    """``events`` of assigned users, from their assignment to the end of the experiment's window."""
    days = F.create_map(*[F.lit(x) for pair in EXPERIMENT_DAYS.items() for x in pair])[F.col("experiment")]
    return (assigned.join(events, "user_id")
            .where((F.col(at) >= F.col("assigned_ts")) & (F.col(at) < F.col("assigned_ts") + F.make_dt_interval(days))))


def user_hits(assigned: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """(experiment, arm, user_id, units, hits) of each experiment's guardrail metric.

    Holding orders and asking for a one-time password must not cost sales: a unit is a
    session, a hit one with an order (a COD order for the password). The coupon cap must
    not keep away those who respect it: units are orders of users who never go beyond
    it, hits those with a coupon.
    """
    bought = (orders.where("session_id is not null").groupBy("session_id")
              .agg(F.max((F.col("payment_method") == "COD").cast("int")).alias("cod")).withColumn("bought", F.lit(1)))
    visits = in_window(assigned.where("experiment in ('hold_high_risk', 'cod_otp')"),
                       sessions.select("user_id", "session_id", "session_ts"), "session_ts").join(bought, "session_id", "left")
    hit = F.when(F.col("experiment") == "cod_otp", F.col("cod")).otherwise(F.col("bought"))
    keys = ["experiment", "arm", "user_id"]
    by_session = visits.groupBy(*keys).agg(F.count("*").alias("units"), F.coalesce(F.sum(hit), F.lit(0)).alias("hits"))

    placed = in_window(assigned.where("experiment = 'coupon_cap'"), orders.select("user_id", "order_ts", "coupon_id"), "order_ts")
    weeks = placed.groupBy(*keys, week_start(F.col("order_ts"))).agg(
        F.count("*").alias("units"), F.count_if(F.col("coupon_id") != NO_COUPON).alias("hits"))
    by_order = (weeks.groupBy(*keys).agg(F.sum("units").alias("units"), F.max("hits").alias("most"), F.sum("hits").alias("hits"))
                .where(F.col("most") <= WEEKLY_COUPON_CAP).drop("most"))
    return by_session.unionByName(by_order)


def experiment_guardrails(arms: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per experiment and arm, the guardrail metric with its standard error, and treatment's change against control.

    A user's sessions or orders resemble each other, so the error of hits / units comes
    from the users' sums, not from single units. The margin of the relative change adds
    the errors of both arms; a change within it may be chance.
    """
    assigned = assignments(arms).where(F.col("experiment").isin(*EXPERIMENT_DAYS))
    n, h = F.col("units"), F.col("hits")
    sums = user_hits(assigned, sessions, orders).groupBy("experiment", "arm").agg(
        F.count("*").alias("users"), F.sum(n).alias("units"), F.sum(h).alias("hits"),
        F.sum(h * h).alias("hh"), F.sum(h * n).alias("hn"), F.sum(n * n).alias("nn"))
    rate = F.try_divide("hits", "units").cast("double")
    squares = F.greatest(F.col("hh") - 2 * F.col("rate") * F.col("hn") + F.col("rate") ** 2 * F.col("nn"), F.lit(0.0))
    error = F.sqrt(F.try_divide(F.col("users"), F.col("users") - 1) * squares) / F.nullif("units", F.lit(0))
    rated = (assigned.select("experiment", "arm").distinct().join(sums, ["experiment", "arm"], "left")
             .withColumn("units", F.coalesce("units", F.lit(0))).withColumn("rate", rate).withColumn("std_error", error))
    both = Window.partitionBy("experiment")
    control_rate, control_error = (F.max(F.when(F.col("arm") == "control", F.col(c))).over(both) for c in ("rate", "std_error"))
    ratio = F.try_divide(F.col("rate"), F.col("control_rate"))
    margin = NORMAL_95 * F.try_divide(F.sqrt(F.col("std_error") ** 2 + (ratio * F.col("control_error")) ** 2), F.col("control_rate"))
    treated = F.col("arm") == "treatment"
    return (rated.withColumns({"control_rate": control_rate, "control_error": control_error})
            .select("experiment", "arm", "units", "rate", "std_error", F.when(treated, ratio - 1).alias("relative_change"),
                    F.when(treated, margin).alias("margin")))
