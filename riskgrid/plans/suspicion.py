"""Suspicion of accounts that share devices with confirmed fraud.

Suspicion is where an endless random walk spends its time. The walk starts at an
account with confirmed fraud. At each step it returns to such an account with
probability ``restart``; otherwise it goes through one of the present account's
devices to one of that device's accounts.

For device d with a_d accounts let y_d be the suspicion that passes to each account
through it. With n_v devices of account v, e_v of them used by nobody else, and its
share s_v of the restarts, the walk's balance gives

    suspicion_v = n_v * w_v * (restart * s_v + (1 - restart) * sum of y_d over v's shared devices)
    y_d = sum of suspicion_v / n_v over d's accounts / a_d,    w_v = 1 / (n_v - (1 - restart) * e_v)

so only shared devices are unknown, and accounts on a single shared device are summed
up once. What is left to repeat runs over the few accounts that link several devices.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.session import scratch_path


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later steps start from files and not from its whole history."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def known_fraud_accounts(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accounts with an order whose review confirmed fraud."""
    confirmed = outcomes.where("is_fraud = 1").select("order_id").distinct()
    return orders.join(confirmed, "order_id", "left_semi").select("user_id").distinct()


def balanced_devices(links: DataFrame, restart: float, tolerance: float, folder: str) -> DataFrame:
    """(device_id, y) of every shared device; ``links`` has one row per account on each.

    The balance is a fixed point y = M y + c where M has eigenvalues between 0 and
    1 - restart. Chebyshev steps use that range to converge in about a quarter of the
    rounds that plain repetition takes. No account's suspicion is off by more than
    (1 - restart) / (2 * restart^2) times the remaining imbalance summed over all
    accounts' devices; the loop ends when that is below ``tolerance``.
    """
    stay = 1 - restart
    bridges = written(links.where("shared_devices > 1").select("device_id", "user_id", "weight"), f"{folder}/bridges")
    state = written(links.groupBy("device_id").agg(
        F.first("accounts").alias("accounts"), (restart * F.sum(F.col("weight") * F.col("given"))).alias("given"),
        F.sum(F.when(F.col("shared_devices") == 1, F.col("weight")).otherwise(0.0)).alias("single"),
        F.lit(0.0).alias("y"), F.lit(0.0).alias("step")), f"{folder}/start")
    centre, radius = (1 + restart) / 2, stay / 2
    rho = None
    for turn in count():
        passed = bridges.join(state.select("device_id", "y"), "device_id").groupBy("user_id").agg(F.sum("y").alias("total"))
        linked = (bridges.join(passed, "user_id").groupBy("device_id")
                  .agg(F.sum(F.col("weight") * F.col("total")).alias("linked")))
        balanced = (F.col("given") + stay * (F.col("single") * F.col("y") + F.coalesce("linked", F.lit(0.0)))) / F.col("accounts")
        if rho is None:
            rho, keep, gain = radius / centre, 0.0, 1 / centre
        else:
            new = 1 / (2 * centre / radius - rho)
            rho, keep, gain = new, new * rho, 2 * new / radius
        state = written(state.join(linked, "device_id", "left").withColumn("gap", balanced - F.col("y"))
                        .withColumn("step", keep * F.col("step") + gain * F.col("gap"))
                        .select("device_id", "accounts", "given", "single", (F.col("y") + F.col("step")).alias("y"), "step", "gap"),
                        f"{folder}/turn-{turn}")
        left = state.agg(F.sum(F.col("accounts") * F.abs("gap"))).first()[0] or 0.0
        if left * stay / (2 * restart ** 2) <= tolerance:
            return state.select("device_id", "y")


def account_suspicion(sessions: DataFrame, orders: DataFrame, outcomes: DataFrame, restart: float = 0.15,
                      tolerance: float = 1e-9) -> DataFrame:
    """Per account with a known device: known_fraud, and suspicion spread from known fraud over shared devices.

    Suspicions sum to 1. They are 0 where no chain of shared devices leads to known
    fraud, and all 0 without any known fraud. A device of very many accounts costs one
    row for each of them, never a pair.
    """
    folder = scratch_path(sessions.sparkSession, "suspicion")
    pairs = sessions.where("user_id is not null and device_id is not null").select("user_id", "device_id").distinct()
    pairs = written(pairs.join(pairs.groupBy("device_id").agg(F.count("*").alias("accounts")), "device_id"), f"{folder}/pairs")
    known = known_fraud_accounts(orders, outcomes).withColumn("known_fraud", F.lit(1))
    users = (pairs.groupBy("user_id").agg(F.count("*").alias("devices"), F.count_if(F.col("accounts") > 1).alias("shared_devices"))
             .join(known, "user_id", "left").fillna(0, ["known_fraud"])
             .withColumn("weight", 1 / (F.col("devices") - (1 - restart) * (F.col("devices") - F.col("shared_devices")))))
    users = written(users, f"{folder}/users")
    frauds = users.agg(F.sum("known_fraud")).first()[0]
    if not frauds:
        return users.select("user_id", "known_fraud", F.lit(0.0).alias("suspicion"))
    users = users.withColumn("given", F.col("known_fraud") / frauds)
    links = pairs.where("accounts > 1").join(users.select("user_id", "shared_devices", "weight", "given"), "user_id")
    devices = balanced_devices(links, restart, tolerance, folder)
    through = pairs.where("accounts > 1").join(devices, "device_id").groupBy("user_id").agg(F.sum("y").alias("passed"))
    suspicion = F.col("devices") * F.col("weight") * (restart * F.col("given") + (1 - restart) * F.coalesce("passed", F.lit(0.0)))
    return users.join(through, "user_id", "left").select("user_id", "known_fraud", suspicion.alias("suspicion"))
