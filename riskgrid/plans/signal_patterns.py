"""Which combinations of risk signals mark confirmed fraud."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.plans.reports import SIGNAL_FLAGS


def fraud_signal_patterns(fact: DataFrame, outcomes: DataFrame, largest: int = 3) -> DataFrame:
    """Orders, reviews and frauds of every set of up to ``largest`` signals, with its fraud rate and lift.

    An order matches a pattern if all of its signals are set, whatever else is. Lift is
    the pattern's fraud rate over that of all reviewed orders. Every pattern has a row.

    Orders are counted once per combination of signals that occurs, of which there are
    at most 512; the patterns are then sums over these counts.
    """
    bits = {name: 1 << k for k, name in enumerate(sorted(SIGNAL_FLAGS))}
    signals = sum((F.when(F.col(name) == 1, bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    reviewed = outcomes.groupBy("order_id").agg(F.max("is_fraud").alias("is_fraud"), F.lit(1).alias("reviewed"))
    counts = (fact.select("order_id", signals.alias("signals")).groupBy("order_id").agg(F.max("signals").alias("signals"))
              .join(reviewed, "order_id", "left")
              .groupBy("signals").agg(F.count("*").alias("orders"), F.count("reviewed").alias("reviewed"),
                                      F.count_if(F.col("is_fraud") == 1).alias("frauds")))
    patterns = [(" + ".join(names), size, sum(bits[n] for n in names))
                for size in range(1, largest + 1) for names in combinations(bits, size)]
    pattern = F.explode(F.array(*[F.struct(F.lit(name).alias("pattern"), F.lit(size).alias("size"), F.lit(mask).alias("mask"))
                                  for name, size, mask in [*patterns, (None, 0, 0)]])).alias("p")
    zeros = fact.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(c) for c in counts.columns])
    matched = (counts.unionByName(zeros).select("*", pattern)
               .groupBy("p.pattern", F.col("p.size").alias("signals"))
               .agg(*[F.sum(F.when(F.col("signals").bitwiseAND(F.col("p.mask")) == F.col("p.mask"), F.col(c)).otherwise(0)).alias(c)
                      for c in ("orders", "reviewed", "frauds")]))
    rate = F.try_divide("frauds", "reviewed").cast("double")
    overall = F.max(F.when(F.col("signals") == 0, rate)).over(Window.partitionBy())
    return (matched.select("*", rate.alias("fraud_rate"), F.try_divide(rate, overall).alias("lift"))
            .where("signals > 0"))
