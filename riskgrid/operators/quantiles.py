"""Exact and approximate quantiles that never gather a column into one task or on the driver.

``exact_quantiles`` follows the linear-interpolation definition: the value at
fractional rank q * (n - 1) of the sorted non-null values. For each rank wanted, a
``percentile_approx`` sketch names a value close to it and one on either side. One more
pass counts the rows below and at these values, which either settles the rank or leaves
the interval between two of them. The search then goes on among the rows inside, with
the interval's ends left out, so it always ends and repeated values can't hold it up.
Each turn leaves about a thousandth of the rows; three turns settle a billion.

Like ``DataFrame.stat.approxQuantile`` these are actions and return plain numbers, which
then enter later plans as literals. Only a few counts per quantile reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def approx_quantiles(df: DataFrame, specs: dict[str, tuple[str, float]], accuracy: int = ACCURACY) -> dict:
    """``name -> (column, q)`` to sketch quantiles (rank error at most 1/accuracy)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), F.lit(q), F.lit(accuracy)).alias(name)
                   for name, (c, q) in specs.items()]).first()
    return {name: row[name] for name in specs}


def exact_quantiles(df: DataFrame, specs: dict[str, tuple[str, float]], accuracy: int = ACCURACY) -> dict:
    """``name -> (column, q)`` to exact linearly interpolated quantiles (None if no value)."""
    columns = sorted({c for c, _ in specs.values()})
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = values.agg(*[F.count(c).alias(c) for c in columns]).first()
        places = {name: (c, q * (sizes[c] - 1)) for name, (c, q) in specs.items() if sizes[c]}
        ranks = {(c, rank) for c, at in places.values() for rank in (int(at // 1), int(-(-at // 1)))}
        found = _values_at(values, sorted(ranks), {c: sizes[c] for c in columns}, accuracy)
    finally:
        values.unpersist()
    results = dict.fromkeys(specs)
    for name, (c, at) in places.items():
        low, high = found[c, int(at // 1)], found[c, int(-(-at // 1))]
        results[name] = low + (high - low) * (at - at // 1)
    return results


def _values_at(values: DataFrame, ranks: list[tuple[str, int]], sizes: dict[str, int], accuracy: int) -> dict:
    """The value at each (column, zero-based rank)."""
    found = {}
    # of each rank still open: the interval that holds it, ends excluded, the rows below it and those inside
    open_ranks = {rank: (None, None, 0, sizes[rank[0]]) for rank in ranks}
    while open_ranks:
        named = list(open_ranks.items())
        sketches = []
        for (c, rank), (low, high, below, inside) in named:
            share = (rank - below + 1) / inside
            near = [F.lit(min(1.0, max(0.0, share + shift / accuracy))) for shift in (-3, 0, 3)]
            sketches.append(F.percentile_approx(F.when(_between(F.col(c), low, high), F.col(c)), F.array(*near), F.lit(accuracy)))
        guesses = values.agg(*[s.alias(str(i)) for i, s in enumerate(sketches)]).first()
        counts = values.agg(*[F.count(F.when(test, 1)).alias(f"{i} {j} {side}")
                              for i, ((c, _), _) in enumerate(named) for j, guess in enumerate(guesses[i])
                              for side, test in (("below", F.col(c) < guess), ("to", F.col(c) <= guess))]).first()
        open_ranks = {}
        for i, ((c, rank), (low, high, below, inside)) in enumerate(named):
            above = below + inside
            for j, guess in enumerate(guesses[i]):
                before, upto = counts[f"{i} {j} below"], counts[f"{i} {j} to"]
                if before <= rank < upto:
                    found[c, rank] = guess
                    break
                if upto <= rank:
                    low, below = guess, upto
                elif high is None or guess < high:
                    high, above = guess, before
            else:
                open_ranks[c, rank] = (low, high, below, above - below)
    return found


def _between(value: Column, low: float | None, high: float | None) -> Column:
    inside = F.lit(True)
    if low is not None:
        inside = inside & (value > low)
    return inside if high is None else inside & (value < high)


def quantile_row(df: DataFrame, specs: dict[str, tuple[str, float]], approx: bool = False) -> DataFrame:
    """One-row DataFrame with one double column per ``name -> (column, q)``."""
    values = (approx_quantiles if approx else exact_quantiles)(df, specs)
    return df.sparkSession.range(1).select(
        *[F.lit(values[name]).cast("double").alias(name) for name in specs])
