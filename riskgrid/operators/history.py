"""Totals of what happened before a moment, for many moments of many keys at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def totals_before(moments: DataFrame, events: DataFrame, key: str, at: str, measures: Sequence[str],
                  inclusive: bool = False, slice_seconds: int = 3600) -> DataFrame:
    """``moments`` with the sum of each measure over the events of the same key before their time.

    ``inclusive`` adds events at the very same time. Both inputs have the columns
    ``key`` and ``at``; rows without either are left out. Sums start at 0.

    A key's time is cut into slices. Each slice is summed on its own and starts from a
    row that carries the total of the slices before it, so a key with a large share of
    all events is spread over as many tasks as it has busy slices. The totals of a key
    are added up over one row per slice, however many events it holds.
    """
    width = slice_seconds * 1_000_000
    others = [c for c in moments.columns if c not in (key, at)]
    asked = moments.select(key, at, F.struct(*others).alias("asked"), *[F.lit(0).alias(m) for m in measures])
    nobody = F.lit(None).cast(asked.schema["asked"].dataType).alias("asked")
    rows = (asked.unionByName(events.select(key, at, nobody, *measures)).where(F.col(key).isNotNull() & F.col(at).isNotNull())
            .withColumn("clock", micros(F.col(at))).withColumn("slice", F.floor(F.col("clock") / width)))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(key, "slice").agg(*[F.sum(m).alias(m) for m in measures])
    carried = slices.select(key, F.lit(None).cast(rows.schema[at].dataType).alias(at), nobody,
                            *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(m) for m in measures],
                            (F.col("slice") * width - 1).alias("clock"), "slice")
    so_far = Window.partitionBy(key, "slice").orderBy("clock").rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    totals = rows.unionByName(carried).select(key, at, "asked", *[F.sum(m).over(so_far).alias(m) for m in measures])
    return totals.where("asked is not null").select(key, at, "asked.*", *measures)
