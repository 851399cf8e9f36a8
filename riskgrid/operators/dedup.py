"""Keep one row per key: the earliest arrival, ties broken by the row itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_earliest(df: DataFrame, key: str, arrival: str, tie_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: smallest ``arrival``, then smallest other columns.

    The winner is the minimum of a struct (arrival, other columns in table
    order). Struct ordering compares field by field with nulls first, which is
    exactly the tie-break wanted. Because ``min`` is an ordinary aggregate, each
    map task keeps only its own best row per key before the shuffle, so a key
    repeated millions of times costs one row per task, not one huge group; the
    same property makes the result identical whether rows are processed in one
    run or merged batch by batch.

    Rows with a null key are dropped (they cannot be addressed by key).
    """
    others = [c for c in (tie_columns or df.columns) if c not in (key, arrival)]
    ordered = [arrival] + others
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(best)
            .select(key, *[F.col("_best")[c].alias(c) for c in ordered])
            .select(*df.columns))
