"""Column-level building blocks shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipping pincode prefixes (first two digits) of tier 1 and tier 2 cities.
TIER1_PREFIXES = ("11", "40", "56", "60", "70")
TIER2_PREFIXES = ("12", "13", "14", "20", "30", "50", "80")

# A readable pincode: ASCII digits, optionally followed by '.' and digits.
PINCODE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

MICROS_PER_DAY = 86_400_000_000


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, else 0; a null condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def effective_discount_pct(discount: Column, gross: Column) -> Column:
    """discount / gross * 100, uncapped.

    Null gross gives 0. A zero gross gives 0 for a zero discount and a signed
    infinity otherwise, as floating-point division does; the division happens
    before the multiplication.
    """
    d = F.coalesce(discount, F.lit(0.0))
    return (F.when(gross.isNull(), F.lit(0.0))
            .when(gross == 0,
                  F.when(d > 0, F.lit(float("inf"))).when(d < 0, F.lit(float("-inf"))).otherwise(F.lit(0.0)))
            .otherwise(d / gross * 100.0))


def pincode_is_readable(pincode: Column) -> Column:
    """True when the trimmed text is a decimal number; null for a null pincode."""
    return F.trim(pincode).rlike(PINCODE_PATTERN)


def pincode_prefix(pincode: Column) -> Column:
    """First two characters of the integer part without leading zeros, or null."""
    text = F.trim(pincode)
    integer_part = F.regexp_replace(F.substring_index(text, ".", 1), "^0+", "")
    integer_part = F.when(integer_part == "", F.lit("0")).otherwise(integer_part)
    return F.when(pincode_is_readable(pincode), F.substring(integer_part, 1, 2))


def city_tier(pincode: Column) -> Column:
    """'Tier 1' / 'Tier 2' / 'Tier 3' by pincode prefix; 'Unknown' when unreadable."""
    prefix = pincode_prefix(pincode)
    return (F.when(prefix.isNull(), F.lit("Unknown"))
            .when(prefix.isin(*TIER1_PREFIXES), F.lit("Tier 1"))
            .when(prefix.isin(*TIER2_PREFIXES), F.lit("Tier 2"))
            .otherwise(F.lit("Tier 3")))


def late_night(hour: Column) -> Column:
    """23:00 through 05:59:59 (the whole 05:00 hour counts)."""
    return flag((hour >= 23) | (hour <= 5))


def week_start(ts: Column) -> Column:
    """Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(ts), "week")


def days_since(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (can be negative)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def email_has_label(email: Column, labels: Sequence[str]) -> Column:
    """True when a dot-separated label of the email's domain is one of ``labels``.

    The domain is the text after the last '@', with surrounding blanks removed;
    labels compare case-insensitively and must match whole.
    """
    domain = F.lower(F.trim(F.substring_index(email, "@", -1)))
    has_at = F.instr(email, "@") > 0
    parts = F.split(domain, r"\.")
    wanted = F.array(*[F.lit(x.lower()) for x in labels])
    return F.coalesce(has_at & F.arrays_overlap(parts, wanted), F.lit(False))


def reasons_in_order(rules: Sequence[tuple[str, Column]], k: int = 3, sep: str = " | ",
                     none_label: str = "Low Risk") -> Column:
    """Join the labels of the first ``k`` active rules, in the given order."""
    labels = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in rules]))
    joined = F.array_join(F.slice(labels, 1, k), sep)
    return F.when(joined == "", F.lit(none_label)).otherwise(joined)


def reasons_by_rank(rules: Sequence[tuple[str, int, Column]], k: int = 3, sep: str = " | ",
                    none_label: str = "Low Risk") -> Column:
    """Labels of the ``k`` heaviest active rules; ties keep the listed order.

    The rule list is fixed while the plan is built, so ranking it there leaves a
    plain ordered expression for Spark to evaluate per row.
    """
    ranked = sorted(enumerate(rules), key=lambda item: (-item[1][1], item[0]))
    return reasons_in_order([(label, cond) for _, (label, _, cond) in ranked], k, sep, none_label)


def band(score: Column, edges: Sequence[tuple[float, float, str]], closed_low: bool = False) -> Column:
    """Label ``score`` by intervals ``(low, high]`` (or ``[low, high]`` when ``closed_low``)."""
    expr = None
    for low, high, label in edges:
        cond = ((score >= low) if closed_low else (score > low)) & (score <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
