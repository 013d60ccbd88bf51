"""Row-level measures: clipping, elapsed days, service-level flags, percentages."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from supplyspark.rules import DEFAULT_RULES, Rules


def clip_lower(col: Column, lower: int = 0) -> Column:
    """Raises values below ``lower`` to it; null stays null."""
    return F.when(col < F.lit(lower), F.lit(lower)).otherwise(col)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(end, start)


def sla_days(region: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Service-level limit in days for a customer region, null for other regions."""
    out = None
    for name, days in rules.sla_days:
        cond = region == F.lit(name)
        out = F.when(cond, F.lit(days)) if out is None else out.when(cond, F.lit(days))
    return out


def sla_flag(days: Column, region: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """1 when delivery took at most the region's limit, else 0; never null."""
    return F.when(days <= sla_days(region, rules), F.lit(1)).otherwise(F.lit(0))


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``round(100 * part / whole, digits)`` as a double; null when ``whole`` is 0."""
    return F.round(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")), digits)
