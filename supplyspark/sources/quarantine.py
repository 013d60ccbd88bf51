"""Typed ingestion that splits each extract into accepted and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.schemas import REQUIRED_IDS, TEXT_COLUMNS


def broken_rule(table: str, rules: Rules = DEFAULT_RULES) -> Column:
    """The first rule a row of ``table`` breaks, as text, or null if it breaks none.

    Rules: the row's own ids must be present, and text values must fit the
    warehouse column length (characters, not bytes).
    """
    out = None
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"missing {c}") for c in REQUIRED_IDS[table]]
    for c in TEXT_COLUMNS.get(table, ()):
        limit = rules.limit_for(c)
        checks.append((F.char_length(F.col(c)) > F.lit(limit), f"{c} longer than {limit}"))
    for cond, label in checks:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def quarantine(df: DataFrame, table: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``Outcome`` (accepted / rejected) and ``Rule`` (the first broken rule)."""
    rule = broken_rule(table, rules)
    return df.select("*", F.when(rule.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("Outcome"),
                     rule.alias("Rule"))
