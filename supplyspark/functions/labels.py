"""Text rules for region and carrier labels, as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from supplyspark.rules import DEFAULT_RULES, Rules

# Leading or trailing white space in the Unicode sense: tabs, no-break spaces
# and the other space separators, not only ASCII blanks.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Removes leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def title_case(col: Column) -> Column:
    """Upper-cases the first letter of each run of letters and lower-cases the rest.

    Runs are maximal sequences of letters, so ``asia-pacific`` becomes
    ``Asia-Pacific``; separators, digits and inner spaces are kept as they are.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def standardize_label(col: Column, aliases: tuple[tuple[str, str], ...] = DEFAULT_RULES.region_aliases) -> Column:
    """Standard spelling of a free-text label.

    Null stays null. Otherwise the value is stripped of edge white space and
    lower-cased; known aliases map to their standard label and anything else is
    title-cased.
    """
    key = F.lower(strip_unicode(col))
    out = None
    for alias, label in aliases:
        cond = key == F.lit(alias)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = title_case(key)
    return fallback if out is None else out.otherwise(fallback)


def region_from_country(country: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Sales region of a customer, decided by country alone.

    Exactly matching North American countries give North America; every other
    value, a different spelling or null included, gives the default region.
    """
    return (F.when(country.isin(*rules.north_america_countries), F.lit(rules.north_america))
            .otherwise(F.lit(rules.default_region)))


def carrier_match_key(col: Column) -> Column:
    """Comparison form of a carrier name: lower case, trailing spaces removed.

    Leading spaces and inner spacing still distinguish names; null stays null
    and so never matches.
    """
    return F.lower(F.rtrim(col))
