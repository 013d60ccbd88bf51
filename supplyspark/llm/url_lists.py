"""URL filter lists that change over time, applied to captures as of their fetch.

A list is a log of dated entries that add or remove a pattern. The log becomes
validity intervals, and every capture is joined to the intervals that were open
at its fetch time. A pattern covers a domain with its subdomains, a single host,
or a path prefix of a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.llm.expressions import let

_RESULTS = ("blocked", "lists")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Periods in which each pattern stood on its list.

    ``entries``: ``list_name``, ``scope`` (``domain``, ``host`` or ``prefix``),
    ``pattern`` (host, or host with path), ``action`` (``add`` or ``remove``) and
    ``entered_at``. Of entries for one pattern at one time a removal counts.
    Entries with a null in any of these are ignored. ``valid_to`` is null while
    a pattern is still listed; the end is not part of the period.
    """
    key = ["list_name", "scope", "pattern"]
    clean = entries.select("list_name", "scope", F.rtrim(F.lower("pattern"), F.lit("/")).alias("pattern"), "action", "entered_at")
    settled = clean.dropna().groupBy(*key, "entered_at").agg(F.max("action").alias("action"))
    following = F.lead("entered_at").over(Window.partitionBy(*key).orderBy("entered_at"))
    return settled.withColumn("valid_to", following).where("action = 'add'").select(
        *key, F.col("entered_at").alias("valid_from"), "valid_to")


def url_patterns(url: Column) -> Column:
    """All (scope, pattern) pairs that cover a URL; none for a null or a URL without a host."""
    address = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(address, r"^[^/]*", 0), r"^.*@|\.?(:\d*)?$", "")
    parts = F.filter(F.split(F.regexp_extract(address, r"/.*$", 0), "/"), lambda part: part != "")
    return let(F.struct(host.alias("host"), F.split(host, r"\.").alias("labels"), parts.alias("parts")), _covering)


def _covering(address: Column) -> Column:
    host, labels, parts = address["host"], address["labels"], address["parts"]
    exact = F.array(F.struct(F.lit("host").alias("scope"), host.alias("pattern")))
    domains = F.transform(labels, lambda _, i: F.struct(
        F.lit("domain").alias("scope"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("pattern")))
    prefixes = F.transform(parts, lambda _, i: F.struct(
        F.lit("prefix").alias("scope"), F.concat_ws("/", host, F.slice(parts, F.lit(1), i + 1)).alias("pattern")))
    return F.when(host != "", F.concat(exact, domains, prefixes))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and ``lists``, the names of the lists that held the URL at fetch time.

    Needs ``url`` and ``fetched_at``. Captures without a URL, a
    host or a fetch time are not blocked. Columns of ``captures`` that are named
    like a result are replaced; other columns pass through. Each distinct URL and
    fetch time is judged once, however many captures share it.
    """
    captures = captures.drop(*_RESULTS)
    visits = captures.select("url", "fetched_at").dropna().distinct()
    keys = visits.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("key")).select(
        "url", "fetched_at", "key.scope", "key.pattern")
    open_then = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (
        keys.join(validity_intervals(entries), ["scope", "pattern"]).where(open_then)
        .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    return captures.join(hits, ["url", "fetched_at"], "left").withColumns({
        "blocked": F.col("lists").isNotNull(), "lists": F.coalesce("lists", F.array().cast("array<string>"))})
