"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a target number of words. Where the target exceeds the source,
all its documents are taken once and the rest is sampled. The sample is balanced:
inclusion probabilities of a few documents at a time move along the direction
that changes neither the expected number of documents nor of words, until each
is 0 or 1. This runs in blocks of bounded size; the two or so documents that a
block leaves undecided meet those of other blocks in the next pass. Only when a
source is down to one block are its last documents rounded.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.storage import saved, table

WORD = r"[^\x20\x09-\x0D]+"
#: Relative weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most often a text may be taken.
MIX_SHARE, MAX_COPIES = 1.5, 2
BLOCK = 4096
#: Documents of a source that are left to the final rounding.
LANDING = 10


def target_words(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                 most: int = MAX_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    The mix is dealt by weight; a source stops at ``most`` times its size, and
    what it cannot give is dealt again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, itertools.cycle(weights)))
    targets: dict[str | None, float] = {}
    left, open_sources = share * sum(sizes.values()), list(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def mix_sources(docs: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """How often each document enters the mix.

    Needs ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words; 0 for null texts), ``source_size``,
    ``target`` (of the source), ``copies`` and ``taken`` (words times copies).
    The same rows and seed give the same mix. Empty texts are never taken. Rows
    that repeat a doc_id share the draw of that document. The driver holds one
    total per source, nothing per document.
    """
    sized = saved(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_words(sizes)
    totals = docs.sparkSession.createDataFrame(
        [(s, n, targets[s], i) for i, (s, n) in enumerate(sorted(sizes.items(), key=lambda x: (x[0] is None, x[0] or "")))],
        "source_name string, source_size long, target double, stratum long")
    planned = sized.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = planned.withColumns({"whole": F.floor(rate), "chance": rate - F.floor(rate)})
    drawn = _draw(planned.where("chance > 0 and doc_id is not null").select("stratum", "doc_id", "size", "chance"), seed, block)
    copies = F.col("whole") + F.coalesce("drawn", F.lit(0))
    return planned.join(drawn, "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _draw(units: DataFrame, seed: int, block: int) -> DataFrame:
    """The drawn documents (``doc_id``, ``drawn`` = 1) of each stratum."""
    units = units.dropDuplicates(["doc_id"])
    chosen = None
    for turn in itertools.count():
        strata = units.groupBy("stratum").agg(F.ceil(F.count("*") / block).alias("blocks"))
        placed = units.join(F.broadcast(strata), "stratum").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(turn)), "blocks"))
        moved = saved(placed.groupBy("stratum", "block").applyInPandas(
            _settler(seed, turn), "stratum long, doc_id long, size long, chance double"))
        now = moved.where("chance = 1").select("doc_id", F.lit(1).alias("drawn"))
        chosen = now if chosen is None else chosen.union(now)
        units = moved.where("chance > 0 and chance < 1")
        if units.isEmpty():
            return chosen


def _settler(seed: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """Move the chances of one block to 0 or 1, all of them if it is the stratum's only block."""
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
        first = rows.iloc[0]
        numbers = random.Random(f"{seed} {turn} {int(first.stratum)} {int(first.block)}")
        chances = balance(rows["size"].tolist(), rows["chance"].tolist(), numbers, land=int(first.blocks) == 1)
        return rows.assign(chance=chances)[["stratum", "doc_id", "size", "chance"]]

    return settle


def balance(sizes: list[int], chances: list[float], numbers: random.Random, land: bool) -> list[float]:
    """Chances moved to 0 or 1, keeping their sum and that of size times chance.

    At most two stay in between. With ``land`` none does: the last few units,
    spread over all sizes, are then rounded together.
    """
    chances = list(chances)
    last = set(range(0, len(sizes), max(1, len(sizes) // LANDING))[:LANDING]) if land else set()
    held: list[int] = []
    for i in (i for i in range(len(sizes)) if i not in last):
        held.append(i)
        if len(held) == 3:
            _step(held, _level_direction(*(sizes[k] for k in held)), chances, numbers)
            held = [k for k in held if 0.0 < chances[k] < 1.0]
    if land:
        _land(held + sorted(last), sizes, chances)
    return chances


def _land(held: list[int], sizes: list[int], chances: list[float]) -> None:
    """Round the last chances so that both totals stay as near as they can, words first."""
    words, count = sum(sizes[k] * chances[k] for k in held), sum(chances[k] for k in held)
    mean = sum(sizes[k] for k in held) / max(1, len(held))

    def miss(ends: tuple[float, ...]) -> float:
        return (abs(words - sum(sizes[k] * end for k, end in zip(held, ends)))
                + 0.05 * mean * abs(count - sum(ends)))

    for k, end in zip(held, min(itertools.product((0.0, 1.0), repeat=len(held)), key=miss)):
        chances[k] = end


def _level_direction(a: int, b: int, c: int) -> tuple[float, ...]:
    """A direction for three chances that keeps both totals."""
    return (1.0, -1.0, 0.0) if a == b == c else (float(c - b), float(a - c), float(b - a))


def _step(held: list[int], direction: tuple[float, ...], chances: list[float], numbers: random.Random) -> None:
    """Go along the direction, or against it, until a chance is 0 or 1; neither way is favoured on average."""
    moving = [(k, d) for k, d in zip(held, direction) if d]
    ahead = min(((1.0 - chances[k]) / d if d > 0 else -chances[k] / d, k, d > 0) for k, d in moving)
    back = min((chances[k] / d if d > 0 else (chances[k] - 1.0) / d, k, d < 0) for k, d in moving)
    way, sign = (ahead, 1.0) if numbers.random() * (ahead[0] + back[0]) < back[0] else (back, -1.0)
    for k, d in moving:
        chances[k] = min(1.0, max(0.0, chances[k] + sign * way[0] * d))
    chances[way[1]] = 1.0 if way[2] else 0.0


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
