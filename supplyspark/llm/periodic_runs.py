"""Passages that say the same words over and over, found exactly.

A run is a stretch of words in which each equals the one a period before it, and
which no neighbouring word extends. Runs are found from a dictionary of basic
factors: every stretch of 1, 2, 4, 8 ... words gets a number that equal stretches
of a text share. A stretch whose next two occurrences follow at equal distances
proposes that distance as a period. Every period is proposed at the first length
that is not shorter than it, where the next occurrence can't be any nearer, so a
period is never a multiple of the true one. Stretches that occur once have no part
in longer repeats and drop out, which leaves little to do for ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.wordhash import WordBlock, mix, word_blocks

#: Fewest words in a run, and fewest periods it must last (4 at least: shorter runs need not propose their period).
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN_SCHEMA = "doc_id long, n_words int, runs array<struct<start: int, length: int, period: int>>, collapsed string"


def _repeated(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, place and next place (-1: none) of the codes that occur twice or more; ``places`` ascend."""
    order = np.argsort(codes, kind="stable")
    codes, places = codes[order], places[order]
    more = np.zeros(len(codes) + 1, dtype=bool)
    more[1:-1] = codes[1:] == codes[:-1]
    following = np.where(more[1:], np.append(places[1:], -1), -1)
    again = more[1:] | more[:-1]
    return np.cumsum(~more[:-1])[again], places[again], following[again]


def word_runs(words: WordBlock, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of a block of texts, by start, then period.

    Starts count words from the start of the block. Words of different texts never
    count as equal, so no run crosses from one text into the next.
    """
    total, sizes = len(words.hashes), np.diff(words.bounds)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    names, places, following = _repeated(words.hashes ^ mix(owner), np.arange(total))
    found, length, longest = [], 1, sizes.max(initial=0)
    while len(places) and length * least_periods < 2 * longest:
        next_of = np.full(total, -1)
        next_of[places] = following
        proposing = np.sort(places[(following - places > length // 2) & (following - places <= length)])
        period = next_of[proposing] - proposing
        steady = next_of[proposing + period] == proposing + 2 * period
        proposing, period = proposing[steady], period[steady]
        # Neighbours that propose the same period lie in one run.
        opens = np.ones(len(proposing) + 1, dtype=bool)
        opens[1:-1] = (np.diff(proposing) != 1) | (np.diff(period) != 0)
        start, period, last = proposing[opens[:-1]], period[opens[:-1]], proposing[opens[1:]]
        found.append(np.stack([start, last + 2 * period + length - start, period]))

        name_of = np.zeros(total + length, dtype=np.int64)
        name_of[places] = names
        places = np.sort(places)
        places = places[name_of[places + length] > 0]
        names, places, following = _repeated(name_of[places] * (total + 1) + name_of[places + length], places)
        length *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, size, period = np.concatenate(found, axis=1)
    long_enough = size >= np.maximum(least_words, least_periods * period)
    start, size, period = start[long_enough], size[long_enough], period[long_enough]
    order = np.lexsort([period, start])
    return start[order], size[order], period[order]


def _collapsed(words: WordBlock, start: np.ndarray, size: np.ndarray, period: np.ndarray) -> Iterator[bytes]:
    """Each text's words, of every run only the first period, joined by single spaces."""
    depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + size, -1)
    kept = np.cumsum(depth)[:-1] == 0
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if first == last:
            yield b""
            continue
        said = words.data[words.starts[first]: words.ends[last - 1]].tobytes().split()
        yield b" ".join(said if kept[first:last].all() else compress(said, kept[first:last]))


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every whole text.

    ``runs`` lists (start, length, period) in words, by start, then period; a text
    without one has an empty list. ``collapsed`` is the text with each run cut down
    to its first period and single spaces between words. A null text counts as
    empty. Repeated rows and rows without a doc_id each give a row of their own;
    other columns are not read.
    """
    if least_periods < 4:
        raise ValueError("runs of under four periods are not all found")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text"), lower=False):
                start, size, period = word_runs(words, least_words, least_periods)
                texts = np.searchsorted(words.bounds, start, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(v, pa.int32()) for v in (start - words.bounds[texts], size, period)], ["start", "length", "period"])
                offsets = np.searchsorted(texts, np.arange(words.last - words.first + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(words.first, words.last - words.first),
                    pa.array(np.diff(words.bounds), pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                    pa.array(_collapsed(words, start, size, period), pa.binary()).cast(pa.string()),
                ], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(searched, RUN_SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest-lasting one and hashes of all runs and of the collapsed text.

    The run shown lasts the most periods; of equal ones the first counts. Its
    columns are null if there is none.
    """
    none = F.lit(None).cast("struct<start: int, length: int, period: int>")

    def lasting(best, run):
        longer = run["length"].cast("long") * best["period"] > best["length"].cast("long") * run["period"]
        return F.when(best.isNull() | longer, run).otherwise(best)

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    top = F.col("top")
    return find_runs(docs).withColumn("top", F.aggregate("runs", none, lasting)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *(top[name].cast("long").alias(name) for name in ("start", "length", "period")),
        F.expr("1000L * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
