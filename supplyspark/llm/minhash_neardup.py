"""Near-duplicate documents through an inverted join of signature coordinates.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; groups are the connected components of the links.

1. Each text becomes its shingle set, a min-hash signature and from that the
   signature's coordinates, each combining the minima of four hash functions.
   Texts with equal sets are one class from here on, however many copies exist.
2. Classes are posted under every (coordinate, value) pair. Lists with a single
   class are skipped; in the others each class is tied to the list's smallest
   one. Whatever shares a coordinate thus falls into one candidate group, and
   no list is ever expanded into its pairs.
3. Inside a candidate group the similarity is counted on the full shingle sets.
   Groups are cut into blocks, and every pair of blocks is a task of its own
   that returns only the links that join something, at most one per class.

A pair at exactly the threshold shares none of the coordinates, and is missed,
about once in 200,000 pairs; more similar pairs are missed less often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.components import connected_components
from supplyspark.llm.storage import saved, table
from supplyspark.llm.wordhash import mix, shingles, word_blocks

SIMILAR_PERCENT = 75
#: Hash functions of a signature, and how many of them one coordinate combines.
MINIMA, RUN = 64, 4
#: Classes in a block of a candidate group; a task compares two blocks.
BLOCK = 256

_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = (_SEEDS[:MINIMA] | np.uint32(1))[:, None], _SEEDS[MINIMA:, None]
#: The minima in order, and again in another order: every one serves two coordinates.
_RUNS = np.concatenate([np.arange(MINIMA), np.arange(MINIMA).reshape(RUN, -1).T.ravel()])
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, coordinates array<long>"


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of
    the group) and ``kept`` (true for that document), one row per input row.

    Null, empty and blank texts have no shingles and are linked with nothing;
    so are rows without a doc_id, which are kept with a null component_id.
    Repeated rows of one document share its result. ASCII letters compare
    without case.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(docs.mapInArrow(_sketches, _SKETCH))
    classes = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"), F.any_value("coordinates").alias("coordinates"))
    )
    groups = connected_components(_posting_links(classes), "first_id", "class_id")
    links = docs.join(_tasks(groups, block), "doc_id").groupBy("task").applyInPandas(_confirmed_links, "a long, b long")
    joined = connected_components(links, "a", "b")
    same_set = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_a"))
    members = (
        classes.join(joined, classes.class_id == joined.node, "left")
        .select(F.col("set_a").alias("key_a"), F.col("set_b").alias("key_b"),
                F.coalesce("component", "class_id").alias("component"))
    )
    found = sketches.join(members, (same_set == F.col("key_a")) & (F.col("set_b") == F.col("key_b")), "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, source_dir, "documents"))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            rows = words.last - words.first
            sizes, keys = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
            minima = np.zeros((rows, MINIMA), np.uint32)
            for i in range(rows):
                found = shingles(words.hashes[words.bounds[i] : words.bounds[i + 1]])
                if len(found):
                    sizes[i] = len(found)
                    keys[:, i] = found.sum(), (found * (found >> np.uint64(32) | np.uint64(1))).sum()
                    minima[i] = (_FACTORS * (found >> np.uint64(32)).astype(np.uint32) + _SHIFTS).min(axis=1)
            runs = minima[:, _RUNS].reshape(rows, -1, RUN).astype(np.uint64)
            values = np.zeros(runs.shape[:2], np.uint64)
            for k in range(RUN):
                values = mix(values + runs[:, :, k] + np.uint64(1))
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32),
                                             values.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(words.first, rows), pa.array(sizes), pa.array(keys[0].view(np.int64)),
                 pa.array(keys[1].view(np.int64)), lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "coordinates"])


def _posting_links(classes: DataFrame) -> DataFrame:
    """Each class with the smallest class of every posting list that holds others too."""
    postings = classes.select("class_id", F.posexplode("coordinates").alias("coordinate", "value"))
    heads = postings.groupBy("coordinate", "value").agg(F.min("class_id").alias("first_id"), F.count("*").alias("n"))
    shared = heads.where("n > 1").drop("n")
    return postings.join(shared, ["coordinate", "value"]).select("first_id", "class_id")


def _tasks(groups: DataFrame, block: int) -> DataFrame:
    """The tasks in which each class of a candidate group is compared.

    A group of up to two blocks goes whole into a task, which it shares with
    other small groups; a larger one has a task for each pair of its blocks.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    shares = groups.count() // (2 * block) + 1
    group, blocks = F.col("component"), F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("node"), "blocks")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")))
    pair = F.struct(group.alias("group"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    share = F.struct(F.pmod(F.xxhash64(group), F.lit(shares)).alias("group"), F.lit(-1).cast("long").alias("i"),
                     F.lit(-1).cast("long").alias("j"))
    placed = groups.join(sizes, "component").withColumn("blocks", blocks)
    small = placed.where("blocks <= 2").select(F.col("node").alias("doc_id"), group.alias("group"), share.alias("task"))
    large = (
        placed.where("blocks > 2").withColumn("own", own).withColumn("other", other)
        .select(F.col("node").alias("doc_id"), group.alias("group"), pair.alias("task"))
    )
    return small.union(large)


def _confirmed_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar texts of each group in a task."""
    links: list[tuple[int, int]] = []
    for _, members in rows.groupby("group"):
        ids, sets = members["doc_id"].to_numpy(), []
        for words in word_blocks(pa.array(members["text"], pa.large_string())):
            sets += [shingles(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        links += [(ids[a], ids[b]) for a, b in spanning_links(sets)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect whatever the pairs of all similar sets connect.

    The set nearest to the others goes first. Sets similar to it are joined to
    each other through it, so only the rest are compared with all sets again.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked = np.zeros(len(values), dtype=np.int64)

    def similar(i: int) -> np.ndarray:
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        return 100 * common >= SIMILAR_PERCENT * (sizes + sizes[i] - common)

    spread = np.add.reduceat(np.bincount(codes)[codes], starts) / sizes
    middle = int(np.argmax(spread))
    near = similar(middle)
    links = [(middle, int(j)) for j in np.flatnonzero(near) if j != middle]
    group = np.where(near, middle, np.arange(len(sets)))
    for i in np.flatnonzero(~near):
        for j in np.flatnonzero(similar(i)):
            if group[i] != group[j]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links
