"""Exact duplicates by naming: equal texts end with the same number, others never do.

Texts are cut into blocks of a fixed number of bytes. All different blocks are
sorted, by a hash and then by content, and a block's place in that order is its name. Then neighbouring names are
paired and the different pairs sorted and named in turn, until every text has one
name. So no text, however long, is ever compared as a whole, and equal names mean
equal texts rather than equal hashes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.expressions import let
from supplyspark.llm.storage import numbered, saved, table

BLOCK_BYTES = 4096
#: Keys that hold more than this share of all rows are joined by broadcast; there can't be more than its inverse.
HOT_SHARE = 1e-3

#: Reference for :func:`document_copies` (DuckDB).
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def _blocks(text: Column, size: int) -> Column:
    """The text's bytes in blocks of ``size``; an empty text is one empty block."""
    return let(text.cast("binary"), lambda raw: F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor((F.octet_length(raw) - 1) / size), F.lit(0)).cast("int")),
        lambda i: F.substring(raw, i * size + 1, F.lit(size))))


def _stand_in(block: Column, seed: int) -> Column:
    """128 bits that stand for a block once no two blocks are found to share them."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(seed)).alias("b"))


def _with_names(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with the one row of ``names`` for their ``key``; ``uses`` there tells how many rows have it.

    The few keys that many rows share are broadcast, so none fills a task.
    """
    total = names.agg(F.sum("uses")).first()[0] or 0
    is_hot = F.col("uses") > HOT_SHARE * total
    hot, others = F.broadcast(names.where(is_hot).drop("uses")), names.where(~is_hot).drop("uses")
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(others, key))


def _block_names(texts: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``key``, ``uses`` and ``name`` of all different blocks, and the seed of their keys."""
    blocks = texts.select(F.explode(_blocks(F.col("text"), size)).alias("block")).groupBy("block").agg(F.count("*").alias("uses"))
    # Ranges are cut by the hash alone, so planning them takes no samples of whole blocks.
    place = F.xxhash64("block")
    ordered = blocks.repartitionByRange(place).sortWithinPartitions(place, "block")
    for seed in count():
        names = numbered(ordered.select(_stand_in(F.col("block"), seed).alias("key"), "uses"), "name")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            return names, seed


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row's ``doc_id``, ``text_sha256`` and ``name``; rows have equal names if and only if their texts are equal."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names, seed = _block_names(texts, block_bytes)
    keys = F.transform(_blocks(F.col("text"), block_bytes), lambda block: _stand_in(block, seed))
    rows = saved(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
                              keys.alias("keys")))
    parts = rows.select("row", F.size("keys").alias("left"), F.posexplode("keys").alias("at", "key"))
    whole, last = None, names.count()
    while True:
        parts = saved(_with_names(parts, names, "key").select("row", "left", "at", "name"))
        done = parts.where("left = 1").select("row", "name")
        whole = done if whole is None else whole.union(done)
        parts = parts.where("left > 1")
        if parts.isEmpty():
            return rows.join(whole, "row").select("doc_id", "text_sha256", "name")
        # Pairs of neighbours; an odd last name is paired with 0, which is no name.
        side = F.col("at") % 2
        pairs = parts.groupBy("row", "left", F.floor(F.col("at") / 2).alias("at")).agg(F.struct(
            F.max(F.when(side == 0, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(0)).alias("b")).alias("key"))
        parts = saved(pairs.withColumn("left", F.ceil(F.col("left") / 2).cast("int")))
        names = numbered(parts.groupBy("key").agg(F.count("*").alias("uses")).orderBy("key"), "name", last + 1)
        last += names.count()


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of equal texts the one with the largest doc_id stays. A null text counts as
    empty, and all empty texts are equal. Repeated rows of one document count
    towards the group's size, and stay or go together. A missing doc_id is smaller
    than any other. Other columns are not read; an empty table gives an empty result.
    """
    named = saved(text_names(docs, block_bytes))
    groups = saved(named.groupBy("name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("uses")))
    return _with_names(named, groups.withColumn("group_size", F.col("uses")), "name").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows of which an equal text with a larger doc_id stays."""
    gone = exact_copies(docs, block_bytes).where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text"))
    same_text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == F.col("gone_text")
    return docs.join(gone.distinct(), docs["doc_id"].eqNullSafe(F.col("gone_id")) & same_text, "left_anti")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies(table(spark, source_dir, "documents"))
