"""Picks the documents of a large corpus that look most like a target text collection.

Every run of up to ``grams`` words of a text is a feature and falls into one of a
fixed number of buckets. A bucket that is fuller in the target than in the corpus
has a positive gain; a text's weight is the sum of the gains of its features. Adding
a random number from the Gumbel distribution to each weight and taking the highest
sums draws without replacement in proportion to the exponential of the weights. The
random numbers follow from the ids, so a rerun draws the same documents.

Texts are scanned as bytes: separators shrink to single spaces, then one pattern per
length, held between word boundaries and allowed to overlap its last match, yields
every run as a span of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.storage import numbered, saved, table

GRAMS = 1
BUCKETS = 10_000
SHARE_PERCENT, LEAST_WORDS, SEED = 10, 20, 2024
#: Spans whose bucket a task remembers; beyond that it starts anew.
REMEMBERED = 1 << 20

# Upper-case ASCII letters become lower case; other ASCII characters but letters and digits become spaces.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


class _Buckets(dict):
    """Bucket of each span seen so far."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, span: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[span] = crc32(span) % self.size
        return bucket


def _patterns(grams: int) -> list[regex.Pattern]:
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(grams)]


def ngram_buckets(docs: DataFrame, grams: int = GRAMS, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``codes``, the bucket of every feature as packed 32-bit numbers."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, bucket_of = _patterns(grams), _Buckets(buckets)
        for batch in batches:
            words, features, codes = [], [], []
            for text in batch.column("text").to_pylist():
                said = b" ".join((text or b"").translate(_PLAIN).split())
                found = [bucket_of[span[0]] for pattern in patterns for span in pattern.finditer(said, overlapped=True)]
                words.append(said.count(b" ") + 1 if said else 0)
                features.append(len(found))
                codes.append(np.array(found, np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(codes, pa.binary())],
                names=["doc_id", "n_words", "n_features", "codes"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scanned, "doc_id long, n_words long, n_features long, codes binary")


def bucket_totals(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all texts of :func:`ngram_buckets`. Each task sends one row per bucket it filled."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes in batch.column("codes"):
                totals += np.bincount(np.frombuffer(codes.as_buffer(), np.int32), minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in hashed.select("codes").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one feature added to each bucket."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, grams: int = GRAMS, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every text of ``docs`` against all texts of ``target``.

    A null or wordless text has no features and weight 0. Repeated rows count as
    often as they stand there. Other columns are not read.
    """
    hashed = saved(ngram_buckets(docs, grams, buckets))
    wanted = ngram_buckets(target.select(F.lit(0).alias("doc_id"), "text"), grams, buckets)
    gains = bucket_gains(bucket_totals(hashed, buckets), bucket_totals(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(gains[np.frombuffer(codes.as_buffer(), np.int32)].sum()) for codes in batch.column("codes")]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "n_words", "n_features"]).columns, pa.array(sums, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def _gumbel(seed: int) -> Column:
    """Thousandths of a Gumbel number that follows from the id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(even))).cast("long")


def draw(weights: DataFrame, share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weights`` with ``score`` and ``rank``: 1, 2, 3 ... for the drawn documents, null for the others.

    Drawn are ``share_percent`` of the documents with ``least_words`` words or more,
    rounded down, by score; of equal scores the smaller id comes first, a missing id
    before all others.
    """
    scored = saved(weights.withColumn("score", F.col("weight") + _gumbel(seed)))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * share_percent // 100
    ranked = numbered(scored.where(eligible).orderBy(F.desc("score"), "doc_id"), "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(*scored.columns, rank).union(scored.where(~eligible).select("*", F.lit(None).cast("long")))


def resampled_documents(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, grams: int = GRAMS,
                        seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that are drawn to resemble ``target``, as they are. Rows without a doc_id are left out."""
    drawn = draw(importance_weights(docs, target, grams), share_percent, seed=seed).where("rank is not null")
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi")


def document_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and rank of every document; the benchmark texts are the target."""
    weights = importance_weights(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return draw(weights).select("doc_id", "n_features", "weight", "score", "rank")
