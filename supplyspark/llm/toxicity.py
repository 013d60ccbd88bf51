"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are confirmed toxic, and texts without that mark may still be toxic. So
the classifiers never treat a text as clean: they minimise the non-negative
positive-unlabelled risk, which takes the known share of toxic texts out of the
loss on unlabelled ones. Features are whole words and word beginnings, hashed
into a fixed space, so the models have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.storage import saved, table
from supplyspark.llm.wordhash import WordBlock, word_blocks

BITS = 19
PREFIX_BYTES = 5
#: Classifiers that are trained side by side and averaged.
MEMBERS = 4
#: Texts that each classifier is trained on, at most.
POSITIVES, UNLABELLED = 3_000, 4_000
STEPS, RATE, DECAY = 100, 0.1, 1e-4
#: Words seen less often in the training texts have no weight of their own.
LEAST_USES = 4


def features(words: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature and weight of every word, and of its beginning, of a block of texts."""
    shift = np.uint64(64 - BITS)
    whole = (words.hashes >> shift).astype(np.int32)
    start = (words.prefixes(PREFIX_BYTES) >> shift).astype(np.int32) + (1 << BITS)
    lengths = np.diff(words.bounds)
    weight = np.repeat(1 / np.sqrt(np.maximum(lengths, 1)), lengths).astype(np.float32)
    return np.stack([whole, start]), weight


def text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def fit(texts: pa.Array, positive: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear classifier with the least non-negative PU risk, averaged over the later steps."""
    codes, values, owners = [], [], []
    for words in word_blocks(texts):
        pair, weight = features(words)
        owner = np.repeat(np.arange(words.first, words.last), np.diff(words.bounds))
        codes += list(pair)
        values += [weight, weight]
        owners += [owner, owner]
    code, value, owner, n = np.concatenate(codes), np.concatenate(values), np.concatenate(owners), len(texts)
    common = np.bincount(code, minlength=2 << BITS)[code] >= LEAST_USES
    value, owner = value[common], owner[common]
    used, columns = np.unique(code[common], return_inverse=True)
    evidence = _evidence(columns, owner, positive, len(used))
    value = value * evidence[columns]
    weights, offset = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    moments, mean = np.zeros((2, len(used) + 1)), np.zeros(len(used) + 1)
    known = positive.sum()
    share_known = np.where(positive, prior / known, 0.0)
    share_open = np.where(positive, 0.0, 1 / (n - known))
    for step in range(1, STEPS + 1):
        scores = np.bincount(owner, value * weights[columns], minlength=n) + offset
        toxic = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        as_clean = np.logaddexp(0, scores)
        clean_risk = (share_open * as_clean).sum() - (share_known * as_clean).sum()
        slope = (share_open - share_known) * toxic
        slope = share_known * (toxic - 1) + slope if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(columns, value * slope[owner], minlength=len(used)) + DECAY * weights, slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        move = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        offset -= move[-1]
        if step > STEPS // 2:
            mean += np.append(weights, offset) / (STEPS - STEPS // 2)
    full = np.zeros(2 << BITS, np.float32)
    full[used] = mean[:-1] * evidence
    return full, float(mean[-1])


def _evidence(columns: np.ndarray, owner: np.ndarray, positive: np.ndarray, size: int) -> np.ndarray:
    """Log ratio of the share of toxic texts to the share of unlabelled texts that have each feature."""
    pairs = np.unique(columns.astype(np.int64) * len(positive) + owner)
    texts = np.bincount(pairs // len(positive), minlength=size)
    toxic = np.bincount(pairs[positive[pairs % len(positive)]] // len(positive), minlength=size)
    return np.log((toxic + 1) / (positive.sum() + 2)) - np.log((texts - toxic + 1) / ((~positive).sum() + 2))


def train(docs: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, float]]:
    """Classifiers from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    The share of toxic texts comes from all labels. Each classifier sees up to
    ``POSITIVES`` texts marked toxic and ``UNLABELLED`` others, picked by a hash
    of the id, whatever the size of the corpus. Without a toxic label the list
    is empty.
    """
    labels = saved(labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"]))
    counts = labels.agg(F.count("*").alias("all"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0)).alias("toxic")).first()
    if not counts.toxic:
        return []
    prior = min(max(counts.toxic / counts.all, 1e-4), 0.9)
    order = F.xxhash64("doc_id", F.lit(7))
    known = labels.where("toxic = 1").orderBy(order).limit(POSITIVES).select("doc_id", F.sequence(F.lit(0), F.lit(MEMBERS - 1)).alias("members"), F.lit(True).alias("positive"))
    others = docs.select("doc_id").where("doc_id is not null").orderBy(order, "doc_id").limit(MEMBERS * UNLABELLED)
    others = others.select("doc_id", F.array(F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(MEMBERS)).cast("int")).alias("members"), F.lit(False).alias("positive"))
    picked = docs.select("doc_id", "text").join(F.broadcast(known.union(others)), "doc_id")
    rows = picked.select(F.explode("members").alias("member"), "positive", "text", "doc_id")

    def fit_member(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "positive"])
        weights, offset = fit(pa.array(rows["text"], pa.large_string()), rows["positive"].to_numpy(), prior)
        return pd.DataFrame({"weights": [weights.tobytes()], "offset": [offset]})

    models = rows.groupBy("member").applyInPandas(fit_member, "weights binary, offset double")
    return [(np.frombuffer(m.weights, np.float32), m.offset) for m in models.collect()]


def score(docs: DataFrame, models: list[tuple[np.ndarray, float]]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    Null and empty texts get the score of a text without any known word; without
    a model every score is 0. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                codes, weight = features(words)
                total = np.zeros(words.last - words.first)
                for weights, offset in shared.value:
                    sums = text_sums((weights[codes[0]] + weights[codes[1]]) * weight, words.bounds)
                    total += 1 / (1 + np.exp(-np.clip(sums + offset, -30, 30)))
                ids = batch.column("doc_id").slice(words.first, len(total))
                yield pa.RecordBatch.from_arrays([ids, pa.array(total / max(1, len(shared.value)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learned from."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train(docs.where(~held_out), labels.where(~held_out))
    return score(docs, models).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
