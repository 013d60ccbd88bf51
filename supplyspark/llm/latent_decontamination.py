"""Benchmark passages in a corpus, found in a latent semantic space.

1. Word statistics: in how many corpus passages does each benchmark word stand?
   Words in over one passage in two thousand say little and are left out, but for the
   rarest words of items that have no others.
2. A randomised singular value decomposition of the TF-IDF matrix of all corpus
   passages. The matrix is never built: every task multiplies its passages with a
   random test matrix and back, and the small products are added up.
3. Every corpus passage and every benchmark item is projected onto the singular
   vectors. Pairs with a high cosine are candidates.
4. Candidates are confirmed by their longest common subsequence of words. Where
   less of the item is left, as in a paraphrase, its answer must stand word for
   word; the answer is the item's own column or its last sentence.

Benchmark items are taken in blocks of bounded size, each with its own space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.storage import saved, table
from supplyspark.llm.wordhash import WordBlock, word_blocks

#: Benchmark items searched for in one go; their words and vectors go to every task.
ITEM_BLOCK = 5_000
#: A passage is two steps long; passages start at every step.
STEP_WORDS = 24
DIMENSIONS = 128
#: Words in a larger share of passages are left out.
MAX_SHARE = 0.0005
LEAST_RARE = 6
MIN_COSINE = 0.5
#: Share of an item's weight that a passage must hold, if the item fits into it.
MIN_WEIGHT = 0.4
#: Share of an item's words found in order: enough alone, or with the answer.
COPIED, PARAPHRASED = 0.75, 0.5
LEAKS = "doc_id long, item_id long, first_word int, cosine double, common_share double, answer_found boolean"


class Items(NamedTuple):
    """A block of benchmark items with the words that are looked up."""

    ids: list[int]
    words: list[np.ndarray]  # word hashes of each item
    answers: list[np.ndarray]
    terms: np.ndarray  # distinct word hashes, sorted

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are terms, and their term numbers."""
        table = np.zeros(1 << 20, dtype=bool)
        table[self.terms >> np.uint64(44)] = True
        places = np.flatnonzero(table[hashes >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.terms, hashes[places]), len(self.terms) - 1)
        known = self.terms[found] == hashes[places]
        return places[known], found[known]


def hashed_words(texts: list[str]) -> list[np.ndarray]:
    return [w.hashes[a:b] for w in word_blocks(pa.array(texts, pa.large_string())) for a, b in zip(w.bounds[:-1], w.bounds[1:])]


def last_sentence(text: str) -> str:
    """The last sentence of at least four words."""
    sentences = re.split(r"(?<=[.!?])\s+|\n", text.strip())
    at = len(sentences) - 1
    while at > 0 and len(" ".join(sentences[at:]).split()) < 4:
        at -= 1
    return " ".join(sentences[at:])


def item_blocks(benchmark: DataFrame, size: int = ITEM_BLOCK) -> Iterator[Items]:
    """The benchmark in blocks; items without words, text or id are left out."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).dropna(subset=["item_id", "text"]).toLocalIterator()
    while block := list(islice(rows, size)):
        words = hashed_words([r.text for r in block])
        answers = hashed_words([r.answer or last_sentence(r.text) for r in block])
        full = [i for i, w in enumerate(words) if len(w)]
        if full:
            yield Items([block[i].item_id for i in full], [words[i] for i in full], [answers[i] for i in full],
                        np.unique(np.concatenate([words[i] for i in full])))


def _summed(parts: DataFrame) -> np.ndarray:
    """Sum of the arrays (``values``, float64 bytes) that the tasks return, added up in a tree of tasks."""
    return np.frombuffer(parts.rdd.map(lambda r: r[0]).treeReduce(
        lambda a, b: (np.frombuffer(a) + np.frombuffer(b)).tobytes(), depth=3))


def _steps(words: WordBlock, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the step that each place lies in, and the first step of each text."""
    counts = -(-np.diff(words.bounds) // STEP_WORDS)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    text = np.searchsorted(words.bounds, places, side="right") - 1
    return firsts[text] + (places - words.bounds[text]) // STEP_WORDS, firsts


def _term_shares(texts: DataFrame, items: Items) -> np.ndarray:
    """Share of the corpus' steps that hold each term."""
    size = len(items.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 1)
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                places, terms = items.lookup(words.hashes)
                steps, firsts = _steps(words, places)
                totals[:-1] += np.bincount(np.unique(steps * size + terms) % size, minlength=size)
                totals[-1] += firsts[-1]
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()])], names=["values"])

    totals = _summed(texts.mapInArrow(count, "values binary"))
    return totals[:-1] / max(1.0, totals[-1])


def _informative(items: Items, shares: np.ndarray) -> Items:
    """The items with only the terms that tell them apart."""
    keep = shares <= MAX_SHARE
    for words in items.words:
        terms = np.unique(np.searchsorted(items.terms, words))
        if keep[terms].sum() < LEAST_RARE:
            keep[terms[np.argsort(shares[terms], kind="stable")[:LEAST_RARE]]] = True
    return items._replace(terms=items.terms[keep])


def latent_space(texts: DataFrame, items: Items, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Singular vectors of the corpus' TF-IDF matrix, by row terms, from one pass over the corpus."""
    size = len(items.terms)
    width = min(size, dimensions)
    test = np.random.default_rng(0).standard_normal((size, width)).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((size, width))
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                places, terms = items.lookup(words.hashes)
                if len(places):
                    steps, _ = _steps(words, places)
                    starts = np.flatnonzero(np.diff(steps, prepend=-1))
                    weighted = test[terms] * weights[terms, None]
                    rows = np.repeat(np.add.reduceat(weighted, starts), np.diff(starts, append=len(steps)), axis=0)
                    order = np.argsort(terms, kind="stable")
                    firsts = np.flatnonzero(np.diff(terms[order], prepend=-1))
                    product[terms[order][firsts]] += np.add.reduceat(rows[order], firsts)
        yield pa.RecordBatch.from_arrays([pa.array([product.tobytes()])], names=["values"])

    product = _summed(texts.mapInArrow(multiply, "values binary")).reshape(size, width) * weights[:, None]
    small = test.T @ product
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    good = values > 1e-9 * max(values.max(), 1e-30)
    if not good.any():
        return np.linalg.qr(test)[0].astype(np.float32)
    return np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)[0].astype(np.float32)


def common_words(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    at: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        at[word] = at.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words.tolist():
        if same := at.get(word):
            hit = row & same
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _search(docs: DataFrame, items: Items, projection: np.ndarray) -> DataFrame:
    def item_vector(words: np.ndarray) -> np.ndarray:
        return projection[items.lookup(words)[1]].sum(axis=0)

    vectors = np.stack([item_vector(w) for w in items.words])
    queries, lengths = _unit(vectors).T, np.array([len(w) for w in items.words])
    least = MIN_WEIGHT * np.linalg.norm(vectors, axis=1) * np.minimum(1, 2 * STEP_WORDS / lengths)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(words.first, words.last - words.first)
                found = [(ids[text].as_py(), items.ids[item], *leak) for text, item, leak in _leaks(words)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip([f.name for f in schema], row)) for row in found], schema=schema)

    def _leaks(words: WordBlock) -> Iterator[tuple[int, int, tuple]]:
        places, terms = items.lookup(words.hashes)
        if not len(places):
            return
        steps, firsts = _steps(words, places)
        starts = np.flatnonzero(np.diff(steps, prepend=-1))
        filled, sums = steps[starts], np.add.reduceat(projection[terms], starts)
        following = np.append((filled[1:] == filled[:-1] + 1) & ~np.isin(filled[1:], firsts), False)
        pairs = sums.copy()
        pairs[following] += sums[1:][following[:-1]]
        best: dict[tuple[int, int], tuple] = {}
        for vectors in (sums, pairs):
            weights = vectors @ queries
            cosines = weights / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            for row, item in zip(*np.nonzero((cosines >= MIN_COSINE) & (weights >= least))):
                text = int(np.searchsorted(firsts, filled[row], side="right")) - 1
                first = words.bounds[text] + (filled[row] - firsts[text]) * STEP_WORDS
                low = max(words.bounds[text], first - lengths[item])
                near = words.hashes[low : min(words.bounds[text + 1], first + 2 * STEP_WORDS + lengths[item])]
                known = best.get((text, item))
                if known is None or known[2] < 1:
                    leak = _confirmed(int(item), near, int(first - words.bounds[text]), float(cosines[row, item]))
                    if leak and (known is None or leak[2] > known[2]):
                        best[text, item] = leak
        yield from ((text, item, leak) for (text, item), leak in best.items())

    def _confirmed(item: int, near: np.ndarray, first: int, cosine: float) -> tuple | None:
        if np.isin(items.words[item], near).mean() < PARAPHRASED:
            return None
        share = common_words(items.words[item], near) / lengths[item]
        answer = items.answers[item]
        answered = len(answer) > 0 and len(near) >= len(answer) and bool(
            (np.lib.stride_tricks.sliding_window_view(near, len(answer)) == answer).all(axis=1).any())
        return (first, cosine, share, answered) if share >= COPIED or share >= PARAPHRASED and answered else None

    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int32()), ("cosine", pa.float64()),
                        ("common_share", pa.float64()), ("answer_found", pa.bool_())])
    return docs.mapInArrow(find, LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text`` and may have ``answer``. Returns ``doc_id``, ``item_id``,
    ``first_word`` (near where it was found), ``cosine``, ``common_share`` (of
    the item's words, in order) and ``answer_found``. Null and empty texts match
    nothing; repeated rows are reported each time; ASCII letters compare without
    case. Either table may be empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts, found = docs.select("text"), docs.sparkSession.createDataFrame([], LEAKS)
    if texts.isEmpty():
        return found
    for items in item_blocks(benchmark):
        shares = _term_shares(texts, items)
        informative = _informative(items, shares)
        weights = -np.log(np.maximum(shares[np.isin(items.terms, informative.terms)], 1e-9)).astype(np.float32)
        space = latent_space(texts, informative, weights)
        found = found.union(_search(docs, informative, space * weights[:, None]))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(saved(find_leaks(docs, benchmark)).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
