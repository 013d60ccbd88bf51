"""Importance weights and draws against a plain count of word runs, on small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from supplyspark.llm.ngram_importance import draw, importance_weights, resampled_documents

SCHEMA = "doc_id long, text string"


def features(text: str | None, grams: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in range(1, grams + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, grams, buckets):
    def totals(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in features(t, grams))

    s, t = totals(x for _, x in docs), totals(target)
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)}
    out = []
    for key, text in docs:
        found = features(text, grams)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in found)
        out.append((key, len(features(text, 1)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    return out


@pytest.mark.parametrize("grams", [1, 3])
def test_weights_and_draw_match_plain_counts(spark, grams):
    rng = random.Random(6)
    words = ["Ab", "ab", "été", "x9", "a-b", "l'eau", "ÀÉ", "one", "two", "three", "　", "9,5"]
    docs = [(i, rng.choice([" ", "\n", " -- "]).join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "one two " * 20_000)]
    target = ["one two three x9", None, "three two", "one"]
    rows = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 AS score", "2 AS rank", "3 AS n_words")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw(importance_weights(rows, wanted, grams, 50)).collect()
    want = brute(docs, target, grams, 50)
    assert sorted(tuple(r)[:5] for r in got) == want
    eligible = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = {r[0]: i + 1 for i, r in enumerate(eligible[: len(eligible) // 10])}
    assert {r.doc_id: r.rank for r in got if r.rank} == drawn


def test_draw_takes_what_resembles_the_target(spark):
    rng = random.Random(2)
    plain, wanted = [f"plain{i}" for i in range(90)], [f"wanted{i}" for i in range(90)]
    docs = [(i, " ".join(rng.choice(wanted if i % 10 == 0 else plain) for _ in range(40))) for i in range(300)]
    target = spark.createDataFrame([(" ".join(wanted),)] * 20, "text string")
    got = resampled_documents(spark.createDataFrame(docs, SCHEMA), target).collect()
    assert len(got) == 30 and all(r.doc_id % 10 == 0 for r in got)


def test_odd_rows(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), *((i, text) for i in range(2, 19))], SCHEMA)
    target = spark.createDataFrame([], "text string")
    got = draw(importance_weights(docs, target)).collect()
    assert len(got) == 20 and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert draw(importance_weights(docs.limit(0), target)).count() == 0
