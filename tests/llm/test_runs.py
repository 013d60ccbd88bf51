"""Periodic passages against a search of every start and period, on small made-up texts."""

import hashlib
import random
import re

import pytest

from supplyspark.llm.periodic_runs import find_runs, run_digests

SCHEMA = "doc_id long, text string"


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            smaller = any(all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            start = end - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def made_up_texts() -> list[str | None]:
    rng = random.Random(9)
    texts: list[str | None] = [None, "", " \n", "one", "a a a a a", "a a a a a a", "a\ta\na a  a a b", "A a a a a a a", "é é é é é é é"]
    for _ in range(150):
        texts.append(" ".join(rng.choice("ab") for _ in range(rng.randrange(1, 60))))
    for _ in range(60):
        base = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 20))]
        said = base * rng.randrange(2, 8) + base[: rng.randrange(len(base))]
        texts.append(" ".join([rng.choice("abcxyz") for _ in range(5)] + said + [rng.choice("abcxyz") for _ in range(5)]))
    return texts


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).selectExpr("*", "1 AS runs", "'x' AS collapsed")
    got = {r.doc_id: r for r in find_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        assert got[i].n_words == len(words) and [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == " ".join(kept_words(words, runs))
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *(best or (None,) * 3))
        assert d.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(got[i].collapsed.encode()).hexdigest()


def test_runs_of_odd_rows_and_very_long_texts(spark):
    passage = [f"w{i}" for i in range(30_000)]
    rows = [(1, "x x x x x x"), (1, "x x x x x x"), (None, "y " * 9), (2, " ".join(passage * 5)), (3, " ".join(passage))]
    got = {r.doc_id: [tuple(x) for x in r.runs] for r in find_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: [(0, 6, 1)], None: [(0, 9, 1)], 2: [(0, 150_000, 30_000)], 3: []}
    assert find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame([], SCHEMA), least_periods=3)
