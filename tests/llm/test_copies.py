"""Exact copies against a grouping of whole texts, on small made-up rows."""

import hashlib
import random

import pytest

from supplyspark.llm import exact_copies as copies
from tests.compare import assert_same_rows

SCHEMA = "doc_id long, text string"


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    out = []
    for key, text in rows:
        same = groups[text or ""]
        keep = max((k for k in same if k is not None), default=None)
        out.append((key, keep, len(same), key == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_copies_match_grouping_by_text(spark, block):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "aa", "aaa", "aaaa", "abab", "baba", "é", "é", "\x00", "one two three", "one two threE"]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    texts += ["long text " * 300, "long text " * 300, "long text " * 299 + "long texts"] if block > 1 else []
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)] + [(5, "a"), (5, "a"), (None, "a"), (None, "only here")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS key", "1 AS name", "2 AS row")
    got = sorted((tuple(r) for r in copies.exact_copies(docs, block).collect()), key=str)
    assert got == expected(rows)


def test_hot_texts_and_empty_tables(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'said everywhere' ELSE 'own ' || id END AS text")
    got = copies.exact_copies(docs).where("group_size > 1").selectExpr("count(*)", "max(keep_id)", "min(keep_id)", "count_if(kept)").first()
    assert tuple(got) == (1000, 2997, 2997, 1)
    kept = copies.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 2001
    assert copies.exact_copies(docs.limit(0)).count() == 0


def test_blocks_that_share_a_stand_in_get_new_ones(spark, monkeypatch):
    true_stand_in = copies._stand_in
    monkeypatch.setattr(copies, "_stand_in", lambda block, seed: true_stand_in(block if seed else copies.F.substring(block, 1, 1), seed))
    rows = [(1, "ab"), (2, "ac"), (3, "ab")]
    got = sorted(tuple(r)[:4] for r in copies.exact_copies(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]


def test_document_copies_match_sql(spark, data_root):
    source = f"{data_root}/sf0.001"
    assert_same_rows(copies.document_copies(spark, source), source, copies.DOCUMENT_COPIES_SQL.replace(
        "FROM documents", f"FROM read_parquet('{source}/documents.parquet')"))
