"""Quality rules, toxicity, licences, benchmark leaks and URL lists on small made-up rows."""

import datetime as dt
import random
import re

import numpy as np
import pyarrow as pa

from supplyspark.llm.adaptive_quality import quality_verdicts
from supplyspark.llm.latent_decontamination import common_words, find_leaks
from supplyspark.llm.license_scan import scan_licenses
from supplyspark.llm.license_templates import TEMPLATES
from supplyspark.llm.toxicity import score, train
from supplyspark.llm.url_lists import judge_captures
from tests.llm.test_duplicates import WORDS


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def brute_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(30, 90)) for _ in range(40)]
    junk = " ".join(w + "$$$" for w in texts[0].split())
    repeated = " ".join(["one two three four five six seven eight nine"] * 4 + texts[1].split()[:10])
    texts += [junk, repeated, None, "", "a b", "x\n x\nx\n\n\n" + texts[2], " ".join("abc"), "same " * 30]
    docs = spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", "s", "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, kept string")
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(got[i].kept for i in range(40)) and not any(got[i].kept for i in (40, 41, 42, 43, 44, 47))
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_every_notice_of_a_long_block_is_found(spark):
    short, long = "All rights reserved.", TEMPLATES["MIT"] if "MIT" in TEMPLATES else max(TEMPLATES.values(), key=len)
    rows = [(1, "\n".join([short] * 20_000)), (2, "\n".join([long.replace("\n", " "), short] * 150)), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS license", "1 AS first_line")
    got = scan_licenses(docs).collect()
    assert sorted(r.first_line for r in got if r.doc_id == 1) == list(range(20_000))
    assert sorted(r.first_line for r in got if r.doc_id == 2) == list(range(300))
    assert {r.doc_id for r in got} == {1, 2} and all(r.wording == 1 and not r.missing and not r.added for r in got)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_quality_limits_follow_the_group(spark):
    rng = random.Random(8)
    texts = [prose(rng, 400) for _ in range(120)]
    words = texts[0].split()
    texts += [" ".join(w + "#" * (i % 4 == 0) for i, w in enumerate(words)), " ".join(words[:350] + words[:50]), texts[1] + " #"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {120, 121}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    # The marked words are made up for the test.
    rows = [(i, prose(rng, 40) + (" zorgish flarn zorgly" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    models = train(docs.where("doc_id < 300").select("doc_id", "text"), docs.where("doc_id < 300 AND doc_id % 2 = 0").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in score(docs.select("doc_id", "text"), models).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    toxic, clean = ([got[i] for i in range(300, 400) if (i % 4 == 0) == t] for t in (True, False))
    assert np.mean([[t > c for c in clean] for t in toxic]) > 0.95
    assert train(docs.select("doc_id", "text"), docs.selectExpr("doc_id", "0 AS toxic")) == []


def test_licence_with_changed_wording(spark):
    text = TEMPLATES["ISC"].replace("any purpose", "research")
    rows = [(1, f"intro\n{text}\nend"), (2, "no notice"), (3, None), (4, ""), (5, "Released under the MIT License."), (6, "a licence to kill")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.license for k, r in got.items()} == {1: "ISC", 5: "MIT notice"}
    assert (got[1].first_line, got[1].missing, got[1].added) == (1, "any purpose", "research")


def test_every_licence_of_a_block_is_reported(spark):
    names = ["MIT notice", "BSD-3-Clause", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "MIT notice", "All rights reserved"]
    text = "\n".join(TEMPLATES[name] for name in names)
    rows = [(1, f"intro\n{text}"), (2, "All rights reserved."), (3, "all reserved seats")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "first_line").collect()
    assert [(r.doc_id, r.first_line, r.last_line, r.license) for r in got] == [
        (1, i + 1, i + 1, name) for i, name in enumerate(names)] + [(2, 0, 0, "All rights reserved")]


def longest_common(a: list, b: list) -> int:
    best = [0] * (len(b) + 1)
    for x in a:
        last = best[:]
        for j, y in enumerate(b):
            best[j + 1] = last[j] + 1 if x == y else max(best[j], last[j + 1])
    return best[-1]


def test_common_subsequence_matches_table():
    rng = random.Random(4)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 90))] for _ in range(2))
        assert common_words(np.array(a), np.array(b)) == longest_common(a, b)


def test_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.randrange(15, 60))) for i in range(30)] + [(90, None), (91, "")]
    rows = [(i, prose(rng, 300)) for i in range(60)]
    expected = set()
    for k in range(20):
        words, item = rows[k][1].split(), items[k][1].split()
        if k % 2:
            item[3] = "changed"
        at = rng.randrange(300)
        rows[k] = (k, " ".join(words[:at] + item + words[at:]))
        expected.add((k, k))
    docs = spark.createDataFrame(rows + [(100, None), (101, "")], "doc_id long, text string").selectExpr("*", "1 AS item_id")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == expected
    assert find_leaks(docs.limit(0), benchmark).count() == 0 == find_leaks(docs, benchmark.limit(0)).count()


def test_url_lists_as_of_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("ads", "domain", "Example.com", "add", day(5)), ("ads", "domain", "example.com", "remove", day(10)),
               ("own", "prefix", "site.org/a/", "add", day(1)), ("own", "host", "x.net", "add", day(3)),
               ("own", "host", "x.net", "remove", day(3)), ("own", "host", None, "add", day(1))]
    captures = [(1, "http://a.b.example.com/x", day(5)), (2, "https://example.com", day(10)), (3, "http://example.com:80/", day(4)),
                (4, "http://site.org/a/b?c", day(2)), (5, "http://site.org/ab", day(2)), (6, None, day(2)), (7, "http://x.net/", day(9)),
                (8, "http://notexample.com/", day(6)), (9, "http://user@example.com./", day(6)), (9, "http://user@example.com./", day(6)),
                (10, "/path", day(6)), (11, "http://example.com", None)]
    got = judge_captures(
        spark.createDataFrame(captures, "id long, url string, fetched_at timestamp").selectExpr("*", "'z' AS blocked", "1 AS pattern"),
        spark.createDataFrame(entries, "list_name string, scope string, pattern string, action string, entered_at timestamp")).collect()
    assert len(got) == len(captures)
    assert {r.id: r.lists for r in got if r.blocked} == {1: ["ads"], 4: ["own"], 9: ["ads"]}
