"""Near-duplicate documents and repeated lines against brute force on small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from supplyspark.llm import line_dedup
from supplyspark.llm.components import connected_components
from supplyspark.llm.line_dedup import without_repeated_lines
from supplyspark.llm.minhash_neardup import near_duplicates, spanning_links
from supplyspark.llm.wordhash import shingles, word_blocks

WORDS = [a + b for a in "bcdfghklmn" for b in ("a", "e", "io", "u", "ar", "en", "ost")]


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "a b c", "A  B\nc", " x y z w v"]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randrange(20, 120))]
        texts.append(" ".join(base))
        for edits in range(6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append("\n".join(copy) if edits % 2 else " ".join(copy).upper())
    texts.append("long " * 50_000)
    return [(100 - i if i % 7 == 0 else i + 200, t) for i, t in enumerate(texts)]


def word_sets(texts) -> dict[int, set]:
    sets = {}
    for key, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return sets


def brute_components(sets: dict[int, set]) -> dict[int, int]:
    component = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return component


@pytest.mark.parametrize("block", [2, 256])
def test_near_duplicates_match_brute_force(spark, block):
    texts = made_up_texts()
    sets = word_sets(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS component", "'x' AS kept", "2 AS task")
    got = {r.doc_id: r for r in near_duplicates(docs, block).collect()}
    assert {k: r.component_id for k, r in got.items()} == brute_components(sets)
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (k == r.component_id) for k, r in got.items())


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    got = sorted(near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_spanning_links_connect_what_all_links_connect():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[i : i + 40], base[:3]])) for i in range(0, 20, 2)]
    assert len(spanning_links(sets)) == len(sets) - 1


def test_word_hashes_tell_words_apart():
    texts = ["ab ba", "ba\tab", "AB ba", "", "abba", "été ab"]
    words = next(word_blocks(texts_array(texts)))
    lists = [words.hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    assert lists[0] == lists[1][::-1] == lists[2] and lists[3] == []
    assert len({h for x in lists for h in x}) == 4 and lists[5][1] == lists[0][0]
    assert len(shingles(words.hashes[:0])) == 0


def texts_array(texts):
    import pyarrow as pa

    return pa.array(texts, pa.string())


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_lines_stay_once(spark):
    passage = "the quick brown fox jumps over the lazy dog near the river bank today"
    long_line = " ".join(f"w{i}" for i in range(400))
    rows = [
        (1, f"first own line of this text\n{passage}\nshort line"),
        (2, f"{passage.upper()}!\nshort line\n\nsomething else that stands only in the second text here"),
        (3, f"{long_line}\n{passage}"), (4, f"{long_line}."), (5, None), (6, ""), (None, passage), (7, f"{passage}\n{passage}"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS lines_removed", "'y' AS blocks")
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(docs).collect()}
    assert got == {
        1: (rows[0][1], 0), 2: ("\nsomething else that stands only in the second text here", 2),
        3: (long_line, 1), 4: ("", 1), 5: (None, 0), 6: ("", 0), None: (passage, 0), 7: ("", 2)}
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_with_small_edits_are_one_group(spark):
    rng = random.Random(5)
    base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(150)]
    rows = []
    for i in range(12):
        words = list(base)
        words[i * 9] = "x" + words[i * 9]
        rows.append((i, " ".join(words)))
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_removed = 1").count()
    assert got >= 9


def edit_distance(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_changed_lines_of_all_lengths_are_found(spark):
    rng = random.Random(7)
    pairs = []
    while len(pairs) < 200:
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randrange(8, 51))]
        changed = list(words)
        for _ in range(rng.randrange(1, 2 + len(words) // 12)):
            changed[rng.randrange(len(words))] = rng.choice(WORDS) + rng.choice(WORDS)
        a, b = " ".join(words), " ".join(changed)
        if a != b and edit_distance(a, b) <= int(0.1 * max(len(a), len(b))):
            pairs.append((a, b))
    rows = [(2 * i + k, line) for i, pair in enumerate(pairs) for k, line in enumerate(pair)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_removed = 1")
    found = {r.doc_id for r in got.collect()}
    assert all(i % 2 for i in found) and len(found) >= 196


def test_nearly_all_groups_of_lines_match_brute_force(spark):
    rng = random.Random(11)
    lines = []
    for size in range(8, 40, 2):
        base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(size)]
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(size)] = rng.choice(WORDS)
            lines.append(" ".join(copy))
    group = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if edit_distance(lines[a], lines[b]) <= int(0.1 * max(len(lines[a]), len(lines[b]))):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id for r in without_repeated_lines(docs).where("lines_removed = 0").collect()}
    # A line whose only link is to a line already placed under another head can stay.
    assert set(group) <= got and len(got) <= len(set(group)) + 2


def test_few_lists_bring_lines_with_shared_marks_together(spark):
    marks = list(range(1, 7))
    lines = [(0, marks)] + [(n, sorted([*kept, 10 * n + 100, 10 * n + 101])) for n, kept in enumerate(combinations(marks, line_dedup.TOGETHER), 1)]
    lists = line_dedup._lists(spark.createDataFrame(lines, "line_id long, marks array<long>")).collect()
    of_line = {n: {r.shared for r in lists if r.line_id == n} for n, _ in lines}
    assert all(len(shared) == 10 for shared in of_line.values())
    assert all(of_line[0] & shared for shared in of_line.values())


def test_comparisons_grow_with_the_lines_that_share_a_passage(spark, monkeypatch):
    met = []
    with_heads = line_dedup._with_heads

    def counted(lists):
        rows = with_heads(lists)
        met.append(rows.count())
        return rows

    monkeypatch.setattr(line_dedup, "_with_heads", counted)
    rng = random.Random(13)
    # Few shared words make long lists. Twice the lines would have four times the pairs.
    passage = " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(8))
    totals = []
    for n in (300, 600):
        met.clear()
        rows = [(i, f"{passage} " + " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(8))) for i in range(n)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert without_repeated_lines(docs).where("lines_removed > 0").isEmpty()
        totals.append(sum(met))
    assert totals[1] < 2.6 * totals[0], totals


def test_only_lines_still_to_be_compared_keep_their_wording(spark, monkeypatch):
    worded = []
    write = line_dedup.written

    def counted(rows):
        out = write(rows)
        if "said" in out.columns:
            worded.append(out.count())
        return out

    monkeypatch.setattr(line_dedup, "written", counted)
    rng = random.Random(17)

    def words(n):
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))

    near = [line + end for line in (words(30) for _ in range(20)) for end in ("", " too")]
    passage = words(8)
    unlike = [f"{passage} {words(8)}" for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(near + unlike)), "doc_id long, text string")
    assert without_repeated_lines(docs).where("lines_removed > 0").count() == 20
    assert worded[0] >= 40 and len(worded) > 1 and max(worded[1:]) <= 12, worded
