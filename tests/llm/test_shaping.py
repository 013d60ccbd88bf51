"""Source mixing, token recounts and quote threads on small made-up rows."""

import base64
import datetime as dt
import random

from supplyspark.llm.cube_mixing import balance, mix_sources, target_words
from supplyspark.llm.edit_token_counts import TokenTree, count_tokens, leaves, recount_edited, token_counter
from supplyspark.llm.quote_threads import rebuild_conversations


def test_targets_stop_at_twice_the_source():
    assert target_words({"a": 100, "b": 100, "c": 100, None: 0}) == {None: 0.0, "a": 200.0, "b": 500 / 3, "c": 250 / 3}
    assert target_words({}) == {}


def test_balance_keeps_both_totals():
    rng = random.Random(1)
    sizes = sorted((rng.randrange(1, 2000) for _ in range(500)), reverse=True)
    chances = balance(sizes, [0.37] * 500, rng, land=False)
    assert sum(0 < c < 1 for c in chances) <= 2
    assert abs(sum(chances) - 185) < 1e-6 and abs(sum(s * c for s, c in zip(sizes, chances)) - 0.37 * sum(sizes)) < 1e-3


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 300), rng.choice("abc")) for i in range(900)]
    docs = spark.createDataFrame(rows + [(1000, None, "a"), (1001, "", None), (1001, "x y", None)], "doc_id long, text string, source string")
    mix = mix_sources(docs, block=64)
    got = mix.collect()
    assert len(got) == 903 and sorted(got) == sorted(mix_sources(docs, block=64).collect())
    for source in "abc":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.01 * own[0].target
    assert all(r.taken <= 2 * r.size for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def small_ranks(folder) -> str:
    """A made-up rank file: all bytes and a few pairs."""
    tokens = [bytes([i]) for i in range(256)] + [b" a", b"ab", b" b", b"ba", b" ab", b"'s"]
    path = folder / "ranks.tiktoken"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    return str(path)


def test_edited_trees_count_like_whole_texts(tmp_path):
    count, rng = token_counter(small_ranks(tmp_path)), random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("ab '\n s1.é") for _ in range(rng.randrange(0, 120)))
        parts = leaves(text, 8)
        assert "".join(parts) == text
        tree = TokenTree(parts, [count(p) for p in parts], count)
        for _ in range(6):
            at, length = rng.randrange(-2, len(text) + 3), rng.randrange(0, 9)
            new = "".join(rng.choice("ab 's\n") for _ in range(rng.randrange(0, 5)))
            tree.edit(at, length, new)
            at = max(0, min(at, len(text)))
            text = text[:at] + new + text[at + length :]
            assert "".join(tree.parts) == text and tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_recount_of_odd_rows(spark, tmp_path):
    ranks = small_ranks(tmp_path)
    rows = [(1, "ab ab ab", [(0, 2, "ba")]), (2, None, [(0, 5, "ab")]), (3, "", None), (4, "ab", [(None, 1, "x"), None]), (4, "ab", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,replacement:string>>")
    got = [tuple(r)[:3] for r in recount_edited(count_tokens(docs, ranks), ranks).orderBy("doc_id").collect()]
    assert got == [(1, 3, 3), (2, 0, 1), (3, 0, 0), (4, 1, 1), (4, 1, 1)]


def test_threads_follow_nested_quotes(spark):
    at = lambda n: dt.datetime(2024, 1, 1, n)
    # Made-up mail: 3 answers 2, which answers 1; 4 answers 1 as well.
    rows = [(1, at(1), "Shall we meet on Monday?\nBring the plans."), (2, at(2), "> Shall we meet on Monday?\n> Bring the plans.\n\nYes, at noon."),
            (3, at(3), ">> Shall we meet on monday?\n> Yes,  at noon.\nFine with me."), (4, at(4), "> Bring the plans.\nWhich plans?"),
            (5, at(5), "> never said\nHello"), (6, None, None), (7, at(1), ""), (None, at(1), "lost"), (5, at(5), "> never said\nHello")]
    got = [(r.conversation_id, r.depth, r.message_id, r.parent_id, r.text) for r in rebuild_conversations(
        spark.createDataFrame(rows, "message_id long, sent_at timestamp, text string").selectExpr("*", "1 AS depth")).collect()]
    assert got == [(1, 0, 1, None, rows[0][2]), (1, 1, 2, 1, "Yes, at noon."), (1, 1, 4, 1, "Which plans?"), (1, 2, 3, 2, "Fine with me."),
                   (5, 0, 5, None, "Hello"), (6, 0, 6, None, ""), (7, 0, 7, None, "")]


def test_deeper_quotes_tell_equal_messages_apart(spark):
    # Made-up mail: two conversations with the same thanks, and a reply to a message that is missing.
    texts = {1: "Here is the budget.", 2: "> Here is the budget.\nThanks!", 3: "The room is booked.", 4: "> The room is booked.\nThanks!",
             5: ">> The room is booked.\n> Thanks!\nSee you there.", 6: ">> Here is the budget.\n> Thanks!\nAny questions?",
             7: ">> The room is booked.\n> Which floor?\nThe third.", 8: "> See you there.\nYes."}
    rows = [(i, dt.datetime(2024, 1, 1, i), text) for i, text in texts.items()]
    got = rebuild_conversations(spark.createDataFrame(rows, "message_id long, sent_at timestamp, text string")).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id) for r in got} == {
        1: (None, 1), 2: (1, 1), 6: (2, 1), 3: (None, 3), 4: (3, 3), 5: (4, 3), 7: (3, 3), 8: (5, 3)}


def test_an_empty_table_has_no_conversations(spark):
    assert rebuild_conversations(spark.createDataFrame([], "message_id long, sent_at timestamp, text string")).isEmpty()
