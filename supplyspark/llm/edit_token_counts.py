"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of whole pre-tokens, and a segment tree holds the
characters and tokens below each node. An edit changes the leaf it falls into,
or joins the leaves it spans; those are encoded again, together with a neighbour
if the edit moved the cut between them. All other counts stay, and the sums
above a changed leaf are updated on the way to the root.

Cuts lie before a single space between two visible characters. The byte-level
tokenizers of the GPT-2 family never build a token across such a place, so the
tokens of the leaves add up to those of the text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

LEAF_CHARS = 1024
#: How the tokenizer cuts text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "leaf_chars array<int>, leaf_tokens array<int>"


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_counter(path: str) -> Callable[[str], int]:
    """Counts the tokens of a text under the ranks in ``path``."""
    encoding = _encoding(path)
    return lambda text: len(encoding.encode_ordinary(text)) if text else 0


def is_cut(before: str, after: str) -> bool:
    """Whether no token can span the end of ``before`` and the start of ``after``."""
    return len(after) > 1 and after[0] == " " and not before[-1:].isspace() and not after[1].isspace() and before != ""


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """The text in pieces of at least ``size`` characters, cut where no token can span."""
    found, start, at = [], 0, size
    while (at := text.find(" ", at)) >= 0:
        if at + 1 < len(text) and not text[at - 1].isspace() and not text[at + 1].isspace():
            found.append(text[start:at])
            start, at = at, at + size
        else:
            at += 1
    return [*found, text[start:]]


class TokenTree:
    """A text's leaves under a segment tree of characters and tokens."""

    def __init__(self, parts: list[str], tokens: list[int], count: Callable[[str], int]):
        self.parts, self.count, self.encoded_chars = list(parts), count, 0
        self.width = 1 << (len(parts) - 1).bit_length() if parts else 1
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, (part, n) in enumerate(zip(parts, tokens)):
            self.chars[self.width + i], self.tokens[self.width + i] = len(part), n
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and its place there; the end of the text is in the last leaf."""
        at, node = min(at, self.chars[1]), 1
        while node < self.width:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.width, at

    def _put(self, leaf: int, part: str, encode: bool) -> None:
        self.parts[leaf] = part
        node = self.width + leaf
        self.chars[node] = len(part)
        if encode or not part:
            self.tokens[node] = self.count(part)
            self.encoded_chars += len(part)
        while node > 1:
            node //= 2
            self._sum(node)

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``; both are held within the text."""
        start = max(0, min(start, self.chars[1]))
        end = min(start + max(0, length), self.chars[1])
        first, offset = self._find(start)
        last, rest = self._find(end)
        part = self.parts[first][:offset] + replacement + self.parts[last][rest:]
        low, high = first, last
        while (before := self._filled(low, -1)) is not None and not is_cut(self.parts[before], part):
            part, low = self.parts[before] + part, before
        while (after := self._filled(high, 1)) is not None and not is_cut(part, self.parts[after]):
            part, high = part + self.parts[after], after
        for leaf in range(low + 1, high + 1):
            if self.parts[leaf]:
                self._put(leaf, "", encode=False)
        self._put(low, part, encode=True)

    def _filled(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.parts):
            if self.parts[leaf]:
                return leaf
            leaf += step
        return None


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the token tree of each ``text``: ``leaf_chars`` and ``leaf_tokens``.

    ``ranks``: a tiktoken rank file on the driver, sent to the executors. Null
    texts count as empty. Columns named like a result are replaced.
    """
    docs = docs.drop("leaf_chars", "leaf_tokens")
    return _mapped(docs, _count, ranks, TREE)


def recount_edited(docs: DataFrame, ranks: str) -> DataFrame:
    """Token counts after the ``edits`` of each text, from the trees that ``count_tokens`` left.

    ``edits``: array of (``start``, ``length``, ``replacement``) in characters,
    applied one after another to the text as it then stands. Null edits, and null
    fields of one, change nothing. Returns ``doc_id``, ``tokens_before``,
    ``tokens_after``, ``edited_chars``, ``encoded_chars`` (how much was encoded
    again) and the new tree. Rows are independent: repeated ones repeat.
    """
    columns = docs.select("doc_id", "text", "edits", "leaf_chars", "leaf_tokens")
    return _mapped(columns, _recount, ranks, TREE, (
        "doc_id long, tokens_before long, tokens_after long, edited_chars long, encoded_chars long"))


def _mapped(docs: DataFrame, task: Callable, ranks: str, tree: str, fields: str | None = None) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(ranks)
    fields = fields or ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(partial(task, name=ranks.rsplit("/", 1)[-1]), f"{fields}, {tree}")


def _count(batches: Iterator[pd.DataFrame], name: str) -> Iterator[pd.DataFrame]:
    count = token_counter(SparkFiles.get(name))
    for rows in batches:
        parts = [leaves(text or "") for text in rows["text"]]
        yield rows.assign(leaf_chars=[[len(p) for p in ps] for ps in parts], leaf_tokens=[[count(p) for p in ps] for ps in parts])


def _recount(batches: Iterator[pd.DataFrame], name: str) -> Iterator[pd.DataFrame]:
    count = token_counter(SparkFiles.get(name))
    for rows in batches:
        found = []
        for row in rows.itertuples(index=False):
            text, parts, at = row.text or "", [], 0
            for n in row.leaf_chars:
                parts.append(text[at : at + n])
                at += n
            tree = TokenTree(parts, list(row.leaf_tokens), count)
            before = tree.tokens[1]
            edited = 0
            for edit in row.edits if row.edits is not None else ():
                if edit is not None and None not in (edit["start"], edit["length"], edit["replacement"]):
                    tree.edit(edit["start"], edit["length"], edit["replacement"])
                    edited += max(edit["length"], len(edit["replacement"]))
            n = len(tree.parts)
            found.append((row.doc_id, before, tree.tokens[1], edited, tree.encoded_chars,
                          tree.chars[tree.width : tree.width + n], tree.tokens[tree.width : tree.width + n]))
        yield pd.DataFrame(found, columns=["doc_id", "tokens_before", "tokens_after", "edited_chars", "encoded_chars",
                                           "leaf_chars", "leaf_tokens"])
