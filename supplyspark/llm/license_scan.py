"""Licence notices found by how well a template compresses them.

Lines with licence words, and the few lines between them, form candidate blocks. A
block is compressed with each template as a raw zstandard dictionary, and templates
are ranked by the bytes they save. The winners are confirmed word by word, and the
one with the fewest differences is reported with them; the text before and after it
is then searched again. Long blocks are searched in pieces that overlap by more than
any notice, so the time follows the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.license_templates import TEMPLATES
from supplyspark.llm.storage import table

CUE = r"[Ll]icen[cs]e|LICEN[CS]E|[Cc]opyright|COPYRIGHT|[Pp]ermission is|[Pp]ermission to|[Rr]edistribut|free software|[Ww]arranty|WARRANT|[Rr]ights [Rr]eserved|RIGHTS RESERVED"
#: Lines without licence words that may lie inside a block.
GAP_LINES = 6
#: Share of a template's words that must stand in the block, in order.
MIN_WORDING = 0.85
#: Templates that save at least this share of what the best confirmed one saves are winners too.
NEAR_BEST = 0.9
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
FINDINGS = ("doc_id long, first_line int, last_line int, license string, saving double, wording double, "
            "missing string, added string")


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence notices of ``docs`` (``doc_id``, ``text``), one row each.

    ``saving`` is the share of the compressed size that the template saves,
    ``wording`` the share of its words found in order, ``missing`` and ``added``
    the words that differ inside the matching part. Texts without a notice, null
    and empty texts have no rows; repeated rows are reported each time.
    """
    candidates = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").rlike(CUE))
    return candidates.mapInPandas(partial(_scan, templates=templates), FINDINGS)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(table(spark, source_dir, "documents"))


def licence_blocks(text: str) -> Iterator[tuple[int, int, str]]:
    """First line, last line and text of each candidate block."""
    lines = text.split("\n")
    cues = [i for i, line in enumerate(lines) if re.search(CUE, line)]
    for k, at in enumerate(cues):
        if k == 0 or at - cues[k - 1] > GAP_LINES + 1:
            first = at
        if k + 1 == len(cues) or cues[k + 1] - at > GAP_LINES + 1:
            yield first, at, "\n".join(lines[first : at + 1])


class Fit(NamedTuple):
    """A template's wording in a block; fits sort by differences, then by words in common, most first."""

    differences: int
    common: int
    first: int
    last: int
    name: str
    wording: float
    missing: str
    added: str


class TemplateMatcher:
    """Ranks templates by compression and confirms them by wording."""

    def __init__(self, templates: dict[str, str]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self.counts = {name: Counter(words) for name, words in self.words.items()}
        self.primed = {
            name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
                text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, text in templates.items()}
        # A notice spans at most twice its template's words, so one that starts in the first half of a piece ends inside it.
        self.half = 2 * max(map(len, self.words.values()), default=1)

    def matches(self, block: str) -> Iterator[tuple[int, int, str, float, float, str, str]]:
        """First and last line in the block, template, saving, wording, missing and added words of each notice, in order."""
        places = list(_WORD.finditer(block))
        words = [place[0].lower() for place in places]
        start, line, counted = 0, 0, 0
        while start < len(words):
            end, after = min(start + 2 * self.half, len(words)), start + self.half
            for fit in self._piece(block, places, words, start, end):
                if fit.first >= start + self.half:
                    break
                first, last = places[fit.first].start(), places[fit.last - 1].end()
                line, counted = line + block.count("\n", counted, first), first
                data = block[first:last].encode()
                saving = 1 - len(self.primed[fit.name].compress(data)) / len(self.plain.compress(data))
                yield line, line + block.count("\n", first, last), fit.name, saving, fit.wording, fit.missing, fit.added
                after = max(after, fit.last)
            start = after

    def _piece(self, block: str, places: list[re.Match], words: list[str], start: int, end: int) -> list[Fit]:
        """All notices between two words, in order."""
        found, left = [], [(start, end)]
        while left:
            start, end = left.pop()
            if start < end and (fit := self._best(block[places[start].start(): places[end - 1].end()].encode(), words, start, end)):
                found.append(fit)
                left += [(start, fit.first), (fit.last, end)]
        return sorted(found, key=lambda fit: fit.first)

    def _best(self, data: bytes, words: list[str], start: int, end: int) -> Fit | None:
        """The winner with the fewest differences, if any template is confirmed."""
        held = Counter(words[start:end])
        size = {name: len(self.primed[name].compress(data)) for name, counts in self.counts.items()
                if (counts & held).total() >= MIN_WORDING * len(self.words[name])}
        plain = len(self.plain.compress(data)) if size else 0
        fits: list[Fit] = []
        enough = None
        for name in sorted(size, key=lambda name: (size[name], name)):
            if enough is not None and plain - size[name] < enough:
                break
            if fit := self._confirmed(name, words, start, end):
                fits.append(fit)
                enough = NEAR_BEST * (plain - size[name]) if enough is None else enough
        return min(fits, default=None)

    def _confirmed(self, name: str, words: list[str], start: int, end: int) -> Fit | None:
        template = self.words[name]
        same = [m for m in SequenceMatcher(None, template, words[start:end], autojunk=False).get_matching_blocks() if m.size]
        common = sum(m.size for m in same)
        if not same or common < MIN_WORDING * len(template):
            return None
        missing, added, at, place = [], [], 0, same[0].b
        for m in same:
            missing += template[at : m.a]
            added += words[start + place : start + m.b]
            at, place = m.a + m.size, m.b + m.size
        missing += template[at:]
        # Words scattered over more than twice the template's length are not its wording.
        if len(added) > len(template):
            return None
        return Fit(len(missing) + len(added), -common, start + same[0].b, start + place, name,
                   common / len(template), " ".join(missing), " ".join(added))


def _scan(batches: Iterator[pd.DataFrame], templates: dict[str, str]) -> Iterator[pd.DataFrame]:
    matcher = TemplateMatcher(templates)
    names = [field.split()[0] for field in FINDINGS.split(", ")]
    for rows in batches:
        found = [(doc_id, start + first, start + last, *match) for doc_id, text in zip(rows["doc_id"], rows["text"])
                 for start, _, block in licence_blocks(text) for first, last, *match in matcher.matches(block)]
        yield pd.DataFrame(found, columns=names)
