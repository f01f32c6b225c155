"""Licence wording in texts, by templates compiled to automata over words.

A template marks regions that may be missing and regions that may hold any
words.  All templates form one automaton: from a place in a text it reads word
after word, follows every reading that is still possible, and accepts where all
mandatory wording of a template has occurred exactly.  Sets of readings are
worked out when first met and remembered, so most words cost one look-up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatguard.llm.common import limit_batches
from chatguard.llm.license_templates import TEMPLATES

MARKUP = re.compile(r"\[|\]|\{\w+:\d+\}|[^\[\]{}]+")
REMEMBERED_SETS = 100_000       # sets of readings that a task keeps; beyond them it starts afresh
# ASCII letters in lower case; all other ASCII characters but digits separate words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = "array<struct<template int, label string, start bigint, n_words bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: digits, letters with A-Z lower-cased, and
    everything beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class TemplateAutomaton:
    """All ``templates``, pairs of a label and marked-up wording, as one automaton."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.labels: list[str] = []
        self.moves: list[dict[bytes | None, int]] = []     # by word; None stands for any word
        self.skips: dict[int, list[int]] = defaultdict(list)
        self.accepts: dict[int, int] = {}
        self.start = self._place()
        for label, wording in templates:
            self._add(label, wording)
        self.known = {word for moves in self.moves for word in moves}
        self._forget()
        self.first_words = {word for place in self.sets[0] for word in self.moves[place]}
        if None in self.first_words or self.accepted[0]:
            raise ValueError("a template must not begin with a replaceable region nor be empty")

    def _place(self) -> int:
        self.moves.append({})
        return len(self.moves) - 1

    def _step(self, place: int, word: bytes | None) -> int:
        self.moves[place][word] = following = self._place()
        return following

    def _add(self, label: str, wording: str) -> None:
        place, opened = self._place(), []
        self.skips[self.start].append(place)
        for part in MARKUP.findall(wording):
            if part == "[":
                opened.append(place)
                self.skips[place].append(inside := self._place())
                place = inside
            elif part == "]":
                if not opened:
                    raise ValueError(f"unopened ] in {wording!r}")
                after = self._place()
                self.skips[place].append(after)
                self.skips[opened.pop()].append(after)
                place = after
            elif part.startswith("{"):
                after = self._place()
                for _ in range(int(part[1:-1].rpartition(":")[2])):
                    self.skips[place].append(after)
                    place = self._step(place, None)
                self.skips[place].append(after)
                place = after
            else:
                for word in words_of(part):
                    place = self._step(place, word)
        if opened:
            raise ValueError(f"unclosed [ in {wording!r}")
        self.accepts[place] = len(self.labels)
        self.labels.append(label)

    def _forget(self) -> None:
        """Start afresh with the set of places reached without a word."""
        self.sets: list[frozenset[int]] = []
        self.numbers: dict[frozenset[int], int] = {}
        self.accepted: list[list[int]] = []
        self.after: list[dict[bytes, int]] = []
        self._number({self.start})

    def _number(self, places: set[int]) -> int:
        waiting = list(places)
        while waiting:
            for following in self.skips.get(waiting.pop(), ()):
                if following not in places:
                    places.add(following)
                    waiting.append(following)
        reached = frozenset(places)
        if reached not in self.numbers:
            self.numbers[reached] = len(self.sets)
            self.sets.append(reached)
            self.accepted.append(sorted(self.accepts[p] for p in reached if p in self.accepts))
            self.after.append({})
        return self.numbers[reached]

    def _read(self, number: int, word: bytes) -> int:
        """The set of places after one more word; -1 if there is none."""
        found = self.after[number].get(word)
        if found is None:
            reached = {self.moves[p][w] for p in self.sets[number] for w in (word, None) if w in self.moves[p]}
            found = self.after[number][word] = self._number(reached) if reached else -1
        return found

    def scan(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Template, first word and number of words of every match: for each
        place where a template fits, its longest reading."""
        if len(self.sets) > REMEMBERED_SETS:
            self._forget()
        found = []
        for start in [i for i, word in enumerate(words) if word in self.first_words]:
            number, end, longest = 0, start, {}
            while end < len(words):
                word = words[end]
                number = self._read(number, word if word in self.known else b"")
                if number < 0:
                    break
                end += 1
                for template in self.accepted[number]:
                    longest[template] = end - start
            found += [(template, start, size) for template, size in sorted(longest.items())]
        return found


def scan_licenses(documents: DataFrame, text: str = "text",
                  templates: Iterable[tuple[str, str]] = tuple(TEMPLATES)) -> DataFrame:
    """Add ``licenses`` to documents: a struct of ``n_words``, ``found`` (every
    match with the number of its template in ``templates``, its ``label``,
    ``start`` in words from 0 and ``n_words``) and ``covered``, how many words
    lie in some match.

    Null and empty texts have no words and no matches.  Rows are handled one by
    one, so repeated and null keys need no care; a column named ``licenses``
    is replaced.
    """
    limit_batches(documents.sparkSession)
    templates = list(templates)
    TemplateAutomaton(templates)     # faulty markup fails here, not in a task

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = TemplateAutomaton(templates)
        for texts in batches:
            rows = []
            for words in map(words_of, texts):
                found = automaton.scan(words)
                covered = reach = 0
                for _, start, size in found:       # in order of their starts
                    covered += max(0, start + size - max(reach, start))
                    reach = max(reach, start + size)
                rows.append((len(words), covered, [
                    {"template": t, "label": automaton.labels[t], "start": start, "n_words": size} for t, start, size in found]))
            yield pd.DataFrame(rows, columns=["n_words", "covered", "found"])

    scanned = F.pandas_udf(scan, f"struct<n_words bigint, covered bigint, found {FOUND}>")
    return documents.withColumn("licenses", scanned(F.col(text)))
