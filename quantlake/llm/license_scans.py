"""Find licence wording in texts by matching template markup over words.

A template is wording with two kinds of mark-up::

    Copyright <<var;words=1-12>> All rights reserved
    Released under the MIT License <<beginOptional>>see LICENSE<<endOptional>>

The parts between ``<<beginOptional>>`` and ``<<endOptional>>`` may be absent
(they nest), and ``<<var;words=a-b;match=regex>>`` stands for a to b words of
any wording (or each fully matching ``regex``). All other words are mandatory
and must match exactly, apart from letter case and punctuation. Templates are
compiled into one automaton over words, which runs from every word that can
begin a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from quantlake.llm.tables import read_table, utf8
from quantlake.llm.text import words_of

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence notices and short licence texts, as (label, template).
TEMPLATES = (
    ("gpl-3.0", "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License"
     " <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 3"
     " <<beginOptional>>of the License or at your option any later version<<endOptional>>"),
    ("gpl-2.0", "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License"
     " <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 2"
     " <<beginOptional>>of the License or at your option any later version<<endOptional>>"),
    ("apache-2.0", "licensed under the Apache License Version 2.0 <<beginOptional>>the License you may not use"
     " this file except in compliance with the License<<endOptional>>"),
    ("cc-by-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0"),
    ("cc-by-sa-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0"),
    ("cc-by-nd-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY-ND 4.0"),
    ("mit-notice", "<<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>>"
     " under the MIT License"),
    ("mit-text", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
     " and associated documentation files (the \"Software\"), to deal in the Software without restriction,"
     " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
     " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
     " subject to the following conditions: The above copyright notice and this permission notice"
     " <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or"
     " substantial portions of the Software."),
    ("isc-text", "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software"
     " for any purpose with or without fee is hereby granted, provided that the above copyright notice and this"
     " permission notice appear in all copies."),
    ("all-rights-reserved", "<<beginOptional>>copyright <<var;words=1-12>><<endOptional>> all rights reserved"),
)

_MARKUP = re.compile(r"<<(.*?)>>", re.S)


@dataclass
class State:
    """Where the automaton can go on a given word, on any word of a form, or without a word."""

    on_word: dict[bytes, int] = field(default_factory=dict)
    on_form: list[tuple[re.Pattern | None, int]] = field(default_factory=list)
    freely: list[int] = field(default_factory=list)
    accepts: int | None = None


class Automaton:
    """All templates in one automaton; ``matches`` yields (template, first word, end word)."""

    def __init__(self, templates: list[str]):
        self.states: list[State] = []
        self.mandatory: list[int] = []
        starts = [self._compile(number, markup) for number, markup in enumerate(templates)]
        self.reachable = [self._closure(state) for state in range(len(self.states))]
        self.start = sorted({s for start in starts for s in self.reachable[start]})
        if any(self.states[s].on_form for s in self.start):
            raise ValueError("a template must begin with wording, not with a replaceable part")
        self.first_words = {word for s in self.start for word in self.states[s].on_word}

    def _new(self) -> int:
        self.states.append(State())
        return len(self.states) - 1

    def _compile(self, number: int, markup: str) -> int:
        start = here = self._new()
        open_parts: list[int] = []
        mandatory = 0
        for position, part in enumerate(_MARKUP.split(markup)):
            if position % 2 == 0:
                for word in words_of(part.encode()):
                    after = self._new()
                    self.states[here].on_word[word] = after
                    here = after
                    mandatory += not open_parts
            elif part == "beginOptional":
                before = here
                here = self._new()
                self.states[before].freely.append(here)
                open_parts.append(before)
            elif part == "endOptional" and open_parts:
                after = self._new()
                self.states[here].freely.append(after)
                self.states[open_parts.pop()].freely.append(after)
                here = after
            elif part.startswith("var;"):
                here = self._replaceable(here, dict(p.split("=", 1) for p in part.split(";")[1:]))
            else:
                raise ValueError(f"unknown or unpaired mark-up <<{part}>>")
        if open_parts or not mandatory:
            raise ValueError("a template needs mandatory wording, and every optional part an end")
        self.states[here].accepts = number
        self.mandatory.append(mandatory)
        return start

    def _replaceable(self, here: int, settings: Mapping[str, str]) -> int:
        least, _, most = settings["words"].partition("-")
        form = re.compile(settings["match"].encode()) if "match" in settings else None
        end = self._new()
        for count in range(int(most or least)):
            if count >= int(least):
                self.states[here].freely.append(end)
            after = self._new()
            self.states[here].on_form.append((form, after))
            here = after
        self.states[here].freely.append(end)
        return end

    def _closure(self, state: int) -> list[int]:
        seen, todo = {state}, [state]
        while todo:
            for after in self.states[todo.pop()].freely:
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        return sorted(seen)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Each template's longest match from every word at which it matches."""
        first_words = self.first_words
        for begin in [i for i, word in enumerate(words) if word in first_words]:
            active, longest, at = set(self.start), {}, begin
            while active and at < len(words):
                word, moved = words[at], set()
                for number in active:
                    state = self.states[number]
                    if (after := state.on_word.get(word)) is not None:
                        moved.update(self.reachable[after])
                    for form, after in state.on_form:
                        if form is None or form.fullmatch(word):
                            moved.update(self.reachable[after])
                at += 1
                for number in moved:
                    if (template := self.states[number].accepts) is not None:
                        longest[template] = at
                active = moved
            for template, end in longest.items():
                yield template, begin, end


MATCHES = "n_words long, matches array<struct<label:string, phrase:boolean, start:long, end:long, mandatory:int>>"


def scan_licenses(
    docs: DataFrame, text: str = "text", out: str = "licenses",
    phrases: Mapping[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """``docs`` with a struct column ``out``: the number of words and every match of a phrase or template.

    A match has its label, its word range (end excluded), whether it is a
    plain phrase, and its number of mandatory words. A missing or empty text
    has no words and no matches. Each row is handled by itself, so repeated
    rows get equal results; a column already named ``out`` is replaced.
    """
    wanted = [(label, True, phrase) for phrase, label in phrases.items()] + [(l, False, t) for l, t in templates]
    automaton = Automaton([markup for _, _, markup in wanted])

    @F.pandas_udf(MATCHES)
    def scan(texts: pd.Series) -> pd.DataFrame:
        counts, found = [], []
        for content in texts:
            words = words_of(content)
            counts.append(len(words))
            found.append([
                {"label": wanted[t][0], "phrase": wanted[t][1], "start": start, "end": end,
                 "mandatory": automaton.mandatory[t]}
                for t, start, end in automaton.matches(words)
            ])
        return pd.DataFrame({"n_words": counts, "matches": found})

    return docs.withColumn(out, scan(utf8(text)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of their word positions.
    ``labels`` adds the labels of matched templates. ``score`` is 0 without a
    match and otherwise 1 - 0.5 ** n for the longest match, of n mandatory
    words: longer exact wording is less likely to stand there by chance.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    matches = F.col("licenses.matches")
    base = F.filter(matches, lambda m: m["phrase"])
    starts = F.transform(base, lambda m: m["start"])

    def labels(of):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))))

    longest = F.array_max(F.transform(matches, lambda m: m["mandatory"]))
    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(matches).alias("labels"),
        F.coalesce(1 - F.pow(F.lit(0.5), longest), F.lit(0.0)).alias("score"),
    )
