"""Find license notices in texts by patience alignment with license templates.

Words that occur once in the template and once in the text region are anchors; the longest run of
anchors in the same order on both sides is kept, and the gaps between them are aligned the same
way. The share of template words that find a partner is the notice's coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met")
_BSD_CONDITIONS = (_BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions and "
                   "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
                   "list of conditions and the following disclaimer in the documentation and/or other materials provided with the ")
# license -> texts that declare it: short notices, standard file headers, and the titles or first
# sentences of full texts. Phrases in braces tell a license from its relatives.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the {Apache} License, Version {2.0}.",
                   "{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/"],
    "MIT": ["Released under the {MIT} License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "ISC": ["Released under the {ISC} License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
                "Licensed under the {Mozilla} Public License, Version {2.0}.",
                "{Mozilla Public License Version 2.0} 1. Definitions"],
    "BSD-3-Clause": [_BSD, _BSD_CONDITIONS + "distribution. {Neither the name} of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software without specific prior written permission."],
    "BSD-2-Clause": [_BSD_CONDITIONS + "{distribution. This software is provided} by"],
    "Unlicense": ["This is free and {unencumbered} software released into the public domain."],
    "CC0-1.0": ["{CC0 1.0} Universal"],
}
for _name, _kind, _version, _date in [
        ("GPL-2.0", "GNU General", "2", "June 1991"), ("GPL-3.0", "GNU General", "3", "29 June 2007"),
        ("LGPL-2.1", "GNU Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "GNU Lesser General", "3", "29 June 2007"),
        ("AGPL-3.0", "GNU Affero General", "3", "19 November 2007")]:
    TEMPLATES[_name] = [
        f"This work is licensed under the {{{_kind}}} Public License, {{version {_version}}}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_kind}}} Public License "
        f"as published by the Free Software Foundation, either {{version {_version}}} of the License, or (at your option) any later version.",
        f"{{{_kind} Public License Version {_version}}}, {_date}"]
for _code, _words in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    TEMPLATES[f"CC-{_code}-4.0"] = [f"Licensed under {{CC {_code} 4.0}}.", f"Creative Commons {{{_words} 4.0}} International License"]
COVERAGE = 0.8
WORD = re.compile(r"[0-9a-z]+(?:[.-][0-9a-z]+)*")


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest increasing subsequence of partners, for pairs sorted by their first place."""
    tops: list[int] = []
    piles: list[tuple[int, int, tuple | None]] = []
    latest: list[tuple] = []
    for a, b in pairs:
        pile = bisect_left(tops, b)
        entry = (a, b, latest[pile - 1] if pile else None)
        tops[pile:pile + 1], latest[pile:pile + 1] = [b], [entry]
    chain, entry = [], latest[-1] if latest else None
    while entry:
        chain.append(entry[:2])
        entry = entry[2]
    return chain[::-1]


def align(template: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Places (template, text) of aligned words, in order."""
    found, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and template[a] == text[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(template[a:a_end]), Counter(text[b:b_end])
        once = {w: i for i, w in enumerate(text[b:b_end], b) if theirs[w] == 1}
        anchors = _in_order([(i, once[w]) for i, w in enumerate(template[a:a_end], a) if ours[w] == 1 and w in once])
        found += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        if anchors:
            gaps += [(i + 1, k, j + 1, l) for (i, j), (k, l) in zip(edges, edges[1:])]
    return sorted(found)


def _parsed(template: str) -> tuple[list[str], list[range]]:
    """The words of a template and the places of its phrases in braces."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.lower())):
        found = WORD.findall(part)
        if i % 2 and found:
            phrases.append(range(len(words), len(words) + len(found)))
        words += found
    return words, phrases


class Scanner:
    """Looks for the templates' notices in texts."""

    def __init__(self, templates: dict[str, list[str]], coverage: float):
        self.coverage = coverage
        self.templates = [(name, *_parsed(t)) for name, texts in templates.items() for t in texts]
        often = Counter(w for _, words, _ in self.templates for w in set(words))
        # A notice has all phrases, so one of their words is enough. Without phrases it takes one word more
        # than may be missing: a notice with the required coverage has at least one of them.
        # They tell which regions of a text to align.
        self.rare: dict[str, list[tuple[int, int]]] = {}
        for number, (_, words, phrases) in enumerate(self.templates):
            spare = len(words) - self.least(words) + 1
            rarest = sorted(set(words), key=lambda w: (often[w], -len(w), w))[:spare]
            for word in [words[phrases[0][0]]] if phrases else rarest:
                self.rare.setdefault(word, []).extend((number, i) for i, w in enumerate(words) if w == word)
        self.wanted = re.compile(r"(?<![0-9a-z])(?:" + "|".join(map(re.escape, self.rare)) + r")(?![0-9a-z])")

    def least(self, template: list[str]) -> int:
        """Words of the template that a notice has at least; products like 0.55 * 100 are a little too large."""
        return ceil(self.coverage * len(template) - 1e-9)

    @staticmethod
    def has(phrases: list[range], partners: dict[int, int]) -> bool:
        """Whether the words of every phrase have partners that stand side by side."""
        return all(p[0] in partners and all(partners.get(i) == partners[p[0]] + i - p[0] for i in p) for p in phrases)

    def notices(self, text: str) -> list[tuple[str, float, int, int]]:
        """license, coverage, start and end (characters) of the notices; of overlapping ones the one with most words."""
        lower = text.lower() if len(text.lower()) == len(text) else re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        if not self.wanted.search(lower):
            return []
        spans = [m.span() for m in WORD.finditer(lower)]
        words, found = [lower[a:b] for a, b in spans], []
        for at, word in enumerate(words):
            for number, place in self.rare.get(word, ()):
                name, template, phrases = self.templates[number]
                spare = len(template) - self.least(template) + 1
                begins = at - place
                from_word = max(0, begins - spare)
                pairs = align(template, words[from_word:max(0, begins + len(template) + spare)])
                if len(pairs) >= self.least(template) and self.has(phrases, dict(pairs)):
                    places = [from_word + j for _, j in pairs]
                    found.append((len(pairs) / len(template), len(pairs), name, spans[places[0]][0], spans[places[-1]][1]))
        kept: list[tuple[str, float, int, int]] = []
        for share, _, name, start, end in sorted(found, key=lambda f: (-f[1], -f[0], f[3], f[2])):
            if all(end <= k[2] or start >= k[3] for k in kept):
                kept.append((name, share, start, end))
        return sorted(kept, key=lambda k: k[2])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key`` and ``notices``, an array of (license, coverage, start, end).

    Positions count characters; the end is exclusive. Null and empty texts have an empty array,
    repeated rows are scanned alike, and other columns are ignored. Phrases that a notice must have
    word for word stand in braces in the templates.
    """
    templates = templates or TEMPLATES
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, coverage)
        names = ("license", "coverage", "start", "end")
        for batch in batches:
            notices = [[dict(zip(names, n)) for n in scanner.notices(t or "")] for t in batch["_text"]]
            yield pd.DataFrame({key: batch["_key"], "notices": notices})

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInPandas(
        scan, f"`{key}` {kind}, notices array<struct<license: string, coverage: double, start: int, end: int>>")


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices of every document."""
    found = find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("licenses", F.array_join(F.array_sort(F.array_distinct("notices.license")), ","))
