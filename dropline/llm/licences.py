"""Licence texts and notices in documents, by Dice similarity over word bigrams.

Every stretch of words that may be a template is compared with it, wherever it starts and however its
lines are broken.  The Dice coefficient bounds a stretch's length and how many of the template's bigrams
it has, so only places where that many lie close together are looked at.  Of overlapping matches the
best one stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from dropline.llm.words import parts

#: Short notices and texts of common public licences, by SPDX identifier.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                         "License, or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 2 of the "
                         "License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
)
#: Words that tell licences apart; a match has the same ones as its template.
NAMES = frozenset("""mit apache gnu lesser affero mozilla bsd isc cc sa nc nd creative sharealike noncommercial noderivatives
    noderivs 1 2 3 4""".split())
#: Dice coefficient from which a stretch of words counts as a template.
THRESHOLD = 0.8
_WORD = re.compile(r"[^\W_]+")


def pairs(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words, lower-cased and without punctuation."""
    words = [w.lower() for w in _WORD.findall(text)]
    return list(zip(words, words[1:], strict=False))


def names(stretch: list[tuple[str, str]]) -> set[str]:
    return {w for pair in stretch for w in pair if w in NAMES}


def anchors(template: set[tuple[str, str]], threshold: float) -> set[str]:
    """Words of which any text that reaches the threshold has at least one.

    Such a text shares at least threshold / (2 - threshold) of the template's bigrams, so words that
    cover more than the rest can't all be missing; the longest words are the rarest.
    """
    spare = len(template) * (1 - threshold / (2 - threshold))
    out: set[str] = set()
    for word in sorted({w for pair in template for w in pair}, key=lambda w: (-len(w), w)):
        if sum(not out.isdisjoint(pair) for pair in template) > spare:
            break
        out.add(word)
    return out


class Scanner:
    """Finds templates in texts."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD):
        self.threshold = threshold
        own = [(name, p) for name, text in templates if (p := pairs(text))]
        self.templates = [(name, set(p), names(p), len(p)) for name, p in own]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, (_, template, _, _) in enumerate(self.templates):
            for pair in template:
                self.holders.setdefault(pair, []).append(i)
        words = {a for _, template, _, _ in self.templates for a in anchors(template, threshold)}
        self.anchors = sorted(w for w in words if not any(o != w and o in w for o in words))

    def stretches(self, found: list[tuple[str, str]], hits: list[int], which: int) -> Iterator[tuple[float, int, int, str]]:
        """``(dice, first pair, last pair, licence)`` of the best match from every place in ``hits``."""
        name, template, named, length = self.templates[which]
        needed = len(template) * self.threshold / (2 - self.threshold)
        reach = length * (2 - self.threshold) / self.threshold
        for at, first in enumerate(hits):
            enough = at + math.ceil(needed - 1e-9) - 1
            if enough >= len(hits):
                return
            if hits[enough] - first >= reach:
                continue
            own, shared, best = set(), 0, (0.0, 0)
            for last in range(first, min(len(found), first + math.floor(reach + 1e-9))):
                pair = found[last]
                if pair not in own:
                    own.add(pair)
                    shared += pair in template
                if pair in template:
                    value = 2 * shared / (len(own) + len(template))
                    if value >= max(self.threshold, best[0]) and names(found[first:last + 1]) == named:
                        best = value, last
            if best[0]:
                yield best[0], first, best[1], name

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """``(licence, dice, start, end)`` of every match that reaches the threshold, in text order."""
        if not text or not self._may_match(text):
            return []
        found, hits = pairs(text), {}
        for at, pair in enumerate(found):
            for which in self.holders.get(pair, ()):
                hits.setdefault(which, []).append(at)
        matches = [m for which, own in hits.items() for m in self.stretches(found, own, which)]
        chosen: list[tuple[float, int, int, str]] = []
        taken = bytearray(len(found) + 1)
        for match in sorted(matches, key=lambda m: (-m[0], m[1] - m[2], m[1], m[3])):
            first, end = match[1], match[2] + 2
            if taken.find(1, first, end) < 0:
                taken[first:end] = b"\1" * (end - first)
                chosen.append(match)
        if not chosen:
            return []
        # Pair i joins the words i and i + 1.
        spans = [m.span() for m in islice(_WORD.finditer(text), max(c[2] for c in chosen) + 2)]
        return [(name, value, spans[first][0], spans[last + 1][1])
                for value, first, last, name in sorted(chosen, key=lambda c: c[1])]

    def _may_match(self, text: str) -> bool:
        text = text.lower()
        return any(a in text for a in self.anchors)


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, licences, matches)`` for whole texts: the distinct licences found, sorted, and where.

    ``matches`` holds ``licence, dice, start, end`` in code points.  Texts that are null, empty or
    without a licence give empty lists.  Every row gives one row; other columns are ignored.
    """
    match = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int64()),
                                ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, threshold)
        for batch in batches:
            for part in parts(batch):
                found = [scanner.scan(t) for t in part.column("text").to_pylist()]
                rows = [[dict(zip(("licence", "dice", "start", "end"), f, strict=True)) for f in own] for own in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([sorted({f[0] for f in own}) for own in found], pa.list_(pa.string())),
                     pa.array(rows, match)], names=["doc_id", "licences", "matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, licences array<string>, "
             "matches array<struct<licence: string, dice: double, start: bigint, end: bigint>>")
