"""License scan: which license notices a text holds, and how completely."""

from __future__ import annotations

import bisect
import math
import re
import sys
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from geoledger.llm import batches as arrow
from geoledger.session import ship_with_tasks

#: Public license notices as their authors word them, and the full texts of common licenses.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, "
                "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL": "This work is licensed under the GNU General Public License, version 3",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met",
    "CC-BY": "Licensed under CC BY 4.0",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA": "Licensed under CC BY-SA 4.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "LGPL": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL": "This work is licensed under the GNU Affero General Public License, version 3",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                  "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "LGPL-header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                   "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "AGPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies",
    "Unlicense-text": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                      "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
                      "commercial or non-commercial, and by any means",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
               "which accompanies this distribution",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
               "which is available at https://www.eclipse.org/legal/epl-2.0",
    "CC0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    **{f"{file.stem}-text": file.read_text(encoding="utf-8") for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))},
}
COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+(?:-[^\W_]+)*")
FOUND = "doc_id long, license string, coverage double, start long, end long"


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Patience alignment: pairs of places in both lists that hold the same word, in order.

    Words that occur once in both are anchors if they lie on the longest increasing
    sequence.  The gaps between anchors are aligned in the same way.  A gap without
    unique words keeps equal words at its two ends.
    """
    pairs: list[tuple[int, int]] = []
    waiting = [(0, len(text), 0, len(template))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        own, other = {}, {}
        for i in range(a, b):
            own[text[i]] = -1 if text[i] in own else i
        for i in range(c, d):
            other[template[i]] = -1 if template[i] in other else i
        common = sorted((i, other[w]) for w, i in own.items() if i >= 0 and other.get(w, -1) >= 0)
        tails: list[int] = []
        ends: list[int] = []
        previous = [-1] * len(common)
        for k, (_, place) in enumerate(common):
            at = bisect.bisect_left(tails, place)
            previous[k] = ends[at - 1] if at else -1
            tails[at:at + 1], ends[at:at + 1] = [place], [k]
        chain, k = [], ends[-1] if ends else -1
        while k >= 0:
            chain.append(common[k])
            k = previous[k]
        pairs += chain
        bounds = [(a - 1, c - 1), *reversed(chain), (b, d)]
        if chain:
            waiting += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(bounds, bounds[1:], strict=False)]
    return sorted(pairs)


def prepared(name: str, notice: str, coverage: float) -> tuple[str, list[str], Counter, int, dict[str, list[int]], set[str]]:
    """A notice's name and words, their counts, how many must be found, where words stand that cannot all be missing, and those that name the license."""
    template = [m[0] for m in WORD.finditer(notice.lower())]
    counts, least = Counter(template), math.ceil(Fraction(str(coverage)) * len(template))
    needed: dict[str, list[int]] = {}
    # Long words and those that the notice does not repeat are the rarest in other texts.
    for word in sorted(counts, key=lambda w: (counts[w], -len(w), w)):
        if sum(map(len, needed.values())) > len(template) - least:
            break
        needed[word] = [i for i, w in enumerate(template) if w == word]
    return name, template, counts, least, needed, {w for w in counts if len(template) < 20 and f"-{w}-" in f"-{name.lower()}-"}


def scan(text: str, notices: dict[str, str], coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """The notices in ``text``, see :func:`search`."""
    return search(text, [prepared(name, notice, coverage) for name, notice in notices.items()])


def search(text: str, notices: list[tuple]) -> list[tuple[str, float, int, int]]:
    """The :func:`prepared` notices in ``text``: name, share of the notice's words found, and where they begin and end.

    Where a text holds enough words of a notice close together, that stretch is aligned
    with it, so each repetition of a notice is found.  Of notices that overlap, the
    one with the most words found stays, then the more complete one.  In a notice of
    a few words, those that name the license cannot be missing.
    """
    lower, plain, found = text.lower(), None, []
    spans: list[tuple[int, int, int]] = []
    for name, template, counts, least, needed, naming in sorted(notices, key=lambda n: -len(n[1])):
        # Looking for a few words is faster than splitting the text; for many words it is slower.
        if len(lower) < 2 * least - 1 or (plain is None and len(needed) <= 20 and not any(w in lower for w in needed)):
            continue
        if plain is None:
            plain = WORD.findall(lower)
            held = Counter(plain)
        absent = len(counts) - len(counts.keys() & held.keys())
        if len(plain) < least or held.keys().isdisjoint(needed) or absent > len(template) - least or (counts & held).total() < least:
            continue
        reach = len(template) + len(template) // 4 + 1
        done = 0
        # What lies in a notice with more words than this one has would lose to it.
        taken = [(a, b) for a, b, n in spans if n > len(template)]
        for i in [i for i, w in enumerate(plain) if w in needed and not any(a <= i <= b for a, b in taken)]:
            start, end = max(done, i - reach), min(len(plain), i + reach)
            if i < done or (counts & Counter(plain[start:end])).total() < least:
                continue
            near = aligned(plain[start:end], template)
            for place in needed[plain[i]]:
                pairs = [(a + start, b) for a, b in near if abs((a + start - i) - (b - place)) <= reach // 4 + 1]
                if len(pairs) >= least and naming <= {template[b] for _, b in pairs}:
                    first, last = pairs[0][0], pairs[-1][0]
                    found.append((len(pairs), len(pairs) / len(template), name, first, last))
                    spans.append((first, last, len(pairs)))
                    done = last + 1
                    break
    words = [m.span() for m in WORD.finditer(lower)] if found else []
    found = [(n, share, name, words[first][0], words[last][1]) for n, share, name, first, last in found]
    kept: list[tuple] = []
    for _, share, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        if all(end <= s or start >= e for _, _, s, e in kept):
            kept.append((name, share, start, end))
    return sorted(kept, key=lambda f: f[2])


def license_notices(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Find license notices in every whole text.

    Returns a row per notice found: ``doc_id``, ``license``, ``coverage`` (share of its words, 0.8 at
    least), ``start`` and ``end`` (character offsets).  Null and empty texts have none.
    """
    for module in (sys.modules[__name__], arrow):
        ship_with_tasks(module)
    wanted = NOTICES if notices is None else notices

    def find(batches):
        templates = [prepared(name, notice, COVERAGE) for name, notice in wanted.items()]
        for batch in arrow.bounded(batches, "text"):
            rows = [(i, *f) for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True) if t for f in search(t, templates)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "license", "coverage", "start", "end"])

    return documents.select("doc_id", "text").mapInArrow(find, FOUND)
