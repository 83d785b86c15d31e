"""License notices in documents, found by patience alignment with known notices.

Words that occur once in a passage and once in a notice anchor the alignment; the longest run of anchors in
the same order is kept, and the gaps between anchors are aligned the same way. The share of the notice's words
that find a partner is the coverage. Passages are looked at around words of a notice of which any passage with
enough coverage must hold one, so none is missed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetshift.llm.words import text_function

WORD = re.compile(r"[A-Za-z0-9]+(?:\.+[A-Za-z0-9]+)*")

#: Words that tell licenses of like wording apart. Short notices hold the same ones as the passage, long texts
#: the same of the second kind.
NAMES = set("mit apache gnu bsd isc mozilla zlib boost unlicense creative commons cc cc0 clause 1 1.0 1.1 2 2.0 2.1 3 3.0 4.0".split())
TERMS = set("lesser affero sa nc nd sharealike noncommercial noderivatives noderivs".split())
LONG = 60  # words from which a notice counts as a long text


def _short_notices() -> dict[str, str]:
    """Sentences that put a work under a license, by SPDX name and, after a slash, the wording."""
    found = {
        "MIT": "Released under the MIT License.",
        "MIT/grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "Apache-2.0/header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache-2.0 OR MIT": "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
        "BSD-2-Clause/grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "BSD-3-Clause/header": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License.",
        "ISC/grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC0-1.0/name": "This work is released under CC0 1.0 Universal.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "GFDL-1.2": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.2 or any later version published by the Free Software Foundation",
        "GFDL-1.3": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    }
    for name, title in {"BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause", "ISC": "ISC", "Zlib": "zlib"}.items():
        found[f"{name}/name"] = f"Released under the {title} License."
    gnu = {"GPL": ("program", "General"), "LGPL": ("library", "Lesser General"), "AGPL": ("program", "Affero General")}
    for name, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")):
        work, kind = gnu[name] if (name, version) != ("LGPL", "2") else ("library", "Library General")
        spdx = f"{name}-{version}" if "." in version else f"{name}-{version}.0"
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation"
        found[spdx] = f"This work is licensed under the GNU {kind} Public License, version {version}."
        found[f"{spdx}/later"] = f"This {work} is free software: {terms}, either version {version} of the License, or (at your option) any later version."
        found[f"{spdx}/only"] = f"This {work} is free software; {terms}; version {version} of the License."
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike"}
    kinds |= {"BY-ND": "Attribution-NoDerivatives", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for kind, title in kinds.items():
        for version, reach in (("4.0", "International"), ("3.0", "Unported")):
            found[f"CC-{kind}-{version}"] = f"This work is licensed under a Creative Commons {title} {version} {reach} License."
            found[f"CC-{kind}-{version}/name"] = f"Licensed under CC {kind} {version}."
    return found


def _known_notices() -> dict[str, str]:
    """Short notices, the tag line of every license, and the full texts in the folder `notices`."""
    found = _short_notices()
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in (files("fleetshift.llm") / "notices").iterdir() if p.name.endswith(".txt")}
    names = {name.partition("/")[0] for name in (*found, *texts)}
    return found | {f"{n}/tag": f"SPDX-License-Identifier: {n}" for n in sorted(names)} | {f"{n}/text": t for n, t in sorted(texts.items())}


#: Wordings of common licenses, by SPDX name and, after a slash, the wording.
NOTICES = _known_notices()


def words_of(text: str) -> list[str]:
    return " ".join(WORD.findall(text)).lower().split()


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Positions (in the text, in the notice) of the words that patience alignment pairs, in order."""
    pairs, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once = {w for w, n in Counter(text[a:b]).items() if n == 1} & {w for w, n in Counter(notice[c:d]).items() if n == 1}
        place = {w: j for j, w in enumerate(notice[c:d], c) if w in once}
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in once])
        if anchors:
            pairs += anchors
            bounds = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(bounds, bounds[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second parts rise."""
    ends: list[int] = []
    last: list[int] = []
    before = []
    for i, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before.append(last[at - 1] if at else -1)
        ends[at : at + 1], last[at : at + 1] = [j], [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


class Notice:
    """The words of a notice, how many of them make it (`least`), and `seeds`: any such passage holds one."""

    def __init__(self, text: str, coverage: float):
        self.words = words_of(text)
        size = len(self.words)
        self.counts = Counter(self.words)
        self.least = next((k for k in range(1, size + 1) if k / size >= coverage), size + 1)
        self.marks = TERMS if size >= LONG else NAMES | TERMS
        self.naming = self.marks & self.counts.keys()
        # One place more than may be missing; long words are rare. A naming word may not be missing at all.
        self.seeds, places = set(), 0
        for word in sorted(self.naming or self.counts, key=lambda w: (-len(w), w)):
            self.seeds.add(word)
            places += self.counts[word]
            if self.naming or places > size - self.least:
                break
        self.places = {w: [j for j, x in enumerate(self.words) if x == w] for w in self.seeds}

    def passages(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """First and last word of passages with enough coverage, and how many words of the notice they hold."""
        size = len(self.words)
        slack, near = size // 4, size // 16
        starts = sorted({i - at for i, w in enumerate(words) if w in self.seeds for at in self.places[w]})
        done = -len(words) - size
        for start in starts:
            if start <= done:
                continue
            done = start + near  # one look serves all starts up to here
            first = max(0, start - slack)
            pairs = align(words[first : max(0, done + size + slack)], self.words)
            if len(pairs) >= self.least:
                a, b = first + pairs[0][0], first + pairs[-1][0]
                if self.marks.intersection(words[a : b + 1]) == self.naming:
                    yield a, b, len(pairs)


class Scanner:
    def __init__(self, notices: Mapping[str, str], coverage: float):
        self.notices = {name: Notice(text, coverage) for name, text in notices.items()}
        self.seeds: dict[str, list[str]] = {}
        for name, notice in self.notices.items():
            for word in notice.seeds:
                self.seeds.setdefault(word, []).append(name)

    def scan(self, text: str) -> list[dict]:
        """Non-overlapping notices in a text, the longest first chosen: name, coverage, first and last character."""
        words = words_of(text)
        held = set(words)
        found = []
        for name in {n for word in held & self.seeds.keys() for n in self.seeds[word]}:
            notice = self.notices[name]
            if len(words) >= notice.least and sum(n for w, n in notice.counts.items() if w in held) >= notice.least:
                found += [(n, n / len(notice.words), a, b, name) for a, b, n in notice.passages(words)]
        kept: list[tuple[int, int, str, float]] = []
        for _, share, a, b, name in sorted(found, key=lambda x: (-x[0], -x[1], x[3] - x[2], x)):
            if all(b < c or a > d for c, d, _, _ in kept):
                kept.append((a, b, name.partition("/")[0], share))
        spans = [m.span() for m in WORD.finditer(text)] if kept else []
        return [{"license": n, "coverage": s, "start": spans[a][0], "end": spans[b][1]} for a, b, n, s in sorted(kept)]


def find_licenses(text: Column, notices: Mapping[str, str] = NOTICES, coverage: float = 0.8) -> Column:
    """A struct whose `notices` lists the license notices of a whole text in order, repeats included.

    Each has its `license`, the `coverage` of the notice's words, and the characters from `start` to before
    `end`. Null and empty texts have none.
    """

    def prepare():
        scanner = Scanner(notices, coverage)
        return lambda texts: {"notices": [scanner.scan(t) for t in texts]}

    return text_function("notices array<struct<license:string,coverage:double,start:int,end:int>>", prepare)(text)
