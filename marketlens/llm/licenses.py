"""License notices in documents, by patience alignment with known notices.

Words that occur once both in a passage and in the notice anchor the alignment; the longest run of
anchors in the same order is kept, and the gaps between them are aligned in the same way.  The
share of the notice's words that align is its coverage.  Many notices differ in a name or a version
number only, so these words must align whatever the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import WORD

#: Names and versions of the GNU licenses; without a version for notices that give none or another.
GNU = {
    "GPL": ("General Public", ""), "GPL-1.0": ("General Public", "1"), "GPL-2.0": ("General Public", "2"), "GPL-3.0": ("General Public", "3"),
    "LGPL": ("Lesser General Public", ""), "LGPL-2.0": ("Library General Public", "2"),
    "LGPL-2.1": ("Lesser General Public", "2.1"), "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL": ("Affero General Public", ""), "AGPL-3.0": ("Affero General Public", "3"),
}
#: Creative Commons conditions by their short names.
CONDITIONS = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.1": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu(name: str, version: str) -> list[str]:
    program = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License"
    publisher = "as published by the Free Software Foundation"
    if not version:
        return [f"This work is licensed under the GNU {name} License.", f"{program} {publisher}"]
    return [
        f"This work is licensed under the GNU {name} License, version {version}.",
        f"{program} {publisher}, either version {version} of the License, or (at your option) any later version.",
        f"{program} version {version} {publisher}.",
        f"Released under the GNU {name} License, version {version}.",
    ]


def _creative_commons(short: str, version: str) -> list[str]:
    name = CONDITIONS[short] if version == "4.0" else CONDITIONS[short].replace("NoDerivatives", "NoDerivs")
    return [
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {CC_VERSIONS[version]} License.",
        f"Creative Commons {name} {version} {CC_VERSIONS[version]} License",
    ]


#: How the texts of the longer licenses begin.
HEADINGS = {
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "EPL-1.0": "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "EPL-2.0": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}
#: The conditions of the BSD licenses, without their numbers.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)


def _bsd(clauses: int, conditions: str) -> list[str]:
    return [f"BSD {clauses}-Clause License", f"{clauses}-Clause BSD License", f"Released under the BSD {clauses}-Clause License.",
            f"Released under the {clauses}-Clause BSD License.", conditions]


#: License notices as their publishers word them, and the usual one-line forms.
WORDINGS = {
    "MIT": [
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "MIT License Copyright (c)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Released under the Apache License 2.0.",
    ],
    "BSD": ["Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-2-Clause": _bsd(2, BSD_CONDITIONS),
    "BSD-3-Clause": _bsd(3, f"{BSD_CONDITIONS} {NO_ENDORSEMENT}"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    **{license: _gnu(*named) for license, named in GNU.items()},
    **{f"CC-{short}-{version}": _creative_commons(short, version) for short in CONDITIONS for version in CC_VERSIONS},
}
#: Licenses named without a version, which no tag stands for.
UNVERSIONED = ("BSD", "GPL", "LGPL", "AGPL")
#: All that is searched for: wordings, headings and the tags of source files.
NOTICES = {
    license: [*texts, *([HEADINGS[license]] if license in HEADINGS else []),
              *([f"SPDX-License-Identifier: {license}"] if license not in UNVERSIONED else [])]
    for license, texts in WORDINGS.items()
}
#: Names, conditions and version numbers tell near-equal notices apart: a notice is found only with all of its own.
DECISIVE = frozenset(
    "mit apache bsd isc mozilla eclipse boost gnu general lesser library affero cc cc0 creative neither "
    "spdx gpl lgpl agpl mpl epl bsl 0bsd unlicense zlib "
    "nc sa nd noncommercial sharealike noderivatives noderivs 1 2 3 4 5".split()
)
#: Words too common in any text to point to a notice.
COMMON = frozenset("a an and any are as at by can following for free in is it may not of on or or that the this to under use with without you".split())
MIN_COVERAGE = 0.8


@dataclass
class Notice:
    license: str
    words: list[str]
    #: Telling words and where each first stands.
    telling: dict[str, int]
    #: Telling words that a passage of enough coverage must hold.
    needed: int
    #: Places of the words that must align.
    decisive: frozenset[int]


def words_of(text: str) -> list[str]:
    """Lower-case words; v3 counts as 3."""
    return [w[1:] if w[0] == "v" and w[1:].isdigit() else w for w in WORD.findall(text.lower())]


def prepare(notices: dict[str, list[str]], min_coverage: float) -> list[Notice]:
    found = []
    for name, texts in notices.items():
        for words in map(words_of, texts):
            telling = {w: words.index(w) for w in words if w not in COMMON}
            missing = int(len(words) * (1 - min_coverage) + 1e-9)
            found.append(Notice(name, words, telling, max(1, len(telling) - missing), frozenset(i for i, w in enumerate(words) if w in DECISIVE)))
    return found


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words of ``a`` and ``b``, in order in both."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at]
        # longest increasing run of the places in b: one pile per length, each card knows its left neighbour
        tops: list[int] = []
        piles: list[int] = []
        left: list[int] = []
        for k, (_, j) in enumerate(anchors):
            pile = bisect_left(tops, j)
            left.append(piles[pile - 1] if pile else -1)
            tops[pile : pile + 1], piles[pile : pile + 1] = [j], [k]
        k = piles[-1] if piles else -1
        while k >= 0:
            i, j = anchors[k]
            pairs.append((i, j))
            todo.append((i + 1, a1, j + 1, b1))
            a1, b1, k = i, j, left[k]
        if anchors:
            todo.append((a0, a1, b0, b1))
    return sorted(pairs)


def _passages(words: list[str], notice: Notice, places: dict[str, list[int]], min_coverage: float) -> Iterator[tuple[float, int, int]]:
    """Coverage, first and last word of each passage; passages of one notice do not overlap.

    Where a similar notice stands next to this one, the alignment may begin in it; of overlapping
    alignments the one with most words in the shortest passage counts.
    """
    size, slack, done = len(notice.words), len(notice.words) // 4 + 1, 0
    hits = sorted((p, notice.telling[w]) for w in notice.telling for p in places.get(w, ()))
    best: tuple[int, int, int] | None = None  # aligned words, first and last word
    for k in range(len(hits) - notice.needed + 1):
        p, within = hits[k]
        if best and (p > best[2] or best[0] == size == best[2] - best[1] + 1):
            yield best[0] / size, best[1], best[2]
            best, done = None, best[2] + 1
        if p < done or hits[k + notice.needed - 1][0] - p > size + slack:
            continue
        start = max(done, p - within - slack)
        pairs = align(notice.words, words[start : p - within + size + slack])
        if len(pairs) >= min_coverage * size - 1e-9 and notice.decisive <= {i for i, _ in pairs}:
            first, last = start + pairs[0][1], start + pairs[-1][1]
            if not best or first <= best[2] and (len(pairs), first - last) > (best[0], best[1] - best[2]):
                best = len(pairs), first, last
    if best:
        yield best[0] / size, best[1], best[2]


def find_notices(text: str | None, notices: list[Notice], vocabulary: frozenset[str], min_coverage: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of every notice in a whole text, in characters.  Where
    passages overlap, the one that aligns more words stands."""
    words = words_of(text or "")
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word in vocabulary:
            places.setdefault(word, []).append(i)
    found = [
        (round(coverage * len(n.words)), coverage, n.license, a, b)
        for n in notices if len(n.telling.keys() & places.keys()) >= n.needed and all(n.words[i] in places for i in n.decisive)
        for coverage, a, b in _passages(words, n, places, min_coverage)
    ]
    if not found:
        return []
    spans, taken = [m.span() for m in WORD.finditer(text)], []
    for _, coverage, name, a, b in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
        if all(b < x or y < a for _, _, x, y in taken):
            taken.append((name, coverage, a, b))
    return [(name, c, spans[a][0], spans[b][1]) for name, c, a, b in sorted(taken, key=lambda t: t[2])]


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, license, coverage, start, end): one row per notice found in ``docs`` (doc_id, text).

    Case and punctuation do not count.  A notice found several times has several rows; NULL and
    empty texts have none.
    """
    known = prepare(notices, min_coverage)
    vocabulary = frozenset(w for n in known for w in n.telling)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"])
                for found in find_notices(text, known, vocabulary, min_coverage)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, license string, coverage double, start long, end long"
    )
