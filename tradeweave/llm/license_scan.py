"""Licence notices in documents, found by patience alignment.

A template and a stretch of text are anchored on the words that occur exactly once in
both; the longest run of anchors that keeps its order in both is matched, and the gaps
between them are aligned the same way. The share of matched template words is the
notice's coverage. The words that tell licences apart, such as names and versions, must
match besides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")

#: Notices as their licences word them, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-1.1", "Licensed under the Mozilla Public License, Version 1.1."),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""),
]
NOTICES.append(("BSD-3-Clause", NOTICES[-1][1] + """ Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission."""))
for _name, _title, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    NOTICES += [
        (_name, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
        (_name, f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{_title} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at
your option) any later version."""),
    ]
for _code, _title in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _long = _title if _version == "4.0" else _title.replace("NoDerivatives", "NoDerivs")
        NOTICES += [
            (f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}."),
            (f"CC-{_code}-{_version}", f"This work is licensed under the Creative Commons {_long} {_version} International License."),
        ]

#: The warranty part that completes the MIT License's text.
NOTICES.append(("MIT", NOTICES[1][1] + """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""))
#: Headings of full licence texts.
NOTICES += [
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
]
#: Short forms: licence tags in source files, and the GNU licences by their initials.
for _name in [
    "MIT", "ISC", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
    "AGPL-3.0",
]:
    NOTICES.append((_name, f"SPDX-License-Identifier: {_name}"))
    if "GPL" in _name:
        _short, _version = _name.split("-")
        _version = _version.removesuffix(".0")
        NOTICES += [
            (_name, f"under the GNU {_short} v{_version}"),
            (_name, f"under the GNU {_short} version {_version}"),
            (_name, f"under the {_short}v{_version}"),
        ]

#: Words that make another licence of one whose notice lacks them.
VARIANTS = set("lesser affero nc sa nd noncommercial sharealike noderivatives noderivs".split())
#: Words that a notice must share with its template, where the template has them.
TELLING = VARIANTS | set(
    "mit apache gnu library mozilla bsd endorse cc creative 1 2 3 4 5 isc mpl gpl lgpl agpl spdx v2 v3"
    " gplv2 gplv3 lgplv2 lgplv3 agplv3 1991 1999 2004 2007 definitions merchantability".split()
)


def increasing(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(places)
    for i, place in enumerate(places):
        at = bisect_left(tops, place)
        before[i] = piles[at - 1] if at else -1
        if at == len(tops):
            tops.append(place)
            piles.append(i)
        else:
            tops[at], piles[at] = place, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Matched places of two word lists, in order."""
    done, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            done.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            done.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        anchors = [anchors[k] for k in increasing([j for _, j in anchors])]
        if not anchors:
            continue
        done += anchors
        edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        open_ += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(edges, edges[1:]) if i + 1 < i2 and j + 1 < j2]
    return sorted(done)


def tells(words: list[str], notice: list[str], pairs: list[tuple[int, int]], telling: set[str]) -> bool:
    """Whether matched ``pairs`` have all ``telling`` words, and ``words`` between them no other variant's.

    A number after another, unmatched number is not the version.
    """
    seen, end = set(), pairs[0][0]
    for i, j in pairs:
        between = words[end:i]
        if not VARIANTS.isdisjoint(between):
            return False
        if not (notice[j].isdigit() and any(w.isdigit() for w in between)):
            seen.add(notice[j])
        end = i + 1
    return telling <= seen


class Scanner:
    """Finds notices in one text after another."""

    def __init__(self, notices: list[tuple[str, str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.notices = [(name, WORD.findall(text.lower())) for name, text in notices]
        self.codes = {w: i for i, w in enumerate(sorted({w for _, words in self.notices for w in words}), 1)}
        self.members = []
        self.telling = [TELLING.intersection(words) for _, words in self.notices]
        for _, words in self.notices:
            member = np.zeros(len(self.codes) + 1, dtype=np.int32)
            member[[self.codes[w] for w in words]] = 1
            self.members.append(member)

    def __call__(self, text: str) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first and last word of each notice; overlapping ones lose to the longer match."""
        words = WORD.findall(text.lower())
        get = self.codes.get
        codes = np.fromiter((get(w, 0) for w in words), np.int32, len(words))
        found, present = [], set(words) & TELLING
        for (name, notice), member, telling in zip(self.notices, self.members, self.telling):
            if not telling <= present:
                continue
            need = self.min_coverage * len(notice)
            span = len(notice) + len(notice) // 4 + 2
            sums = np.concatenate([[0], np.cumsum(member[codes])])
            # No stretch with fewer words of the notice than it needs can cover it.
            ends = np.minimum(np.arange(len(words)) + span, len(words))
            starts = np.flatnonzero((sums[ends] - sums[:-1] >= need) & (member[codes] == 1)) if len(words) else []
            after = 0
            for start in starts:
                if start < after:
                    continue
                stretch = words[start : start + span]
                pairs = align(stretch, notice)
                if len(pairs) >= need and pairs[0][0] == 0 and tells(stretch, notice, pairs, telling):
                    after = start + pairs[-1][0] + 1
                    found.append((len(pairs), name, len(pairs) / len(notice), int(start), int(after)))
        kept: list[tuple[str, float, int, int]] = []
        for _, name, coverage, start, end in sorted(found, key=lambda f: (-f[0], f[3])):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, coverage, start, end))
        return sorted(kept, key=lambda k: k[2])


def scan_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_coverage: float = 0.8
) -> DataFrame:
    """Licence notices of whole texts, one row per occurrence.

    ``notices`` lists names and template texts. Columns: ``doc_id``, ``license``,
    ``coverage``, ``first_word`` and ``end_word`` (places among the text's words). NULL and
    empty texts have none; repeated rows are scanned row by row.
    """
    notices = NOTICES if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, min_coverage)
        for batch in batches:
            rows = [
                (doc_id, *hit)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for hit in scanner(text or "")
            ]
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "license", "coverage", "first_word", "end_word"],
            )

    schema = "doc_id long, license string, coverage double, first_word long, end_word long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
