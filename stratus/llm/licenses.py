"""Licence notices in texts, with the share of each notice found and its place.

Every notice is cut into three-word shingles and thinned by winnowing; the
fingerprints left form an inverted index. A text's shingles that are in the index
name candidate notices and where they would begin. Each candidate is aligned word
by word within a narrow band, so small edits and line breaks don't matter. Only a
licence's name and version must be there unbroken, as they tell licences apart.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm.textbatch import Words, core_hashes, slices, utf8, windows

SHINGLE, WINNOW = 3, 2
#: Share of a notice's words that must be found in order.
LEAST_COVERAGE = 0.8

#: Licence identifiers and the notices by which texts name them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"{name}-{v}.0", f"Licensed under {name}v{v}.") for name, versions in (("GPL", "23"), ("LGPL", "23"), ("AGPL", "3")) for v in versions),
    ("MIT-0", "Released under the MIT No Attribution License."),
    *((f"Apache-{v}", f"Licensed under the Apache License, Version {v}.") for v in ("1.0", "1.1")),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.") for v in ("1.0", "1.1")),
]

#: Names by which notices call a licence, without its version.
TITLES = {
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License"],
    "Apache": ["Apache License"],
    "MPL": ["Mozilla Public License"],
    "GPL": ["GNU General Public License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "AGPL": ["GNU Affero General Public License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "EPL": ["Eclipse Public License"],
    "EUPL": ["European Union Public Licence"],
    "BSL": ["Boost Software License"],
    "CC0": ["CC0"],
}
NOTICES += [(name, TITLES[name][0]) for name in ("BSD-2-Clause", "BSD-3-Clause")]
NOTICES.append(("CC0-1.0", "CC0 1.0 Universal"))
for _family, _versions in {"MPL": ["1.1", "2.0"], "Apache": ["1.1", "2.0"], "EPL": ["1.0", "2.0"], "EUPL": ["1.1", "1.2"], "BSL": ["1.0"]}.items():
    for _version in _versions:
        NOTICES += [(f"{_family}-{_version}", f"{TITLES[_family][0]}{form}{_version}") for form in (" ", " v", ", version ")]
for _family, _versions in {"GPL": ["1.0"], "LGPL": ["2.0", "2.1", "3.0"], "AGPL": ["3.0"]}.items():
    for _title in TITLES[_family]:
        NOTICES += [(f"{_family}-{v}", f"This work is licensed under the {_title}, version {v.removesuffix('.0')}.") for v in _versions]
for _family in ("GPL", "LGPL", "AGPL"):
    NOTICES += [(_family, f"This work is licensed under the {_title}.") for _title in TITLES[_family]]
for _terms, _words in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    TITLES[f"CC-{_terms}"] = [f"CC {_terms}", f"Creative Commons {_words}"]
    for _version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
        NOTICES.append((f"CC-{_terms}-{_version}", f"Licensed under CC {_terms} {_version}."))
        NOTICES.append((f"CC-{_terms}-{_version}", f"This work is licensed under a Creative Commons {_words} {_version} International License"))


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return core_hashes(data, Words(data, np.array([0, len(data)])).start)


def spellings(licence: str, notice: str) -> list[np.ndarray]:
    """Ways to write the name and version that a notice has, longest first; none if it names no licence."""
    family, _, version = licence.rpartition("-") if "." in licence else (licence, "", "")
    titles = [t for t in TITLES.get(family, ()) if t in notice]
    numbers = {version, version.removesuffix(".0")}
    versions = [f"{v}{n}" for n in numbers for v in ("", "version ", "v", "v. ")] if version else [""]
    found = [_hashes(f"{t} {short} {v}") for t in titles for short in ("", f"({family})") for v in versions]
    return sorted(found, key=len, reverse=True)


class NoticeIndex:
    """Fingerprints of the notices, sorted, each with its notice and word position."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names, self.words, entries = [n for n, _ in notices], [], set()
        self.spellings = [spellings(*n) for n in notices]
        for number, (_, text) in enumerate(notices):
            words = _hashes(text)
            self.words.append(words)
            found = windows(words, SHINGLE)
            for i in range(max(1, len(found) - WINNOW + 1)):
                place = i + int(np.argmin(found[i : i + WINNOW]))
                entries.add((int(found[place]), number, place))
        self.prints, self.notice, self.place = (np.array(c, k) for c, k in zip(zip(*sorted(entries), strict=True), (np.uint64, int, int), strict=True))

    def named(self, number: int, text: np.ndarray, start: int) -> tuple[int, int] | None:
        """Length and last word of the licence's name near ``start``; zeros if the notice has none, None if the text lacks it."""
        if not self.spellings[number]:
            return 0, 0
        slack = 1 + len(self.words[number]) // 8
        low = max(0, start - slack)
        part = text[low : start + len(self.words[number]) + slack]
        for name in self.spellings[number]:
            for at in np.flatnonzero(part[: len(part) - len(name) + 1] == name[0]).tolist() if len(name) <= len(part) else ():
                if np.array_equal(part[at : at + len(name)], name):
                    return len(name), low + at + len(name) - 1
        return None

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Notices and the words where they would begin, from the fingerprints among a text's shingles."""
        found = windows(hashes, SHINGLE)
        first = np.searchsorted(self.prints, found)
        hits = np.flatnonzero(self.prints[np.minimum(first, len(self.prints) - 1)] == found)
        out = set()
        for at in hits.tolist():
            i = int(first[at])
            while i < len(self.prints) and self.prints[i] == found[at]:
                out.add((int(self.notice[i]), at - int(self.place[i])))
                i += 1
        return out


def aligned(notice: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """Words of ``notice`` found in order near ``start``, and the first and last place of them.

    A longest common subsequence, within a band of an eighth of the notice on either side.
    """
    slack = 1 + len(notice) // 8
    low = max(0, start - slack)
    part = text[low : start + len(notice) + slack]
    table = np.zeros((len(notice) + 1, len(part) + 1), np.int32)
    column = np.arange(len(part))
    for i, word in enumerate(notice):
        near = np.abs(column + low - start - i) <= slack
        table[i + 1, 1:] = np.maximum.accumulate(np.maximum(table[i, 1:], np.where((part == word) & near, table[i, :-1] + 1, 0)))
    i, j, places = len(notice), len(part), []
    while i and j and table[i, j]:
        if table[i, j] == table[i - 1, j]:
            i -= 1
        elif table[i, j] == table[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            places.append(low + j)
    return len(places), places[-1] if places else 0, places[0] if places else 0


@cache
def _index() -> NoticeIndex:
    return NoticeIndex(NOTICES)


def _notices_of(words: np.ndarray, index: NoticeIndex) -> list[tuple[int, float, int, int]]:
    """Notices found in one text, the one with the fullest name where several overlap: number, coverage, first and last word."""
    found = []
    for number, start in index.candidates(words):
        name = index.named(number, words, start)
        if name is None:
            continue
        count, first, last = aligned(index.words[number], words, start)
        coverage = count / len(index.words[number])
        if coverage >= LEAST_COVERAGE:
            found.append((name[0], count, coverage, -number, first, max(last, name[1])))
    kept: list[tuple[int, float, int, int]] = []
    taken: set[int] = set()
    for _, _, coverage, number, first, last in sorted(found, reverse=True):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            kept.append((-number, coverage, first, last))
    return sorted(kept, key=lambda k: k[2])


def _scan(batches):
    index = _index()
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        ids, rows = batch.column("doc_id").to_pylist(), []
        for a, b in slices(offsets):
            words = Words(data, offsets[a : b + 1])
            hashes = core_hashes(words.data, words.start)
            hit = np.flatnonzero(np.isin(windows(hashes, SHINGLE), index.prints))
            for i in np.unique(np.searchsorted(words.first, hit, "right") - 1).tolist():
                base = int(words.first[i])
                characters = lambda end, i=i: len(words.data[words.bounds[i] : end].tobytes().decode())
                for number, coverage, first, last in _notices_of(hashes[base : words.first[i + 1]], index):
                    span = characters(words.start[base + first]), characters(words.end[base + last])
                    rows.append((ids[a + i], index.names[number], coverage, *span))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = [batch.schema.field("doc_id").type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
        names = ["doc_id", "license", "coverage", "start", "end"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def license_notices(documents: DataFrame) -> DataFrame:
    """``doc_id, license, coverage, start, end`` for each notice in each text.

    ``start`` and ``end`` are character positions. Texts without a notice, and
    null or empty ones, have no row; repeated notices have one each.
    """
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"doc_id {kind}, license string, coverage double, start long, end long")
