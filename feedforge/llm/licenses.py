"""Licence notices in documents, found by MinHash over text windows and verified by containment."""

from __future__ import annotations

import zlib
from bisect import bisect
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 3.0 Unported License."
#: Licences whose tag in a source file's header has at least as many words as a shingle.
TAGGED = "Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 EPL-2.0 MPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0-only AGPL-3.0-or-later CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0".split()
#: Common notices and file headers by SPDX identifier. Letter case and punctuation don't matter.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        GNU_HEADER.format("program", "General Public License", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation.",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", GNU_HEADER.format("program", "General Public License", "3")],
    "AGPL-3.0": [GNU_HEADER.format("program", "Affero General Public License", "3")],
    "LGPL-2.1": [GNU_HEADER.format("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.", GNU_HEADER.format("program", "Lesser General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-3.0": ["Licensed under CC BY 3.0.", CREATIVE_COMMONS.format("Attribution")],
    "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0.", CREATIVE_COMMONS.format("Attribution-ShareAlike")],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "GPL": ["licensed under the GNU General Public License"],
}
NOTICES["BSD"].append("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.")
for version in "23":
    NOTICES[f"GPL-{version}.0"].append(f"licensed under the GNU General Public License version {version}")
for tag in TAGGED:
    NOTICES.setdefault(tag.removesuffix("-only").removesuffix("-or-later"), []).append(f"SPDX-License-Identifier: {tag}")
for full_text in sorted(files("feedforge.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):  # licences in full
    NOTICES.setdefault(full_text.name.removesuffix(".txt"), []).append(full_text.read_text("utf-8"))
#: Words per shingle, and the share of a notice's shingles that a window must contain.
SHINGLE, CONTAINED = 5, 0.8
#: MinHash values per window, each a band of its own. A window is at most five times as long as the
#: notice it is made for; one that holds 80 % of it has a Jaccard similarity of 0.15 or more, which
#: 64 bands miss three times in 100,000. A notice in full is missed less often still.
BANDS = 64

SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
SALTS = np.random.default_rng(1).integers(1 << 62, size=BANDS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's word shingles, in order; a shorter text is one shingle."""
    words = text.encode("utf-8", "replace").lower().translate(SEPARATORS).split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    size = min(SHINGLE, len(codes))
    total = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        total = (total ^ codes[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total[: len(total) if size else 0]


class Template:
    """A notice's shingles in the order of their hashes, with their places in the notice."""

    def __init__(self, name: str, text: str):
        own = shingles(text)
        self.name, self.places = name, np.argsort(own, kind="stable")
        self.shingles = own[self.places]
        _, same, times = np.unique(own, return_inverse=True, return_counts=True)
        self.once = times[same] == 1  # by place

    def copies(self, part: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """First and last shingle of each copy in a stretch of text, and how many of the notice's it holds.

        Every match says where the notice would start. Those of one copy agree but for words put in
        or left out. Copies with few such words are taken first, then those stretched to up to
        twice the length.
        """
        size = len(self.shingles)
        low, high = (np.searchsorted(self.shingles, part, side) for side in ("left", "right"))
        times = high - low
        at = np.repeat(np.arange(len(part)), times)
        places = self.places[np.arange(len(at)) + np.repeat(low - np.cumsum(times) + times, times)]
        order = np.argsort(at - places, kind="stable")
        at, places = at[order], places[order]
        for slack in (size // 4, size):
            tried = np.zeros(len(at), bool)
            while len(at) >= CONTAINED * size:
                starts = at - places
                held = np.where(tried, 0, np.searchsorted(starts, starts + slack, "right") - np.arange(len(at)))
                best = int(held.argmax())
                if held[best] < CONTAINED * size:
                    break
                own = slice(best, best + int(held[best]))
                share = len(np.unique(places[own]))
                if share < CONTAINED * size:
                    tried[own] = True
                    continue
                _, line, length = np.unique(starts[own], return_inverse=True, return_counts=True)
                sure = at[own][(length[line] > 4) | self.once[places[own]]]  # a phrase that recurs in the notice may stand before it by chance
                if not len(sure):
                    sure = at[own]
                first, last = int(sure.min()), int(sure.max())
                yield first, last, share
                left = (at < first) | (at > last)
                left[own] = False
                at, places, tried = at[left], places[left], tried[left]


class NoticeIndex:
    """Templates by length class and MinHash value."""

    def __init__(self, notices: Mapping[str, list[str]]):
        self.templates = [Template(name, text) for name, texts in notices.items() for text in texts]
        self.tables: dict[int, dict[tuple[int, int], list[int]]] = {}
        for i, own in enumerate(t.shingles for t in self.templates):
            span = 1 << (int(len(own) * 1.25) - 1).bit_length()  # inserted words may stretch a notice
            for band in range(BANDS):
                self.tables.setdefault(span, {}).setdefault((band, int((own * SALTS[band]).min())), []).append(i)
        self.marks = {span: np.zeros((BANDS, 1 << 16), bool) for span in self.tables}  # of values in use, by their high bits
        for span, table in self.tables.items():
            for band, value in table:
                self.marks[span][band, value >> 48] = True

    def candidates(self, own: np.ndarray) -> set[tuple[int, int, int]]:
        """First shingle and end of each window, and a template with which it shares a band.

        Windows of two spans start at every span, so a notice lies whole in at least one.
        """
        found = set()
        for band in range(BANDS):
            lowest, width = own * SALTS[band], 1
            for span, table in sorted(self.tables.items()):
                if span > width:  # from the shorter spans that it is made of
                    lowest, width = np.minimum.reduceat(lowest, np.arange(0, len(lowest), span // width)), span
                least = lowest.copy()
                least[:-1] = np.minimum(least[:-1], least[1:])
                for w in np.flatnonzero(self.marks[span][band][least >> np.uint64(48)]).tolist():
                    found.update((w * span, (w + 2) * span, t) for t in table.get((band, int(least[w])), ()))
        return found

    def search(self, texts: list[str | None]) -> list[tuple[int, str, int, int, float]]:
        """Verified notices: text number, identifier, first and last shingle, and containment.

        Of matches that overlap, the one with the most shingles counts: a window may cut a notice
        short, and notices may share most of their words or be part of a longer one.
        """
        each = [shingles(text or "") for text in texts]
        ends = np.cumsum([0, *map(len, each)])
        own = np.concatenate([np.empty(0, np.uint64), *each])
        found = set()
        for low, high, t in self.candidates(own) if len(own) else ():
            template = self.templates[t]
            hits = np.flatnonzero(np.isin(own[low:high], template.shingles)) + low
            texts_of, held = np.unique(np.searchsorted(ends, hits, "right") - 1, return_counts=True)  # a window may reach into the next text
            for i in texts_of[held >= CONTAINED * len(np.unique(template.shingles))].tolist():
                start = max(low, int(ends[i]))
                for first, last, count in template.copies(own[start : min(high, int(ends[i + 1]))]):
                    shift = start - int(ends[i])
                    found.add((i, -count, -count / len(template.shingles), first + shift, last + shift, template.name))
        kept: list[tuple[int, int, int, str, float]] = []
        for i, _, share, first, last, name in sorted(found):
            at = bisect(kept, (i, first))
            before, after = kept[at - 1 : at] if at else [], kept[at : at + 1]
            if not any(k[0] == i and k[1] <= last and k[2] >= first for k in before + after):
                kept.insert(at, (i, first, last, name, -share))
        return [(i, name, first, last, share) for i, first, last, name, share in kept]


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """One row per notice found in ``docs``: doc_id, license, first_word, last_word, containment.

    Overlapping windows over the whole text retrieve templates that share a MinHash value; a
    template counts if the window contains at least 80 % of its five-word shingles. Words are
    numbered from 0 and are the first words of the first and last matching shingle. Null and empty
    texts hold no notice; repeated rows are reported as often as they occur.
    """
    index = NoticeIndex(notices)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids = batch["doc_id"].to_pylist()
            found = [(ids[i], *hit) for i, *hit in index.search(batch["text"].to_pylist())]
            columns = list(zip(*found)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", "license", "first_word", "last_word", "containment"]
    schema = "doc_id long, license string, first_word long, last_word long, containment double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, schema)
