"""Licence notices put into made-up texts."""

from __future__ import annotations

import random

from feedforge.llm import licenses

FILLER = "paper window garden yellow engine market simple number under the work is license version".split()


def test_notices_are_found_where_they_were_put(spark):
    rng, rows, expected = random.Random(8), [(0, None), (1, ""), (2, "MIT"), (3, "the work under license is simple " * 2000)], set()
    notices = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    for i, (name, text) in enumerate(notices * 5, 10):
        before, after = ([rng.choice(FILLER) for _ in range(rng.randrange(300))] for _ in range(2))
        words = text.upper().split() if i % 2 else text.split()
        rows.append((i, " ".join([*before, "\n", *words, *after])))
        expected.add((i, name, len(before)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = licenses.scan_licenses(docs.repartition(3)).collect()
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in found} == expected
    assert all(r["containment"] >= 0.8 and r["last_word"] >= r["first_word"] for r in found)


def test_notices_that_follow_each_other_directly():
    index = licenses.NoticeIndex(licenses.NOTICES)
    gpl2, gpl3, mit, short = (licenses.NOTICES[n][i] for n, i in (("GPL-2.0", 0), ("GPL-3.0", 0), ("MIT", 2), ("CC-BY-4.0", 0)))
    stretched = mit.replace("obtaining", "obtaining (by whatever way they may come across it on their travels)")
    found = index.search([f"{gpl2} {gpl3} {gpl2}", f"{mit} {mit}", f"{mit} {short} {mit}", f"{short} {stretched}"])
    assert [hit[:3] for hit in found] == [
        (0, "GPL-2.0", 0), (0, "GPL-3.0", 12), (0, "GPL-2.0", 24), (1, "MIT", 0), (1, "MIT", len(mit.split())),
        (2, "MIT", 0), (2, "CC-BY-4.0", len(mit.split())), (2, "MIT", len(mit.split()) + 6), (3, "CC-BY-4.0", 0), (3, "MIT", 6),
    ]


def test_file_headers_and_full_texts():
    index = licenses.NoticeIndex(licenses.NOTICES)
    header = """# Foo is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {}General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    texts = [header.format(""), header.format("Lesser "), header.format("Affero "), isc]
    full = ["GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "CC0-1.0"]
    found = index.search(texts + [licenses.NOTICES[name][-1] for name in full])
    assert [hit[:2] for hit in found] == list(enumerate(["GPL-3.0", "LGPL-3.0", "AGPL-3.0", "ISC", *full]))


def test_short_notices_and_tags():
    lines = {
        "// SPDX-License-Identifier: Apache-2.0\nint main": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": "BSL-1.0",
        "All pictures are licensed under CC BY 3.0 by their authors": "CC-BY-3.0",
        "All pictures are licensed under CC BY-SA 3.0 by their authors": "CC-BY-SA-3.0",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
        "The tool is licensed under the GNU General Public License version 3 or later": "GPL-3.0",
        "The tool is licensed under the GNU General Public License, see below": "GPL",
        "A licence is a permission; the General Public may read this document": None,
    }
    index = licenses.NoticeIndex(licenses.NOTICES)
    found = {i: name for i, name, *_ in index.search(list(lines))}
    assert [found.get(i) for i in range(len(lines))] == list(lines.values())


def test_random_texts_match_a_scan_of_every_window():
    rng, index = random.Random(2), licenses.NoticeIndex({"A": ["one two three four five six seven eight nine ten"], "B": ["red green blue red black white pink"]})
    words = "one two three four five six seven eight nine ten red green blue black white pink".split()
    for _ in range(300):
        text = [rng.choice(words) for _ in range(rng.randrange(40))]
        for t in rng.choices([*index.templates], k=rng.randrange(3)):
            notice = words[:10] if t.name == "A" else "red green blue red black white pink".split()
            if rng.random() < 0.3:
                notice = notice[:-1]
            at = rng.randrange(len(text) + 1)
            text[at:at] = notice
        own, expected = licenses.shingles(" ".join(text)), set()
        for t in index.templates:
            size = len(t.shingles)
            if any(len(set(own[i : i + size].tolist()) & set(t.shingles.tolist())) >= 0.8 * size for i in range(len(own))):
                expected.add(t.name)
        assert {hit[1] for hit in index.search([" ".join(text)])} == expected


def test_changed_notice_counts_while_most_shingles_stay():
    text = licenses.NOTICES["BSD"][0]
    index = licenses.NoticeIndex(licenses.NOTICES)
    near = text.replace("met", "satisfied")
    far = " ".join(w if i % 4 else "other" for i, w in enumerate(text.split()))
    assert [hit[1] for hit in index.search([near, far, None])] == ["BSD"]


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
