"""License notices against comparing every window of every document with every template."""

from __future__ import annotations

import random
import re

from ordersmith.llm.license_notices import WHOLE_TEXTS
from ordersmith.llm.licenses import NOTICES, find_licenses, minhash_count, notices


def words_in(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text):
    words = words_in(text)
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def expected(rows):
    found = set()
    known = [(name, set(shingles(notice))) for name, notice in NOTICES if shingles(notice)]
    identifiers = [(name, f" {' '.join(words_in(notice))} ") for name, notice in NOTICES if not shingles(notice)]
    for doc, text, *_ in rows:
        plain = f" {' '.join(words_in(text))} "
        found |= {(doc, name) for name, wanted in identifiers if wanted in plain}
        have = shingles(text)
        anywhere = set(have)
        for name, wanted in known:
            if not wanted & anywhere:
                continue
            span = 1
            while span < len(wanted):
                span *= 2
            for start in range(0, len(have), span):
                if len(wanted & set(have[start:start + 2 * span])) >= 0.8 * len(wanted):
                    found.add((doc, name))
    return found


def test_notices_in_documents(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    rows = []
    for i in range(300):
        words = [word() for _ in range(draw.randint(0, 200))]
        if i % 3 == 0:
            notice = NOTICES[i // 3 % len(NOTICES)][1].split(" ")
            if i % 2:
                notice[draw.randrange(len(notice))] = word()
            at = draw.randint(0, len(words))
            words[at:at] = notice
        rows.append((i, " ".join(words), "x"))
    rows += [(1000, None, None), (1001, "", None), (1002, "MIT License", None), (None, NOTICES[0][1], None),
             (1003, "filler " * 60_000 + NOTICES[2][1].upper(), None), (1004, "license " * 300, None)]
    rows += [rows[0]] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, license string").repartition(4)
    found = find_licenses(df, notices(spark)).collect()
    assert {(r.id, r.license) for r in found} == expected(rows)
    assert len(found) == len({(r.id, r.license) for r in found}) > 60
    assert all(0.8 <= r.contained <= 1 for r in found)
    assert [r.start_word for r in found if r.id == 1003] == [59_999]


def test_usual_wordings_of_common_licenses(spark):
    wordings = [
        ("MIT", "This package is licensed under the MIT License, see below."),
        ("MIT", "The code is available under an MIT licence."),
        ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3"),
        ("GPL-2.0", "You can use it under the terms of the GNU General Public License as published by the Free Software "
                    "Foundation; version 2 of the License."),
        ("LGPL-2.1", "Parts come under the GNU Lesser General Public License v2.1 or later."),
        ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-only"),
        ("MPL-2.0", "All files are subject to the Mozilla Public License, v. 2.0, unless they say otherwise."),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("CC0-1.0", "Data: CC0 1.0 Universal Public Domain Dedication"),
        ("Apache-2.0", "Everything here is covered by Apache License, Version 2.0 terms."),
        ("MIT", "// SPDX-License-Identifier: MIT"), ("GPL-3.0", "It comes under the GNU GPL v3."), ("GPL-3.0", "Licensed under GPLv3"),
        ("CC-BY-NC-SA-4.0", "Texts are licensed under CC BY-NC-SA 4.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
        ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
        ("CC-BY-3.0", "a Creative Commons Attribution 3.0 Unported License"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("CC-BY-4.0", "Photos are shared under CC BY 4.0 by their authors."),
    ]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wordings)], "doc_id long, text string")
    found = find_licenses(df, notices(spark)).collect()
    assert sorted((r.id, r.license) for r in found) == [(i, license) for i, (license, _) in enumerate(wordings)]


def test_whole_texts_with_changed_words(spark):
    rows = []
    for i, (_, text) in enumerate(WHOLE_TEXTS):
        words = text.split()
        words[10::60] = ["changed"] * len(words[10::60])
        rows.append((i, "before " * (i * 37) + " ".join(words) + " after" * 50))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    templates = spark.createDataFrame(WHOLE_TEXTS, "license string, text string")
    found = {r.id: (r.license, r.contained) for r in find_licenses(df, templates).collect()}
    assert {i: license for i, (license, _) in found.items()} == {i: license for i, (license, _) in enumerate(WHOLE_TEXTS)}
    assert all(0.8 <= contained < 1 for _, contained in found.values())


def test_no_broadcast_of_large_template_lists(spark):
    df = spark.createDataFrame([(1, WHOLE_TEXTS[0][1]), (2, "nothing to find in here")], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = find_licenses(df, notices(spark)).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r.id, r.license) for r in found] == [(1, "MIT")]


def test_no_notice_is_taken_for_another_license():
    known = [(license, set(shingles(text))) for license, text in NOTICES if shingles(text)]
    for license, wanted in known:
        assert {other for other, have in known if len(wanted & have) >= 0.8 * len(wanted)} == {license}


def test_nothing_to_find(spark):
    df = spark.createDataFrame([(1, NOTICES[0][1])], "doc_id long, text string")
    assert find_licenses(df, notices(spark).limit(0)).collect() == []
    assert find_licenses(df.limit(0), notices(spark)).collect() == []


def test_more_values_for_a_lower_share():
    assert minhash_count(0.5) > minhash_count(0.8) >= 30
