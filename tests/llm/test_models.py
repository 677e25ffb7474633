import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetring.llm import language, quality
from fleetring.llm.fingerprints import BINS, fingerprint, likeness
from fleetring.llm.licenses import licenses, scan_licenses
from fleetring.llm.mixing import mix_sources, schedule
from fleetring.llm.training import held_out


def prose(syllables, seed, size=60):
    """Invented sentences from a few syllables."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(size))


def test_quality_holds_on_unseen_documents(spark):
    rows = [(i, prose(["ing", "the", "an"], i) if i % 2 else prose(["ing", "the", "an"], i).replace(" ", "*** "), i % 2) for i in range(400)]
    rows += [(400, None, None), (401, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.select("doc_id", "quality"))
    found = quality.score(docs, model).where(held_out(F.col("doc_id")) & F.col("quality").isNotNull()).collect()
    assert len(found) > 50
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in found) > 0.95 * len(found)
    assert quality.score(docs, model).where("score between 0 and 1").count() == 402


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, model).collect()] == [0.5, 0.5]


def test_numbers_are_no_words():
    assert language.words("½ ² ① Ⅷ 12") == [] and language.words("m² Ünder") == ["m²", "ünder"]


def test_languages_hold_on_unseen_documents(spark):
    kinds = {"en": ["ing", "the", "and"], "fr": ["eau", "ment", "é"], "de": ["sch", "ung", "ü"]}
    rows = [(i, prose(kinds[k], i, 20), k) for i, k in enumerate(list(kinds) * 60)] + [(900, None, "en"), (901, "12 !", None), (902, "ing" * 50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    unseen = [r.doc_id for r in docs.where(held_out(F.col("doc_id")) & (F.col("doc_id") < 900)).collect()]
    assert unseen and all(found[i].lang_pred == found[i].lang for i in unseen)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "en"]


def test_a_word_sums_all_its_segmentations():
    pieces = language.Pieces.of(["▁", "a", "b", "ab", "▁a"])
    model = language.LanguageModel(["x"], pieces, np.array([[0.0], [0.1], [0.2], [0.3], [0.4], [0.5]]))
    chance = 0.1 * 0.2 * 0.3 + 0.1 * 0.4 + 0.5 * 0.3
    assert float(model.word_scores(["ab"])[0, 0]) == pytest.approx(math.log(chance), rel=1e-5)


def test_fingerprints_estimate_common_shingles(spark):
    words = prose(["ab", "cd", "ef", "gh", "ij"], 3, 2000).split()
    rows = [(" ".join(words), " ".join(words[i:] + [f"x{k}" for k in range(i)]), 1995 - i) for i in (0, 300, 1000)]
    rows += [(None, "", None), ("one two", " one\ttwo\n", None), ("one", "two", None)]
    df = spark.createDataFrame(rows, "a string, b string, common int").select("*", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    found = df.select("*", likeness(F.col("x"), F.col("y")).alias("near")).collect()
    assert all(len(r.x) == BINS for r in found)
    for r in found[:3]:
        assert abs(r.near - r.common / (2 * 1996 - r.common)) < 0.13
    assert found[0].near == found[4].near == 1 and found[3].x == found[3].y and found[5].near < 0.2


def test_licence_notices_are_found_by_their_sentences(spark):
    text = "Intro line\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nReleased under the MIT License. Done"
    assert [x[0] for x in licenses(text)] == ["GPL-3.0-or-later", "MIT"]
    assert [text[a:b] for _, a, b in licenses(text)][1] == "Released under the MIT License"
    assert [x[0] for x in licenses("Some words\nLicensed under CC BY-NC 4.0.")] == ["CC-BY-NC-4.0"]
    df = spark.createDataFrame([(None,), ("",), ("the license of MIT",)], "text string")
    assert [r.licenses for r in scan_licenses(df).collect()] == [[], [], []]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_NAMES = """

3. Neither the name of Some Group, Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
BSD_ADVERTISING = """

3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
   This product includes software developed by Some Group."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation{}.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
LATER = "; either version {} of the License, or\n(at your option) any later version"
NOTICES = [
    (MIT, "MIT"),
    (APACHE, "Apache-2.0"),
    (BSD, "BSD-2-Clause"),
    (BSD + BSD_NAMES, "BSD-3-Clause"),
    (BSD + BSD_ADVERTISING + BSD_NAMES.replace("3.", "4."), "BSD-4-Clause"),
    (MPL, "MPL-2.0"),
    (GNU.format(";", "General Public License", LATER.format(2)), "GPL-2.0-or-later"),
    (GNU.format(";", "General Public License", ", version 2"), "GPL-2.0-only"),
    (GNU.format(":", "General Public License", LATER.format(3)), "GPL-3.0-or-later"),
    (GNU.format(":", "General Public License", ", version 3 of the License"), "GPL-3.0-only"),
    (GNU.format(";", "Lesser General Public License", LATER.format("2.1")).replace("program", "library"), "LGPL-2.1-or-later"),
    (GNU.format(":", "Lesser General Public License", LATER.format(3)), "LGPL-3.0-or-later"),
    (GNU.format(":", "Lesser General Public License", ", version 3"), "LGPL-3.0-only"),
    (GNU.format(":", "Affero General Public License", LATER.format(3)), "AGPL-3.0-or-later"),
    (GNU.format(":", "Affero General Public License", ", version 3"), "AGPL-3.0-only"),
    ("This work is licensed under the Creative Commons Attribution 4.0\nInternational License. To view a copy, visit the site.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("To the extent possible under law, Some Body has waived all copyright and\nrelated or neighboring rights to this work.", "CC0-1.0"),
    ("Licensed under the MIT License", "MIT"),
    ("Licensed under the GNU General Public License, version 2 or later", "GPL-2.0-or-later"),
]


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// "])
@pytest.mark.parametrize("notice, spdx", NOTICES)
def test_standard_notices_are_found_in_text_and_comments(notice, spdx, mark):
    head = "".join(f"{mark}{line}".rstrip() + "\n" for line in ["Copyright 2020 Some Body", *notice.split("\n")])
    found = licenses(f"{head}import os\n\n{head}")
    assert [x[0] for x in found] == [spdx, spdx]


def test_a_name_that_goes_on_is_no_notice():
    assert licenses("Licensed under the MIT License and other terms.\nLicensed under the GNU General Public License version 2.7.") == []


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1, "b": 1, "c": 7}])
def test_sources_stay_within_a_block_of_their_share(weights):
    order = schedule({"a": 300, "b": 300, "c": 300, None: 2}, weights)
    assert len(order) == 902 and order[-2:] == [None, None]
    total, done = sum(weights.values()), dict.fromkeys(weights, 0)
    for turn, s in enumerate(order[:300], 1):
        done[s] += 1
        assert all(abs(done[x] - turn * weights[x] / total) < 1 for x in weights)


def test_mixing_keeps_every_row_in_a_gapless_order(make_docs, texts):
    rows = texts + texts[:3] + [(None, "x")]
    mixed = mix_sources(make_docs(rows), blocks=10).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in mixed) == sorted((str(i), str(t)) for i, t in rows)
    assert [(r.turn, r.start) for r in mixed] == sorted((r.turn, r.start) for r in mixed)
    ends = {}
    for r in sorted(mixed, key=lambda r: (str(r.source), r.start)):
        assert r.start == ends.get(r.source, 0)
        ends[r.source] = r.start + max(1, len(r.text or ""))


def test_a_long_document_leaves_the_other_sources_mixed(spark):
    rows = [(i, "x" * 100, "ab"[i % 2]) for i in range(400)] + [(400, "x" * 20_000, "c")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), blocks=600).collect()
    others = [r.source for r in mixed if r.source != "c"]
    assert len(mixed) == 401
    assert all(abs(others[:n].count("a") - n / 2) <= 2 for n in range(401))


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["_from", "_size", "_part", "_key", "_row", "_before"]
    rows = [(i, f"text {i}", f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    assert sorted(tuple(r)[:9] for r in mix_sources(docs).collect()) == rows
