"""Find licence notices in documents by their sentences.

Wherever a sentence, a clause or a line starts, its words are looked up among
sentences that licence notices are made of.  The sequence of those found is then
matched against rules, each an ordered list of sentences that stands for a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetring.llm.tables import without

# Names by which short notices call a licence, with its SPDX identifier.
NAMES = {
    "the mit license": "MIT",
    "the apache license version 2 0": "Apache-2.0",
    "the gnu general public license version 2": "GPL-2.0-only",
    "the gnu general public license version 3": "GPL-3.0-only",
    "the gnu lesser general public license version 2 1": "LGPL-2.1-only",
    "the gnu lesser general public license version 3": "LGPL-3.0-only",
    "the gnu affero general public license version 3": "AGPL-3.0-only",
    "the mozilla public license version 2 0": "MPL-2.0",
    "the bsd 2 clause license": "BSD-2-Clause",
    "the bsd 3 clause license": "BSD-3-Clause",
    "cc by 4 0": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "cc0 1 0": "CC0-1.0",
}
for _article in ("a ", "the "):
    for _terms, _spdx in (("", "CC-BY-4.0"), ("sharealike ", "CC-BY-SA-4.0"), ("noncommercial ", "CC-BY-NC-4.0")):
        NAMES[f"{_article}creative commons attribution {_terms}4 0 international license"] = _spdx
LATER = ["or later", "or any later version", "or at your option any later version"]
NAMES |= {f"{name} {later}": spdx.replace("-only", "-or-later") for name, spdx in NAMES.items() if spdx.endswith("-only") for later in LATER}
SUBJECTS = ["", "this work is ", "this software is ", "this project is ", "this file is ", "this document is "]
VERBS = ["licensed under ", "released under ", "distributed under ", "available under "]

# Sentences of the longer notices with an identifier; * stands for any words.
_ENDORSE = "be used to endorse or promote products derived from this software without specific prior written permission"
_HOPE = "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software": "mit-notice",
    "you may not use this file except in compliance with the license": "apache-use",
    "licensed under the apache license version 2 0 the license": "apache-short",
    "the asf licenses this file to you under the apache license version 2 0 the license": "apache-short",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    f"neither the name of * nor the names of its contributors may {_ENDORSE}": "bsd-names",
    f"neither the name of * nor the names of any contributors may {_ENDORSE}": "bsd-names",
    f"neither the name of * nor the names of contributors may {_ENDORSE}": "bsd-names",
    f"the name of the author may not {_ENDORSE}": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-terms",
    "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0": "mpl-copy",
    "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0": "mpl-copy",
    "to the extent possible under law * waived all copyright and related or neighboring rights to this work": "cc0-waiver",
    f"this program {_HOPE}": "gpl-hope",
    f"this library {_HOPE}": "gpl-hope",
}

# The GNU licences share their notice, which names the program, the licence and its version.
GNU = {
    "general": ("GPL", {"2": "2.0", "3": "3.0"}),
    "lesser general": ("LGPL", {"2 1": "2.1", "3": "3.0"}),
    "library general": ("LGPL", {"2": "2.0"}),
    "affero general": ("AGPL", {"3": "3.0"}),
}
_BY = "as published by the free software foundation"
_GNU_RULES = []
for _name, (_short, _versions) in GNU.items():
    for _number, _version in _versions.items():
        _forms = {
            "only": [f"{_BY} version {_number}", f"{_BY} version {_number} of the license", f"version {_number} {_BY}", f"version {_number} only {_BY}"],
            "or-later": [
                *[f"{_BY} {either}version {_number} {of}{later}" for either in ("", "either ") for of in ("", "of the license ") for later in LATER],
                *[f"version {_number} {later} {_BY}" for later in LATER],
            ],
        }
        for _which, _endings in _forms.items():
            _spdx = f"{_short}-{_version}-{_which}"
            for _ending in _endings:
                for _subject in ("", "this program is free software ", "this library is free software "):
                    SENTENCES[f"{_subject}you can redistribute it and or modify it under the terms of the gnu {_name} public license {_ending}"] = f"free-{_spdx}"
            _GNU_RULES += [((f"free-{_spdx}", "gpl-hope"), _spdx), ((f"free-{_spdx}",), _spdx)]

# Tried in this order where a recognised sentence stands.
_BSD = ("bsd-grant", "bsd-source", "bsd-binary")
RULES = [
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache-short", "apache-use"), "Apache-2.0"),
    ((*_BSD, "bsd-advertising", "bsd-names"), "BSD-4-Clause"),
    ((*_BSD, "bsd-advertising"), "BSD-4-Clause"),
    ((*_BSD, "bsd-names"), "BSD-3-Clause"),
    (_BSD, "BSD-2-Clause"),
    (("mpl-terms", "mpl-copy"), "MPL-2.0"),
    *_GNU_RULES,
    (("mit-grant",), "MIT"),
    (("apache-short",), "Apache-2.0"),
    (("mpl-terms",), "MPL-2.0"),
    (("cc0-waiver",), "CC0-1.0"),
    *(((f"notice-{spdx}",), spdx) for spdx in dict.fromkeys(NAMES.values())),
]

KNOWN = {s + v + name: f"notice-{spdx}" for s in SUBJECTS for v in VERBS for name, spdx in NAMES.items()} | SENTENCES


def _tree(known: dict[str, str]) -> dict:
    """The sentences by their words; "" holds the identifier where one ends."""
    root: dict = {}
    for text, key in known.items():
        node = root
        for word in text.split():
            if word == "*":
                node["*"] = node  # any other word stays here
            else:
                node = node.setdefault(word, {})
        node[""] = key
    return root


_TREE = _tree(KNOWN)
_WORD = re.compile(r"[A-Za-z0-9]+")
_START = re.compile(r"(?:^|[.!?;:)]\s)[^A-Za-z0-9\n]*", re.MULTILINE)  # matches without a word too, so no sign is read twice
_END = re.compile(r"[^\w\n.!?;:(<]*(?:[.!?;:]+(?!\w)|[(<\n]|\Z)")
LONGEST = max(map(len, KNOWN)) * 2  # characters that a sentence may run over

FOUND = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _sentence(text: str, start: int) -> tuple[str, int] | None:
    """The longest known sentence from ``start`` on: identifier and end."""
    node, found = _TREE, None
    for word in _WORD.finditer(text, start, start + LONGEST):
        node = node.get(word[0].lower()) or node.get("*")
        if not node:
            break
        if "" in node and _END.match(text, word.end()):
            found = node[""], word.end()
    return found


def sentences(text: str) -> Iterator[tuple[str, int, int]]:
    """The known sentences of a text: identifier, start and end.

    A sentence starts on a line of its own or after a punctuation mark, ends
    before one or with its line, and may run over several lines.  Case,
    punctuation, spacing and the signs that mark comments do not matter.
    """
    done = 0
    for start in _START.finditer(text):
        if start.end() >= done and _WORD.match(text, start.end()) and (found := _sentence(text, start.end())):
            key, done = found
            yield key, start.end(), done


def licenses(text: str | None) -> list[tuple[str, int, int]]:
    """The licences that a text's notices name: SPDX identifier, start and end."""
    found, out, i = list(sentences(text or "")), [], 0
    while i < len(found):
        for rule, spdx in RULES:
            if tuple(f[0] for f in found[i : i + len(rule)]) == rule:
                out.append((spdx, found[i][1], found[i + len(rule) - 1][2]))
                i += len(rule)
                break
        else:
            i += 1
    return out


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``licenses``: each notice's SPDX identifier with its start and end.

    The list is in text order, keeps repeated notices and is empty for null,
    empty and unlicensed texts.  A column of that name is replaced.
    """
    docs = without(docs, "licenses")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("license", "start", "end"), f)) for f in licenses(text.as_py())] for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "licenses"])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField("licenses", FOUND)]))
