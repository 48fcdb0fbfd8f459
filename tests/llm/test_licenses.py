"""Licence notices compared with a plain reading, and licence expressions."""

from __future__ import annotations

import re

import pytest

from quotelake.llm import licenses

# Notices made up for the test.
TEXTS = [
    "Licensed under the Apache License, Version 2.0.", "CC-BY cc by CC\nBY-NC 4.0; ccby é mit license",
    "The MIT\n\nLicense. the mit licenses; GNU  General-Public (License)", None, "", "...", "été 12 ÀB apache license",
    "x " * 30_000 + "mit license " * 3000, "// SPDX-License-Identifier: GPL-2.0-or-later OR MIT\ncode",
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "permit license",
]


def _plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.NAMES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return (len(words), len(places), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in places})))


def test_names_are_found_like_in_a_plain_reading(spark):
    rows = [(i, t, "", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, label long")
    found = licenses.license_digests(licenses.find_licenses(docs)).collect()
    assert len(found) == len(TEXTS) + 1
    assert {(r.doc_id, *r[1:6]) for r in found} == {(i, *_plain(t)) for i, t in enumerate(TEXTS)}
    more = {r.doc_id: (r.labels, r.score) for r in found}
    assert more[0] == ("apache", 0.6) and more[1] == ("cc-by,cc-by-nc,mit", 0.9) and more[3] == ("", 0.0)
    assert more[8] == ("gpl,mit", 1.0) and more[9] == ("mit", 0.9) and more[10] == ("", 0.0)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, ids, duty", [
    ("MIT", ["mit"], 0), ("GPL-2.0-only OR MIT", ["gpl-2.0-only", "mit"], 0), ("MIT AND GPL-3.0+", ["mit", "gpl-3.0+"], 2),
    ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2.0"], 1), ("MIT OR GPL-2.0 AND LGPL-2.1", ["mit", "gpl-2.0", "lgpl-2.1"], 0),
    ("(MIT OR GPL-2.0) AND LGPL-2.1", ["mit", "gpl-2.0", "lgpl-2.1"], 1), ("MIT or more", ["mit"], 0),
    ("my-own-1.0 AND MIT", ["my-own-1.0", "mit"], None), ("my-own-1.0 OR MPL-2.0", ["my-own-1.0", "mpl-2.0"], 1),
])
def test_expressions(text, ids, duty):
    found = licenses.read_expression(text)
    assert (found["ids"], found["duty"]) == (ids, duty)


@pytest.mark.parametrize("text", ["", "(MIT", ") MIT", "AND MIT", "none of these", "()"])
def test_broken_expressions(text):
    assert licenses.read_expression(text) is None
