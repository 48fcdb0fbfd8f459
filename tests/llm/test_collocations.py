"""Collocations compared with a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from quotelake.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def _plain(rows, longest=3, least=10, covered=50, most=2000):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(k))))
    result = set()
    for lang, f in counts.items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (q := p[i:j]) != p and 100 * f[p] >= covered * f[q]}
        scored = []
        for p in frequent - hidden:
            score, k = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


def _texts():
    random.seed(5)
    words = ["new", "York", "city", "é", "the", "of", "a b", "Zürich", "x1"]
    for i in range(300):
        yield i, "".join(random.choice(words) + random.choice([" ", " ", "  ", "\t", ", ", "\n", "."])
                         for _ in range(40)), random.choice(["en", "de", None]), 1, "?"
    for i, text in enumerate([None, "", " ,. ", "New York " * 2000, "one", "new york city"] * 2):
        yield 300 + i, text, "en", None, None


def test_same_phrases_as_a_plain_count(spark, monkeypatch):
    rows = list(_texts())
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = _plain(rows)
    assert len(expected) > 100
    assert {tuple(r) for r in collocations.mine_collocations(docs).collect()} == expected
    # Small steps and a filter in which all phrases share few slots change nothing.
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    few = {tuple(r) for r in collocations.mine_collocations(docs, most=7, covered=90).collect()}
    assert few == _plain(rows, most=7, covered=90)


def test_longer_phrases_and_no_texts(spark):
    rows = [(i, "we all live in a yellow submarine, a yellow submarine", "en", 0, "") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in collocations.mine_collocations(docs, longest=5).collect()}
    assert found == _plain(rows, longest=5)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_scores_of_very_frequent_phrases_are_exact(spark):
    big = 3 * 10**12
    streams = [spark.createDataFrame([("en", "a", big + 1), ("en", "b", big)], "lang string, phrase string, n long"),
               spark.createDataFrame([("en", "a b", big)], "lang string, phrase string, n long")]
    assert collocations._scored(streams, 2).first().score == 10**6 * big * big // ((big + 1) * big) == 999_999
