"""Spelling variants compared with a search through all changed words."""

from __future__ import annotations

import random

import pytest

from quotelake.llm import spelling


def _near(word, words):
    letters = {c for w in words for c in w}
    changed = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in ["", *letters] for k in (0, 1)}
    return {w for w in changed if w in words and w != word}


def _plain(words, times=2):
    rows, forms = {}, {}
    for word, n in words.items():
        near = _near(word, words)
        form = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = form if near and words[form] >= times * n else None
        rows[word] = (n, len(near), forms[word] and words[form])
    out = set()
    for word, rest in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, *rest))
    return out


def _vocabulary():
    random.seed(3)
    words = {"".join(random.choice("abé") for _ in range(random.randint(5, 8))) for _ in range(400)}
    words |= {"letter" + a + b for a in "abcdefgh" for b in "abcdefgh"} | {a + "etters" for a in "bcdlmnsÉ"}
    # Made-up words of one letter, and a very long one.
    words |= {"x" * n for n in (5, 6, 7, 300, 301)} | {"y" * 4000 + "z", "y" * 3999 + "z", "ab" * 1500}
    return {w: random.choice([3, 4, 6, 10, 25, 50, 120]) for w in words}


@pytest.mark.parametrize("index_words", [20_000, 40])
def test_same_variants_as_a_plain_search(spark, index_words):
    # With small indexes, frequent halves are dealt to several.
    words = _vocabulary()
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(df, index_words=index_words).collect()} == _plain(words)


def test_words_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 3)
    texts = ["Straße straße STRASSE, Ärger l'été", None, "", "12 34", "gross grosse Grosse gross-artig " * 50, "étés"] * 4
    docs = spark.createDataFrame([(i, t, i, "") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"straße": 8, "strasse": 4, "Ärger": 4, "gross": 400, "grosse": 400, "artig": 200}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(none).count() == 0
