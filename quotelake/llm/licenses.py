"""Licence notices in texts.

One automaton finds identifier tags ("SPDX-License-Identifier"), phrases with
which a licence is granted, and plain names of licences. It runs over the words
of a text, so letter case, line breaks and punctuation between words do not
matter. The expression behind a tag is read with a shunting-yard parser, which
says what the whole expression obliges to: of alternatives the mildest duty
counts, of licences that hold together the strictest.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

# Names of licences: words in sequence, and the label they stand for.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Phrases of notices and of other licences.
NOTICES = {
    "gnu general public licence": "gpl", "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc",
    "creative commons attribution": "cc-by", "creativecommons org licenses by": "cc-by",
    "creativecommons org publicdomain zero": "cc0", "cc0 1 0": "cc0", "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "opensource org licenses mit": "mit",
    "apache org licenses license 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"

# Duties by licence: 0 notice only, 1 changes to the work itself stay open, 2
# whatever is built on it stays open.
DUTIES = {"apache": 0, "bsd": 0, "cc-by": 0, "cc0": 0, "isc": 0, "mit": 0, "epl": 1, "lgpl": 1, "mpl": 1,
          "agpl": 2, "cc-by-sa": 2, "gpl": 2}

# How sure each kind of evidence makes: an expression that can be read, a
# phrase of a notice, the mere name of a licence.
TAG_SCORE, NOTICE_SCORE, NAME_SCORE = 1.0, 0.9, 0.6

# Everything but digits, letters and non-ASCII characters separates words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.+:-]+[A-Za-z0-9]+)*\+?)")
_AFTER_TAG = re.compile(r"[ \t:=\"']*")
_RANKS = {"or": 1, "and": 2, "with": 3}

_PLACE = StructType().add("label", StringType()).add("word", LongType()).add("kind", StringType())
_EXPRESSION = StructType().add("text", StringType()).add("ids", ArrayType(StringType())).add("duty", IntegerType())
FOUND = (StructType().add("n_words", LongType()).add("places", ArrayType(_PLACE))
         .add("expressions", ArrayType(_EXPRESSION)))


def _known(name: str, known) -> str | None:
    """The longest known name that an identifier starts with."""
    return max((k for k in known if re.match(re.escape(k) + "(?![a-z])", name)), key=len, default=None)


def _duty(name: str) -> int | None:
    return DUTIES.get(_known(name, DUTIES))


def _label(name: str) -> str:
    return _known(name, {*NAMES.values(), *NOTICES.values()}) or name


def _combined(operator: str, left: int | None, right: int | None) -> int | None:
    """The duty of two parts. An exception lifts one step; an unknown licence
    is left out of a choice and makes a conjunction unknown."""
    if operator == "with":
        return left and left - 1
    if operator == "or":
        return min((d for d in (left, right) if d is not None), default=None)
    return None if left is None or right is None else max(left, right)


def read_expression(text: str, start: int = 0) -> dict | None:
    """The licence expression that begins at ``start``: its text, its licence
    identifiers in lower case and its duty. None when none begins there. An
    identifier is a known licence or holds a hyphen, so that prose behind an
    expression is not taken for a part of it."""
    values, operators, names = [], [], []
    complete, operand, at = None, True, start

    def apply() -> None:
        right, left = values.pop(), values.pop()
        values.append(_combined(operators.pop(), left, right))

    while m := _TOKEN.match(text, at):
        token, at = m[1].lower(), m.end()
        if operand and token == "(":
            operators.append(token)
        elif operand and token not in _RANKS and (_duty(token) is not None or "-" in token):
            if operators[-1:] != ["with"]:
                names.append(token)
            values.append(_duty(token))
            operand = False
        elif not operand and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif not operand and token in _RANKS:
            while operators and _RANKS.get(operators[-1], 0) >= _RANKS[token]:
                apply()
            operators.append(token)
            operand = True
        else:
            break
        if not operand and "(" not in operators:
            # Readable up to here, whatever follows.
            duty = values[-1]
            for operator, left in zip(operators[::-1], values[-2::-1]):
                duty = _combined(operator, left, duty)
            complete = {"text": text[start:at].strip(), "ids": list(names), "duty": duty}
    return complete


def _automaton():
    import ahocorasick

    phrases = ahocorasick.Automaton()
    for kind, table in (("name", NAMES), ("notice", NOTICES), ("tag", {TAG: None})):
        for phrase, label in table.items():
            phrases.add_word(f" {phrase} ", (kind, label, phrase.count(" ") + 1))
    phrases.make_automaton()
    return phrases


def find_notices(text: str, phrases) -> dict:
    """Words, places and expressions of one text, as in ``FOUND``."""
    words = text.encode().translate(_TO_WORDS).split()
    joined = f" {b' '.join(words).decode()} "
    places, expressions = [], []
    ends = seen = done = 0
    for last, (kind, label, width) in phrases.iter(joined):
        # Each word has one space before it.
        seen += joined.count(" ", done, last)
        done, first = last, seen - width
        if kind != "tag":
            places.append({"label": label, "word": first, "kind": kind})
            continue
        ends = ends or [m.end() for m in _WORD.finditer(text)]
        at = _AFTER_TAG.match(text, ends[seen - 1]).end()
        if expression := read_expression(text, at):
            expressions.append(expression)
            places += [{"label": _label(name), "word": first, "kind": kind} for name in expression["ids"]]
    return {"n_words": len(words), "places": places, "expressions": expressions}


@F.arrow_udf(FOUND)
def licence_notices(texts: pa.Array) -> pa.Array:
    """The licence notices of each text; a null counts as empty."""
    phrases = _automaton()
    place = pa.struct([("label", pa.string()), ("word", pa.int64()), ("kind", pa.string())])
    expression = pa.struct([("text", pa.string()), ("ids", pa.list_(pa.string())), ("duty", pa.int32())])
    return pa.array([find_notices(t.as_py() or "", phrases) for t in texts], pa.struct([
        ("n_words", pa.int64()), ("places", pa.list_(place)), ("expressions", pa.list_(expression))]))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Adds ``found`` to ``doc_id`` and ``text``: the number of words, the
    places (label, word number from 0, kind of evidence) and the licence
    expressions. Every row stays, repeated ones too; a null or empty text has
    no places; other columns are left out."""
    return docs.select("doc_id", "text", licence_notices("text").alias("found"))


def license_digests(found: DataFrame) -> DataFrame:
    """Per document, counts and labels. ``score`` is that of its surest
    evidence, 0 without any."""
    places = F.col("found.places")
    named = F.filter(places, lambda p: p.kind == "name")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p.label))), ",")

    def has(kind: str) -> Column:
        return F.exists(places, lambda p: p.kind == kind)

    return found.select(
        "doc_id", "found.n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p.word)).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p.word)).alias("last_word"),
        labels(named).alias("base_labels"), labels(places).alias("labels"),
        F.when(has("tag"), TAG_SCORE).when(has("notice"), NOTICE_SCORE).when(has("name"), NAME_SCORE)
        .otherwise(0.0).alias("score"))
