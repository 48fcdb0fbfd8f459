"""Personal data in texts, found from anchors.

One automaton finds every place where personal data can begin or must pass
through: at-signs, plus signs, digits, URL schemes and cue words such as
"IBAN". A small parser for each anchor then expands to the boundaries and
checks the content. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Kinds in the order in which spans with one start are listed. The first four
# do not overlap within their kind.
KINDS = ["email", "ip", "card", "phone", "url", "iban", "account"]
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                               StructField("end", IntegerType())]))

# Words for a bank account in English, German, French and Spanish.
ACCOUNT_CUES = ["account", "acct", "konto", "compte", "cuenta"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_NUMBER = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"://[^\s<>\"'|]*[^\s<>\"'|.,;:!?)\]]")
_IBAN = re.compile(r"[ :=#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:no|number|nr)\.?)?[ :=#]{1,3}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.I)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def is_ip(text: str) -> bool:
    """No part is above 255; leading zeros are fine."""
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) < 4 and int(part or 0) <= 255 for part in parts)


def is_card(text: str) -> bool:
    """14 to 19 digits whose Luhn sum ends in 0."""
    digits = _digits(text)[::-1]
    return 14 <= len(digits) <= 19 and (
        sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def is_iban(text: str) -> bool:
    """The check digits leave 1 modulo 97."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _automaton():
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for word, kind in [("@", "email"), ("+", "phone"), ("://", "url"), ("IBAN", "iban"), ("iban", "iban"),
                       *((form, "account") for cue in ACCOUNT_CUES for form in (cue, cue.capitalize()))]:
        anchors.add_word(word, (kind, len(word)))
    anchors.make_automaton()
    return anchors


def find_spans(text: str, anchors) -> list[tuple[str, int, int]]:
    """All spans of a text by start, then kind."""
    found = []
    # Where the last match of a kind ended, whether it was valid or not.
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in anchors.iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= done["ip"]:
                m = _IP.match(text, at)
                # Without a match here, the later digits of the number have none either.
                done["ip"] = (m or _NUMBER.match(text, at)).end()
                if m and is_ip(m[0]):
                    found.append(("ip", at, m.end()))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                if is_card(m[0]):
                    found.append(("card", at, m.end()))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                found.append(("email", start, m.end()))
        elif anchor == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 10 <= len(_digits(m[0])) <= 15:
                    found.append(("phone", at, m.end()))
        elif anchor == "url":
            start = at
            while start > done["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _URL.match(text, at)):
                done["url"] = m.end()
                found.append(("url", start, m.end()))
        else:
            m = (_IBAN if anchor == "iban" else _ACCOUNT).match(text, last + 1)
            if m and m.start(1) >= done[anchor] and (anchor == "account" or is_iban(m[1])):
                done[anchor] = m.end(1)
                found.append((anchor, m.start(1), m.end(1)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS)
def personal_spans(texts: pa.Array) -> pa.Array:
    """The spans of each text; none for a null."""
    anchors = _automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py() or "", anchors)]
                     for t in texts], kind)


def _redacted(text: str, spans: list) -> str:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


@F.arrow_udf(StringType())
def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with every span replaced by its kind in brackets; spans that
    overlap become one. A null stays null."""
    return pa.array([t if not s else _redacted(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())],
                    pa.string())


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` (kind, start, end) to ``doc_id`` and ``text``. Rows keep
    their number; nulls and empty texts have no spans; other columns are
    left out."""
    return docs.select("doc_id", "text", personal_spans("text").alias("spans"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts and digests of the spans of each document."""
    base = F.filter("spans", lambda s: s.kind.isin(KINDS[:4]))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
