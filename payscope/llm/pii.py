"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

E-mail and IP addresses, payment cards and international phone numbers are
reported whenever their pattern and their check hold.  Bank accounts (IBAN) and
national phone or identity numbers look like ordinary digits more often, so
they also need a score: a valid checksum and telling words shortly before a
span raise it, and spans below ``MIN_SCORE`` are not reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import pieces, texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "identity")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[+0-9(][+0-9 ().-]{6,}")  # cards, IP, phone and identity numbers lie within such a stretch
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")  # with capitals and numbers that follow it
_LOCAL_PHONE = re.compile(r"(?<![+0-9])(?<![0-9][.-])(?<![0-9]\)[.-])"  # not the rest of a longer number
                          r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Characters of a bank account number by country, as registered.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}

#: Words that make a kind more likely when they stand shortly before a span.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
    "local_phone": re.compile(r"phone|tel\b|tel[.:]|call|mobile|fax", re.I),
    "identity": re.compile(r"ssn|social security|identity|passport", re.I),
}
#: Score of a confirmed span without context; context adds CONTEXT_BONUS.
SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.8, "local_phone": 0.4, "identity": 0.3}
CONTEXT_BONUS = 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check of international bank account numbers; letters count from 10."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that end at a word's end, at their country's length or, if that is unknown, the longest valid."""
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() < done:
            continue
        part, after = m[1], text[m.end(1):m.end(1) + 1]
        ends = [i for i, c in enumerate(part) if c == " "] + [len(part)] * (not (after.isalnum() or after == "_"))
        for end in reversed(ends):
            account = part[:end].replace(" ", "")
            if len(account) == IBAN_LENGTHS.get(part[:2], max(15, len(account))) and mod_97(account):
                done = m.start() + end
                yield m.start(), done
                break


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, before context."""
    for start, end in _emails(text):
        yield "email", start, end
    for numbers in _NUMBERS.finditer(text):
        part, at = numbers[0], numbers.start()
        for m in _IP.finditer(part):
            parts = [n.lstrip("0") or "0" for n in m[0].split(".")]  # a part may begin with very many zeros
            if all(len(n) <= 3 and int(n) <= 255 for n in parts):
                yield "ip", at + m.start(), at + m.end()
        for m in _CARD.finditer(part):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", at + m.start(), at + m.end()
        for m in _PHONE.finditer(part):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", at + m.start(), at + m.end()
        for kind, pattern in (("local_phone", _LOCAL_PHONE), ("identity", _IDENTITY)):
            for m in pattern.finditer(part):
                yield kind, at + m.start(), at + m.end()
    for start, end in _ibans(text):
        yield "iban", start, end


def find_spans(text: str) -> list[Span]:
    """All spans of ``text``, by kind as in ``KINDS``, then by place, in code points."""
    found = []
    starts: list[int] = []  # of the base spans in order of place, and how far they reach up to there
    reach: list[int] = []
    proposed = sorted(_proposals(text), key=lambda s: (KINDS.index(s[0]), s[1]))
    for start, end in sorted(p[1:] for p in proposed if p[0] in BASE_KINDS):
        starts.append(start)
        reach.append(max(end, reach[-1] if reach else 0))
    for kind, start, end in proposed:
        near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = round(min(1.0, SCORE[kind] + CONTEXT_BONUS * bool(near)), 2)
        if kind not in BASE_KINDS:
            before = bisect_left(starts, end)
            if score < MIN_SCORE or before and reach[before - 1] > start:
                continue
        found.append(Span(kind, start, end, score))
    return found


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row.

    Null texts count as empty and have no spans; repeated rows and null ids
    are searched like any other.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            spans = [[s._asdict() for s in find_spans(text)] for text in texts(part.column(1))]
            yield pa.record_batch([part.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
