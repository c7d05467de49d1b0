"""Personal data found by anchors and local parsers.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, URL schemes and words that announce an identifier. A small parser at
each anchor expands it to the boundaries of an address or number and checks it.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

#: Words that announce an account number or a secret.
CUES = ("account", "iban", "passport", "password", "secret", "ssn", "token", "api_key")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/?#]+")
IDENTIFIER = re.compile(r"(?: (?:no|number))?[ :=#\"']{1,5}([A-Za-z0-9_-]{6,})")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    anchors.add_word("@", ("at", 1))
    anchors.add_word("+", ("plus", 1))
    anchors.add_word("://", ("scheme", 3))
    for cue in CUES:
        for word in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(word, ("cue", len(cue)))
    anchors.make_automaton()
    return anchors


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """(start, kind number, end) of all personal data, sorted. Spans of one kind never overlap."""
    found: list[Span] = []
    email_from = ip_from = card_from = 0
    for last, (anchor, size) in anchors.iter(text):
        if anchor == "digit":
            if last >= card_from and (m := CARD.match(text, last)):
                card_from = m.end()
                digits = "".join(DIGITS.findall(m.group()))
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((last, 2, card_from))
            if last >= ip_from:
                m = IP.match(text, last)
                # Starts inside the same digits cannot succeed either.
                ip_from = (m or DIGITS.match(text, last)).end()
                # Python refuses to convert very long numbers, so leading zeros go first.
                parts = [x.lstrip("0") for x in m.group().split(".")] if m else ["256"]
                if all(len(x) <= 3 and int(x or 0) <= 255 for x in parts):
                    found.append((last, 1, ip_from))
        elif anchor == "at":
            start = email_from + len(text[email_from:last].rstrip(LOCAL_PART))
            m = DOMAIN.match(text, last + 1) if start < last else None
            email_from = m.end() if m else last + 1
            if m:
                found.append((start, 0, email_from))
        elif anchor == "plus":
            if m := PHONE.match(text, last):
                number = m.group().rstrip(" ().-")
                if len(number) > 3 and 9 <= sum(map(len, DIGITS.findall(number))) <= 15:
                    found.append((last, 3, last + len(number)))
        elif anchor == "scheme":
            if m := LOGIN.match(text, last + 1):
                found.append((last + 1, 4, m.end()))
        elif (m := IDENTIFIER.match(text, last + 1)) and DIGITS.search(m.group(1)):
            found.append((m.start(1), 5, m.end(1)))
    return sorted(found)


def personal_data(text: Column) -> Column:
    """An array of structs ``kind``, ``start``, ``end`` (code points, end exclusive), sorted by start.

    A null text counts as empty and gives an empty array.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pa.Array) -> pa.Array:
        anchors = build_anchors()
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t.as_py() or "", anchors)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)
