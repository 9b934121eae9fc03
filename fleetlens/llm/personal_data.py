"""Personal data in texts: anchors found by an Aho-Corasick automaton, grown by small parsers.

One pass of the automaton finds at-signs, plus signs, digits, URL schemes and
words that announce an account. Each anchor starts the parser of its kind,
which finds where the item begins and ends and whether it is valid. Parsers
never go back over text they have read, so time grows with the text alone.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from fleetlens.llm.common import text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
#: ``login``: user name and password in a URL; ``account``: a bank account after a word that announces it.
KINDS = (*BASE_KINDS, "login", "account")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
USERINFO = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++@[A-Za-z0-9.-]++")
ACCOUNT = re.compile(r"(?:[ .:#-]|no|number){0,4}?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9]{8,17})(?![A-Za-z0-9])")
CUES = ("iban", "account", "acct")


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, each with its parser's name and its length."""
    found = ahocorasick.Automaton()
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(sign, (kind, len(sign)))
    for digit in "0123456789":
        found.add_word(digit, ("number", 1))
    for cue in CUES:
        for spelling in (cue, cue.upper(), cue.title()):
            found.add_word(spelling, ("account", len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban(text: str) -> bool:
    """Whether an international account number has the right check digits."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _count_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


# Each parser gets the text, the anchor's start and end, and where the last item of its kind ended.
# It returns the item's start and end, and whether to report it; text before the end is not read again.


def _email(text, at, end, floor):
    start = at
    while start > floor and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, end) if start < at else None
    return (start, domain.end(), True) if domain else (at, floor, False)


def _address(text, at, end, floor):
    found = ADDRESS.match(text, at)
    if not found:
        return at, DIGITS.match(text, at).end(), False
    parts = [p.lstrip("0") for p in found.group().split(".")]
    return at, found.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _card(text, at, end, floor):
    found = CARD.match(text, at)
    if not found:
        return at, end, False
    size = _count_digits(found.group())
    return at, found.end(), 16 <= size <= 19 and luhn(re.sub("[ -]", "", found.group()))


def _phone(text, at, end, floor):
    found = PHONE.match(text, at)
    return (at, found.end(), 8 <= _count_digits(found.group()) <= 15) if found else (at, floor, False)


def _login(text, at, end, floor):
    found = USERINFO.match(text, end)
    start = at
    while found and start > floor and text[start - 1] in SCHEME:
        start -= 1
    return (start, found.end(), start < at) if found else (at, floor, False)


def _account(text, at, end, floor):
    found = ACCOUNT.match(text, end) if not text[at - 1 : at].isalnum() else None
    if not found:
        return at, floor, False
    number = found.group(1)
    return *found.span(1), number.isdigit() or iban(number)


PARSERS = {
    "email": (("email", _email),),
    "phone": (("phone", _phone),),
    "number": (("ip", _address), ("card", _card)),
    "login": (("login", _login),),
    "account": (("account", _account),),
}


def find(text: str, automaton: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """Start and end (code points, end exclusive) of every item, by kind and in order."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    read = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in automaton.iter(text):
        at = last + 1 - length
        for kind, parse in PARSERS[anchor]:
            if at >= read[kind]:
                start, end, valid = parse(text, at, last + 1, read[kind])
                read[kind] = end
                if valid:
                    spans[kind].append((start, end))
    return spans


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    """Spans as ``kind:start:end``, comma-joined, in the order of ``kinds`` and then of the text."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans``.

    ``base_sha256`` is the digest of the spans of these four kinds, ``spans``
    lists those of every kind. A null or empty text has none. Repeated rows
    give repeated rows.
    """

    def searched(batches):
        automaton = anchors()
        for rows in batches:
            found = [find(text_or_empty(t), automaton) for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                **{f"n_{kind}": [len(f[kind]) for f in found] for kind in BASE_KINDS},
                "base_sha256": [hashlib.sha256(listed(f, BASE_KINDS).encode()).hexdigest() for f in found],
                "spans": [listed(f, KINDS) for f in found],
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    schema = f"doc_id {id_type}, {counts}, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInPandas(searched, schema)
