"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their score.

E-mail and IP addresses, card numbers that pass the Luhn test and international phone numbers are always reported.
Account numbers (IBAN) must pass their mod-97 test. Local phone numbers and document numbers have no checksum and are
reported only where the words before them say what they are.

All patterns run in linear time, also over very long texts without a blank.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "iban", "local_phone", "document"]
BASE_KINDS = KINDS[:4]

#: Score of a span before its surroundings count, and the least score that is reported for kinds beyond the base.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.3, "document": 0.2}
LEAST_SCORE = 0.6
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.4

#: Words (English, German, French, Spanish) that make a kind likely when they stand shortly before a span.
CONTEXT = {
    "email": r"e-?mail|contact|kontakt|correo|courriel",
    "ip": r"ip|host|server|address|adresse|dirección",
    "card": r"card|visa|credit|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono|móvil",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "local_phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono|móvil",
    "document": r"passport|ssn|social security|licen[cs]e|ausweis|reisepass|passeport|pasaporte|dni",
}
CONTEXT_PATTERNS = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,38}")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,5}\)?[ ./-]{1,2}[0-9]{3,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9])")
DOCUMENT = re.compile(r"(?<![A-Za-z0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{7,9}[A-Z]?)(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str):
    """Addresses from left to right: each @ with a domain after it takes all fitting characters before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            if local := LOCAL_PART.match(text[free:at][::-1]):
                yield at - local.end(), domain.end()
                free = domain.end()
        free = max(free, at + 1)
        at = text.find("@", at + 1)


def addresses(text: str):
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield m.span()


def cards(text: str):
    for m in CARD.finditer(text):
        if 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            yield m.span()


def phones(text: str):
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            yield m.span()


def accounts(text: str):
    """The longest run of groups that passes the checksum; capitals after the number may look like part of it."""
    for m in IBAN.finditer(text):
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 14, -1) if m[0][i] == " ")]
        for end in ends:
            account = text[m.start() : end].replace(" ", "")
            if 15 <= len(account) <= 34 and not text[end : end + 1].isalnum() and mod_97(account):
                yield m.start(), end
                break


def spans(text: str | None) -> list[dict]:
    """All spans of a text by start, then kind; ends are exclusive, and both count code points."""
    found: list[tuple[int, int, int]] = []
    if text and "@" in text:
        found += [(start, 0, end) for start, end in emails(text)]
    if text and DIGIT.search(text):
        for kind, finder in enumerate((addresses, cards, phones, accounts), 1):
            found += [(start, kind, end) for start, end in finder(text)]
        taken = sorted((start, end) for start, _, end in found)
        for kind, pattern in ((5, LOCAL_PHONE), (6, DOCUMENT)):
            for m in pattern.finditer(text):
                if CONTEXT_PATTERNS[KINDS[kind]].search(text, max(0, m.start() - CONTEXT_CHARS), m.start()):
                    if not any(start < m.end() and m.start() < end for start, end in taken):
                        found.append((m.start(), kind, m.end()))
                        taken.append(m.span())
    scored = []
    for start, kind, end in sorted(found):
        near = CONTEXT_PATTERNS[KINDS[kind]].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, SCORES[KINDS[kind]] + CONTEXT_SCORE * bool(near))
        if kind < len(BASE_KINDS) or score >= LEAST_SCORE:
            scored.append({"kind": KINDS[kind], "start": start, "end": end, "score": score})
    return scored


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def personal_spans(text: Column) -> Column:
    """A column with the personal data of each text as (kind, start, end, score). Null and empty texts have none."""

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([spans(x.as_py()) for x in texts], SPAN_TYPE)

    return F.arrow_udf(search, "array<struct<kind:string,start:int,end:int,score:double>>")(text)


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a span that overlaps an earlier one goes with it."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    joined = F.aggregate(
        found,
        start,
        lambda had, x: F.when(x["start"] < had["at"], F.struct(had["text"].alias("text"), F.greatest(had["at"], x["end"]).alias("at"))).otherwise(
            F.struct(
                F.concat(had["text"], F.substring(text, had["at"] + 1, x["start"] - had["at"]), F.lit("["), x["kind"], F.lit("]")).alias("text"),
                x["end"].alias("at"),
            )
        ),
    )
    return F.concat(joined["text"], F.substring(text, joined["at"] + 1, F.char_length(text)))
