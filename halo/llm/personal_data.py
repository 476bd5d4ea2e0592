"""Personal data in texts: patterns propose, checksums confirm, context scores.

Regular expressions propose spans.  Checksum and range validators (Luhn for
cards, mod 97 for IBANs, octets for addresses) drop the wrong ones.  Words near
a span then raise its score; kinds without a checksum are reported only when
such a word is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halo.llm.spans import Span, span_column

# Kinds in report order; the first four need no context.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "national_id")

MIN_SCORE = 0.6
CONTEXT_CHARS = 40
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.4}
CONTEXT_BONUS = 0.2
CONTEXT = {
    "email": re.compile(r"mail|contact", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|master|credit|payment", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto", re.I),
    "national_id": re.compile(r"\bssn\b|social security|national id", re.I),
}

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Length of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}


def luhn_valid(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97_valid(iban: str) -> bool:
    """The check digit rule of IBANs: letters count from A = 10."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each ``@`` so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        if domain:
            while start > free and text[start - 1] in LOCAL_CHARS:
                start -= 1
        if start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """IPv4 addresses: runs of dotted numbers, read in fours."""
    for run in DOTTED.finditer(text):
        parts, at = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield at, end
            at = end + 1


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", found.group())
        if 13 <= len(digits) <= 19 and luhn_valid(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", found.group())) <= 15:
            yield found.span()


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """IBANs written as one word or in groups parted by single spaces."""
    for found in IBAN_START.finditer(text):
        length, chars, end = IBAN_LENGTHS.get(found.group()[:2], 0), "", found.start()
        while len(chars) < length and end < len(text):
            c = text[end]
            if "0" <= c <= "9" or "A" <= c <= "Z":
                chars += c
            elif c != " " or text[end - 1] == " ":
                break
            end += 1
        if length and len(chars) == length and not text[end:end + 1].isalnum() and mod97_valid(chars):
            yield found.start(), end


def national_ids(text: str) -> Iterator[tuple[int, int]]:
    for found in NATIONAL_ID.finditer(text):
        yield found.span()


FINDERS = {"email": emails, "ip": addresses, "card": cards, "phone": phones, "iban": ibans,
           "national_id": national_ids}


def find_personal_data(text: str) -> list[Span]:
    """Confirmed spans of one text, by kind and then by start."""
    out: list[Span] = []
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = BASE_SCORE[kind] + (CONTEXT_BONUS if CONTEXT[kind].search(near) else 0.0)
            if score >= MIN_SCORE:
                out.append((kind, start, end, round(score, 3)))
    return out


def scan_personal_data(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add ``into``: the personal data of every whole text, with scores.

    Null and empty texts have no spans.  Other columns stay as they are; an
    existing column called ``into`` is replaced.
    """
    return df.withColumn(into, span_column(find_personal_data, F.col(text)))

