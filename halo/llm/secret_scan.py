"""Secrets in texts, confirmed by their structure.

Patterns report assigned passwords and tokens, cloud access ids and long hex
strings.  Other encoded strings are reported only after decoding: a signed web
token must have a JSON header naming its algorithm, and a private key's base64
or hex must decode to nested, exactly fitting lengths in a private key's layout.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halo.llm.spans import Span, span_column

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "signed_token", "private_key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# The body ends at its END line and holds no other BEGIN line; header lines have hyphens.
PEM = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----([^-]*(?:-(?!----BEGIN )[^-]*)*?)-----END \1PRIVATE KEY-----")
ESCAPE = re.compile(r"\\+(?:u([0-9A-Fa-f]{4})|(.))", re.DOTALL)
# DER sequences start with 0x30, so their base64 starts with M and their hex with 30.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-Za-z0-9+/]{39,}|b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]{20,})={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
OPENSSH_MAGIC = b"openssh-key-v1\0"

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
# Element tags that private keys start with: RSA, PKCS #8 and elliptic curve.
KEY_LAYOUTS = ((INTEGER,) * 9, (INTEGER, SEQUENCE, OCTETS), (INTEGER, OCTETS))


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element of ``data``; None unless lengths fit exactly."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + length > len(data):
            return None
        out.append((tag, data[at:at + length]))
        at += length
    return out


def is_private_key(data: bytes) -> bool:
    """True for the binary form of a private key."""
    if data.startswith(OPENSSH_MAGIC):
        at = len(OPENSSH_MAGIC)
        for _ in range(3):  # cipher, key derivation and its options, each with its length in front
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    outer = der_elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = der_elements(outer[0][1])
    if not inner or inner[0][0] != INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = tuple(tag for tag, _ in inner)
    return any(tags[:len(layout)] == layout for layout in KEY_LAYOUTS)


def _from_base64(text: str) -> bytes:
    """Decoded bytes, or none if ``text`` is not base64."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _pem_data(body: str) -> bytes:
    """Decoded bytes of a PEM body, which may stand in a string literal with written-out line breaks."""
    plain = ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else {"n": "\n", "r": "\n", "t": " "}.get(m[2], m[2]), body)
    return _from_base64("".join("".join(line.split()) for line in plain.splitlines() if ":" not in line))


def is_signed_token_header(text: str) -> bool:
    try:
        header = json.loads(_from_base64(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _structured(text: str) -> Iterator[tuple[str, int, int]]:
    """Encoded candidates that their decoded structure confirms."""
    if "eyJ" in text:
        for found in SIGNED_TOKEN.finditer(text):
            if is_signed_token_header(found[1]):
                yield "signed_token", *found.span()
    blocks = []
    if "PRIVATE KEY-----" in text:
        for found in PEM.finditer(text):
            if is_private_key(_pem_data(found[2])) or "ENCRYPTED" in found[1] + found[2]:
                yield "private_key", *found.span()
                blocks.append(found.span())
    for pattern, decode in ((BASE64_KEY, _from_base64), (HEX_KEY, bytes.fromhex)):
        for found in pattern.finditer(text):
            inside = any(start <= found.start() < end for start, end in blocks)
            if not inside and is_private_key(decode(found.group())):
                yield "private_key", *found.span()


def find_secrets(text: str) -> list[Span]:
    """Confirmed spans of one text, by start and then by kind."""
    found: list[tuple[str, int, int]] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m.group()) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += _structured(text)
    return [(kind, start, end, 1.0) for kind, start, end in
            sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))]


def scan_secrets(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add ``into``: the secrets of every whole text.

    Null and empty texts have no spans.  Other columns stay as they are; an
    existing column called ``into`` is replaced.
    """
    return df.withColumn(into, span_column(find_secrets, F.col(text)))


def mask(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with every secret replaced by ``mark``; overlapping spans become one."""
    out, at = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= at:
            out += (text[at:start], mark)
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the secrets inside the texts; null texts stay null, and no row is lost."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else mask(t) for t in texts], dtype=object)

    return df.withColumn(text, masked(F.col(text)))
