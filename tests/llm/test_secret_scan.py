"""Private keys in the forms that files and texts hold them in."""

from __future__ import annotations

import base64
import json
import textwrap

import pytest

from halo.llm.secret_scan import find_secrets, mask


def integer(n: int) -> bytes:
    return bytes([2, 16]) + n.to_bytes(16, "big")


# Made up for the tests: the layout of an RSA key around numbers that are no key.
NUMBERS = bytes([2, 1, 0]) + b"".join(integer(7 ** i) for i in range(30, 38))
BODY = base64.b64encode(bytes([0x30, 0x81, len(NUMBERS)]) + NUMBERS).decode()
LINES = "\n".join(textwrap.wrap(BODY, 64))
PLAIN = f"-----BEGIN RSA PRIVATE KEY-----\n{LINES}\n-----END RSA PRIVATE KEY-----"
PROTECTED = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABB\n\n"
             f"{LINES[4:]}\n-----END RSA PRIVATE KEY-----")
FORMS = {
    "plain": PLAIN,
    "password-protected": PROTECTED,
    "written-out line breaks": PLAIN.replace("\n", "\\n"),
    "written-out carriage returns": PLAIN.replace("\n", "\\r\\n"),
    "json inside json": json.dumps(PLAIN.replace("\n", "\\n"))[1:-1],
    "other json escapes": PLAIN.replace("\n", "\\n").replace("/", "\\/").replace("=", "\\u003d"),
    "protected, written-out line breaks": PROTECTED.replace("\n", "\\n"),
}


@pytest.mark.parametrize("form", FORMS)
def test_private_key_is_found_and_masked(form):
    key = FORMS[form]
    text = f'Before: "{key}" and after.'
    assert ("private_key", 9, 9 + len(key), 1.0) in find_secrets(text)
    assert mask(text) == 'Before: "[SECRET]" and after.'


def test_key_without_its_lines_after_a_written_out_break():
    assert mask(f'"key\\n{BODY}"') == '"key\\n[SECRET]"'


def test_each_of_two_keys_is_masked_alone():
    unended = "-----BEGIN RSA PRIVATE KEY-----\nnot - a key\n"
    assert mask(f"{unended}{PLAIN} between {PROTECTED}") == f"{unended}[SECRET] between [SECRET]"


def test_block_that_holds_no_key_stays():
    text = "-----BEGIN PRIVATE KEY-----\nyour-key-here\n-----END PRIVATE KEY-----"
    assert mask(text) == text
