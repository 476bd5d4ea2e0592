"""Responses stored as they were sent."""

from __future__ import annotations

import gzip
import json
import zlib

import pytest

from halo.llm.warc_derivatives import describe_response

PAGE = '<title>T</title><p>One word</p><a href="/next">more</a>'.encode()


def chunked(data: bytes) -> bytes:
    return b"".join(b"%x;x=1\r\n%b\r\n" % (len(data[i:i + 20]), data[i:i + 20]) for i in range(0, len(data), 20)) + b"0\r\n\r\n"


@pytest.mark.parametrize("headers, body", [
    ("Transfer-Encoding: chunked", chunked(PAGE)),
    ("Content-Encoding: gzip", gzip.compress(PAGE)),
    ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", zlib.compress(PAGE, wbits=-15)),
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(PAGE))),
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", PAGE),
    ("Content-Encoding: deflate", PAGE),
])
def test_codings_are_undone(headers, body):
    metadata, text = describe_response({}, f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body)
    assert text == "T\nOne word\nmore"
    assert json.loads(metadata)["links"] == ["/next"]
