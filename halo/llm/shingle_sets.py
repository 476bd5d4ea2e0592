"""Word shingles of texts as sorted 64-bit hashes, computed with array operations."""

from __future__ import annotations

import hashlib

import numpy as np

COUNTER_BITS = 20  # word counters, 2 ** 20 for any input
MATRIX_WORDS = 32  # 64-bit words of a set's bitmap

_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Hash value of each byte, with A-Z as a-z, and which bytes part words."""
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return mix(lower.astype(_U) * _U(_ODD) + _U(1)), (codes == 32) | ((codes >= 9) & (codes <= 13))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2 ** 64."""
    if length not in _POWERS:
        tables = [np.full(length, base, dtype=_U) for base in (_ODD, _INVERSE)]
        for table in tables:
            table[0] = 1
        _POWERS[length] = tuple(np.multiply.accumulate(table) for table in tables)
    return _POWERS[length]


_VALUES, _PARTING = _byte_tables()


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the text with A-Z in lower case, in order."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    inside = np.concatenate(([False], ~_PARTING[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=_U)
    powers, inverses = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, dtype=_U), np.cumsum(_VALUES[data] * powers[:len(data)], dtype=_U)))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(_U))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, or of the whole text when it is shorter."""
    width = min(size, len(words))
    total = np.zeros(max(0, len(words) - width + 1) if width else 0, dtype=_U)
    for i in range(width):
        total = mix(total + words[i:len(words) - width + 1 + i] + _U(i + 1))
    return total


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """Which of ``64 * MATRIX_WORDS`` positions the tokens of a set fall on."""
    bits = np.zeros(64 * MATRIX_WORDS, dtype=np.uint8)
    bits[(tokens % _U(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def digest(tokens: np.ndarray) -> bytes:
    """128-bit digest of a sorted set."""
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
