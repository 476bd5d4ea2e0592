"""Byte-level BPE encoding by a lazily determinised finite-state transducer.

Encoding by merges looks at a whole word again and again.  The same result can
be read off from left to right: a token sequence is the merge result of its
bytes exactly when every adjacent pair of tokens is the merge result of that
pair's bytes.  So after each byte one token ends the encoding of everything
read so far, and the transducer only has to remember the tokens that later
bytes could still replace.  A state is that undecided tail together with the
vocabulary-trie nodes of the tokens still growing; states and transitions are
built when the input first needs them and then reused.  A token is emitted as
soon as all undecided readings agree on it, at most one vocabulary token's
length behind the input.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import string
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Letters and digits newer than Unicode 16, as code point ranges: vocabularies split by that version's
# tables take them for symbols, while the regex library already knows them.
NEWER_CHARACTERS = (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC),
    (0x208F, 0x208F), (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4),
    (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF),
    (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DDB),
    (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA),
    (0x18D09, 0x18D20), (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128),
    (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6), (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96),
    (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2), (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED),
    (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD),
    (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
)
# Bounds of the caches in one worker; a full cache is dropped and refilled.
MAX_STATES = 200_000
MAX_WORDS = 200_000
MAX_PAIRS = 500_000
DECODE_CHUNK = 8192
CONFIG = -1  # key of a state's configuration, next to the bytes it has transitions for
LETTER_STARTS = frozenset(" " + string.ascii_letters)

ENCODED = "ids array<int>, n_tokens bigint"
DIGESTS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class Transducer:
    """Encodes words (byte strings) with the vocabulary ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.trie: list[dict[int, int]] = [{}]
        self.ends: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                nxt = self.trie[node].get(byte)
                if nxt is None:
                    nxt = len(self.trie)
                    self.trie.append({})
                    self.ends.append(-1)
                    self.trie[node][byte] = nxt
                node = nxt
            self.ends[node] = rank
        self.adjacent: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.states = {}
        self._forget()

    def _forget(self) -> None:
        for state in self.states.values():  # states refer to each other, which would keep them all alive
            state.clear()
        start = (0, -1)
        self.start: dict[int, tuple] = {CONFIG: start}
        self.states: dict[tuple[int, ...], dict[int, tuple]] = {start: self.start}

    def merged(self, data: bytes, stop: int = 1) -> list[int]:
        """Merge result of a short byte string, straight from the definition; at ``stop`` parts merging ends early."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > stop:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte or a token that no merge makes."""
        if token not in self.halves:
            parts = self.merged(self.token_bytes[token], stop=2)
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens (or of ``token`` alone) ends in just these tokens.

        The last merges of both sides are undone one by one, latest first.  Each
        shows two parts that met at the border until then: had their own merge
        come sooner, the border would be gone.
        """
        pair = before << 32 | token if before >= 0 else ~token
        known = self.adjacent.get(pair)
        if known is None:
            known = self.adjacent[pair] = (self._border_holds(before, token) if before >= 0 else
                                           len(self.token_bytes[token]) == 1 or self._halves(token) is not None)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        rank, data = self.ranks.get, self.token_bytes
        due = 1 << 60  # rank of the merge that takes a part away from the border
        while True:
            if rank(data[left] + data[right], 1 << 60) < due:
                return False
            left_halves, right_halves = self._halves(left), self._halves(right)
            if left_halves and (not right_halves or left > right):
                due, left = left, left_halves[1]
            elif right_halves:  # of equal merges the left one comes first, so this one must be later
                due, right = right + 1, right_halves[0]
            else:
                return True

    def _move(self, state: dict[int, tuple], byte: int) -> tuple[dict, int, int]:
        """Build the transition of ``state`` on ``byte``: next state, token, token length.

        A state is the table of its known transitions and its configuration, which lists,
        for every place where a token may have begun, the trie node of the bytes
        since then and the token before that place.
        """
        trie, ends, grown, ended = self.trie, self.ends, [], -1
        places = iter(state[CONFIG])
        for place, before in zip(places, places):
            node = trie[place].get(byte)
            if node is None:
                continue
            if ended < 0 and ends[node] >= 0 and self._may_follow(before, ends[node]):
                ended = ends[node]
            if trie[node]:
                grown += (node, before)
        target = (*grown, 0, ended)
        after = self.states.get(target)
        if after is None:
            after = self.states[target] = {CONFIG: target}
        move = state[byte] = (after, ended, len(self.token_bytes[ended]))
        return move

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word of the split text."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        if len(self.states) > MAX_STATES:
            self._forget()
        if len(self.adjacent) > MAX_PAIRS:
            self.adjacent.clear()
        state, steps = self.start, []
        for byte in word:
            step = state.get(byte) or self._move(state, byte)
            steps.append(step)
            state = step[0]
        out, at = [], len(steps) - 1
        while at >= 0:
            _, token, length = steps[at]
            out.append(token)
            at -= length
        out.reverse()
        return out


class Codec:
    """Text to token ids and back, with a bounded memo of words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.transducer = Transducer(ranks)
        self.words = regex.compile(pattern).findall
        newer = "".join(f"{chr(first)}-{chr(last)}" for first, last in NEWER_CHARACTERS)
        self.newer = regex.compile(f"[{newer}]").search
        for kind in "LN":
            pattern = pattern.replace(f"\\p{{{kind}}}", f"[\\p{{{kind}}}--[{newer}]]")
        self.words_with_newer = regex.compile(pattern, regex.V1).findall
        self.irregular = regex.compile(r"^ |\s | \s| $").search
        self.pieces: dict[str, tuple[list[int], str]] = {}
        self.older: dict[str, tuple[list[int], str]] = {}

    def _encoded(self, text: str) -> list[tuple[list[int], str]]:
        """Ids, and their comma-joined decimal forms, of consecutive pieces of ``text``.

        The split pattern always starts a new word at a lone space between two
        other characters, so such a text is looked up space by space; texts
        with longer runs of white space are split by the pattern at once.
        """
        if not text:
            return []
        if self.irregular(text):
            pieces = self._split(text)
        else:
            first, *rest = text.split(" ")
            pieces = [first, *map(" ".__add__, rest)]
        get = self.pieces.get
        return [get(piece) or self._remember(piece) for piece in pieces]

    def _split(self, text: str) -> list[str]:
        return self.words(text) if text.isascii() or not self.newer(text) else self.words_with_newer(text)

    def _remember(self, piece: str) -> tuple[list[int], str]:
        """Encode a piece, or fetch it from the older half of the memo."""
        if len(self.pieces) >= MAX_WORDS:
            self.older, self.pieces = self.pieces, {}
        known = self.older.get(piece)
        if known is None:
            encode = self.transducer.encode_word
            if piece.isascii() and piece[1:].isalpha() and piece[0] in LETTER_STARTS:  # one word by any split
                ids = encode(piece.encode())
            else:
                ids = []
                for word in self._split(piece):
                    seen = self.pieces.get(word) or self.older.get(word)
                    ids += seen[0] if seen else encode(word.encode("utf-8", "replace"))
            known = (ids, ",".join(map(str, ids)))
        self.pieces[piece] = known
        return known

    def encode(self, text: str) -> list[int]:
        return [i for ids, _ in self._encoded(text) for i in ids]

    def encode_with_digest(self, text: str) -> tuple[list[int], str]:
        """Ids, and the SHA-256 of their decimal forms joined by commas."""
        ids: list[int] = []
        written: list[str] = []
        for some, text_form in self._encoded(text):
            ids += some
            written.append(text_form)
        return ids, hashlib.sha256(",".join(written).encode()).hexdigest()

    def decode_stream(self, chunks: Iterable[list[int]]) -> Iterator[str]:
        """Text of token chunks as they arrive.

        Tokens may end inside a character: the incremental decoder keeps the
        open bytes as its state and finishes the character with later tokens.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.transducer.token_bytes.__getitem__
        for chunk in chunks:
            yield decoder.decode(b"".join(map(token, chunk)))
        yield decoder.decode(b"", final=True)

    def decoded_digest(self, ids: list[int]) -> str:
        """SHA-256 of the UTF-8 bytes of the decoded ids."""
        digest = hashlib.sha256()
        for text in self.decode_stream(ids[i:i + DECODE_CHUNK] for i in range(0, len(ids), DECODE_CHUNK)):
            digest.update(text.encode())
        return digest.hexdigest()


def _per_text(df: DataFrame, ranks: bytes, schema: str, row: Callable[[Codec, str], tuple]) -> Callable[[Column], Column]:
    """A column function running ``row`` on every text.

    ``ranks`` is a vocabulary file's content (bounded by the vocabulary), sent
    to the executors once.  A worker keeps the broadcast value between tasks,
    and with it the codec and the states it has built.
    """
    shared = df.sparkSession.sparkContext.broadcast({"ranks": ranks})
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept = shared.value
        if "codec" not in kept:
            kept["codec"] = Codec(parse_ranks(kept["ranks"]))
        for batch in texts:
            gc.disable()  # the caches hold very many objects and no garbage, and would be searched for it again and again
            try:
                rows = [row(kept["codec"], text or "") for text in batch]
            finally:
                gc.enable()
            yield pd.DataFrame(rows, columns=names)

    return run


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", into: str = "encoded") -> DataFrame:
    """Add the struct ``into`` with ``ids`` and ``n_tokens`` of every text.

    A null or empty text has no tokens.  Other columns stay as they are; an
    existing column called ``into`` is replaced.
    """
    def row(codec: Codec, value: str) -> tuple:
        ids = codec.encode(value)
        return ids, len(ids)

    return df.withColumn(into, _per_text(df, ranks, ENCODED, row)(F.col(text)))


def round_trip_digests(df: DataFrame, ranks: bytes, text: str = "text", into: str = "digests") -> DataFrame:
    """Add the struct ``into``: token count and digests of the ids and of their decoding.

    Each text is encoded and its ids are decoded again, so ``decoded_sha256``
    equals the digest of the text's own bytes exactly when nothing was lost.
    """
    def row(codec: Codec, value: str) -> tuple:
        ids, digest = codec.encode_with_digest(value)
        return len(ids), digest, codec.decoded_digest(ids)

    return df.withColumn(into, _per_text(df, ranks, DIGESTS, row)(F.col(text)))
