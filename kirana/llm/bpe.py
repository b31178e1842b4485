"""Exact byte-level BPE by dynamic programming over prefixes, and its inverse.

A sequence of tokens is what BPE produces exactly if each token and each pair
of neighbours is.  So every prefix of a piece has one possible last token: the
only token that ends there and fits the last token of the prefix before it.
An automaton over the vocabulary lists the tokens that end at each position, a
test of neighbours picks the right one, and following the stored tokens back
from the end gives the ids.

Texts are cut where a single space stands between two other characters; such
a space always begins a new piece.  Frequent cuts are remembered per task, in
a table of bounded size.

Works with any tokenizer file of the ``tokenizers`` library that has a
byte-level BPE without normaliser.  Defined cases: null counts as empty; an
empty text has no ids; added tokens in a text become their single id.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kirana.llm.textmap import map_texts, shared

#: How byte-level BPE cuts a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Entries kept at least of each table, and twice as many at most.
REMEMBERED_PARTS = 600_000
REMEMBERED_PIECES = 50_000
REMEMBERED_PAIRS = 100_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Remembered(dict):
    """Results by key.  When full, those not asked for since the last time it was full are forgotten."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def safe_parts(text: str) -> list[str]:
    """The text in parts that can be encoded one by one, each but the first without its leading space."""
    parts = text.split(" ")
    # A part that is empty or has white space at an edge means the space beside it is no safe cut.
    if "" in parts or any(p[0].isspace() or p[-1].isspace() for p in parts):
        return SAFE_CUT.split(text)
    return parts


class PrefixBpe:
    """Encoder and decoder for the text of a tokenizer file."""

    def __init__(self, definition: str, remembered_parts: int = REMEMBERED_PARTS):
        model = json.loads(definition)
        letters = byte_letters()
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in model["model"]["vocab"].items()}
        ids = {b: i for i, b in self.token_bytes.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.merges = {tuple(bytes(letters[c] for c in t) for t in pair): rank for rank, pair in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in self.added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.fits = Remembered(lambda pair: self._fits((pair >> 32) - 1, pair & 0xFFFFFFFF), REMEMBERED_PAIRS)
        self.piece_ids = Remembered(self._encode_piece, REMEMBERED_PIECES)
        self.part_ids = Remembered(self._encode_part, remembered_parts)

    def _merge(self, data: bytes) -> list[bytes]:
        """Plain BPE of a few bytes: apply the earliest merge until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.merges.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: int, token: int) -> bool:
        """Whether BPE keeps the two tokens apart and whole (before is -1 at the start)."""
        whole = [self.token_bytes[t] for t in (before, token) if t >= 0]
        if tuple(whole) in self.merges:
            return False
        return self._merge(b"".join(whole)) == whole

    def _encode_piece(self, piece: str) -> list[int]:
        data, fits = piece.encode("utf-8", "replace").decode("latin-1"), self.fits
        # For every prefix its last token and where that begins; -1 stands for the empty prefix, -2 for none yet.
        last, begins = [-1] + [-2] * len(data), [0] * (len(data) + 1)
        for end, (length, token) in self.automaton.iter(data):
            if last[end + 1] == -2:
                before = last[end + 1 - length]
                if before != -2 and fits[before + 1 << 32 | token]:
                    last[end + 1], begins[end + 1] = token, end + 1 - length
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at = begins[at]
        ids.reverse()
        return ids

    def _encode_part(self, part: str) -> bytes:
        if part.isalpha() or part[:1] == " " and part[1:].isalpha():
            return array("I", self._encode_piece(part)).tobytes()
        ids: list[int] = []
        for text in self.split_added.split(part) if self.split_added else [part]:
            if text in self.added:
                ids.append(self.added[text])
            else:
                for piece in PIECES.findall(text):
                    ids += self.piece_ids[piece]
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype="<u4")
        parts = safe_parts(text)
        known = self.part_ids
        first = known[parts[0]]
        return np.frombuffer(first + b"".join([known[" " + p] for p in parts[1:]]), dtype="<u4")

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, keep: list[str], tokenizer: str, text_col: str = "text",
                 remembered_parts: int = REMEMBERED_PARTS) -> DataFrame:
    """``keep`` columns plus the ``ids`` of each text and ``decoded_sha256``, a digest of what they decode to.

    Fewer ``remembered_parts`` take less memory and more time; the ids are the same.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        bpe = shared((definition.value, remembered_parts), lambda: PrefixBpe(definition.value, remembered_parts))

        def work(texts: list) -> list:
            ids = [bpe.encode(text) for text in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            numbers = np.concatenate([np.zeros(0, dtype="<u4"), *ids]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers)),
                    [hashlib.sha256(bpe.decode(x.tolist()).encode()).hexdigest() for x in ids]]

        return work

    return map_texts(docs, keep, text_col, "ids array<int>, decoded_sha256 string", start)
