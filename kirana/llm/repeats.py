"""Remove word passages that already occurred earlier in the corpus.

A window is 20 consecutive words of one document.  A word goes if a window that
covers it has the same words as a window that starts earlier: in a document
with a smaller id, or earlier in the same document.

Comparing all windows of a corpus would shuffle every word, so repeats are
revealed by recompression first.  In each round, runs of one symbol and then
pairs of neighbouring symbols get a name that depends only on what they
contain, so the corpus needs no common dictionary and equal passages get equal
symbols inside.  For every symbol the range of words is kept that decides it:
wherever these words stand, the symbol is the same.

1. Each document reports, for every window, one symbol decided within it: the
   one with the least name.  Equal windows report the same.  Spark keeps the
   symbols that different documents share.
2. Only windows around shared symbols (and the rare ones without a decided
   symbol, as in long runs of one word) are compared, by their whole word
   sequence: the smallest document id of each is found, and all later documents
   learn which of their windows are repeats.  Of documents with one and the same
   word sequence only the first takes part; all windows of the others are repeats.
3. Each document drops the covered words.

What the steps report is written once to the shared checkpoint folder.  Counts
are combined before they are shuffled and nothing is dealt out by a fixed key,
so a passage that very many documents share does not end up in one task.  Texts
travel compressed.

Defined cases: null and empty texts have no words; documents that share an id
are never earlier than each other; a null id is neither earlier nor later than
any, so such a document only loses its own repeats.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.textmap import map_texts
from kirana.session import scratch_path

WINDOW = 20
ROUNDS = 2
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: Bytes of text whose words are named at once, so very long texts need little more memory.
STRETCH = 1 << 18


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (multiply and fold, twice)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class Powers:
    """Powers of a 64-bit number from the zeroth on, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def first(self, count: int) -> np.ndarray:
        if count > len(self.values):
            steps = np.full(2 * count, self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps)
        return self.values[:count]


#: A 64-bit number for each byte.
LETTERS = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FORTH, BACK = Powers(_BASE), Powers(_INVERSE)


def word_names(data: bytes) -> np.ndarray:
    """A 64-bit name for each word of a text, taken a stretch of whole words at a time."""
    found, at = [np.zeros(0, dtype=np.uint64)], 0
    while at < len(data):
        cut = SPACE.search(data, at + STRETCH)
        end = cut.start() if cut else len(data)
        letters = np.frombuffer(data, dtype=np.uint8, count=end - at, offset=at)
        edges = np.flatnonzero(np.diff(IS_SPACE[letters], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(LETTERS[letters] * FORTH.first(len(letters)))))
        found.append(_mix((sums[ends] - sums[starts]) * BACK.first(len(letters) + 1)[starts]))
        at = end
    return np.concatenate(found)


def _widen(low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Deciding ranges that take in both neighbours; none is complete at the edge of a document."""
    return np.concatenate(([-1], low[:-1])), np.concatenate((high[1:], [size + 1]))


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols of a document and the word ranges that decide them."""
    size = len(names)
    low, high = np.arange(size), np.arange(1, size + 1)
    for _ in range(rounds):
        starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        ends = np.concatenate((starts[1:], [len(names)])) - 1
        before, after = _widen(low, high, size)
        names = _mix(names[starts] + (ends - starts).astype(np.uint64) * np.uint64(_BASE))
        low, high = before[starts], after[ends]
        right = (names & np.uint64(1)) == 1
        first = np.concatenate((~right[:-1] & right[1:], [False]))
        second = np.concatenate(([False], first[:-1]))
        before, after = _widen(low, high, size)
        following = np.concatenate((names[1:], names[:1]))
        names = np.where(first, _mix(names * np.uint64(3) + _mix(following)), names)[~second]
        low, high = (np.where(first, low, before)[~second],
                     np.where(first, np.concatenate((high[1:], high[-1:])), after)[~second])
    return names, low, high


class Passages:
    """Word names, window hashes and reported symbols of one text."""

    def __init__(self, text: str | bytes | None, window: int = WINDOW):
        self.data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace")
        self.names = word_names(self.data)
        self.window, self.size = window, len(self.names)
        self.count = max(0, self.size - window + 1)
        if self.count:
            self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(self.names * FORTH.first(self.size))))
            self.shift = BACK.first(self.size + 1)
            self.hashes = _mix((self.sums[window:] - self.sums[:self.count]) * self.shift[:self.count]).view(np.int64)
        else:
            self.hashes = np.zeros(0, dtype=np.int64)

    def whole(self) -> int:
        """A name for the whole word sequence."""
        return int(self._hash(np.array([0]), np.array([self.size]))[0])

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.shift[start]).view(np.int64)

    def symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Per window, the least symbol decided within it, and whether there is one."""
        _, low, high = recompress(self.names)
        inside = (low >= 0) & (high <= self.size)
        low, high = low[inside], high[inside]
        at = np.arange(self.count)
        first, last = np.searchsorted(low, at), np.searchsorted(high, at + self.window, side="right")
        some = last > first
        if not some.any():
            return np.zeros(self.count, dtype=np.int64), some
        # Minimum over a range of neighbours from two overlapping ranges of a power of two.
        tables = [self._hash(low, high)]
        width = last - first
        while 2 << (len(tables) - 1) <= width.max():
            half, table = 1 << (len(tables) - 1), tables[-1]
            tables.append(np.minimum(table, np.concatenate((table[half:], table[-1:].repeat(min(half, len(table)))))[:len(table)]))
        level = np.frexp(np.maximum(width, 1))[1] - 1
        tables = np.stack(tables)
        first = np.minimum(first, tables.shape[1] - 1)
        return np.where(some, np.minimum(tables[level, first], tables[level, last - (1 << level)]), 0), some

    def without(self, repeats: np.ndarray | None) -> list[bytes]:
        """The words that stay when later copies of a window and those in ``repeats`` go."""
        words = self.data.split()
        if not self.count:
            return words
        order = np.argsort(self.hashes, kind="stable")
        gone = np.zeros(self.count, dtype=bool)
        gone[order[1:]] = self.hashes[order[1:]] == self.hashes[order[:-1]]
        if repeats is not None:
            gone |= np.isin(self.hashes, repeats)
        if not gone.any():
            return words
        cover = np.zeros(self.size + 1, dtype=np.int64)
        cover[:self.count] += gone
        cover[self.window:self.window + self.count] -= gone
        return [w for w, c in zip(words, np.cumsum(cover[:-1]).tolist()) if not c]

    def is_copy(self, copied: np.ndarray | None) -> bool:
        """Whether the name of the whole word sequence is among the given ones."""
        return bool(self.count and copied is not None and len(copied) and self.whole() in copied)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by one space)."""
    return _without_repeats(docs, id_col, text_col, "kept_text string", lambda words: words.decode("utf-8", "replace"))


def repeat_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``remove_repeats`` with the SHA-256 of the kept text in its place."""
    return _without_repeats(docs, id_col, text_col, "kept_sha256 string", lambda words: hashlib.sha256(words).hexdigest())


def _describe(batch: list) -> list:
    """Per text: its name, whether it repeats itself, its symbols, and its windows without a symbol."""
    rows = []
    for text in batch:
        doc = Passages(text)
        if doc.count:
            least, some = doc.symbols()
            ordered = np.sort(doc.hashes)
            own = bool((ordered[1:] == ordered[:-1]).any())
            # Neighbouring windows mostly report the same symbol.
            new = some & np.concatenate(([True], (least[1:] != least[:-1]) | ~some[:-1]))
            rows.append((doc.whole(), own, np.unique(least[new]), np.unique(doc.hashes[~some])))
        else:
            rows.append((None, False, doc.hashes, doc.hashes))
    return list(zip(*rows)) or [[]] * 4


def _compared_windows(batch: list, shared: list, copied: list) -> list:
    """Per compressed text: its windows around shared symbols, none if it is a later copy."""
    out, unpack = [], zstandard.ZstdDecompressor().decompress
    for packed, symbols, copies in zip(batch, shared, copied):
        doc = Passages(unpack(packed))
        if not doc.count or doc.is_copy(copies):
            out.append(np.zeros(0, dtype=np.int64))
            continue
        least, some = doc.symbols()
        out.append(np.unique(doc.hashes[some & np.isin(least, symbols)]))
    return [out]


def _pack(batch: list) -> list:
    pack = zstandard.ZstdCompressor().compress
    return [[pack((text or "").encode("utf-8", "replace")) for text in batch]]


def _without_repeats(docs: DataFrame, id_col: str, text_col: str, kept_column: str, finish) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = map_texts(texts, ["id"], "text", "packed binary", lambda: _pack)

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def in_several(rows: DataFrame, key: str) -> DataFrame:
        """Keys that documents with different ids hold, and the smallest of these ids."""
        return rows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
            "first < last").select(key, "first")

    def finish_batch(batch: list, repeats: list, copied: list, unchanged: list) -> list:
        totals, removed, kept = [], [], []
        unpack = zstandard.ZstdDecompressor().decompress
        for text, known, copies, whole in zip(map(unpack, batch), repeats, copied, unchanged):
            if whole:
                words = text.split()
                totals.append(len(words))
            else:
                doc = Passages(text)
                words = [] if doc.is_copy(copies) else doc.without(known)
                totals.append(doc.size)
            removed.append(totals[-1] - len(words))
            kept.append(finish(b" ".join(words)))
        return [totals, removed, kept]

    facts = written(map_texts(texts.where("id is not null"), ["id"], "text",
                              "whole long, own boolean, symbols array<long>, windows array<long>", lambda: _describe),
                    "passage-symbols")
    wholes = facts.where("whole is not null").select("id", "whole")
    copies = written(wholes.join(in_several(wholes, "whole"), "whole").where("id > first").select("id", "whole"),
                     "copied-texts")

    symbols = facts.select("id", F.explode("symbols").alias("symbol"))
    shared = symbols.join(in_several(symbols, "symbol"), "symbol").select("id", "symbol", F.lit(None).cast("long").alias("whole"))
    marked = shared.unionByName(copies, allowMissingColumns=True).groupBy("id").agg(
        F.collect_list("symbol").alias("shared"), F.collect_list("whole").alias("copied"))
    around = map_texts(packed.join(marked, "id"), ["id"], "packed", "windows array<long>", lambda: _compared_windows,
                       also=["shared", "copied"])
    compared = written(around, "passage-windows").union(facts.select("id", "windows"))

    windows = compared.select("id", F.explode("windows").alias("window"))
    later = windows.join(in_several(windows, "window"), "window").where("id > first").select("id", "window")
    changed = later.unionByName(copies, allowMissingColumns=True).unionByName(
        facts.where("own").select("id"), allowMissingColumns=True).groupBy("id").agg(
        F.collect_list("window").alias("repeats"), F.collect_list("whole").alias("copied"))
    joined = packed.join(changed, "id", "left").withColumn("unchanged", F.col("repeats").isNull() & F.col("id").isNotNull())
    return map_texts(joined.withColumnRenamed("id", id_col), [id_col], "packed", f"n_words long, n_removed long, {kept_column}",
                     lambda: finish_batch, also=["repeats", "copied", "unchanged"])
