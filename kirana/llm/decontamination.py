"""Find benchmark passages in training text with an FM-index per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased
in ASCII.  A benchmark item contributes every window of 13 consecutive words;
an item with fewer words (but not none) is one window as a whole.

Each Arrow batch of documents is one shard.  An occurrence can only lie inside
a run of words that all occur in the benchmark, so only such runs, at least as
long as the shortest window, enter the shard's index.  The index is a suffix
order of the runs, their Burrows-Wheeler transform in a wavelet matrix for
ranks, and a sample of suffix positions.  All windows are searched backwards at
once, occurrences are located through the sampled positions, and overlapping
ones are merged into spans of words to remove.

Documents are read once, in place.  Only the benchmark travels: it is taken in
blocks of ``BLOCK_ITEMS`` items, each sent to the executors as a broadcast of
bounded size, and a benchmark of any size is searched block after block.

Defined cases: null and empty texts have no words and no hits; a null or empty
benchmark item has no window; equal windows of several items count for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.textmap import map_texts

WINDOW = 13
BLOCK_ITEMS = 20_000
#: Longest prefix of a benchmark item per row of a block; longer items continue, overlapping, in further rows.
PIECE_WORDS = 4_000
SAMPLE_EVERY = 16

#: Byte table: lower-case ASCII letters, keep digits and bytes of non-ASCII characters, blank the rest.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 0x80 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
#: The same words as a pattern, to find where they stand in a text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


class Phrases:
    """The distinct windows of a block of items, as word numbers from 1."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                # An item without an id counts for what it hits but cannot be listed.
                owners.setdefault(tuple(words[i:i + window]), set()).update([] if item is None else [item])
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(x) for x in owners], dtype=np.int64)
        self.words = np.zeros((len(owners), window), dtype=np.int64)  # right-aligned
        for row, phrase in enumerate(owners):
            self.words[row, window - len(phrase):] = phrase
        self.shortest = int(self.lengths.min()) if len(owners) else 0


class WaveletMatrix:
    """Ranks over a sequence of small numbers, one bit plane after another."""

    def __init__(self, values: np.ndarray, top: int):
        self.planes = []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.planes.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end position."""
        low, high = np.zeros_like(ends), ends
        for bit, before, zeros in self.planes:
            one = ((symbols >> bit) & 1) == 1
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FmIndex:
    """Index over word runs that are joined with 0 as separator (first and last symbol too)."""

    def __init__(self, text: np.ndarray, top: int):
        size = len(text)
        ends = text == 0
        # Each separator is a symbol of its own, so no comparison of suffixes goes past the end of a run.
        rank = np.where(ends, np.cumsum(ends) - 1, int(ends.sum()) + text)
        step = 1
        while True:
            second = np.concatenate((rank[step:] + 1, np.zeros(min(step, size), dtype=np.int64)))[:size]
            order = np.argsort(rank * (int(second.max()) + 1) + second, kind="stable")
            key_a, key_b = rank[order], second[order]
            fresh = np.concatenate(([0], (key_a[1:] != key_a[:-1]) | (key_b[1:] != key_b[:-1]))).cumsum()
            rank = np.empty(size, dtype=np.int64)
            rank[order] = fresh
            if fresh[-1] == size - 1:
                break
            step *= 2
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, top)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))))
        # Positions at a run's start are always sampled: no walk crosses a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(sampled, order, -1)

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of all phrases; the range of suffixes that start with each."""
        low = np.zeros(len(phrases.lengths), dtype=np.int64)
        high = np.full(len(phrases.lengths), len(self.last), dtype=np.int64)
        live = np.arange(len(phrases.lengths))
        for column in range(phrases.words.shape[1] - 1, -1, -1):
            symbol = phrases.words[live, column]
            use = symbol > 0
            at, symbol = live[use], symbol[use]
            low[at] = self.first[symbol] + self.ranks.rank(symbol, low[at])
            high[at] = self.first[symbol] + self.ranks.rank(symbol, high[at])
            live = live[high[live] > low[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back through the text to a sampled position."""
        found, steps, at = np.full(len(rows), -1, dtype=np.int64), 0, rows.copy()
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.position[at[open_]]
            known = here >= 0
            found[open_[known]] = here[known] + steps
            open_ = open_[~known]
            symbol = self.last[at[open_]]
            at[open_] = self.first[symbol] + self.ranks.rank(symbol, at[open_])
            steps += 1
        return found


def _occurrences(docs: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and phrase of every occurrence in a shard."""
    number, pieces, owner, start = phrases.vocabulary.get, [np.zeros(1, dtype=np.int64)], [], []
    for d, words in enumerate(docs):
        if len(words) < phrases.shortest:
            continue
        ids = np.fromiter((number(w, 0) for w in words), dtype=np.int64, count=len(words))
        gaps = np.flatnonzero(np.concatenate(([True], ids == 0, [True])))
        for g in np.flatnonzero(np.diff(gaps) - 1 >= phrases.shortest):
            pieces += [ids[gaps[g]:gaps[g + 1] - 1], np.zeros(1, dtype=np.int64)]
            owner.append(d)
            start.append(gaps[g])
    if not owner:
        return (np.zeros(0, dtype=np.int64),) * 3
    index = FmIndex(np.concatenate(pieces), len(phrases.vocabulary))
    low, high = index.search(phrases)
    counts = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    position = index.locate(rows)
    begins = np.cumsum([0, *[len(p) + 1 for p in pieces[1::2]]])[:-1] + 1
    run = np.searchsorted(begins, position, side="right") - 1
    return np.array(owner)[run], np.array(start)[run] + position - begins[run], phrase


def _merge(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Overlapping or touching ranges as one."""
    merged: list[dict[str, int]] = []
    for a, b in sorted(zip(starts.tolist(), ends.tolist())):
        if merged and a <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], b)
        else:
            merged.append({"start": a, "end": b})
    return merged


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str | None]]]:
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    parts = ((item, piece) for item, text in rows.toLocalIterator() for piece in _item_pieces(text))
    while block := list(islice(parts, BLOCK_ITEMS)):
        yield block


def _item_pieces(text: str) -> Iterator[str]:
    """A very long item in pieces that overlap so that no window is lost."""
    words = words_of(text)
    for at in range(0, max(1, len(words) - WINDOW + 1), PIECE_WORDS):
        yield b" ".join(words[at:at + PIECE_WORDS + WINDOW - 1]).decode("utf-8", "replace")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``keep`` columns plus ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` of each document.

    ``hit_spans`` are word ranges (end exclusive), sorted and disjoint;
    ``item_ids`` are strings in string order.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(Phrases(block)) for block in _blocks(benchmark, item_col, item_text_col)]

    def start():
        def work(texts: list) -> list:
            shard = [words_of(t) for t in texts]
            items: list[set[str]] = [set() for _ in shard]
            spans: list[list] = [[] for _ in shard]
            for block in blocks:
                phrases = block.value
                if not phrases.shortest:
                    continue
                doc, first, phrase = _occurrences(shard, phrases)
                order = np.argsort(doc, kind="stable")
                doc, first, phrase = doc[order], first[order], phrase[order]
                for d, a, b in zip(*np.unique(doc, return_index=True), [*np.unique(doc, return_index=True)[1][1:], len(doc)]):
                    items[d].update(x for p in np.unique(phrase[a:b]) for x in phrases.owners[p])
                    spans[d] += _merge(first[a:b], first[a:b] + phrases.lengths[phrase[a:b]])
            if len(blocks) > 1:
                spans = [_merge(np.array([x["start"] for x in s]), np.array([x["end"] for x in s])) for s in spans]
            return [[len(w) for w in shard], [sum(x["end"] - x["start"] for x in s) for s in spans],
                    [sorted(x) for x in items], spans]

        return work

    return map_texts(docs, keep, text_col,
                     "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: long, end: long>>",
                     start)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document counts as contaminated when benchmark passages cover at least a twentieth of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def cut_words(text: str, spans: list) -> str:
    """The text without the given word ranges and what stands between their words."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return "".join([*kept, text[at:]])
