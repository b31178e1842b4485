"""Find periodic runs of words in texts and collapse each to its first period.

A run is a longest stretch of words in which every word equals the one a period
before it, at least two periods and ``min_words`` long; its period is the
smallest such distance.

Words are read once, in order.  For each word, the earlier places with the same
last six words give the distances at which the text repeats itself here; a
distance that was live at the word before grows by one match, a new one starts
with six.  Distances that are live no longer end their stretch, and those long
enough are runs.  No shorter match can belong to a run of twelve words, so most
words touch no distance at all.

In a text that repeats few words over and over, places pair up without end.
There the same runs are found from fixed places instead: a stretch of two
periods of length p covers two neighbouring multiples of p, and the matches
around each such pair are measured by comparing digests.

Defined cases: null counts as no words; texts stay in their rows, whatever
their ids or other columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from kirana.llm.textmap import map_texts

MIN_WORDS = 12
#: Words that any run's match holds in a row.
CONTEXT = MIN_WORDS // 2
#: With more pairs of equal contexts a word than this, runs are found from fixed places.
PAIRS_PER_WORD = 32
#: Pairs of fixed places compared at once.
CHUNK = 1 << 20
RUN_COLUMNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

Run = tuple[int, int, int]


def word_numbers(words: Sequence) -> np.ndarray:
    """Equal words as equal numbers, from 0."""
    seen: dict = {}
    return np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)


def _contexts(numbers: np.ndarray) -> np.ndarray:
    """For every word from the sixth on, a number that is equal for equal last six words."""
    pairs = np.unique(numbers[:-1] << 32 | numbers[1:], return_inverse=True)[1]
    fours = np.unique(pairs[:-2] << 32 | pairs[2:], return_inverse=True)[1]
    return fours[:-2] << 32 | pairs[4:]


def _whole_runs(stretches: dict[tuple[int, int], int]) -> list[Run]:
    return sorted((start, end - start, period) for (start, end), period in stretches.items())


def find_runs(numbers: np.ndarray) -> list[Run]:
    """All runs as (first word, length, period), in that order."""
    if len(numbers) < MIN_WORDS:
        return []
    contexts = _contexts(numbers)
    order = np.argsort(contexts, kind="stable")
    repeats = contexts[order[1:]] == contexts[order[:-1]]
    if not repeats.any():
        return []
    sizes = np.diff(np.flatnonzero(np.concatenate(([True], ~repeats, [True]))))
    if (sizes * (sizes - 1)).sum() > 2 * PAIRS_PER_WORD * len(numbers):
        return find_dense_runs(numbers)
    places = order + CONTEXT - 1
    before = dict(zip(places[1:][repeats].tolist(), places[:-1][repeats].tolist()))
    stretches: dict[tuple[int, int], int] = {}

    def close(ended, at: int) -> None:
        for distance, matches in ended:
            if matches >= distance and matches + distance >= MIN_WORDS:
                stretch = (at - matches - distance, at)
                stretches[stretch] = min(distance, stretches.get(stretch, distance))

    live: dict[int, int] = {}
    last = -1
    for at in sorted(before):
        if at != last + 1:
            close(live.items(), last + 1)
            live = {}
        now, earlier = {}, before.get(at)
        while earlier is not None:
            distance = at - earlier
            now[distance] = live.pop(distance, CONTEXT - 1) + 1
            earlier = before.get(earlier)
        close(live.items(), at)
        live, last = now, at
    close(live.items(), last + 1)
    return _whole_runs(stretches)


class Digests:
    """Digests of any stretch of a sequence of numbers, two sums modulo a prime."""

    PRIME = (1 << 31) - 1

    def __init__(self, numbers: np.ndarray):
        self.sums, self.powers = [], []
        for base in (911382323, 972663749):
            sums, powers, total, power = [0], [1], 0, 1
            for x in numbers.tolist():
                total = (total * base + x + 1) % self.PRIME
                power = power * base % self.PRIME
                sums.append(total)
                powers.append(power)
            self.sums.append(np.array(sums, dtype=np.int64))
            self.powers.append(np.array(powers, dtype=np.int64))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), dtype=bool)
        for sums, powers in zip(self.sums, self.powers):
            scale = powers[length]
            same &= (sums[a + length] - sums[b + length] - (sums[a] - sums[b]) * scale) % self.PRIME == 0
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many numbers in a row are equal after places a and b, or before them, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if forward else middle
            same = self.equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_dense_runs(numbers: np.ndarray) -> list[Run]:
    """The same runs as ``find_runs``, in time that grows little faster than the text whatever repeats in it."""
    count, digests = len(numbers), Digests(numbers)
    stretches: dict[tuple[int, int], int] = {}
    first = 1
    while first <= count // 2:
        # Distances first to last - 1, with every multiple of each as a place.
        last = min(count // 2 + 1, first + max(1, CHUNK * first // count))
        later = np.concatenate([np.arange(p, count, p) for p in range(first, last)])
        distance = np.repeat(np.arange(first, last), [len(range(p, count, p)) for p in range(first, last)])
        earlier = later - distance
        before = digests.reach(earlier, later, earlier, forward=False)
        matches = before + digests.reach(earlier, later, count - later, forward=True)
        found = np.flatnonzero((matches >= distance) & (matches + distance >= MIN_WORDS))
        starts = earlier[found] - before[found]
        for start, size, period in zip(starts.tolist(), (matches + distance)[found].tolist(), distance[found].tolist()):
            stretch = (start, start + size)
            stretches[stretch] = min(period, stretches.get(stretch, period))
        first = last
    return _whole_runs(stretches)


def kept_words(words: Sequence, runs: list[Run]) -> list:
    """The words that no run holds after its first period."""
    if not runs:
        return list(words)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    places = np.flatnonzero(keep).tolist()
    return list(itemgetter(*places)(words)) if len(places) > 1 else [words[i] for i in places]


def collapse_runs(docs: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns plus the number of words, the runs in text order, and the text without repeated periods.

    Words are what lies between ASCII white space; ``collapsed`` joins those kept by one space.
    """
    def work(texts: list) -> list:
        words = [text.encode().split() if text else [] for text in texts]
        runs = [find_runs(word_numbers(w)) for w in words]
        columns = ("start", "length", "period")
        return [list(map(len, words)), [[dict(zip(columns, r)) for r in found] for found in runs],
                [b" ".join(kept_words(w, found)).decode() for w, found in zip(words, runs)]]

    return map_texts(docs, keep, text_col, RUN_COLUMNS, lambda: work)
