"""Periodic runs against a search of every distance."""

from __future__ import annotations

import random

from kirana.llm import periodic


def every_run(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at >= period and end - at + period >= 12:
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive_texts(count):
    rng = random.Random(8)
    for _ in range(count):
        words = rng.choices(rng.choice(["ab", "abc", "abcdefghij"]), k=rng.randrange(60))
        period = rng.choices("abcdef", k=rng.randint(1, 12))
        yield words + period * rng.randint(0, 5) + period[:rng.randrange(12)] + rng.choices("abc", k=rng.randrange(20))


def test_both_searches_find_every_run(monkeypatch):
    monkeypatch.setattr(periodic, "PAIRS_PER_WORD", 1 << 40)
    for words in repetitive_texts(1500):
        numbers = periodic.word_numbers(words)
        assert periodic.find_runs(numbers) == every_run(words)
        if words:
            assert periodic.find_dense_runs(numbers) == every_run(words)


def test_long_text_of_one_word():
    assert periodic.find_runs(periodic.word_numbers(["a"] * 30_000)) == [(0, 30_000, 1)]


def test_runs_collapse_to_their_first_period(spark):
    texts = [None, "", " \n", "a b c", "a b c", "x " + "a b\x1cc\n" * 6 + "y", "é " * 12, "no no no no no no no no no no no"]
    docs = spark.createDataFrame([(None if i < 2 else i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic.collapse_runs(docs, ["doc_id"]).collect()
    assert len(rows) == len(texts)
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert found[5] == (14, [(1, 12, 2)], "x a b\x1cc y") and found[6] == (12, [(0, 12, 1)], "é")
    assert found[None] == found[2] == (0, [], "") and found[3] == found[4] == (3, [], "a b c") and found[7][1] == []
    assert periodic.collapse_runs(docs.where("false"), ["doc_id"]).count() == 0
