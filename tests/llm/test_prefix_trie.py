"""The trie of conversations against a table of all their beginnings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kirana.llm import prefix_trie


def plain_trie(conversations):
    """Per beginning: smallest member, depth, parent's smallest member, members, children, leaves, saved words, ends."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children.update(b[:-1] for b in members if b)
    for b, own in members.items():
        for depth in range(len(b) + 1):
            leaves[b[:depth]] += not children[b]
            saved[b[:depth]] += (len(own) - 1) * len(b[-1].split()) if b else 0
    return sorted((min(own), len(b), min(members[b[:-1]]) if b else -1, len(own), children[b], leaves[b], saved[b],
                   sorted(c for c in own if len(conversations[c]) == len(b))) for b, own in members.items())


def rows_of(spark, conversations):
    turns = [(c, i, t, "x") for c, own in conversations.items() for i, t in enumerate(own)]
    return spark.createDataFrame(turns, "conv_id long, turn long, text string, depth string").select(
        "conv_id", "turn", "depth", prefix_trie.turn_digest(F.col("text")).alias("key"), F.size(F.split("text", " ")).alias("words"))


def found(trie):
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[bytes(r.prefix)].append(r.conv_id)
    return sorted((n.conv_id, n.depth, -1 if n.parent_conv_id is None else n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves,
                   n.saved_words, sorted(ends[bytes(n.prefix)])) for n in trie.nodes.collect())


@pytest.fixture(scope="module")
def conversations():
    # Invented turns; many conversations begin alike, some are equal, one is long.
    rng = random.Random(6)
    made = {i: tuple(rng.choice(["hello", "hello you", "well then yes"]) for _ in range(rng.randrange(1, 7))) for i in range(150)}
    return made | {200: ("hello",) * 90, 201: ("hello",) * 70, 202: (), 203: ()}


def test_trie_equals_a_table_of_all_beginnings(spark, conversations):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie.build_trie(rows_of(spark, conversations), ["turn"], ids)) == plain_trie(conversations)


@pytest.mark.parametrize("batch, piece", [(100_000, 20_000), (50, 20_000), (50, 7), (1, 1)])
def test_small_batches_and_pieces_give_the_same_nodes(monkeypatch, conversations, batch, piece):
    monkeypatch.setattr(prefix_trie, "BATCH", batch)
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    turns = [(c, t.encode(), 1) for c, own in conversations.items() for t in own or [None] if t] + [(202, None, None), (203, None, None)]
    table = pa.table(list(map(list, zip(*turns))), schema=pa.schema({"conv_id": pa.int64(), "key": pa.binary(), "words": pa.int64()}))
    counts, firsts, onwards = Counter(), {}, {}
    for made in prefix_trie._nodes(prefix_trie._beginnings(table.to_batches(max_chunksize=64))):
        for r in made.to_pylist():
            counts[r["depth"], r["prefix"]] += r["n_convs"]
            firsts[r["prefix"]] = min(r["conv_id"], firsts.get(r["prefix"], 999))
            onwards[r["prefix"]] = r["goes_on"] or onwards.get(r["prefix"], False)
    want = plain_trie(conversations)
    assert sorted((firsts[p], d, n, onwards[p]) for (d, p), n in counts.items()) == sorted((w[0], w[1], w[3], w[4] > 0) for w in want)


def test_null_ids_and_empty_tables(spark):
    rows = rows_of(spark, {None: ("a", "b"), 1: ("a",)})
    trie = prefix_trie.build_trie(rows, ["turn"])
    assert sorted((n.depth, n.conv_id or 0, n.n_convs, n.n_leaves) for n in trie.nodes.collect()) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 0, 1, 1)]
    assert prefix_trie.build_trie(rows.where("false"), ["turn"]).nodes.count() == 0
