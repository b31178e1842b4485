"""The trie of all conversations' beginnings: which share their first turns, and what storing those once saves.

A node stands for one sequence of first turns and has every conversation that
starts with it as a member.  Turns are reduced to digests first, and the
beginnings of a conversation to digests of those, so texts are never shuffled.

Spark tasks put the conversations of their partition into z-fast tries, a batch
at a time.  Such a trie stores only the nodes where conversations part or end,
each under the depth in its edge that is divisible by the greatest power of
two.  A binary search over those depths finds where a conversation leaves the
trie.  A full batch is expanded to one row per depth and merged with the others
by digest, so a beginning that most conversations share is one row per batch.

Sums over subtrees need no walk over the tree.  A node is counted at its
smallest member; such nodes are the last ones of that member's path, so each
conversation adds what it counts from there on to all of its beginnings.

Defined cases: a null role or text is empty; turns without a conversation id
belong to one conversation whose id is null; equal turns follow each other;
conversations without turns are members of the root alone; no conversations
give no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kirana.operators.ordering import keys_in_order
from kirana.session import cut_lineage

#: Turns that a task holds in its trie before it hands the nodes on.
BATCH = 100_000
#: Turns of one conversation put in at once; a longer one continues below the end of its last piece.
PIECE = 20_000
ROOT = bytes(16)
NO_ID = (1 << 63) - 1
STEPS = pa.schema({"conv_id": pa.int64(), "depth": pa.int64(), "prefix": pa.binary(), "words": pa.int64()})
NODES = pa.schema({"prefix": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "words": pa.int64(),
                   "n_convs": pa.int64(), "conv_id": pa.int64(), "goes_on": pa.bool_()})


def turn_digest(*values: Column) -> Column:
    """A digest of the values of a turn; null counts as empty."""
    texts = [F.coalesce(v, F.lit("")) for v in values]
    return F.unhex(F.md5(F.concat(*[x for t in texts for x in (F.length(t).cast("string"), F.lit(":"), t)]).cast("binary")))


def fattest(low: int, high: int) -> int:
    """The number in (low, high] divisible by the greatest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """An edge of the trie from depth ``low`` (exclusive) to the place ``high`` where conversations part or end."""

    __slots__ = ("low", "high", "prefixes", "words", "above", "base", "n_convs", "conv_id", "goes_on")

    def __init__(self, low: int, high: int, prefixes: list[bytes], words: list[int], above: Node | None, base: bytes):
        self.low, self.high, self.prefixes, self.words, self.above, self.base = low, high, prefixes, words, above, base
        self.n_convs, self.conv_id, self.goes_on = 0, NO_ID, False

    def at(self, depth: int) -> bytes:
        return self.prefixes[depth - self.low - 1]


class ZFastTrie:
    """Conversations by the digests of their beginnings."""

    def __init__(self):
        self.handles: dict[bytes, Node] = {}
        self.firsts: dict[bytes, Node] = {}
        self.size = 0

    def _store(self, node: Node) -> Node:
        self.handles[node.at(fattest(node.low, node.high))] = node
        self.firsts[node.at(node.low + 1)] = node
        return node

    def _exit(self, start: int, prefixes: Sequence[bytes]) -> tuple[Node | None, Node | None]:
        """The deepest node wholly on the path of the given beginnings, and the node in which the path ends or leaves."""
        end, low, whole = start + len(prefixes), start, None
        high = end
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(prefixes[depth - start - 1])
            if node is None:
                high = depth - 1
            elif node.high <= end and node.at(node.high) == prefixes[node.high - start - 1]:
                low, whole = node.high, node
            else:
                return whole, node
        return whole, self.firsts.get(prefixes[low - start]) if low < end else None

    def insert(self, conv_id: int | None, start: int, base: bytes, prefixes: list[bytes], words: list[int], goes_on: bool) -> None:
        """Add the beginnings at depths ``start + 1`` on; ``base`` is the one at ``start``."""
        end = start + len(prefixes)
        above, node = self._exit(start, prefixes)
        low = above.high if above else start
        if node:
            # Binary search for the last depth that the path and the edge share; the first one is shared.
            low, high = node.low + 1, min(node.high, end)
            while low < high:
                middle = (low + high + 1) // 2
                if node.at(middle) == prefixes[middle - start - 1]:
                    low = middle
                else:
                    high = middle - 1
            above = self._split(node, low)
        if low < end:
            cut = low - start
            above = self._store(Node(low, end, prefixes[cut:], words[cut:], above, prefixes[cut - 1] if cut else base))
            self.size += end - low
        above.n_convs += 1
        above.conv_id = min(above.conv_id, NO_ID if conv_id is None else conv_id)
        above.goes_on |= goes_on

    def _split(self, node: Node, depth: int) -> Node:
        cut = depth - node.low
        upper = Node(node.low, depth, node.prefixes[:cut], node.words[:cut], node.above, node.base)
        node.low, node.prefixes, node.words, node.above, node.base = depth, node.prefixes[cut:], node.words[cut:], upper, upper.at(depth)
        self._store(node)
        return self._store(upper)

    def expand(self) -> Iterator[tuple]:
        """One row of NODES for every depth of every edge."""
        for node in sorted(self.firsts.values(), key=lambda n: -n.low):
            if node.above:
                node.above.n_convs += node.n_convs
                node.above.conv_id = min(node.above.conv_id, node.conv_id)
                node.above.goes_on = True
            parents = [node.base, *node.prefixes]
            for i, prefix in enumerate(node.prefixes):
                depth = node.low + 1 + i
                yield (prefix, parents[i], depth, node.words[i], node.n_convs, None if node.conv_id == NO_ID else node.conv_id,
                       depth < node.high or node.goes_on)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of every conversation and give each the digest of all turns up to it."""
    current, depth, prefix = object(), 0, ROOT
    for batch in batches:
        rows = []
        for conv_id, key, words in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != current:
                current, depth, prefix = conv_id, 0, ROOT
                rows.append((conv_id, 0, ROOT, 0))
            if key is not None:
                depth, prefix = depth + 1, blake2b(prefix + key, digest_size=16).digest()
                rows.append((conv_id, depth, prefix, words))
        if rows:
            yield _table(rows, STEPS)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the tries over the conversations in a partition."""
    trie, roots = ZFastTrie(), []
    conv_id, base, start = None, ROOT, 0
    prefixes: list[bytes] = []
    words: list[int] = []

    def put(goes_on: bool) -> None:
        if prefixes:
            trie.insert(conv_id, start, base, prefixes, words, goes_on)
        if not start:
            roots.append((ROOT, None, 0, 0, 1, conv_id, bool(prefixes)))

    def hand_on() -> Iterator[pa.RecordBatch]:
        ids = [r[5] for r in roots if r[5] is not None]
        rows = [(ROOT, None, 0, 0, len(roots), min(ids, default=None), any(r[6] for r in roots))] if roots else []
        for row in trie.expand():
            rows.append(row)
            if len(rows) >= 10_000:
                yield _table(rows, NODES)
                rows = []
        if rows:
            yield _table(rows, NODES)

    begun = False
    for batch in batches:
        for owner, depth, prefix, count in zip(*(c.to_pylist() for c in batch.columns)):
            if depth == 0 or len(prefixes) == PIECE:
                if begun:
                    put(goes_on=depth > 0)
                    if trie.size + len(roots) >= BATCH:
                        yield from hand_on()
                        trie, roots = ZFastTrie(), []
                begun, conv_id = True, owner
                base, start = (prefixes[-1], depth - 1) if depth else (ROOT, 0)
                prefixes, words = [], []
            if depth:
                prefixes.append(prefix)
                words.append(count)
    if begun:
        put(goes_on=False)
        yield from hand_on()


@dataclass
class PrefixTrie:
    """``nodes``: one row per distinct beginning; ``ends``: the node (``prefix``) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, order_by: Sequence[str], conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns``: ``conv_id``, ``key`` (see ``turn_digest``), ``words`` and the columns that order them.

    ``conversations`` names further ones in ``conv_id``, with or without turns.  Nodes have ``prefix``, ``parent``,
    ``depth``, ``conv_id`` (the smallest member), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in the subtree) and ``saved_words``: the words in the subtree that other members repeat.
    """
    rows = turns.select("conv_id", "key", "words", *[F.col(c).alias(f"__by{i}") for i, c in enumerate(order_by)])
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = keys_in_order(
        rows, ["conv_id"], *[F.col(f"__by{i}").asc_nulls_first() for i in range(len(order_by))], "key")
    # Written once: both the tries and the sums over subtrees read the beginnings, conversation by conversation.
    steps = cut_lineage(ordered.select("conv_id", "key", F.col("words").cast("long")).mapInArrow(_beginnings, from_arrow_schema(STEPS)))
    nodes = cut_lineage(steps.mapInArrow(_nodes, from_arrow_schema(NODES)).groupBy("prefix").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), ((F.sum("n_convs") - 1) * F.max("words")).alias("saved"),
        F.max("goes_on").alias("goes_on")))

    counted = nodes.select(F.col("conv_id").alias("owner"), F.col("depth").alias("level"), "saved",
                           (~F.col("goes_on")).cast("long").alias("leaf"))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    paths = steps.join(counted, F.col("conv_id").eqNullSafe(F.col("owner")) & (F.col("depth") == F.col("level")), "left").select(
        "conv_id", "prefix", F.sum(F.coalesce("saved", F.lit(0))).over(onwards).alias("saved_words"),
        F.sum(F.coalesce("leaf", F.lit(0))).over(onwards).alias("n_leaves"), F.count(F.lit(1)).over(onwards).alias("from_end"))
    children = nodes.where("parent is not null").select(
        F.col("parent").alias("prefix"), F.lit(0).alias("saved_words"), F.lit(0).alias("n_leaves"), F.lit(1).alias("n_children"))
    sums = paths.select("prefix", "saved_words", "n_leaves", F.lit(0).alias("n_children")).unionByName(children).groupBy(
        "prefix").agg(*[F.sum(c).alias(c) for c in ("saved_words", "n_leaves", "n_children")])
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.drop("saved", "goes_on").join(sums, "prefix").join(parents, "parent", "left")
    return PrefixTrie(whole, paths.where("from_end = 1").select("prefix", "conv_id"))
