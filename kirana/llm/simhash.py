"""Near-duplicate documents by SimHash, through an index of fingerprint bytes.

A document's words (ASCII lower case, split at white space) form shingles;
their 64-bit XXH64 hashes vote on each bit of a 64-bit fingerprint.  Two
fingerprints are linked if at most ``max_distance`` bits differ, and linked
documents form components.

Fingerprints that differ in at most d bits agree in at least 8 - d of their 8
bytes.  The index lists each distinct fingerprint under a few choices of
7 - d byte positions with the bytes found there, chosen such that any two
fingerprints with 8 - d equal bytes meet in a posting.  The equal bytes of each
pair that meets are tallied: pairs below the guaranteed number go, the distance
in bits of the others is verified, and a pair that meets in several postings is
reported by the first.  Postings are joined, never gathered, so Spark can split
large ones; copies are collapsed to one fingerprint before the index is built.

Defined cases: null and empty texts have fingerprint zero and are linked like
any other; a text with fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kirana.llm.components import connected_components
from kirana.llm.textmap import map_texts
from kirana.session import cut_lineage

BYTES = 8
#: Shingle hashes whose bits are counted at once, so very long texts need no more memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxh64_intdigest(s, seed) for s in shingles), dtype="<u8", count=len(words) - width + 1)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", shingle: int = 3) -> DataFrame:
    return map_texts(docs, keep, text_col, "fingerprint long",
                     lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def posting_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Choices of byte positions of which any two fingerprints within the distance share one.

    At most ``max_distance`` bytes of the two differ, so every set of that many
    positions must be left out by some choice.  Each choice leaves out one more
    position, taking the set that settles most of what is still open.
    """
    if not 0 <= max_distance < BYTES - 1:
        raise ValueError("max_distance must lie between 0 and 6")
    left_out = [set(s) for s in combinations(range(BYTES), max_distance + 1)]
    still = {frozenset(s) for s in combinations(range(BYTES), max_distance)}
    chosen = []
    while still:
        best = max(left_out, key=lambda s: sum(x <= s for x in still))
        still = {x for x in still if not x <= best}
        chosen.append(tuple(p for p in range(BYTES) if p not in best))
    return chosen


def _mask(positions: tuple[int, ...]) -> int:
    """The bits of some bytes as a signed number."""
    bits = sum(0xFF << (8 * p) for p in positions)
    return bits - (1 << 64) if bits >> 63 else bits


def equal_bytes(difference: Column) -> Column:
    """How many bytes of two fingerprints agree, given the bits in which they differ."""
    return sum(((difference.bitwiseAND(F.lit(_mask((p,)))) == 0).cast("int") for p in range(BYTES)), F.lit(0))


def meeting_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``choice``, ``a`` and ``b`` of each two distinct values of ``fingerprint`` that share a posting."""
    masks = [F.lit(_mask(p)) for p in posting_positions(max_distance)]
    value = F.col("fingerprint")
    postings = prints.select(value).distinct().select(
        value.alias("a"), F.posexplode(F.array(*[value.bitwiseAND(m) for m in masks])).alias("choice", "bytes"))
    return postings.join(postings.withColumnRenamed("a", "b"), ["choice", "bytes"]).where("a < b").select("choice", "a", "b")


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fingerprint`` with at most ``max_distance`` differing bits."""
    difference = F.col("a").bitwiseXOR(F.col("b"))
    masks = [F.lit(_mask(p)) for p in posting_positions(max_distance)]
    first = F.array_position(F.array(*[difference.bitwiseAND(m) == 0 for m in masks]), True) - 1
    enough = meeting_pairs(prints, max_distance).where(equal_bytes(difference) >= BYTES - max_distance)
    return enough.where((F.bit_count(difference) <= max_distance) & (first == F.col("choice"))).select("a", "b")


def near_duplicates(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``keep`` columns (with the id) plus ``fingerprint`` and ``component_id``, the smallest id reachable."""
    marked = cut_lineage(add_fingerprints(docs, keep, text_col, shingle))
    first = cut_lineage(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    links = fingerprint_links(first, max_distance)
    parts = connected_components(links, "a", "b")
    named = first.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(*keep, "fingerprint", "component_id")
