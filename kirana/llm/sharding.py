"""Reproducible shuffle of a table into shards, computable for any single row.

Rows are numbered 0..n-1 in key order.  A Feistel network over a domain just
larger than n permutes the numbers; a result outside 0..n-1 is permuted again
(cycle walking), which keeps the mapping a permutation of 0..n-1.  Permuted
number p lands in shard ``p % shards`` at slot ``p // shards``, so shard sizes
differ by at most one row and slots have no gaps.

The position of a row needs only its number, the row count and the seed;
``row_number_at`` gives the way back from shard and slot to the row number.
Everything is built from Spark SQL functions.

Defined cases: an empty table gives an empty result; a null key sorts first;
rows with equal keys are numbered by the remaining columns of ``order_by``, and
rows equal in all of them are interchangeable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.ordering import global_position

ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of 0..count-1 as a Spark SQL expression.

    ``walks`` is the number of extra applications that bring every number back
    into range; ``for_count`` finds it exactly.
    """

    count: int
    seed: int = 0
    walks: int = 0

    @property
    def right(self) -> int:
        """Size of the right half; halves near sqrt(count) keep the domain tight."""
        root = math.isqrt(max(self.count, 1))
        return root if root * root == self.count else root + 1

    @property
    def left(self) -> int:
        return max(1, -(-self.count // self.right))

    @classmethod
    def for_count(cls, spark: SparkSession, count: int, seed: int = 0) -> FeistelPermutation:
        """Choose ``walks`` by following the few domain points outside 0..count-1.

        There are fewer than sqrt(count) + 1 such points and nearly all return
        after one step, so this costs a handful of small jobs at any size.
        """
        plain = cls(count, seed)
        if count == 0:
            return plain
        outside = spark.range(count, plain.left * plain.right).select(F.col("id").alias("x"))
        walks = 0
        while not outside.isEmpty():
            walks += 1
            outside = outside.select(plain._network(F.col("x")).alias("x")).where(F.col("x") >= count)
        return cls(count, seed, walks)

    def _network(self, number: Column, backwards: bool = False) -> Column:
        """One pass through the network (or its inverse) over the whole domain."""
        left, right = F.lit(self.left).cast("long"), F.lit(self.right).cast("long")
        sign = F.lit(-1 if backwards else 1).cast("long")

        def mix(state: Column, step: Column) -> Column:
            l, r = state["l"], state["r"]
            even = step % 2 == 0
            noise = F.xxhash64(F.lit(self.seed).cast("long"), step, F.when(even, r).otherwise(l))
            return F.struct(
                F.when(even, F.pmod(l + sign * F.pmod(noise, left), left)).otherwise(l).alias("l"),
                F.when(even, r).otherwise(F.pmod(r + sign * F.pmod(noise, right), right)).alias("r"),
            )

        steps = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if backwards else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        start = F.struct(F.floor(number / right).cast("long").alias("l"), F.pmod(number, right).alias("r"))
        return F.aggregate(steps, start, mix, lambda s: s["l"] * right + s["r"])

    def _walk(self, number: Column, backwards: bool) -> Column:
        once = self._network(number.cast("long"), backwards)
        if not self.walks:
            return once
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(self.walks)), once,
            lambda x, _: F.when(x >= self.count, self._network(x, backwards)).otherwise(x),
        )

    def forward(self, number: Column) -> Column:
        return self._walk(number, backwards=False)

    def inverse(self, number: Column) -> Column:
        return self._walk(number, backwards=True)


def shuffle_into_shards(rows: DataFrame, order_by: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    ``rows`` should be narrow: it is sorted once.  Shard sizes differ by at
    most one row.
    """
    numbered = global_position(rows, [F.col(c).asc_nulls_first() for c in order_by], "row_number")
    numbered = numbered.withColumn("row_number", F.col("row_number") - 1)
    permutation = FeistelPermutation.for_count(rows.sparkSession, numbered.count(), seed)
    return (
        numbered.withColumn("__place", permutation.forward(F.col("row_number")))
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / F.lit(shards)).cast("long"))
        .drop("__place")
    )


def row_number_at(permutation: FeistelPermutation, shard: Column, slot: Column, shards: int = 16) -> Column:
    """The row number stored at ``slot`` of ``shard``."""
    return permutation.inverse(slot.cast("long") * F.lit(shards) + shard)
