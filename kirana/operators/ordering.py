"""Distributed positions, ranks and buckets over a total order.

Spark evaluates an unpartitioned window (``Window.orderBy(...)`` without
``partitionBy``) in a single task, and a window partitioned by a hot key puts
that whole key in one task.  The helpers here compute the same numbers with a
range-partitioned sort instead:

1. ``orderBy`` range-partitions the rows, so every task holds one contiguous
   slice of the order.
2. ``monotonically_increasing_id`` numbers rows inside each slice in order.
3. The numbered rows are checkpointed once, and a per-slice count (one row
   per partition, so its size is bounded by the partition count, not by the
   data) gives each slice its offset.

Ranks with ties and per-key numbering are derived from global positions with
ordinary aggregations, which Spark combines map-side, so no key is ever
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import cut_lineage

_MID = "__mid"
_PART = "__part"


def global_position(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key) so the
    numbering is deterministic and survives recomputation after a lost
    executor.
    """
    ordered = df.orderBy(*order_by).withColumn(_MID, F.monotonically_increasing_id())
    # Materialise the numbered rows once: the per-slice offsets and the rows
    # must come from the same physical partitioning, which two separate
    # evaluations of the sort (and adaptive coalescing) do not guarantee.
    ordered = cut_lineage(ordered.withColumn(_PART, F.shiftright(F.col(_MID), 33)))
    slices = ordered.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("__gp_n"), F.min(_MID).alias("__gp_first")
    )
    offsets = slices.select(
        _PART,
        "__gp_first",
        (F.sum("__gp_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__gp_offset"),
    ).fillna(0, subset=["__gp_offset"])
    # One row per partition of the sort: a bounded table, safe to broadcast.
    out = ordered.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col("__gp_offset") + (F.col(_MID) - F.col("__gp_first")) + F.lit(1)
    )
    return out.drop(_MID, _PART, "__gp_first", "__gp_offset")


def _join_on_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``other`` (grouped by ``keys``) back onto ``df``; nulls match nulls."""
    renamed = other.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                           *[c for c in other.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"__k{i}"]) for i, k in enumerate(keys)]
    return df.join(renamed, cond, "inner").drop(*[f"__k{i}" for i in range(len(keys))])


def tie_rank(df: DataFrame, position: str, tie_cols: Sequence[str], name: str = "rank",
             keys: Sequence[str] = ()) -> DataFrame:
    """SQL ``RANK()``: the smallest position among rows that tie on ``tie_cols``.

    With ``keys`` the rank restarts per key; ``position`` must then be the
    position within the key.
    """
    group = [*keys, *tie_cols]
    firsts = df.groupBy(*group).agg(F.min(position).alias(name))
    return _join_on_keys(df, firsts, group)


def keyed_position(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   name: str = "position") -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order_by)``, skew-safe.

    A global position over (keys, order_by) minus the first position of the
    key.  The first positions come from a map-side-combined ``min`` per key.
    """
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    ranked = global_position(df, [*key_cols, *order_by], "__gpos")
    firsts = ranked.groupBy(*keys).agg(F.min("__gpos").alias("__kfirst"))
    out = _join_on_keys(ranked, firsts, keys)
    return out.withColumn(name, F.col("__gpos") - F.col("__kfirst") + F.lit(1)).drop("__gpos", "__kfirst")


def ntile_from_position(position: str | Column, total: str | Column, buckets: int) -> Column:
    """SQL ``NTILE(buckets)`` from a 1-based position and the row count.

    Bucket sizes differ by at most one and the earlier buckets take the extra
    rows.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / F.lit(buckets))
    r = n - q * F.lit(buckets)
    big = r * (q + F.lit(1))
    return F.when(p <= big, F.floor((p - F.lit(1)) / (q + F.lit(1))) + F.lit(1)).otherwise(
        r + F.floor((p - F.lit(1) - big) / q) + F.lit(1)
    ).cast("int")


def keys_in_order(df: DataFrame, keys: Sequence[str], *order: str | Column) -> DataFrame:
    """All rows of a key in one partition, sorted, for functions that stream over partitions.

    A plain ``repartition`` by the keys is not enough: Spark leaves it out after
    a join on the same keys, and may then split or re-deal the join's rows at
    run time.  Dealing by a digest of the keys always stays.
    """
    return df.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)
