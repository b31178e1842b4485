"""Ordered per-key scans that split hot keys.

Many change-set rules read "the value before this event" for a key: the
previous status of a payment, the previous price of a product, the last
delivery date set on a shipment.  ``Window.partitionBy(key)`` computes these
in one task per key, so a key holding a third of all events would hold a
third of the work in a single task.

``ordered_scan`` computes the same prefix values in two levels:

1. Events are cut into buckets of ``bucket_width`` consecutive ``order``
   values (``seq`` is unique per event, so a bucket holds at most
   ``bucket_width`` events of any key).  Within a (key, bucket) a window
   gives the prefix over earlier events of the bucket.
2. Each (key, bucket) is summarised by one row; a window over those summary
   rows (one per bucket, a small table) gives the carry from earlier
   buckets, which is joined back and combined with the in-bucket prefix.

Every supported operation is associative (last value, last non-null, first
non-null, sum, count), which is what makes the split exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


@dataclass(frozen=True)
class Prefix:
    """One prefix value to compute.

    ``op`` is one of ``last`` (value of the previous event, nulls included),
    ``last_non_null``, ``first_non_null``, ``sum``, ``max`` or ``count_true``.  With
    ``inclusive`` the current event is part of the prefix.
    """

    name: str
    op: str
    value: Column
    inclusive: bool = False


def _bucket_agg(p: Prefix, order: str) -> Column:
    v = F.col(f"__v_{p.name}")
    if p.op == "last":
        return F.max_by(v, F.col(order))
    if p.op == "last_non_null":
        return F.max_by(v, F.when(v.isNotNull(), F.col(order)))
    if p.op == "first_non_null":
        return F.min_by(v, F.when(v.isNotNull(), F.col(order)))
    if p.op == "sum":
        return F.sum(v)
    if p.op == "max":
        return F.max(v)
    if p.op == "count_true":
        return F.count_if(v)
    raise ValueError(p.op)


def _window_agg(p: Prefix, w: Window) -> Column:
    v = F.col(f"__v_{p.name}")
    if p.op == "last":
        return F.last(v).over(w)
    if p.op == "last_non_null":
        return F.last(v, ignorenulls=True).over(w)
    if p.op == "first_non_null":
        return F.first(v, ignorenulls=True).over(w)
    if p.op == "sum":
        return F.sum(v).over(w)
    if p.op == "max":
        return F.max(v).over(w)
    if p.op == "count_true":
        return F.count_if(v).over(w)
    raise ValueError(p.op)


def _combine(p: Prefix, carry: Column, local: Column, local_rows: Column) -> Column:
    if p.op == "last":
        return F.when(local_rows > 0, local).otherwise(carry)
    if p.op == "last_non_null":
        return F.coalesce(local, carry)
    if p.op == "first_non_null":
        return F.coalesce(carry, local)
    if p.op in ("sum", "count_true"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if p.op == "max":
        return F.greatest(carry, local)
    raise ValueError(p.op)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: str, prefixes: Sequence[Prefix],
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add one column per ``Prefix``: the value over the key's events in ``order``.

    ``order`` must be a non-null integral column unique within a key (such
    as ``seq``).  With no ``keys`` the scan runs over the whole table; the
    carry between buckets then covers one row per bucket, a table bounded by
    the range of ``order`` divided by ``bucket_width``.
    """
    keys = list(keys)
    staged = df.withColumn("__bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    for p in prefixes:
        staged = staged.withColumn(f"__v_{p.name}", p.value)
    part = [*keys, "__bucket"]
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [F.count(F.lit(1)).over(before).alias("__rows_before")]
    for p in prefixes:
        local_cols.append(_window_agg(p, upto if p.inclusive else before).alias(f"__local_{p.name}"))
    local = staged.select("*", *local_cols)

    # The summary is taken from ``local``, which is already partitioned by
    # (keys, bucket): the aggregation needs no shuffle of its own and the
    # input is scanned once (the two uses share one exchange).
    summary = local.groupBy(*part).agg(*[_bucket_agg(p, order).alias(f"__sum_{p.name}") for p in prefixes])
    over_buckets = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for p in prefixes:
        s = F.col(f"__sum_{p.name}")
        if p.op == "last":
            c = F.last(s).over(over_buckets)
        elif p.op == "last_non_null":
            c = F.last(s, ignorenulls=True).over(over_buckets)
        elif p.op == "first_non_null":
            c = F.first(s, ignorenulls=True).over(over_buckets)
        elif p.op == "max":
            c = F.max(s).over(over_buckets)
        else:
            c = F.sum(s).over(over_buckets)
        carry_cols.append(c.alias(f"__carry_{p.name}"))
    carry = summary.select(*part, *carry_cols)

    joined = local.join(carry, part, "left")
    out = joined
    for p in prefixes:
        rows = F.col("__rows_before") + (F.lit(1) if p.inclusive else F.lit(0))
        out = out.withColumn(p.name, _combine(p, F.col(f"__carry_{p.name}"), F.col(f"__local_{p.name}"), rows))
    drop = ["__bucket", "__rows_before"]
    for p in prefixes:
        drop += [f"__v_{p.name}", f"__local_{p.name}", f"__carry_{p.name}"]
    return out.drop(*drop)


def has_previous(df: DataFrame, keys: Sequence[str], order: str, name: str = "has_previous",
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Flag events that have an earlier event of the same key."""
    out = ordered_scan(df, keys, order, [Prefix("__n_before", "count_true", F.lit(True))], bucket_width)
    return out.withColumn(name, F.col("__n_before") > 0).drop("__n_before")
