"""Exact ordered folds of a bounded balance per key.

A request that would push a balance out of bounds is refused and changes
nothing, so later requests see the unrefused balance.  That is not a running
sum: whether request *i* is accepted depends on which earlier ones were.

``bounded_fold`` computes the sequential result in three steps:

1. Assume every request is accepted and compute this assumed balance with the
   skew-safe ``ordered_scan``.
2. Find the requests that may be refused.  Refusals only raise a balance above
   the assumed one, and by at least as much as the assumed one fell below the
   bound.  So a request is certainly accepted unless it takes the assumed
   balance below the bound and below every earlier value: only such new lows
   are decided one at a time, by a pandas function that streams them in
   ``(key, order)`` order with one number of state.
3. The true balance is the assumed one less the refused changes before it,
   which a second scan adds up.

A key with very many requests is thus spread over many tasks, and one task sees
only those of its requests that meet the bound.  With an upper bound as well, or
where the balance starts below the lower one and the first request does not lift
it, all requests from the first break of a bound on are decided one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.ordering import keys_in_order
from kirana.operators.scan import DEFAULT_BUCKET_WIDTH, Prefix, ordered_scan

BELOW = "below_lower"
ABOVE = "above_cap"
MISSING = "missing_change"


def _fold_batches(keys: Sequence[str], lower: int, cap: int | None):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        balance = 0
        for pdf in batch_iter(batches):
            n = len(pdf)
            key_cols = [pdf[k].tolist() for k in keys]
            changes = pdf["__fold_change"].tolist()
            starts = pdf["__fold_start"].tolist()
            old = [0] * n
            new = [0] * n
            ok = [False] * n
            why = [None] * n
            missing = pdf["__fold_missing"].tolist()
            for i in range(n):
                key = tuple(col[i] for col in key_cols)
                if key != current:
                    current = key
                    balance = int(starts[i])
                old[i] = balance
                if missing[i]:
                    why[i] = MISSING
                    new[i] = balance
                    continue
                c = int(changes[i])
                proposed = balance + c
                if proposed < lower:
                    why[i] = BELOW
                elif cap is not None and c > 0 and proposed > cap:
                    why[i] = ABOVE
                else:
                    ok[i] = True
                    balance = proposed
                new[i] = balance
            out = pdf.drop(columns=["__fold_change", "__fold_start", "__fold_missing"])
            out["__old"] = old
            out["__new"] = new
            out["__accepted"] = ok
            out["__reason"] = why
            yield out

    return fold


def batch_iter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if len(pdf):
            yield pdf


def _refuse_batches(keys: Sequence[str], order: str, lower: int, cap: int | None):
    """Find the refused requests among those that may be; all others before them were accepted."""
    def refuse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, refused = None, 0
        for pdf in batch_iter(batches):
            why = []
            for *key, assumed, change in zip(*[pdf[c].tolist() for c in [*keys, "__bal", "__fold_change"]]):
                if key != current:
                    current, refused = key, 0
                proposed = assumed - refused
                reason = BELOW if proposed < lower else ABOVE if cap is not None and change > 0 and proposed > cap else None
                if reason:
                    refused += change
                why.append(reason)
            yield pdf[[*keys, order]].assign(__why=why).dropna(subset="__why")

    return refuse


def bounded_fold(events: DataFrame, keys: Sequence[str], order: str, change: str, start: str,
                 lower: int, cap: int | None = None,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Apply ``change`` per key in ``order`` from ``start``, refusing out-of-bound results.

    A request is refused with ``below_lower`` when ``balance + change <
    lower``, or with ``above_cap`` when ``change > 0`` and ``balance + change
    > cap``.  ``start`` must be the same on every row of a key.  Adds
    ``old_balance``, ``new_balance`` (balance before and after the request),
    ``accepted`` and ``reason``.  A request with a null ``change`` is refused
    with ``missing_change`` and leaves the balance as it is.
    """
    keys = list(keys)
    base = events.withColumn("__fold_change", F.coalesce(F.col(change).cast("long"), F.lit(0)))
    assumed = ordered_scan(base, keys, order, [Prefix("__run", "sum", F.col("__fold_change"), inclusive=True)],
                           bucket_width).withColumn("__bal", F.col(start).cast("long") + F.col("__run")).drop("__run")
    contested = contested_requests(assumed, keys, order, change, start, lower, cap, bucket_width)
    refused = keys_in_order(contested, keys, order).mapInPandas(
        _refuse_batches(keys, order, lower, cap),
        T.StructType([*[events.schema[c] for c in [*keys, order]], T.StructField("__why", T.StringType())]))
    decided = ordered_scan(
        assumed.join(refused, [*keys, order], "left"), keys, order,
        [Prefix("__refused", "sum", F.when(F.col("__why").isNotNull(), F.col("__fold_change")).otherwise(0))], bucket_width)
    old = F.col("__bal") - F.col("__fold_change") - F.col("__refused")
    reason = F.when(F.col(change).isNull(), F.lit(MISSING)).otherwise(F.col("__why"))
    return decided.select(
        *events.columns, old.alias("old_balance"),
        F.when(reason.isNull(), old + F.col("__fold_change")).otherwise(old).alias("new_balance"),
        reason.isNull().alias("accepted"), reason.alias("reason"))


def contested_requests(assumed: DataFrame, keys: Sequence[str], order: str, change: str, start: str, lower: int,
                       cap: int | None, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The requests that may be refused, given the balance ``__bal`` if none were."""
    below = F.col("__bal") < lower
    if cap is None:
        found = ordered_scan(assumed, keys, order, [
            Prefix("__fall", "max", -F.col("__bal")),
            Prefix("__starts_below", "first_non_null", below & (F.col(start) < lower), inclusive=True)], bucket_width)
        may_fail = F.col("__starts_below") | (F.col("__bal") < F.least(F.lit(lower), -F.col("__fall")))
    else:
        breaks = below | ((F.col("__fold_change") > 0) & (F.col("__bal") > cap))
        found = ordered_scan(assumed, keys, order, [Prefix("__broken", "max", breaks.cast("int"), inclusive=True)], bucket_width)
        may_fail = F.col("__broken") == 1
    return found.where(may_fail & F.col(change).isNotNull()).select(*keys, order, "__bal", "__fold_change")


def streamed_fold(events: DataFrame, keys: Sequence[str], order: str, change: str, start: str,
                  lower: int, cap: int | None = None) -> DataFrame:
    """Like ``bounded_fold``, but every row of every key is decided one at a time.

    For callers that already know all rows are contested (or are few), this
    skips the scans.  Adds the same four columns.
    """
    keys = list(keys)
    base = (events.withColumn("__fold_missing", F.col(change).isNull())
            .withColumn("__fold_change", F.coalesce(F.col(change).cast("long"), F.lit(0)))
            .withColumn("__fold_start", F.col(start).cast("long")))
    out_schema = T.StructType(
        [f for f in events.schema.fields]
        + [T.StructField("__old", T.LongType()), T.StructField("__new", T.LongType()),
           T.StructField("__accepted", T.BooleanType()), T.StructField("__reason", T.StringType())]
    )
    return (
        keys_in_order(base.select(*events.columns, "__fold_change", "__fold_start", "__fold_missing"), keys, order)
        .mapInPandas(_fold_batches(keys, lower, cap), out_schema)
        .select(*events.columns, F.col("__old").alias("old_balance"), F.col("__new").alias("new_balance"),
                F.col("__accepted").alias("accepted"), F.col("__reason").alias("reason"))
    )
