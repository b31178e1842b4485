"""Allocating stock to requests in request order, where refusals consume nothing.

Each request needs some quantity of one or more products.  Applied one at a
time in order, a request is accepted when every product still has enough
stock for it, and then consumes its totals; a refused request consumes
nothing.  Because a refusal frees stock for later requests, acceptance is
not a running sum, and a request spanning several products couples them.

``allocate_in_order`` reaches the sequential result in rounds.  For every
undecided request:

* if every product fits even when all earlier undecided requests succeed,
  it is accepted;
* if some product does not fit even when only the earlier accepted requests
  succeed, it is refused.

The earliest undecided request always satisfies one of the two, so every
round settles at least one request and the last round leaves exactly the
one-at-a-time result.  Long chains of requests competing for one product
would settle one request per round, so each round also folds them: an
undecided request that is short on exactly one product depends on that
product alone, and the product's requests are folded in order (with the
exact ordered fold, streamed per product) up to the first request that depends on another
product.  A round is a few shuffles over the undecided
requests and the products they touch; per-product running sums come from
the skew-safe ``ordered_scan``, so a hot product does not gather in one
task.  The decision table is checkpointed between rounds to keep plans
short; the request rows themselves are materialised once, before the
first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.fold import streamed_fold
from kirana.operators.scan import Prefix, ordered_scan
from kirana.session import cut_lineage

ACCEPTED, REFUSED, OPEN = "A", "R", "U"


def _one_round(rows: DataFrame, state: DataFrame, open_ids: DataFrame, order: str) -> DataFrame:
    """Settle what the bounds and the single-product chains decide; returns the new state."""
    live = rows.join(state.filter(F.col("state") != REFUSED), order)
    touched = live.join(open_ids, order, "left_semi").select("product_id").distinct()
    scanned = ordered_scan(live.join(touched, "product_id", "left_semi"), ["product_id"], order, [
        Prefix("__pess", "sum", F.col("total")),
        Prefix("__opt", "sum", F.when(F.col("state") == ACCEPTED, F.col("total")).otherwise(F.lit(0))),
    ]).withColumn("__fits", F.col("need") <= F.col("stock") - F.coalesce("__pess", F.lit(0))).withColumn(
        "__fails", F.col("need") > F.col("stock") - F.coalesce("__opt", F.lit(0)))
    per_request = scanned.filter(F.col("state") == OPEN).groupBy(order).agg(
        F.min(F.col("__fits").cast("int")).alias("__all_fit"),
        F.max(F.col("__fails").cast("int")).alias("__any_fails"),
        F.count_if(~F.col("__fits")).alias("__n_unsafe"),
        F.max(F.when(~F.col("__fits"), F.col("product_id"))).alias("__unsafe_product"),
    ).withColumn("__bound", F.when(F.col("__all_fit") == 1, F.lit(ACCEPTED))
                 .when(F.col("__any_fails") == 1, F.lit(REFUSED)))

    # Chains: a request undecided by the bounds that is unsafe on exactly one
    # product depends on that product alone, so that product's requests can
    # be folded in order up to the first request that depends on another.
    chain = scanned.join(per_request, order, "left").withColumn(
        "__role",
        F.when((F.col("state") == ACCEPTED) | (F.col("__bound") == ACCEPTED), F.lit("consume"))
        .when(F.col("__bound") == REFUSED, F.lit("skip"))
        .when((F.col("__n_unsafe") == 1) & (F.col("__unsafe_product") == F.col("product_id")), F.lit("decide"))
        .otherwise(F.lit("block")))
    blocks = chain.filter(F.col("__role") == "block").groupBy("product_id").agg(F.min(order).alias("__block"))
    foldable = chain.join(blocks, "product_id", "left").filter(
        F.col("__role").isin("consume", "decide")
        & (F.col("__block").isNull() | (F.col(order) < F.col("__block")))
    ).select(order, "product_id", (-F.col("total")).alias("__change"), "stock", "__role")
    folded = streamed_fold(foldable, ["product_id"], order, "__change", "stock", lower=0)
    decided = folded.filter(F.col("__role") == "decide").select(
        order, F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(REFUSED)).alias("__chain"))

    verdict = per_request.join(decided, order, "left").select(
        order, F.coalesce(F.col("__bound"), F.col("__chain")).alias("__new"))
    return state.join(verdict, order, "left").select(order, F.coalesce(F.col("__new"), F.col("state")).alias("state"))


def allocate_in_order(rows: DataFrame, order: str) -> DataFrame:
    """Accepted request ids from (order, product_id, need, total, stock) rows.

    ``order`` identifies a request and orders requests (unique per request).
    A request fits a product when ``need <= stock - consumed by earlier
    accepted requests``; on acceptance it consumes ``total``.
    """
    rows = cut_lineage(rows.select(order, "product_id", "need", "total", "stock"))
    state = cut_lineage(rows.select(order).distinct().withColumn("state", F.lit(OPEN)))
    open_ids = state.filter(F.col("state") == OPEN).select(order)
    while not open_ids.isEmpty():
        state = cut_lineage(_one_round(rows, state, open_ids, order))
        open_ids = state.filter(F.col("state") == OPEN).select(order)
    return state.filter(F.col("state") == ACCEPTED).select(order)
