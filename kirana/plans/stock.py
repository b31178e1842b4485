"""Stock jobs: ordered adjustments, capped restocking and topping up.

Adjustments come from the change feed (kind ``stock_adjust``), one per
``seq``; redelivered copies are applied once.  Requests are applied in
``seq`` order per product and a refused request changes nothing, exactly as
applying them one at a time would.  The ordered fold is
``kirana.operators.fold.bounded_fold``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.fold import ABOVE, BELOW, MISSING, bounded_fold
from kirana.plans.results import JobResult
from kirana.session import cut_lineage
from kirana.sources.tables import ShopTables

UNKNOWN_PRODUCT = "unknown_product"
NEGATIVE_STOCK = "negative_stock"
ABOVE_CAP = "above_cap"
MISSING_QUANTITY = "missing_quantity"


def feed_events(feed: DataFrame, kind: str, *cols: str) -> DataFrame:
    """Events of one kind, one row per seq (redelivered copies dropped)."""
    return feed.filter(F.col("kind") == F.lit(kind)).select("seq", "ts", *cols).dropDuplicates(["seq"])


def stock_levels(t: ShopTables) -> DataFrame:
    """Stored stock per product id (the smallest, should an id repeat)."""
    return t.product.groupBy("product_id").agg(F.min("stock_quantity").alias("stored_stock"))


def apply_stock_changes(requests: DataFrame, stock: DataFrame, cap: int | None = None) -> DataFrame:
    """Fold signed ``quantity`` changes per product from ``stored_stock``.

    ``requests`` has seq, ts, product_id, quantity.  Returns one row per
    request with old_stock, new_stock, accepted and reason.
    """
    joined = requests.join(stock, "product_id", "left")
    unknown = joined.filter(F.col("stored_stock").isNull())
    known = joined.filter(F.col("stored_stock").isNotNull())
    folded = bounded_fold(known, ["product_id"], "seq", "quantity", "stored_stock", lower=0, cap=cap)
    reason = (F.when(F.col("reason") == F.lit(BELOW), F.lit(NEGATIVE_STOCK))
              .when(F.col("reason") == F.lit(ABOVE), F.lit(ABOVE_CAP))
              .when(F.col("reason") == F.lit(MISSING), F.lit(MISSING_QUANTITY)))
    applied = folded.select(
        "seq", "ts", "product_id", "quantity",
        F.col("old_balance").cast("int").alias("old_stock"), F.col("new_balance").cast("int").alias("new_stock"),
        "accepted", reason.alias("reason"),
    )
    rejected_unknown = unknown.select(
        "seq", "ts", "product_id", "quantity", F.lit(None).cast("int").alias("old_stock"),
        F.lit(None).cast("int").alias("new_stock"), F.lit(False).alias("accepted"),
        F.lit(UNKNOWN_PRODUCT).alias("reason"),
    )
    return applied.unionByName(rejected_unknown)


def _final_products(t: ShopTables, outcomes: DataFrame) -> DataFrame:
    """Products with the stock after their last request and the time of the last accepted one."""
    last = outcomes.filter(F.col("old_stock").isNotNull()).groupBy("product_id").agg(
        F.max_by("new_stock", "seq").alias("__final"),
        F.max(F.when(F.col("accepted"), F.col("ts"))).alias("__touched"),
    )
    return t.product.join(last, "product_id", "left").select(
        *[F.coalesce("__final", "stock_quantity").alias("stock_quantity") if c == "stock_quantity"
          else F.coalesce("__touched", "updated_at").alias("updated_at") if c == "updated_at"
          else F.col(c) for c in t.product.columns]
    )


def adjust_stock(t: ShopTables, cap: int | None = None) -> JobResult:
    """Apply signed stock adjustments in seq order, refusing negative results.

    With ``cap``, increases that would lift stock above it are refused as well
    (stock equal to the cap is accepted; decreases are never refused for the
    cap).
    """
    requests = feed_events(t.change_feed, "stock_adjust", "product_id", "quantity")
    outcomes = cut_lineage(apply_stock_changes(requests, stock_levels(t), cap))
    report = outcomes.select("seq", "product_id", "old_stock", "new_stock", "accepted", "reason")
    return JobResult(report, {
        "product": _final_products(t, outcomes),
        "rejected": outcomes.filter(~F.col("accepted")).select("seq", "ts", "product_id", "quantity", "reason"),
    })


def restock_with_cap(t: ShopTables, cap: int = 200) -> JobResult:
    """Stock adjustments in order, refusing negative stock and increases above ``cap``."""
    return adjust_stock(t, cap=cap)


def _stock_walk_sql(cap: int | None) -> str:
    cap_reject = f"(k.quantity > 0 AND w.new_stock + k.quantity > {cap})" if cap is not None else "FALSE"
    cap_reject0 = f"(quantity > 0 AND stock + quantity > {cap})" if cap is not None else "FALSE"
    return f"""
WITH RECURSIVE req AS (
  SELECT seq, product_id, quantity FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS copy FROM change_feed WHERE kind = 'stock_adjust') WHERE copy = 1),
stock AS (SELECT product_id, MIN(stock_quantity) AS stock FROM product GROUP BY product_id),
known AS (
  SELECT r.seq, r.product_id, r.quantity, s.stock,
         ROW_NUMBER() OVER (PARTITION BY r.product_id ORDER BY r.seq) AS rn
  FROM req r JOIN stock s ON s.product_id = r.product_id),
walk AS (
  SELECT product_id, rn, seq, stock AS old_stock,
         CASE WHEN quantity IS NULL OR stock + quantity < 0 OR {cap_reject0} THEN stock
              ELSE stock + quantity END AS new_stock,
         NOT (quantity IS NULL OR stock + quantity < 0 OR {cap_reject0}) AS accepted,
         CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN stock + quantity < 0 THEN 'negative_stock'
              WHEN {cap_reject0} THEN 'above_cap' END AS reason
  FROM known WHERE rn = 1
  UNION ALL
  SELECT k.product_id, k.rn, k.seq, w.new_stock,
         CASE WHEN k.quantity IS NULL OR w.new_stock + k.quantity < 0 OR {cap_reject} THEN w.new_stock
              ELSE w.new_stock + k.quantity END,
         NOT (k.quantity IS NULL OR w.new_stock + k.quantity < 0 OR {cap_reject}),
         CASE WHEN k.quantity IS NULL THEN 'missing_quantity' WHEN w.new_stock + k.quantity < 0 THEN 'negative_stock'
              WHEN {cap_reject} THEN 'above_cap' END
  FROM walk w JOIN known k ON k.product_id = w.product_id AND k.rn = w.rn + 1)
SELECT seq, product_id, CAST(old_stock AS INTEGER) AS old_stock, CAST(new_stock AS INTEGER) AS new_stock,
       accepted, reason FROM walk
UNION ALL
SELECT r.seq, r.product_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), FALSE, 'unknown_product'
FROM req r WHERE NOT EXISTS (SELECT 1 FROM stock s WHERE s.product_id = r.product_id)
"""


ADJUST_STOCK_SQL = _stock_walk_sql(None)
RESTOCK_WITH_CAP_SQL = _stock_walk_sql(200)


def top_up_stock(t: ShopTables, floor: int = 20, as_of: dt.datetime | Column | None = None) -> JobResult:
    """Raise every product's stock to at least ``floor``; changed rows get ``updated_at = as_of``.

    By default that is the latest ``updated_at`` of all products, so reruns write the same rows.
    """
    stamp = t.product.agg(F.max("updated_at")).scalar() if as_of is None else _as_of(as_of)
    new_stock = F.greatest(F.col("stock_quantity"), F.lit(floor))
    changed = new_stock != F.col("stock_quantity")
    report = t.product.select(
        "product_id", F.col("stock_quantity").alias("old_stock"), new_stock.alias("new_stock"),
        changed.alias("changed"),
    )
    product = t.product.select(
        *[new_stock.alias(c) if c == "stock_quantity"
          else F.when(changed, stamp).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
          else F.col(c) for c in t.product.columns]
    )
    return JobResult(report, {"product": product})


TOP_UP_STOCK_SQL = """
SELECT product_id, stock_quantity AS old_stock, GREATEST(stock_quantity, 20) AS new_stock,
       GREATEST(stock_quantity, 20) <> stock_quantity AS changed
FROM product
"""


def _as_of(as_of: dt.datetime | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")
