"""Change-set jobs: the shop's row rules applied to whole batches of changes.

Each rule that a store would fire per row (confirm an order when its payment
completes, mark it delivered, audit a price change, merge cart lines, stamp
timestamps) is an ordinary DataFrame function over a table of changes.
Changes come from the change feed, one per ``seq`` (redelivered copies are
applied once), and are applied in ``seq`` order per key.  "The value before
this change" is a prefix over earlier changes of the key, computed with the
skew-safe ``ordered_scan``; rules that refuse changes depending on the
running state use the exact ``bounded_fold``.

Every job returns a ``JobResult``: its report plus the new versions of the
tables it changes, event rows (notifications, audit rows) and rejections.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.expressions import (
    delivered_message,
    dispatched_message,
    payment_message,
    placed_message,
    wide_money,
)
from kirana.functions.metrics import line_totals
from kirana.operators.fold import bounded_fold
from kirana.operators.ordering import global_position, keyed_position
from kirana.operators.scan import Prefix, ordered_scan
from kirana.plans.results import JobResult
from kirana.plans.stock import feed_events
from kirana.session import cut_lineage
from kirana.sources.schemas import SHIPMENT_STATUSES
from kirana.sources.tables import ShopTables

MAX_PRICE = Decimal("99999999.99")


# --------------------------------------------------------------------------- helpers


def orders_by_id(t: ShopTables) -> DataFrame:
    """One row per order id (the smallest row, should an id repeat)."""
    cols = [c for c in t.shop_order.columns if c != "order_id"]
    return t.shop_order.groupBy("order_id").agg(F.min(F.struct(*cols)).alias("__o")).select("order_id", "__o.*")


def order_owners(t: ShopTables) -> DataFrame:
    """The user of each order id, as in ``orders_by_id``, without shuffling whole orders."""
    filled = F.count("user_id") == F.count(F.lit(1))
    return t.shop_order.groupBy("order_id").agg(F.when(filled, F.min("user_id")).alias("user_id"))


def notifications(df: DataFrame, event_type: str, message: Column, at: Column,
                  seq: Column | None = None) -> DataFrame:
    """Notification rows (user, order, seq, type, message, time, unread) for ``df``."""
    return df.filter(F.col("user_id").isNotNull()).select(
        "user_id", "order_id", (seq if seq is not None else F.lit(None)).cast("bigint").alias("seq"),
        F.lit(event_type).alias("event_type"), message.alias("message"), at.alias("notified_at"),
        F.lit(False).alias("is_read"),
    )


def snapshot_time(*frames_and_cols: tuple[DataFrame, str]) -> Column:
    """Latest timestamp among the given columns: the default 'now' of a batch.

    Deriving it from the data keeps reruns identical; pass ``as_of``
    explicitly to date a batch.
    """
    maxima = [df.agg(F.max(c)).scalar() for df, c in frames_and_cols]
    return F.greatest(*maxima) if len(maxima) > 1 else maxima[0]


def _stamp(as_of, default: Column) -> Column:
    if as_of is None:
        return default
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def _replace(df: DataFrame, key: str, changes: DataFrame, cols: dict[str, str]) -> DataFrame:
    """``df`` with columns overwritten by ``changes`` (keyed by ``key``) where present."""
    renamed = changes.select(key, *[F.col(src).alias(f"__new_{dst}") for dst, src in cols.items()],
                             F.lit(True).alias("__hit"))
    joined = df.join(renamed, key, "left")
    return joined.select(*[
        F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def guard_stock(changes: DataFrame, new_stock: str = "new_stock") -> tuple[DataFrame, DataFrame]:
    """Split stock changes into those that keep stock at 0 or more and those that do not.

    ``changes`` carries the proposed ``new_stock``; the refused part gets
    ``reason = 'negative_stock'``.  A null proposal is neither (it is kept).
    """
    bad = F.col(new_stock) < 0
    return (changes.filter(~bad | F.col(new_stock).isNull()),
            changes.filter(bad).withColumn("reason", F.lit("negative_stock")))


def validate_total_changes(t: ShopTables, proposals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split proposed order totals (order_id, total_amount) into accepted and refused.

    A proposed total more than 0.01 away from the order's line total is
    refused with reason 'total_mismatch'; a gap of exactly 0.01 passes.
    """
    checked = proposals.join(line_totals(t), "order_id", "left").withColumn(
        "line_total", F.coalesce("line_total", wide_money(F.lit(0))))
    bad = F.abs(F.col("total_amount") - F.col("line_total")) > F.lit(Decimal("0.01"))
    return (checked.filter(~bad).drop("line_total"),
            checked.filter(bad).withColumn("reason", F.lit("total_mismatch")))


# --------------------------------------------------------------------------- orders


def order_notifications(t: ShopTables) -> DataFrame:
    """One 'order_placed' notification per order, dated at the order date."""
    return t.shop_order.select(
        "order_id", "user_id", F.lit("order_placed").alias("event_type"), placed_message().alias("message"),
        F.col("order_date").alias("notified_at"), F.lit(False).alias("is_read"),
    )


ORDER_NOTIFICATIONS_SQL = """
SELECT order_id, user_id, 'order_placed' AS event_type,
       'Your order #' || CAST(order_id AS VARCHAR) || ' has been placed successfully.' AS message,
       order_date AS notified_at, FALSE AS is_read
FROM shop_order
"""


def validate_order_totals(t: ShopTables) -> DataFrame:
    """Orders whose stored total is more than one cent away from their lines."""
    return (
        t.shop_order.select("order_id", F.col("total_amount").alias("stored_total"))
        .join(line_totals(t), "order_id", "left")
        .select("order_id", "stored_total", F.coalesce("line_total", wide_money(F.lit(0))).alias("line_total"))
        .withColumn("difference", wide_money(F.col("stored_total") - F.col("line_total")))
        .filter(F.abs(F.col("difference")) > F.lit(Decimal("0.01")))
    )


VALIDATE_ORDER_TOTALS_SQL = """
WITH lt AS (SELECT order_id, SUM(quantity * price_at_purchase) AS total FROM order_item GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total, CAST(COALESCE(lt.total, 0) AS DECIMAL(18,2)) AS line_total,
       CAST(o.total_amount - COALESCE(lt.total, 0) AS DECIMAL(18,2)) AS difference
FROM shop_order o LEFT JOIN lt ON lt.order_id = o.order_id
WHERE abs(o.total_amount - COALESCE(lt.total, 0)) > 0.01
"""


# --------------------------------------------------------------------------- prices


def _price_changes(t: ShopTables) -> DataFrame:
    """Applicable price changes: existing product, price present and above 0."""
    stored = t.product.groupBy("product_id").agg(F.min("price").alias("stored_price"))
    changes = feed_events(t.change_feed, "price_change", "product_id", "price", "changed_by")
    return changes.filter(F.col("price").isNotNull() & (F.col("price") > 0)).join(stored, "product_id")


def _audited_changes(t: ShopTables) -> DataFrame:
    applied = _price_changes(t)
    scanned = ordered_scan(applied, ["product_id"], "seq", [
        Prefix("__prev", "last", F.col("price")), Prefix("__n", "count_true", F.lit(True)),
    ])
    return scanned.withColumn(
        "old_price", F.when(F.col("__n") > 0, F.col("__prev")).otherwise(F.col("stored_price"))
    ).drop("__prev", "__n")


def price_audit(t: ShopTables) -> JobResult:
    """Apply price changes in seq order; audit each one that alters the price."""
    changes = cut_lineage(_audited_changes(t))
    audit = changes.filter(F.col("price") != F.col("old_price")).select(
        "seq", "product_id", "old_price", F.col("price").alias("new_price"), "changed_by",
        F.col("ts").alias("changed_at"),
    )
    final = changes.groupBy("product_id").agg(
        F.max_by("price", "seq").alias("price"), F.max("ts").alias("updated_at"))
    product = _replace(t.product, "product_id", final, {"price": "price", "updated_at": "updated_at"})
    return JobResult(audit, {"product": product, "product_price_audit": audit})


PRICE_AUDIT_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS copy FROM change_feed
                           WHERE kind = 'price_change') WHERE copy = 1),
stored AS (SELECT product_id, MIN(price) AS stored_price FROM product GROUP BY product_id),
applied AS (
  SELECT c.seq, c.ts, c.product_id, c.price, c.changed_by,
         COALESCE(LAG(c.price) OVER (PARTITION BY c.product_id ORDER BY c.seq), s.stored_price) AS old_price
  FROM ch c JOIN stored s ON s.product_id = c.product_id WHERE c.price IS NOT NULL AND c.price > 0)
SELECT seq, product_id, old_price, price AS new_price, changed_by, ts AS changed_at
FROM applied WHERE price <> old_price
"""


def preview_price_changes(t: ShopTables) -> DataFrame:
    """What the pending price changes would do to each product; nothing is written."""
    return _price_changes(t).groupBy("product_id").agg(
        F.first("stored_price").alias("current_price"),
        F.max_by("price", "seq").alias("proposed_price"),
        F.count(F.lit(1)).alias("change_count"),
    ).select(
        "product_id", "current_price", "proposed_price",
        wide_money(F.col("proposed_price") - F.col("current_price")).alias("change_amount"), "change_count",
    )


PREVIEW_PRICE_CHANGES_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS copy FROM change_feed
                           WHERE kind = 'price_change') WHERE copy = 1),
stored AS (SELECT product_id, MIN(price) AS stored_price FROM product GROUP BY product_id),
applied AS (SELECT c.*, s.stored_price FROM ch c JOIN stored s ON s.product_id = c.product_id
            WHERE c.price IS NOT NULL AND c.price > 0)
SELECT product_id, MIN(stored_price) AS current_price, arg_max(price, seq) AS proposed_price,
       CAST(arg_max(price, seq) - MIN(stored_price) AS DECIMAL(18,2)) AS change_amount, COUNT(*) AS change_count
FROM applied GROUP BY product_id
"""


def touch_products(t: ShopTables) -> DataFrame:
    """Each product's updated_at: time of its latest accepted price change, else stored."""
    latest = _price_changes(t).groupBy("product_id").agg(F.max("ts").alias("__ts"))
    return t.product.select("product_id", "updated_at").join(latest, "product_id", "left").select(
        "product_id", F.coalesce("__ts", "updated_at").alias("updated_at"))


TOUCH_PRODUCTS_SQL = """
WITH ch AS (SELECT DISTINCT seq, ts, product_id, price FROM change_feed WHERE kind = 'price_change'),
latest AS (SELECT c.product_id, MAX(c.ts) AS ts FROM ch c
           WHERE c.price IS NOT NULL AND c.price > 0 AND c.product_id IN (SELECT product_id FROM product)
           GROUP BY c.product_id)
SELECT p.product_id, COALESCE(l.ts, p.updated_at) AS updated_at FROM product p LEFT JOIN latest l USING (product_id)
"""


def reprice_category(t: ShopTables, category_name: str = "Electronics", factor: Decimal | float = Decimal("1.10"),
                     delta: Decimal | float = Decimal("0"), changed_by: str = "kirana",
                     as_of: dt.datetime | Column | None = None) -> JobResult:
    """Raise a category's prices by ``factor`` and ``delta``, rounded to cents.

    A result that is not above 0 or exceeds 99999999.99 is refused and the
    price kept; ``new_price`` is then null when the result does not fit a
    price at all.  Changed prices get an audit row and ``updated_at = as_of``.
    """
    stamp = _stamp(as_of, snapshot_time((t.product, "updated_at")))
    ids = t.category.filter(F.col("category_name") == F.lit(category_name)).select("category_id").distinct()
    target = t.product.join(F.broadcast(ids), "category_id", "left_semi")
    raw = F.round(F.col("price") * F.lit(Decimal(str(factor))) + F.lit(Decimal(str(delta))), 2)
    accepted = (raw > F.lit(0)) & (raw <= F.lit(MAX_PRICE))
    rows = target.select(
        "product_id", F.col("price").alias("old_price"), raw.try_cast("decimal(10,2)").alias("new_price"),
        accepted.alias("accepted"),
    ).withColumn("audited", F.col("accepted") & (F.col("new_price") != F.col("old_price")))
    audit = rows.filter("audited").select(
        "product_id", "old_price", "new_price", F.lit(changed_by).alias("changed_by"), stamp.alias("changed_at"))
    changed = rows.filter("audited").select("product_id", F.col("new_price").alias("price"),
                                            stamp.alias("updated_at"))
    product = _replace(t.product, "product_id", changed, {"price": "price", "updated_at": "updated_at"})
    return JobResult(rows, {"product": product, "product_price_audit": audit})


REPRICE_CATEGORY_SQL = """
WITH target AS (SELECT * FROM product WHERE category_id IN (SELECT category_id FROM category WHERE category_name = 'Electronics')),
r AS (SELECT product_id, price AS old_price, round(price * 1.10 + 0, 2) AS raw FROM target)
SELECT product_id, old_price, TRY_CAST(raw AS DECIMAL(10,2)) AS new_price, raw > 0 AND raw <= 99999999.99 AS accepted,
       (raw > 0 AND raw <= 99999999.99) AND TRY_CAST(raw AS DECIMAL(10,2)) <> old_price AS audited
FROM r
"""


def recent_price_changes(t: ShopTables, k: int = 5) -> DataFrame:
    """The ``k`` latest audited price changes of each product.

    ``row_number() <= k`` per product lets Spark cut each key to ``k`` rows
    on the map side before the shuffle, so a hot product is never gathered.
    """
    audit = price_audit(t).report
    w = Window.partitionBy("product_id").orderBy(F.col("seq").desc())
    return audit.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= k).select(
        "product_id", "seq", "old_price", "new_price",
        wide_money(F.col("new_price") - F.col("old_price")).alias("price_change_amount"), "changed_by", "changed_at",
    )


RECENT_PRICE_CHANGES_SQL = f"""
WITH audit AS ({PRICE_AUDIT_SQL}),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM audit)
SELECT product_id, seq, old_price, new_price, CAST(new_price - old_price AS DECIMAL(18,2)) AS price_change_amount,
       changed_by, changed_at
FROM ranked WHERE rn <= 5
"""


def latest_price_changes(t: ShopTables, k: int = 5) -> DataFrame:
    """The ``k`` latest audited price changes of the whole catalogue, by the time of the change."""
    return price_audit(t).report.orderBy(F.desc("changed_at"), F.desc("seq")).limit(k)


LATEST_PRICE_CHANGES_SQL = f"""
WITH audit AS ({PRICE_AUDIT_SQL})
SELECT * FROM audit ORDER BY changed_at DESC, seq DESC LIMIT 5
"""


# --------------------------------------------------------------------------- payments


def _first_rows(df: DataFrame, key: str, id_col: str, cols: list[str]) -> DataFrame:
    """Per ``key``: the row with the smallest ``id_col`` (its id and ``cols``)."""
    return df.groupBy(key).agg(F.min(F.struct(id_col, *cols)).alias("__r")).select(
        key, *[F.col(f"__r.{c}").alias(c) for c in [id_col, *cols]])


def _payment_changes(t: ShopTables) -> DataFrame:
    changes = feed_events(t.change_feed, "payment_update", "order_id", "payment_status").filter(
        F.col("order_id").isNotNull() & F.col("payment_status").isNotNull())
    first = _first_rows(t.payment, "order_id", "payment_id", ["payment_status"]).withColumnRenamed(
        "payment_status", "stored_status")
    joined = changes.join(first, "order_id")
    scanned = ordered_scan(joined, ["order_id"], "seq", [
        Prefix("__prev", "last", F.col("payment_status")), Prefix("__n", "count_true", F.lit(True)),
    ])
    prev = F.when(F.col("__n") > 0, F.col("__prev")).otherwise(F.col("stored_status"))
    fires = (F.col("payment_status") == F.lit("completed")) & ~prev.eqNullSafe(F.lit("completed"))
    return scanned.withColumn("prev_status", prev).withColumn("fires", fires).drop("__prev", "__n")


def apply_payments(t: ShopTables) -> JobResult:
    """Apply payment status changes; a move into 'completed' confirms a pending order.

    Every such move emits 'Payment received for order #<id>', even when the
    order is not pending any more.
    """
    # Rows are compared column by column, so the last one, updated_at, can't change which user and status come first.
    orders = orders_by_id(t.replace(shop_order=t.shop_order.drop("updated_at"))).select(
        "order_id", "user_id", F.col("order_status").alias("__stored"))
    # All outputs need the orders, so they are looked up once.
    changes = cut_lineage(_payment_changes(t).join(orders, "order_id", "left"))
    fired = changes.filter("fires")
    after = F.when(F.col("__stored") == F.lit("pending"), F.lit("confirmed")).otherwise(F.col("__stored"))
    report = fired.select("seq", "order_id", "user_id", payment_message().alias("message"),
                          after.alias("order_status_after"), "ts")
    final_status = changes.groupBy("order_id").agg(
        F.min("payment_id").alias("payment_id"), F.max_by("payment_status", "seq").alias("payment_status"))
    payment = _replace(t.payment, "payment_id", final_status.drop("order_id"), {"payment_status": "payment_status"})
    confirmed = fired.filter(F.col("__stored") == F.lit("pending")).groupBy("order_id").agg(
        F.min_by("ts", "seq").alias("updated_at")).withColumn("order_status", F.lit("confirmed"))
    shop_order = _replace(t.shop_order, "order_id", confirmed,
                          {"order_status": "order_status", "updated_at": "updated_at"})
    notes = notifications(fired, "payment_received", payment_message(), F.col("ts"), F.col("seq"))
    return JobResult(report, {"payment": payment, "shop_order": shop_order, "notification": notes, "applied": changes.select("seq")})


APPLY_PAYMENTS_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS copy FROM change_feed
                           WHERE kind = 'payment_update') WHERE copy = 1 AND order_id IS NOT NULL
                                                              AND payment_status IS NOT NULL),
first_pay AS (SELECT order_id, arg_min(payment_status, payment_id) AS stored_status FROM payment GROUP BY order_id),
seqd AS (
  SELECT c.seq, c.ts, c.order_id, c.payment_status,
         CASE WHEN ROW_NUMBER() OVER (PARTITION BY c.order_id ORDER BY c.seq) = 1 THEN f.stored_status
              ELSE LAG(c.payment_status) OVER (PARTITION BY c.order_id ORDER BY c.seq) END AS prev_status
  FROM ch c JOIN first_pay f ON f.order_id = c.order_id),
orders AS (SELECT order_id, MIN(user_id) AS user_id, arg_min(order_status, user_id) AS order_status
           FROM shop_order GROUP BY order_id)
SELECT s.seq, s.order_id, o.user_id, 'Payment received for order #' || CAST(s.order_id AS VARCHAR) AS message,
       CASE WHEN o.order_status = 'pending' THEN 'confirmed' ELSE o.order_status END AS order_status_after, s.ts
FROM seqd s LEFT JOIN orders o ON o.order_id = s.order_id
WHERE s.payment_status = 'completed' AND (s.prev_status IS NULL OR s.prev_status <> 'completed')
"""


def settle_latest_payments(t: ShopTables, as_of: dt.datetime | Column | None = None) -> JobResult:
    """Complete, per user, the pending payment of their newest order that has one.

    The order (newest by order date, ties to the larger id) is confirmed if
    pending, and a 'Payment received' notification is emitted for it.
    """
    stamp = _stamp(as_of, snapshot_time((t.shop_order, "order_date"), (t.payment, "payment_date")))
    pending_orders = t.payment.filter(F.col("payment_status") == F.lit("pending")).select("order_id").distinct()
    orders = orders_by_id(t).join(pending_orders, "order_id", "left_semi")
    chosen = orders.groupBy("user_id").agg(
        F.max_by(F.struct("order_id", "order_status"), F.struct("order_date", "order_id")).alias("__c")
    ).select("user_id", F.col("__c.order_id").alias("order_id"), F.col("__c.order_status").alias("__stored"))
    after = F.when(F.col("__stored") == F.lit("pending"), F.lit("confirmed")).otherwise(F.col("__stored"))
    report = chosen.select("user_id", "order_id", after.alias("order_status_after"), stamp.alias("payment_date"))
    settle = chosen.select("order_id", F.lit(True).alias("__settle"))
    pay = t.payment.join(settle, "order_id", "left")
    hit = F.col("__settle") & (F.col("payment_status") == F.lit("pending"))
    payment = pay.select(*[
        F.when(hit, F.lit("completed")).otherwise(F.col(c)).alias(c) if c == "payment_status"
        else F.when(hit, stamp).otherwise(F.col(c)).alias(c) if c == "payment_date"
        else F.col(c) for c in t.payment.columns
    ])
    confirmed = chosen.filter(F.col("__stored") == F.lit("pending")).select(
        "order_id", F.lit("confirmed").alias("order_status"), stamp.alias("updated_at"))
    shop_order = _replace(t.shop_order, "order_id", confirmed,
                          {"order_status": "order_status", "updated_at": "updated_at"})
    notes = notifications(chosen, "payment_received", payment_message(), stamp)
    return JobResult(report, {"payment": payment, "shop_order": shop_order, "notification": notes})


SETTLE_LATEST_PAYMENTS_SQL = """
WITH orders AS (SELECT order_id, MIN(user_id) AS user_id, arg_min(order_date, user_id) AS order_date,
                       arg_min(order_status, user_id) AS order_status FROM shop_order GROUP BY order_id),
cand AS (SELECT * FROM orders WHERE order_id IN (SELECT order_id FROM payment WHERE payment_status = 'pending')),
chosen AS (SELECT user_id, arg_max(order_id, (order_date, order_id)) AS order_id,
                  arg_max(order_status, (order_date, order_id)) AS order_status FROM cand GROUP BY user_id),
snap AS (SELECT GREATEST((SELECT MAX(order_date) FROM shop_order), (SELECT MAX(payment_date) FROM payment)) AS t)
SELECT c.user_id, c.order_id, CASE WHEN c.order_status = 'pending' THEN 'confirmed' ELSE c.order_status END
       AS order_status_after, snap.t AS payment_date
FROM chosen c, snap
"""


# --------------------------------------------------------------------------- shipments


def dispatch_shipments(t: ShopTables, as_of: dt.datetime | Column | None = None) -> JobResult:
    """Move every pending shipment of an existing order to 'in_transit', with a notification."""
    stamp = _stamp(as_of, snapshot_time((t.shipment, "created_at"), (t.shop_order, "order_date")))
    owners = order_owners(t)
    pending = cut_lineage(t.shipment.filter(F.col("shipment_status") == F.lit("pending")).select(
        "shipment_id", "order_id", "tracking_number").join(owners, "order_id"))
    message = dispatched_message("order_id", "tracking_number")
    report = pending.select("shipment_id", "order_id", "user_id", F.lit("shipment_dispatched").alias("event_type"),
                            message.alias("message"), stamp.alias("notified_at"))
    moved = pending.select("shipment_id", F.lit("in_transit").alias("shipment_status"))
    shipment = _replace(t.shipment, "shipment_id", moved, {"shipment_status": "shipment_status"})
    notes = notifications(pending, "shipment_dispatched", message, stamp)
    count = report.agg(F.count(F.lit(1)).alias("dispatched"))
    return JobResult(report, {"shipment": shipment, "notification": notes, "dispatched_count": count})


DISPATCH_SHIPMENTS_SQL = """
WITH owners AS (SELECT order_id, MIN(user_id) AS user_id FROM shop_order GROUP BY order_id),
snap AS (SELECT GREATEST((SELECT MAX(created_at) FROM shipment), (SELECT MAX(order_date) FROM shop_order)) AS t)
SELECT s.shipment_id, s.order_id, o.user_id, 'shipment_dispatched' AS event_type,
       'Your order #' || CAST(s.order_id AS VARCHAR) || ' has been dispatched. Tracking: ' || s.tracking_number AS message,
       snap.t AS notified_at
FROM shipment s JOIN owners o ON o.order_id = s.order_id, snap
WHERE s.shipment_status = 'pending'
"""


def _shipment_changes(t: ShopTables) -> tuple[DataFrame, DataFrame]:
    """(accepted changes with their rule columns, rejected changes with reason)."""
    changes = feed_events(t.change_feed, "shipment_update", "order_id", "shipment_status", "delivery_date").filter(
        F.col("order_id").isNotNull())
    first = _first_rows(t.shipment, "order_id", "shipment_id", ["shipment_status", "delivery_date"]).select(
        "order_id", "shipment_id", F.col("shipment_status").alias("stored_status"),
        F.col("delivery_date").alias("stored_delivery"))
    joined = changes.join(first, "order_id")
    valid = F.col("shipment_status").isin(*SHIPMENT_STATUSES)
    rejected = joined.filter(~valid | F.col("shipment_status").isNull()).select(
        "seq", "ts", "order_id", "shipment_status", F.lit("unknown_status").alias("reason"))
    accepted = joined.filter(valid)
    scanned = ordered_scan(accepted, ["order_id"], "seq", [
        Prefix("__prev", "last", F.col("shipment_status")), Prefix("__n", "count_true", F.lit(True)),
    ])
    prev = F.when(F.col("__n") > 0, F.col("__prev")).otherwise(F.col("stored_status"))
    fires = (F.col("shipment_status") == F.lit("delivered")) & ~prev.eqNullSafe(F.lit("delivered"))
    staged = scanned.withColumn("prev_status", prev).withColumn("fires", fires).drop("__prev", "__n")
    dated = ordered_scan(staged, ["order_id"], "seq", [
        Prefix("__dd_before", "last_non_null", F.col("delivery_date")),
        Prefix("__fill_before", "first_non_null", F.when(F.col("fires"), F.col("ts"))),
    ])
    row_date_before = F.coalesce("__dd_before", "stored_delivery", "__fill_before")
    dated = dated.withColumn("row_delivery_before", row_date_before).withColumn(
        "row_delivery_after",
        F.coalesce(F.col("delivery_date"), F.col("row_delivery_before"),
                   F.when(F.col("fires"), F.col("ts")))).drop("__dd_before", "__fill_before")
    return dated, rejected


def apply_deliveries(t: ShopTables) -> JobResult:
    """Apply shipment status changes; a move into 'delivered' marks the order delivered.

    The delivery date is the change's, else the one already on the shipment,
    else the change time.  Unknown statuses are refused.
    """
    changes, rejected = _shipment_changes(t)
    changes = cut_lineage(changes.join(order_owners(t), "order_id", "left"))
    fired = changes.filter("fires")
    report = fired.select("seq", "order_id", "user_id", F.col("row_delivery_after").alias("delivery_date"),
                          delivered_message().alias("message"))
    final = changes.groupBy("order_id").agg(
        F.min("shipment_id").alias("shipment_id"),
        F.max_by(F.struct("shipment_status", "row_delivery_after"), "seq").alias("__last"),
    ).select("shipment_id", F.col("__last.shipment_status").alias("shipment_status"),
             F.col("__last.row_delivery_after").alias("delivery_date"))
    shipment = _replace(t.shipment, "shipment_id", final,
                        {"shipment_status": "shipment_status", "delivery_date": "delivery_date"})
    delivered = fired.groupBy("order_id").agg(F.max_by("ts", "seq").alias("updated_at")).withColumn(
        "order_status", F.lit("delivered"))
    shop_order = _replace(t.shop_order, "order_id", delivered,
                          {"order_status": "order_status", "updated_at": "updated_at"})
    notes = notifications(fired, "order_delivered", delivered_message(), F.col("ts"), F.col("seq"))
    return JobResult(report, {"shipment": shipment, "shop_order": shop_order, "notification": notes,
                              "rejected": rejected, "applied": changes.select("seq")})


APPLY_DELIVERIES_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS copy FROM change_feed
                           WHERE kind = 'shipment_update') WHERE copy = 1 AND order_id IS NOT NULL),
first_ship AS (SELECT order_id, arg_min(shipment_status, shipment_id) AS stored_status,
                      arg_min(delivery_date, shipment_id) AS stored_delivery,
                      arg_min(shipment_id, shipment_id) AS sid FROM shipment GROUP BY order_id),
acc AS (SELECT c.seq, c.ts, c.order_id, c.shipment_status, c.delivery_date, f.stored_status, f.stored_delivery
        FROM ch c JOIN first_ship f ON f.order_id = c.order_id
        WHERE c.shipment_status IN ('pending', 'in_transit', 'out_for_delivery', 'delivered', 'returned')),
st AS (SELECT *, CASE WHEN ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY seq) = 1 THEN stored_status
                      ELSE LAG(shipment_status) OVER (PARTITION BY order_id ORDER BY seq) END AS prev_status FROM acc),
fx AS (SELECT *, shipment_status = 'delivered' AND (prev_status IS NULL OR prev_status <> 'delivered') AS fires FROM st),
dd AS (SELECT *,
         LAST(delivery_date IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dd_before,
         FIRST(CASE WHEN fires THEN ts END IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fill_before
       FROM fx),
owners AS (SELECT order_id, MIN(user_id) AS user_id FROM shop_order GROUP BY order_id)
SELECT d.seq, d.order_id, o.user_id,
       COALESCE(d.delivery_date, d.dd_before, d.stored_delivery, d.fill_before, d.ts) AS delivery_date,
       'Your order #' || CAST(d.order_id AS VARCHAR) || ' has been delivered.' AS message
FROM dd d LEFT JOIN owners o ON o.order_id = d.order_id
WHERE d.fires
"""


def notification_timeline(t: ShopTables) -> DataFrame:
    """Each user's placed, paid and delivered notifications, numbered in time order."""
    placed = order_notifications(t).filter(F.col("user_id").isNotNull()).select(
        "user_id", "order_id", F.lit(None).cast("bigint").alias("seq"), "event_type", "message", "notified_at",
        "is_read")
    paid = apply_payments(t)["notification"]
    delivered = apply_deliveries(t)["notification"]
    events = placed.unionByName(paid).unionByName(delivered)
    numbered = keyed_position(events, ["user_id"], [
        F.col("notified_at").asc_nulls_first(), F.col("event_type").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(), F.col("seq").asc_nulls_first()], "position")
    return numbered.select("user_id", "position", "event_type", "order_id", "message", "notified_at", "is_read")


# --------------------------------------------------------------------------- carts


def _cart_additions(t: ShopTables) -> DataFrame:
    return feed_events(t.change_feed, "cart_add", "cart_id", "product_id", "quantity")


class CartDecisions(NamedTuple):
    """Stored lines per (cart, product), additions folded onto them, and refused additions."""

    stored: DataFrame
    decided: DataFrame
    rejected: DataFrame


def decide_cart_additions(t: ShopTables) -> CartDecisions:
    """Accept or refuse each cart addition in seq order, starting from the stored lines' sums."""
    stored = t.cart_item.groupBy("cart_id", "product_id").agg(
        F.sum("quantity").alias("__stored_qty"),
        F.min(F.struct("cart_item_id", "added_at")).alias("__first"),
    ).select("cart_id", "product_id", "__stored_qty", F.col("__first.cart_item_id").alias("cart_item_id"),
             F.col("__first.added_at").alias("added_at"))
    adds = _cart_additions(t)
    carts = t.cart.select("cart_id").distinct().withColumn("__cart", F.lit(True))
    products = t.product.select("product_id").distinct().withColumn("__product", F.lit(True))
    checked = adds.join(carts, "cart_id", "left").join(products, "product_id", "left")
    static_reason = (
        F.when(F.col("cart_id").isNull() | F.col("__cart").isNull(), F.lit("unknown_cart"))
        .when(F.col("product_id").isNull() | F.col("__product").isNull(), F.lit("unknown_product"))
        .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
    )
    checked = checked.withColumn("__static", static_reason)
    statically_rejected = checked.filter(F.col("__static").isNotNull()).select(
        "seq", "ts", "cart_id", "product_id", "quantity", F.col("__static").alias("reason"))
    valid = checked.filter(F.col("__static").isNull()).join(
        stored.select("cart_id", "product_id", "__stored_qty"), ["cart_id", "product_id"], "left"
    ).withColumn("__initial", F.coalesce(F.col("__stored_qty"), F.lit(0)))
    folded = cut_lineage(bounded_fold(valid, ["cart_id", "product_id"], "seq", "quantity", "__initial", lower=1))
    rejected = statically_rejected.unionByName(folded.filter(~F.col("accepted")).select(
        "seq", "ts", "cart_id", "product_id", "quantity", F.lit("non_positive_quantity").alias("reason")))
    return CartDecisions(stored, folded, rejected)


def merge_cart_items(t: ShopTables) -> JobResult:
    """Merge stored lines and cart additions into one line per (cart, product).

    Stored lines of a pair are summed first (smallest id and its added_at
    kept).  Additions then apply in seq order: to an existing pair when the
    sum stays above 0, as a new pair when the quantity is positive (new id
    after the largest stored id, in seq order; added_at is the event time).
    """
    stored, folded, rejected = decide_cart_additions(t)
    accepted = folded.filter("accepted")
    finals = accepted.groupBy("cart_id", "product_id").agg(
        F.max_by("new_balance", "seq").alias("__final"),
        F.min(F.struct("seq", "ts")).alias("__created"),
        F.first("__stored_qty").alias("__stored_qty"),
    )
    created = finals.filter(F.col("__stored_qty").isNull())
    next_id = t.cart_item.agg(F.coalesce(F.max("cart_item_id"), F.lit(0))).scalar()
    created = global_position(created, [F.col("__created.seq")], "__k").select(
        "cart_id", "product_id", F.col("__final").cast("int").alias("quantity"),
        F.col("__created.ts").alias("added_at"), (next_id + F.col("__k")).alias("cart_item_id"))
    updated = stored.join(finals.select("cart_id", "product_id", "__final"), ["cart_id", "product_id"], "left").select(
        "cart_id", "product_id", F.coalesce(F.col("__final"), F.col("__stored_qty")).cast("int").alias("quantity"),
        "added_at", "cart_item_id")
    merged = updated.unionByName(created)
    return JobResult(merged, {"cart_item": merged, "rejected": rejected, "outcomes": folded})


def touch_carts(t: ShopTables) -> DataFrame:
    """Each cart's updated_at: time of its latest line change, else stored (null kept)."""
    latest = _cart_additions(t).groupBy("cart_id").agg(F.max("ts").alias("__ts"))
    return t.cart.select("cart_id", "updated_at").join(latest, "cart_id", "left").select(
        "cart_id", F.coalesce("__ts", "updated_at").alias("updated_at"))


TOUCH_CARTS_SQL = """
WITH latest AS (SELECT cart_id, MAX(ts) AS ts FROM change_feed WHERE kind = 'cart_add' GROUP BY cart_id)
SELECT c.cart_id, COALESCE(l.ts, c.updated_at) AS updated_at FROM cart c LEFT JOIN latest l USING (cart_id)
"""


# --------------------------------------------------------------------------- sign-ups and reviews


def register_users(t: ShopTables) -> JobResult:
    """Add users from sign-ups, each with a new empty cart; repeated e-mails are refused.

    Request *k* accepted in seq order gets user id = largest stored id + k and
    cart id = largest stored cart id + k.
    """
    signups = feed_events(t.change_feed, "signup", "name", "email")
    stored_emails = t.users.filter(F.col("email").isNotNull()).select("email").distinct().withColumn(
        "__taken", F.lit(True))
    reason0 = (
        F.when(F.col("name").isNull() | (F.trim("name") == F.lit("")), F.lit("missing_name"))
        .when(F.col("email").isNull() | (F.trim("email") == F.lit("")), F.lit("missing_email"))
        .when(F.col("__taken"), F.lit("duplicate_email"))
    )
    judged = signups.join(stored_emails, "email", "left").withColumn("__r0", reason0)
    firsts = judged.filter(F.col("__r0").isNull()).groupBy("email").agg(F.min("seq").alias("__first"))
    judged = cut_lineage(judged.join(firsts, "email", "left").withColumn(
        "reason", F.coalesce(F.col("__r0"), F.when(F.col("seq") != F.col("__first"), F.lit("duplicate_email")))))
    accepted = judged.filter(F.col("reason").isNull())
    max_user = t.users.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    max_cart = t.cart.agg(F.coalesce(F.max("cart_id"), F.lit(0))).scalar()
    numbered = global_position(accepted, [F.col("seq")], "__k").withColumn(
        "user_id", max_user + F.col("__k")).withColumn("cart_id", max_cart + F.col("__k"))
    report = numbered.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                             "user_id", "cart_id").unionByName(
        judged.filter(F.col("reason").isNotNull()).select(
            "seq", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("bigint").alias("user_id"),
            F.lit(None).cast("bigint").alias("cart_id")))
    new_users = numbered.select("user_id", "name", "email", F.lit(None).cast("string").alias("phone"),
                                F.lit(None).cast("string").alias("address"), F.col("ts").alias("created_at"))
    new_carts = numbered.select("cart_id", "user_id", F.col("ts").alias("created_date"), F.col("ts").alias("updated_at"))
    return JobResult(report, {
        "users": t.users.unionByName(new_users), "cart": t.cart.unionByName(new_carts),
        "new_users": new_users, "new_carts": new_carts,
        "rejected": judged.filter(F.col("reason").isNotNull()).select("seq", "ts", "name", "email", "reason"),
    })


REGISTER_USERS_SQL = """
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS copy FROM change_feed
                          WHERE kind = 'signup') WHERE copy = 1),
j AS (SELECT seq, email, CASE WHEN name IS NULL OR trim(name) = '' THEN 'missing_name'
                              WHEN email IS NULL OR trim(email) = '' THEN 'missing_email'
                              WHEN email IN (SELECT email FROM users WHERE email IS NOT NULL) THEN 'duplicate_email' END AS r0
      FROM s),
f AS (SELECT *, MIN(CASE WHEN r0 IS NULL THEN seq END) OVER (PARTITION BY email) AS first_ok FROM j),
r AS (SELECT seq, COALESCE(r0, CASE WHEN seq <> first_ok THEN 'duplicate_email' END) AS reason FROM f),
k AS (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS k FROM r WHERE reason IS NULL)
SELECT r.seq, r.reason IS NULL AS accepted, r.reason,
       (SELECT COALESCE(MAX(user_id), 0) FROM users) + k.k AS user_id,
       (SELECT COALESCE(MAX(cart_id), 0) FROM cart) + k.k AS cart_id
FROM r LEFT JOIN k ON k.seq = r.seq
"""


def add_reviews(t: ShopTables) -> JobResult:
    """Accept reviews (in review_id order) that are valid and first for their product and user."""
    products = t.product.select("product_id").distinct().withColumn("__p", F.lit(True))
    users = t.users.select("user_id").distinct().withColumn("__u", F.lit(True))
    r0 = (
        F.when(F.col("__p").isNull(), F.lit("unknown_product"))
        .when(F.col("__u").isNull(), F.lit("unknown_user"))
        .when(F.col("rating").isNull() | (F.col("rating") < 1) | (F.col("rating") > 5), F.lit("bad_rating"))
    )
    judged = t.review.join(products, "product_id", "left").join(users, "user_id", "left").withColumn("__r0", r0)
    firsts = judged.filter(F.col("__r0").isNull()).groupBy("product_id", "user_id").agg(
        F.min("review_id").alias("__first"))
    judged = cut_lineage(judged.join(firsts, ["product_id", "user_id"], "left").withColumn(
        "reason", F.coalesce(F.col("__r0"), F.when(F.col("review_id") != F.col("__first"), F.lit("duplicate")))))
    report = judged.select("review_id", F.col("reason").isNull().alias("accepted"), "reason")
    return JobResult(report, {
        "review": judged.filter(F.col("reason").isNull()).select(*t.review.columns),
        "rejected": judged.filter(F.col("reason").isNotNull()).select(*t.review.columns, "reason"),
    })


ADD_REVIEWS_SQL = """
WITH j AS (
  SELECT r.review_id, r.product_id, r.user_id,
         CASE WHEN r.product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
                   OR r.product_id IS NULL THEN 'unknown_product'
              WHEN r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
                   OR r.user_id IS NULL THEN 'unknown_user'
              WHEN r.rating IS NULL OR r.rating < 1 OR r.rating > 5 THEN 'bad_rating' END AS r0
  FROM review r),
f AS (SELECT *, MIN(CASE WHEN r0 IS NULL THEN review_id END) OVER (PARTITION BY product_id, user_id) AS first_ok FROM j)
SELECT review_id, COALESCE(r0, CASE WHEN review_id <> first_ok THEN 'duplicate' END) IS NULL AS accepted,
       COALESCE(r0, CASE WHEN review_id <> first_ok THEN 'duplicate' END) AS reason
FROM f
"""
