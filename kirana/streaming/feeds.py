"""Streaming forms of the shop's row rules over the change feed.

The change feed is read as a file stream in micro-batches.  Its events may
arrive in any order and more than once; ``seq`` decides in which order they
apply.  Each micro-batch takes two steps:

1. its events are added to a log in the stream's folder;
2. the batch form of the rule runs over the logged events of those keys
   (orders, products or carts) that the micro-batch names, starting from the
   stored rows of these keys, and its rows become the keys' newest result.

So a late event corrects what was derived without it, no event is skipped, and
a redelivered copy changes nothing.  The final result is each key's newest one.

A restart goes on after the last finished micro-batch.  One that was cut short
runs again under a new attempt number, and the newest attempt counts; nothing
written earlier is replaced.

Cost: a micro-batch reads the log's rows of the stream's own event kinds once,
and runs the rule for the named keys only.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from kirana.plans import changes, stock
from kirana.sources.schemas import CHANGE_FEED
from kirana.sources.tables import ShopTables

#: A feed table may be one file, several files or folders of part files.
FEED_GLOB = "change_feed*.parquet"


@dataclass(frozen=True)
class FeedRule:
    """A rule whose result for one ``key`` depends only on the events and stored rows of that key."""

    kinds: tuple[str, ...]
    key: str
    stored: tuple[str, ...]
    derive: Callable[[ShopTables], DataFrame]


def feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed files of ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(CHANGE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{FEED_GLOB}")


def _read_attempts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    versioned = StructType([*schema.fields]).add("batch", LongType()).add("attempt", LongType())
    return spark.read.schema(versioned).parquet(folder)


def _of_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is among ``keys`` (one column, ``__key``); null is a key like any other."""
    return rows.join(keys, F.col(key).eqNullSafe(F.col("__key")), "left_semi")


def follow_feed(spark: SparkSession, feed_dir: str, t: ShopTables, work_dir: str, rule: FeedRule,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply ``rule`` to the available feed files not yet seen; returns the newest result of every key.

    ``work_dir`` holds the log, the results and the progress of this stream.
    """
    base = work_dir.rstrip("/")
    log, results = f"{base}/events", f"{base}/results"

    def step(arrived: DataFrame, batch: int) -> None:
        attempt = f"batch={batch}/attempt={time.time_ns()}"
        arrived.write.parquet(f"{log}/{attempt}")
        logged = _read_attempts(spark, log, CHANGE_FEED)
        named = logged.filter(F.col("batch") == batch).select(F.col(rule.key).alias("__key")).distinct()
        events = _of_keys(logged, rule.key, named).select(*CHANGE_FEED.fieldNames())
        stored = {name: _of_keys(t[name], rule.key, named) for name in rule.stored}
        rule.derive(t.replace(change_feed=events, **stored)).write.parquet(f"{results}/{attempt}")

    events = feed_stream(spark, feed_dir, max_files_per_trigger).filter(F.col("kind").isin(*rule.kinds))
    query = events.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/checkpoint").trigger(
        availableNow=True).start()
    query.awaitTermination()

    schema = rule.derive(t).schema
    newest = _read_attempts(spark, log, CHANGE_FEED).groupBy(F.col(rule.key).alias("__key")).agg(
        F.max(F.struct("batch", "attempt")).alias("__newest"))
    is_newest = F.col(rule.key).eqNullSafe(F.col("__key")) & (F.struct("batch", "attempt") == F.col("__newest"))
    return _read_attempts(spark, results, schema).join(newest, is_newest, "left_semi").select(*schema.fieldNames())


# --------------------------------------------------------------------------- orders


def _order_notifications(t: ShopTables) -> DataFrame:
    paid, delivered = changes.apply_payments(t)["notification"], changes.apply_deliveries(t)["notification"]
    return paid.unionByName(delivered).select("seq", "user_id", "order_id", "event_type", "message", "notified_at")


def _order_states(t: ShopTables) -> DataFrame:
    """Orders named by an event, after payments and then deliveries.

    A delivery sets the status whatever it was, so applying all payments first
    ends in the same state as taking the events of both kinds in turn.
    """
    named = t.change_feed.select("order_id").distinct()
    orders = changes.orders_by_id(t).join(named, "order_id", "left_semi").select(*t.shop_order.columns)
    start = t.replace(shop_order=orders)
    paid = changes.apply_payments(start)
    delivered = changes.apply_deliveries(start.replace(shop_order=paid["shop_order"]))
    confirmed = paid.report.join(orders.filter(F.col("order_status") == "pending"), "order_id", "left_semi")
    fired = confirmed.select("order_id").union(delivered.report.select("order_id")).distinct().withColumn(
        "changed", F.lit(True))
    return delivered["shop_order"].join(fired, "order_id", "left").select(
        "order_id", "order_status", "updated_at", F.coalesce("changed", F.lit(False)).alias("changed"))


ORDER_KINDS, ORDER_TABLES = ("payment_update", "shipment_update"), ("payment", "shipment", "shop_order")
NOTIFICATIONS = FeedRule(ORDER_KINDS, "order_id", ORDER_TABLES, _order_notifications)
ORDER_STATES = FeedRule(ORDER_KINDS, "order_id", ORDER_TABLES, _order_states)


def notification_stream(spark: SparkSession, feed_dir: str, t: ShopTables, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment-received and delivered notifications emitted from the feed as a stream."""
    return follow_feed(spark, feed_dir, t, work_dir, NOTIFICATIONS, max_files_per_trigger)


def order_status_stream(spark: SparkSession, feed_dir: str, t: ShopTables, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Final status of every existing order named by a payment or shipment update."""
    return follow_feed(spark, feed_dir, t, work_dir, ORDER_STATES, max_files_per_trigger)


# --------------------------------------------------------------------------- prices and stock


PRICES = FeedRule(("price_change",), "product_id", ("product",), lambda t: changes.price_audit(t).report)
ADJUSTMENTS = FeedRule(("stock_adjust",), "product_id", ("product",), lambda t: stock.adjust_stock(t).report)


def price_audit_stream(spark: SparkSession, feed_dir: str, t: ShopTables, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit rows of price changes that alter a product's price, as a stream."""
    return follow_feed(spark, feed_dir, t, work_dir, PRICES, max_files_per_trigger)


def stock_stream(spark: SparkSession, feed_dir: str, t: ShopTables, work_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Final stock balance and outcome counts per product named by an adjustment.

    Refused adjustments are written with their reason to ``rejected`` in ``work_dir``, in a folder per run.
    """
    decided = follow_feed(spark, feed_dir, t, work_dir, ADJUSTMENTS, max_files_per_trigger)
    decided.filter(~F.col("accepted")).write.parquet(f"{work_dir.rstrip('/')}/rejected/run={time.time_ns()}")
    return decided.filter(F.col("old_stock").isNotNull()).groupBy("product_id").agg(
        F.max_by("new_stock", "seq").alias("stock"), F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"))


# --------------------------------------------------------------------------- carts


def _cart_states(t: ShopTables) -> DataFrame:
    latest = t.change_feed.groupBy("cart_id").agg(F.max("ts").alias("cart_updated_at"))
    return changes.decide_cart_additions(t).decided.filter("accepted").groupBy("cart_id", "product_id").agg(
        F.max_by("new_balance", "seq").cast("int").alias("quantity")).join(latest, "cart_id")


CARTS = FeedRule(("cart_add",), "cart_id", ("cart", "cart_item"), _cart_states)


def cart_stream(spark: SparkSession, feed_dir: str, t: ShopTables, work_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Cart lines touched by accepted additions, with each cart's last change time."""
    return follow_feed(spark, feed_dir, t, work_dir, CARTS, max_files_per_trigger)
