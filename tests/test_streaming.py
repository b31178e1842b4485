"""Each stream, fed in several files out of seq order with a restart, equals its batch form."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kirana.plans import changes, stock
from kirana.sources.tables import ShopTables
from kirana.streaming import feeds


def _split_feed(src_root: str, dest: str, parts: int) -> list[str]:
    """Write the feed in arrival order (seq order) as ``parts`` files, not yet visible.

    A redelivered copy of a seq goes into the file after its first copy, so
    copies also cross micro-batches.
    """
    table = pq.read_table(f"{src_root}/change_feed.parquet")
    rows = sorted(enumerate(table.column("seq").to_pylist()), key=lambda r: (r[1], r[0]))
    n = len(rows)
    part_of, seen = {}, set()
    for pos, (idx, seq) in enumerate(rows):
        part = pos * parts // n
        if seq in seen:
            part = min(part + 1, parts - 1)
        seen.add(seq)
        part_of[idx] = part
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        take = [idx for idx, _ in rows if part_of[idx] == i]
        path = f"{dest}/staged_{i:03d}.parquet.tmp"
        pq.write_table(table.take(take), path)
        paths.append(path)
    return paths


def _publish(path: str) -> None:
    name = os.path.basename(path).replace("staged_", "change_feed_").replace(".tmp", "")
    os.replace(path, os.path.join(os.path.dirname(path), name))


def _run_with_restart(spark, root, scratch, fn):
    feed_dir = f"{scratch}/feed"
    staged = _split_feed(root, feed_dir, 4)
    t = ShopTables.read(spark, root)
    for i in (3, 1):
        _publish(staged[i])
    fn(spark, feed_dir, t, f"{scratch}/work", max_files_per_trigger=1).count()
    for i in (0, 2):
        _publish(staged[i])
    return fn(spark, feed_dir, t, f"{scratch}/work", max_files_per_trigger=1)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(params=["sf", "odd"])
def root(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_notification_stream_equals_batch(spark, root, scratch):
    got = _run_with_restart(spark, root, scratch, feeds.notification_stream)
    t = ShopTables.read(spark, root)
    pay = changes.apply_payments(t).report.select(
        "seq", "user_id", "order_id", F.lit("payment_received").alias("event_type"), "message",
        F.col("ts").alias("notified_at"))
    dlv = changes.apply_deliveries(t).report.join(
        t.change_feed.select("seq", "ts").dropDuplicates(["seq"]), "seq").select(
        "seq", "user_id", "order_id", F.lit("order_delivered").alias("event_type"), "message",
        F.col("ts").alias("notified_at"))
    cols = ["seq", "user_id", "order_id", "event_type", "message", "notified_at"]
    assert _rows(got, cols) == _rows(pay.unionByName(dlv), cols)


def test_price_audit_stream_equals_batch(spark, root, scratch):
    got = _run_with_restart(spark, root, scratch, feeds.price_audit_stream)
    want = changes.price_audit(ShopTables.read(spark, root)).report
    cols = ["seq", "product_id", "old_price", "new_price", "changed_by", "changed_at"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stock_stream_equals_batch(spark, root, scratch):
    got = _run_with_restart(spark, root, scratch, feeds.stock_stream)
    rep = stock.adjust_stock(ShopTables.read(spark, root)).report.filter(F.col("old_stock").isNotNull())
    want = rep.groupBy("product_id").agg(
        F.max_by("new_stock", "seq").alias("stock"), F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"))
    cols = ["product_id", "stock", "accepted", "rejected"]
    assert _rows(got, cols) == _rows(want, cols)


def test_cart_stream_equals_batch(spark, root, scratch):
    got = _run_with_restart(spark, root, scratch, feeds.cart_stream)
    t = ShopTables.read(spark, root)
    merged = changes.merge_cart_items(t)
    touched = merged["outcomes"].filter("accepted").select("cart_id", "product_id").distinct()
    want = merged.report.join(touched, ["cart_id", "product_id"]).join(
        changes.touch_carts(t).withColumnRenamed("updated_at", "cart_updated_at"), "cart_id").select(
        "cart_id", "product_id", "quantity", "cart_updated_at")
    cols = ["cart_id", "product_id", "quantity", "cart_updated_at"]
    assert _rows(got, cols) == _rows(want, cols)


def order_status_model(root):
    """Apply payment and delivery rules one event at a time over the stored rows."""
    def read(n):
        return pq.read_table(f"{root}/{n}.parquet").to_pylist()

    pay, ship, orders = {}, {}, {}
    for p in sorted(read("payment"), key=lambda r: r["payment_id"]):
        pay.setdefault(p["order_id"], p["payment_status"])
    for s in sorted(read("shipment"), key=lambda r: r["shipment_id"]):
        ship.setdefault(s["order_id"], s["shipment_status"])
    for o in read("shop_order"):
        orders[o["order_id"]] = [o["order_status"], o["updated_at"], False]
    named, seen = set(), set()
    valid = {"pending", "in_transit", "out_for_delivery", "delivered", "returned"}
    for e in sorted(read("change_feed"), key=lambda e: e["seq"]):
        if e["seq"] in seen or e["kind"] not in ("payment_update", "shipment_update") or e["order_id"] is None:
            continue
        seen.add(e["seq"])
        oid = e["order_id"]
        named.add(oid)
        o = orders.get(oid)
        if e["kind"] == "payment_update":
            if oid not in pay or e["payment_status"] is None:
                continue
            if e["payment_status"] == "completed" and pay[oid] != "completed" and o and o[0] == "pending":
                o[0], o[1], o[2] = "confirmed", e["ts"], True
            pay[oid] = e["payment_status"]
        else:
            if oid not in ship or e["shipment_status"] not in valid:
                continue
            if e["shipment_status"] == "delivered" and ship[oid] != "delivered" and o:
                o[0], o[1], o[2] = "delivered", e["ts"], True
            ship[oid] = e["shipment_status"]
    def norm(ts):
        return ts.replace(tzinfo=None) if ts else None

    return sorted((oid, orders[oid][0], norm(orders[oid][1]), orders[oid][2]) for oid in named if oid in orders)


def test_order_status_stream_equals_model(spark, root, scratch):
    got = _run_with_restart(spark, root, scratch, feeds.order_status_stream)
    assert _rows(got, ["order_id", "order_status", "updated_at", "changed"]) == order_status_model(root)


def test_feed_may_be_a_folder_of_part_files(spark, tiny_dir, scratch):
    t = ShopTables.read(spark, tiny_dir)
    t.change_feed.repartition(3).write.parquet(f"{scratch}/in/change_feed.parquet")
    found = feeds.price_audit_stream(spark, f"{scratch}/in", t, f"{scratch}/out")
    assert found.count() == changes.price_audit(t).report.count() > 0
