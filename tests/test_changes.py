"""Change-set jobs against reference SQL, a sequential model and small cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kirana.plans import changes
from kirana.sources.schemas import CART, CART_ITEM, CHANGE_FEED, PRODUCT, SHIPMENT, SHOP_ORDER
from kirana.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck

CASES = [
    (changes.order_notifications, changes.ORDER_NOTIFICATIONS_SQL),
    (changes.validate_order_totals, changes.VALIDATE_ORDER_TOTALS_SQL),
    (lambda t: changes.price_audit(t).report, changes.PRICE_AUDIT_SQL),
    (changes.preview_price_changes, changes.PREVIEW_PRICE_CHANGES_SQL),
    (changes.touch_products, changes.TOUCH_PRODUCTS_SQL),
    (lambda t: changes.reprice_category(t).report, changes.REPRICE_CATEGORY_SQL),
    (changes.recent_price_changes, changes.RECENT_PRICE_CHANGES_SQL),
    (lambda t: changes.apply_payments(t).report, changes.APPLY_PAYMENTS_SQL),
    (lambda t: changes.settle_latest_payments(t).report, changes.SETTLE_LATEST_PAYMENTS_SQL),
    (lambda t: changes.dispatch_shipments(t).report, changes.DISPATCH_SHIPMENTS_SQL),
    (lambda t: changes.apply_deliveries(t).report, changes.APPLY_DELIVERIES_SQL),
    (changes.touch_carts, changes.TOUCH_CARTS_SQL),
    (lambda t: changes.register_users(t).report, changes.REGISTER_USERS_SQL),
    (lambda t: changes.add_reviews(t).report, changes.ADD_REVIEWS_SQL),
]
IDS = ["order_notifications", "validate_order_totals", "price_audit", "preview_price_changes", "touch_products",
       "reprice_category", "recent_price_changes", "apply_payments", "settle_latest_payments",
       "dispatch_shipments", "apply_deliveries", "touch_carts", "register_users", "add_reviews"]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_change_job_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(ShopTables.read(spark, root)), duck(root), sql)


def _merge_model(root):
    """Apply stored lines and cart additions one at a time, the plain way."""
    items = pq.read_table(f"{root}/cart_item.parquet").to_pylist()
    carts = {r["cart_id"] for r in pq.read_table(f"{root}/cart.parquet").to_pylist()}
    products = {r["product_id"] for r in pq.read_table(f"{root}/product.parquet").to_pylist()}
    feed = pq.read_table(f"{root}/change_feed.parquet").to_pylist()
    pairs = {}
    for r in sorted(items, key=lambda r: r["cart_item_id"]):
        key = (r["cart_id"], r["product_id"])
        if key in pairs:
            pairs[key][0] += r["quantity"]
        else:
            pairs[key] = [r["quantity"], r["added_at"], r["cart_item_id"]]
    next_id = max(r["cart_item_id"] for r in items)
    seen = set()
    for e in sorted(feed, key=lambda e: e["seq"]):
        if e["kind"] != "cart_add" or e["seq"] in seen:
            continue
        seen.add(e["seq"])
        key = (e["cart_id"], e["product_id"])
        if e["cart_id"] not in carts or e["product_id"] not in products or e["quantity"] is None:
            continue
        if key in pairs:
            if pairs[key][0] + e["quantity"] > 0:
                pairs[key][0] += e["quantity"]
        elif e["quantity"] > 0:
            next_id += 1
            pairs[key] = [e["quantity"], e["ts"], next_id]
    return sorted((k[0], k[1], v[0], v[1].replace(tzinfo=None) if v[1] else None, v[2]) for k, v in pairs.items())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_merge_cart_items_matches_sequential_model(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    got = changes.merge_cart_items(ShopTables.read(spark, root)).report
    rows = sorted((r.cart_id, r.product_id, r.quantity, r.added_at, r.cart_item_id) for r in got.collect())
    assert rows == _merge_model(root)


T0 = dt.datetime(2024, 10, 1)


def _feed(seq, kind, minutes=0, **kw):
    row = dict.fromkeys(CHANGE_FEED.fieldNames())
    row.update(seq=seq, ts=T0 + dt.timedelta(minutes=minutes), kind=kind, **kw)
    return tuple(row[c] for c in CHANGE_FEED.fieldNames())


def test_deliveries_fill_dates_and_override_cancelled(spark):
    orders = spark.createDataFrame([(1, 7, T0, Decimal("5.00"), "cancelled", None),
                                    (2, 8, T0, Decimal("5.00"), "shipped", None)], SHOP_ORDER)
    ship = spark.createDataFrame([(10, 1, "X", "TRK1", "in_transit", None, T0),
                                  (20, 2, "X", "TRK2", "pending", None, T0)], SHIPMENT)
    d1 = T0 + dt.timedelta(days=2)
    feed = spark.createDataFrame([
        _feed(1, "shipment_update", 1, order_id=1, shipment_status="delivered"),
        _feed(2, "shipment_update", 2, order_id=1, shipment_status="returned"),
        _feed(3, "shipment_update", 3, order_id=1, shipment_status="delivered"),
        _feed(4, "shipment_update", 4, order_id=2, shipment_status="lost"),
        _feed(5, "shipment_update", 5, order_id=2, shipment_status="delivered", delivery_date=d1),
        _feed(5, "shipment_update", 5, order_id=2, shipment_status="delivered", delivery_date=d1),
    ], CHANGE_FEED)
    res = changes.apply_deliveries(ShopTables.of(spark, shop_order=orders, shipment=ship, change_feed=feed))
    got = sorted((r.seq, r.order_id, r.user_id, r.delivery_date) for r in res.report.collect())
    m1 = T0 + dt.timedelta(minutes=1)
    assert got == [(1, 1, 7, m1), (3, 1, 7, m1), (5, 2, 8, d1)]
    status = {r.order_id: r.order_status for r in res["shop_order"].collect()}
    assert status == {1: "delivered", 2: "delivered"}
    assert [r.seq for r in res["rejected"].collect()] == [4]


def test_cart_merge_small(spark):
    cart = spark.createDataFrame([(1, 1, T0, None), (2, 2, T0, None)], CART)
    items = spark.createDataFrame([(5, 1, 100, 2, T0), (6, 1, 100, -1, T0), (7, 2, 200, 1, T0)], CART_ITEM)
    product = spark.createDataFrame([(100, 1, 1, "A", None, Decimal("1.00"), 5, None, T0, T0),
                                     (200, 1, 1, "B", None, Decimal("1.00"), 5, None, T0, T0)], PRODUCT)
    feed = spark.createDataFrame([
        _feed(1, "cart_add", 1, cart_id=1, product_id=100, quantity=-1),
        _feed(2, "cart_add", 2, cart_id=1, product_id=100, quantity=4),
        _feed(3, "cart_add", 3, cart_id=2, product_id=100, quantity=0),
        _feed(4, "cart_add", 4, cart_id=2, product_id=100, quantity=3),
        _feed(5, "cart_add", 5, cart_id=9, product_id=100, quantity=3),
    ], CHANGE_FEED)
    res = changes.merge_cart_items(ShopTables.of(spark, cart=cart, cart_item=items, product=product,
                                                 change_feed=feed))
    got = sorted((r.cart_id, r.product_id, r.quantity, r.cart_item_id) for r in res.report.collect())
    assert got == [(1, 100, 5, 5), (2, 100, 3, 8), (2, 200, 1, 7)]
    rej = sorted((r.seq, r.reason) for r in res["rejected"].collect())
    assert rej == [(1, "non_positive_quantity"), (3, "non_positive_quantity"), (5, "unknown_cart")]
