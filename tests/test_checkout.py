"""Checkout allocation against a one-request-at-a-time model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kirana.plans import checkout
from kirana.sources.schemas import CART, CART_ITEM, CHANGE_FEED, PRODUCT
from kirana.sources.tables import ShopTables

METHODS = {"credit_card", "debit_card", "upi", "net_banking", "cash_on_delivery"}


def checkout_model(cart, cart_item, product, feed):
    """Apply checkout requests one at a time, the plain way; returns {seq: (accepted, reason)}."""
    user_cart = {}
    for c in cart:
        if c["user_id"] not in user_cart or c["cart_id"] < user_cart[c["user_id"]]:
            user_cart[c["user_id"]] = c["cart_id"]
    stock, price = {}, {}
    for p in product:
        pid = p["product_id"]
        stock[pid] = min(stock.get(pid, p["stock_quantity"]), p["stock_quantity"])
        price[pid] = min(price.get(pid, p["price"]), p["price"])
    lines = {}
    for li in sorted(cart_item, key=lambda r: r["cart_item_id"]):
        if li["product_id"] in stock:
            lines.setdefault(li["cart_id"], []).append((li["product_id"], li["quantity"]))
    emptied, out, seen = set(), {}, set()
    for e in sorted(feed, key=lambda e: e["seq"]):
        if e["kind"] != "checkout" or e["seq"] in seen:
            continue
        seen.add(e["seq"])
        cid = user_cart.get(e["user_id"])
        if cid is None:
            out[e["seq"]] = (False, "no_cart")
            continue
        if cid in emptied or not lines.get(cid):
            out[e["seq"]] = (False, "empty_cart")
            continue
        used, short = {}, False
        for pid, q in lines[cid]:
            if q is None or q > stock[pid] - used.get(pid, 0):
                short = q is not None
                if short:
                    break
            used[pid] = used.get(pid, 0) + (q or 0)
        if short:
            out[e["seq"]] = (False, "insufficient_stock")
        elif any(q is None or q <= 0 or price[pid] is None or price[pid] <= 0 for pid, q in lines[cid]):
            out[e["seq"]] = (False, "invalid_order")
        elif e["payment_method"] not in METHODS:
            out[e["seq"]] = (False, "invalid_payment_method")
        else:
            for pid, q in lines[cid]:
                stock[pid] -= q
            emptied.add(cid)
            out[e["seq"]] = (True, None)
    return out


def _read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("which", ["tiny", "sf", "odd"])
def test_place_orders_matches_model(spark, tiny_dir, sf_dir, odd_dir, which):
    root = {"tiny": tiny_dir, "sf": sf_dir, "odd": odd_dir}[which]
    res = checkout.place_orders(ShopTables.read(spark, root))
    got = {r.seq: (r.accepted, r.reason) for r in res.report.collect()}
    want = checkout_model(_read(root, "cart"), _read(root, "cart_item"), _read(root, "product"),
                          _read(root, "change_feed"))
    assert got == want
    accepted = [r for r in res.report.collect() if r.accepted]
    ids = sorted(r.order_id for r in accepted)
    max_order = max(r["order_id"] for r in _read(root, "shop_order"))
    assert ids == list(range(max_order + 1, max_order + 1 + len(ids)))
    stock = {r.product_id: r.stock_quantity for r in res["product"].collect()}
    assert all(v >= 0 for pid, v in stock.items()
               if any(p["product_id"] == pid and p["stock_quantity"] >= 0 for p in _read(root, "product")))


T0 = dt.datetime(2024, 10, 1)


def _checkout(seq, user, method="upi"):
    row = dict.fromkeys(CHANGE_FEED.fieldNames())
    row.update(seq=seq, ts=T0 + dt.timedelta(minutes=seq), kind="checkout", user_id=user,
               payment_method=method, courier_name="X")
    return tuple(row[c] for c in CHANGE_FEED.fieldNames())


def test_refused_request_consumes_nothing(spark):
    # stock 5; users want 4, 3 and 1 in that order: accept, refuse, accept
    product = spark.createDataFrame([(1, 1, 1, "A", None, Decimal("2.50"), 5, None, T0, T0)], PRODUCT)
    cart = spark.createDataFrame([(10, 1, T0, T0), (20, 2, T0, T0), (30, 3, T0, T0)], CART)
    items = spark.createDataFrame([(1, 10, 1, 4, T0), (2, 20, 1, 3, T0), (3, 30, 1, 1, T0)], CART_ITEM)
    feed = spark.createDataFrame([_checkout(1, 1), _checkout(2, 2), _checkout(3, 3), _checkout(4, 1),
                                  _checkout(5, 9)], CHANGE_FEED)
    t = ShopTables.of(spark, product=product, cart=cart, cart_item=items, change_feed=feed)
    res = checkout.place_orders(t)
    got = {r.seq: (r.accepted, r.reason, r.order_id, r.total_amount) for r in res.report.collect()}
    assert got == {1: (True, None, 1, Decimal("10.00")), 2: (False, "insufficient_stock", None, None),
                   3: (True, None, 2, Decimal("2.50")), 4: (False, "empty_cart", None, None),
                   5: (False, "no_cart", None, None)}
    assert [r.stock_quantity for r in res["product"].collect()] == [0]
    assert sorted(r.cart_id for r in res["cart_item"].collect()) == [20]
    tracking = sorted(r.tracking_number for r in res["new_shipments"].collect())
    assert tracking == ["TRK17919", "TRK25838"]


def test_random_contested_checkouts_match_model(spark):
    """A made-up, heavily contested shop: few products, low stock, multi-product carts, dirty rows."""
    import random

    rnd = random.Random(5)
    products = [(p, 1, 1, f"P{p}", None, Decimal(rnd.choice(["0.00", "1.50", "2.00", "9.99"])),
                 rnd.randint(-2, 12), None, T0, T0) for p in range(1, 9)]
    carts, items, item_id = [], [], 0
    for u in range(1, 61):
        if rnd.random() < 0.1:
            continue
        for extra in range(1 if rnd.random() < 0.9 else 2):
            cid = u * 10 + extra
            carts.append((cid, u, T0, None))
            for _ in range(rnd.randint(0, 4)):
                item_id += 1
                items.append((item_id, cid, rnd.randint(1, 9), rnd.choice([1, 1, 2, 3, 0, -1]), T0))
    feed = []
    for seq in range(1, 181):
        method = rnd.choice(["upi", "upi", "credit_card", "UPI", "cheque"])
        row = _checkout(seq, rnd.randint(1, 62), method)
        feed.append(row)
        if rnd.random() < 0.05:
            feed.append(row)
    t = ShopTables.of(
        spark, product=spark.createDataFrame(products, PRODUCT), cart=spark.createDataFrame(carts, CART),
        cart_item=spark.createDataFrame(items, CART_ITEM), change_feed=spark.createDataFrame(feed, CHANGE_FEED))
    got = {r.seq: (r.accepted, r.reason) for r in checkout.place_orders(t).report.collect()}
    def names(schema, rows):
        return [dict(zip(schema.fieldNames(), r)) for r in rows]

    want = checkout_model(names(CART, carts), names(CART_ITEM, items), names(PRODUCT, products),
                          names(CHANGE_FEED, feed))
    assert got == want
    assert sum(1 for a, _ in got.values() if a) > 0
