"""The replay of the feed against applying one event after another to plain dictionaries."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from kirana.plans import replay
from kirana.sources import storage
from kirana.sources.schemas import FEED_KINDS, PAYMENT_METHODS, SHIPMENT_STATUSES, SHOP_SCHEMAS
from kirana.sources.tables import ShopTables


def one_at_a_time(t: ShopTables) -> dict:
    """Outcome per seq and the final stock, price, cart lines and order states."""
    rows = {n: [r.asDict() for r in t[n].collect()] for n in ("users", "cart", "cart_item", "product", "shop_order", "payment", "shipment")}
    feed = sorted({r.seq: r.asDict() for r in t.change_feed.collect()}.values(), key=lambda e: e["seq"])
    top = {n: max((r[k] for r in rows[n]), default=0) for n, k in (
        ("users", "user_id"), ("cart", "cart_id"), ("shop_order", "order_id"), ("cart_item", "cart_item_id"))}
    emails = {r["email"] for r in rows["users"]}
    owner, own_cart = {r["cart_id"]: r["user_id"] for r in rows["cart"]}, {}
    for cart, user in sorted(owner.items(), reverse=True):
        own_cart[user] = cart
    products = {r["product_id"]: [r["stock_quantity"], r["price"]] for r in rows["product"]}
    carts = defaultdict(dict)
    for r in sorted(rows["cart_item"], key=lambda r: r["cart_item_id"]):
        line = carts[r["cart_id"]].setdefault(r["product_id"], [r["cart_item_id"], 0])
        line[1] += r["quantity"]
    orders = {r["order_id"]: r["order_status"] for r in rows["shop_order"]}
    payments, shipments = {}, {}
    for r in sorted(rows["payment"], key=lambda r: -r["payment_id"]):
        payments[r["order_id"]] = r["payment_status"]
    for r in sorted(rows["shipment"], key=lambda r: -r["shipment_id"]):
        shipments[r["order_id"]] = r["shipment_status"]
    outcomes = {}
    for e in feed:
        accepted, order, total = False, None, None
        kind = e["kind"]
        if kind not in FEED_KINDS or any(e[c] is None for c in FEED_KINDS[kind]):
            pass
        elif kind == "signup":
            accepted = bool(e["name"].strip(" ") and e["email"].strip(" ")) and e["email"] not in emails
            if accepted:
                emails.add(e["email"])
                top["users"], top["cart"] = top["users"] + 1, top["cart"] + 1
                owner[top["cart"]] = top["users"]
                own_cart.setdefault(top["users"], top["cart"])
        elif kind == "price_change":
            accepted = e["product_id"] in products and e["price"] > 0
            if accepted:
                products[e["product_id"]][1] = e["price"]
        elif kind == "stock_adjust":
            accepted = e["product_id"] in products and products[e["product_id"]][0] + e["quantity"] >= 0
            if accepted:
                products[e["product_id"]][0] += e["quantity"]
        elif kind == "cart_add":
            line = carts[e["cart_id"]].get(e["product_id"])
            accepted = e["cart_id"] in owner and e["product_id"] in products and e["quantity"] + (line[1] if line else 0) > 0
            if accepted and line:
                line[1] += e["quantity"]
            elif accepted:
                top["cart_item"] += 1
                carts[e["cart_id"]][e["product_id"]] = [top["cart_item"], e["quantity"]]
        elif kind == "checkout":
            lines = {p: q for p, (_, q) in carts[own_cart.get(e["user_id"])].items() if p in products}
            accepted = bool(lines) and e["payment_method"] in PAYMENT_METHODS and all(
                0 < q <= products[p][0] and products[p][1] > 0 for p, q in lines.items())
            if accepted:
                top["shop_order"] += 1
                order, total = top["shop_order"], sum(q * products[p][1] for p, q in lines.items())
                for p, q in lines.items():
                    products[p][0] -= q
                carts[own_cart[e["user_id"]]] = {}
                orders[order] = payments[order] = shipments[order] = "pending"
        elif kind == "payment_update":
            accepted = e["order_id"] in payments
            if accepted:
                if e["payment_status"] == "completed" != payments[e["order_id"]] and orders.get(e["order_id"]) == "pending":
                    orders[e["order_id"]] = "confirmed"
                payments[e["order_id"]] = e["payment_status"]
        else:
            accepted = e["order_id"] in shipments and e["shipment_status"] in SHIPMENT_STATUSES
            if accepted:
                if e["shipment_status"] == "delivered" != shipments[e["order_id"]] and e["order_id"] in orders:
                    orders[e["order_id"]] = "delivered"
                shipments[e["order_id"]] = e["shipment_status"]
        outcomes[e["seq"]] = (kind, accepted, order, total)
    lines = {(c, p): tuple(x) for c, own in carts.items() for p, x in own.items()}
    return {"outcomes": outcomes, "products": {p: tuple(x) for p, x in products.items()}, "lines": lines, "orders": orders}


def replayed(spark, t: ShopTables, out: str) -> dict:
    report = replay.replay_change_feed(spark, t, out).collect()

    def read(step, table):
        return spark.read.parquet(f"{storage.finished_attempt(spark, f'{out}/{step}')}/{table}").collect()

    assert len(report) == len({r.seq for r in report})
    assert len(read("outcome", "rejected")) == sum(not r.accepted for r in report)
    return {"outcomes": {r.seq: (r.kind, r.accepted, r.order_id, r.total_amount) for r in report},
            "products": {r.product_id: (r.stock_quantity, r.price) for r in read("trade", "product")},
            "lines": {(r.cart_id, r.product_id): (r.cart_item_id, r.quantity) for r in read("trade", "cart_item")},
            "orders": {r.order_id: r.order_status for r in read("deliveries", "shop_order")}}


def small_shop(spark, seed: int) -> ShopTables:
    """A shop with little stock, so that nearly every event depends on earlier ones."""
    rng, now = random.Random(seed), dt.datetime(2024, 1, 1)
    blank = {n: dict.fromkeys(SHOP_SCHEMAS[n].names) for n in SHOP_SCHEMAS}
    rows = {
        "users": [{"user_id": i, "email": f"u{i}", "created_at": now} for i in range(1, 7)],
        "cart": [{"cart_id": 10 + i, "user_id": i} for i in range(1, 6)],
        "product": [{"product_id": i, "stock_quantity": rng.randrange(9), "price": Decimal(rng.randrange(0, 400)) / 100} for i in range(1, 5)],
        "cart_item": [{"cart_item_id": i, "cart_id": rng.randint(11, 15), "product_id": rng.randint(1, 5), "quantity": rng.randint(0, 2)} for i in range(1, 9)],
    }
    kinds = ["cart_add"] * 5 + ["checkout"] * 4 + ["stock_adjust"] * 2 + ["price_change", "signup", "payment_update", "shipment_update"]
    rows["change_feed"] = [{
        "seq": i, "ts": now + dt.timedelta(hours=i - rng.choice([0, 0, 9])), "kind": rng.choice(kinds), "order_id": rng.randint(1, 25), "user_id": rng.randint(1, 9),
        "cart_id": rng.randint(11, 18), "product_id": rng.randint(1, 5), "quantity": rng.randint(-2, 4), "price": Decimal(rng.randrange(-50, 400)) / 100,
        "payment_status": rng.choice(["completed", "failed"]), "shipment_status": rng.choice(["delivered", "returned", "lost"]),
        "payment_method": rng.choice(["upi", "upi", "upi", "coins"]), "courier_name": "c", "name": "n", "email": f"u{rng.randrange(12)}"} for i in range(1, 221)]
    rows["change_feed"] += rows["change_feed"][::9]
    return ShopTables.of(spark, **{n: spark.createDataFrame([tuple((blank[n] | r).values()) for r in own], SHOP_SCHEMAS[n]) for n, own in rows.items()})


@pytest.mark.parametrize("seed", [1, 2])
def test_scarce_stock_equals_one_event_at_a_time(spark, scratch, seed):
    t = small_shop(spark, seed)
    assert replayed(spark, t, scratch) == one_at_a_time(t)


def test_stored_tables_equal_one_event_at_a_time_after_a_stop(spark, tiny_dir, scratch, monkeypatch):
    t = ShopTables.read(spark, tiny_dir)
    with monkeypatch.context() as patch:
        patch.setattr(replay, "_pay", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay.replay_change_feed(spark, t, scratch)
    traded = storage.finished_attempt(spark, f"{scratch}/trade")
    assert replayed(spark, t, scratch) == one_at_a_time(t)
    assert storage.finished_attempt(spark, f"{scratch}/trade") == traded
