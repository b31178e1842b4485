"""Recording orders taken outside the shop, against a one-order-at-a-time model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from kirana.plans.ingest import ingest_imported_orders
from kirana.sources.schemas import PAYMENT_METHODS
from kirana.sources.tables import ShopTables


def model(root):
    def read(name):
        return pq.read_table(f"{root}/{name}.parquet").to_pylist()

    users = {u["user_id"] for u in read("users")}
    stock = {p["product_id"]: p["stock_quantity"] for p in read("product")}
    lines = {}
    for line in sorted(read("order_import_line"), key=lambda r: r["import_line_id"]):
        lines.setdefault(line["import_id"], []).append(line)
    out = {}
    for o in sorted(read("order_import"), key=lambda r: r["import_id"]):
        own, used, reason = lines.get(o["import_id"], []), {}, None
        if o["user_id"] not in users:
            reason = "unknown_user"
        elif o["total_amount"] is None or o["total_amount"] < 0:
            reason = "invalid_total"
        elif o["payment_method"] is not None and o["payment_method"] not in PAYMENT_METHODS:
            reason = "invalid_payment_method"
        elif not own:
            reason = "no_lines"
        elif any(line["product_id"] not in stock for line in own):
            reason = "unknown_product"
        elif any(line["quantity"] <= 0 or line["price_at_purchase"] <= 0 for line in own):
            reason = "invalid_line"
        else:
            for line in own:
                used[line["product_id"]] = used.get(line["product_id"], 0) + line["quantity"]
            if any(q > stock[p] for p, q in used.items()):
                reason = "insufficient_stock"
            else:
                for p, q in used.items():
                    stock[p] -= q
        out[o["import_id"]] = reason
    return out, stock


@pytest.mark.parametrize("size", ["tiny_dir", "sf_dir"])
def test_imported_orders_match_model(spark, request, size):
    root = request.getfixturevalue(size)
    t = ShopTables.read(spark, root)
    found = ingest_imported_orders(t, t["order_import"], t["order_import_line"])
    reasons, stock = model(root)
    assert {r.request_id: r.reason for r in found.report.collect()} == reasons
    assert {r.product_id: r.stock_quantity for r in found["product"].collect()} == stock
