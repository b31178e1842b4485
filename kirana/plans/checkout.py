"""Checkout: turning carts into pending orders with stock allocated in request order.

Requests (change-feed kind ``checkout``, one per seq) are decided as if
applied one at a time in seq order: a request that fails changes nothing,
and an accepted one lowers stock and empties the user's cart.

Which requests win stock is not a running sum: a refused request consumes
nothing, so a later request may still fit.  The allocation is settled in
rounds over *candidate* requests (per user, only the first request that
could succeed at all can win; a later one finds the cart emptied or the
same short stock).  In each round, for every undecided candidate:

* if every line fits even when all earlier undecided candidates succeed,
  it is accepted;
* if some line does not fit even when only the earlier accepted ones
  succeed, it is refused.

The rounds live in ``kirana.operators.allocation``; they end with exactly
the sequential result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.expressions import placed_message, tracking_number, wide_money
from kirana.operators.allocation import allocate_in_order
from kirana.operators.ordering import global_position
from kirana.operators.scan import Prefix, ordered_scan
from kirana.plans.results import JobResult
from kirana.plans.stock import feed_events
from kirana.session import cut_lineage
from kirana.sources.schemas import PAYMENT_METHODS
from kirana.sources.tables import ShopTables

NO_CART = "no_cart"
EMPTY_CART = "empty_cart"
INSUFFICIENT_STOCK = "insufficient_stock"
INVALID_ORDER = "invalid_order"
INVALID_PAYMENT_METHOD = "invalid_payment_method"

def _cart_lines(t: ShopTables, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(user's cart, per-cart product needs, per-cart line stats) of the users who check out.

    A user's cart is their cart with the smallest id; lines whose product
    does not exist are ignored.  ``need`` is the largest running quantity of
    a product over the cart's lines in cart_item_id order (a line fails when
    the stock left after earlier lines does not cover it); ``total`` is the
    quantity consumed on acceptance.
    """
    user_cart = t.cart.groupBy("user_id").agg(F.min("cart_id").alias("cart_id")).join(
        requests.select("user_id"), "user_id", "left_semi")
    products = t.product.groupBy("product_id").agg(
        F.min("stock_quantity").alias("stock"), F.min("price").alias("price"))
    lines = (
        t.cart_item.select("cart_item_id", "cart_id", "product_id", "quantity")
        .join(user_cart.select("cart_id"), "cart_id", "left_semi")
        .join(products, "product_id")
    )
    running = ordered_scan(lines, ["cart_id", "product_id"], "cart_item_id",
                           [Prefix("__cum", "sum", F.col("quantity"), inclusive=True)])
    needs = running.groupBy("cart_id", "product_id").agg(
        F.max("__cum").alias("need"), F.sum("quantity").alias("total"),
        F.first("stock").alias("stock"),
    )
    invalid_line = (F.col("quantity") <= 0) | (F.col("price") <= 0) | F.col("quantity").isNull() | F.col("price").isNull()
    stats = lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max(invalid_line.cast("int")).alias("__bad"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("cart_value"),
    ).withColumn("invalid_line", F.col("__bad") > 0).drop("__bad")
    return user_cart, needs, stats


def place_orders(t: ShopTables) -> JobResult:
    """Decide every checkout request and build the orders of the accepted ones."""
    requests = feed_events(t.change_feed, "checkout", "user_id", "payment_method", "courier_name")
    user_cart, needs, stats = _cart_lines(t, requests)
    req = requests.join(user_cart, "user_id", "left").join(stats, "cart_id", "left")
    method_ok = F.col("payment_method").isin(*PAYMENT_METHODS)
    viable = F.col("cart_id").isNotNull() & F.col("n_lines").isNotNull() & ~F.col("invalid_line") & method_ok
    req = cut_lineage(req.withColumn("__viable", F.coalesce(viable, F.lit(False))))
    needs = cut_lineage(needs)
    candidates = req.filter("__viable").groupBy("user_id").agg(F.min("seq").alias("seq"))
    candidate_rows = candidates.join(req.select("seq", "cart_id"), "seq").join(needs, "cart_id").select(
        "seq", "product_id", "need", "total", "stock")
    accepted_seqs = allocate_in_order(candidate_rows, "seq")

    # Reasons for every request, given the accepted set.
    with_cart = req.filter(F.col("cart_id").isNotNull() & F.col("n_lines").isNotNull())
    acc = with_cart.join(accepted_seqs.withColumn("__acc", F.lit(True)), "seq", "left").withColumn(
        "__acc", F.coalesce("__acc", F.lit(False)))
    emptied = acc.filter("__acc").groupBy("user_id").agg(F.min("seq").alias("__emptied_at"))
    rows = acc.select("seq", "cart_id", "__acc").join(needs, "cart_id")
    consumed = ordered_scan(rows, ["product_id"], "seq", [
        Prefix("__used", "sum", F.when(F.col("__acc"), F.col("total")).otherwise(F.lit(0)))])
    short = consumed.groupBy("seq").agg(
        F.max((F.col("need") > F.col("stock") - F.col("__used")).cast("int")).alias("__short"))
    judged = req.join(emptied, "user_id", "left").join(short, "seq", "left").join(
        accepted_seqs.withColumn("accepted", F.lit(True)), "seq", "left")
    reason = (
        F.when(F.col("cart_id").isNull(), F.lit(NO_CART))
        .when(F.col("n_lines").isNull() | (F.col("seq") > F.col("__emptied_at")), F.lit(EMPTY_CART))
        .when(F.col("__short") == 1, F.lit(INSUFFICIENT_STOCK))
        .when(F.col("invalid_line"), F.lit(INVALID_ORDER))
        .when(~method_ok | F.col("payment_method").isNull(), F.lit(INVALID_PAYMENT_METHOD))
    )
    judged = judged.withColumn("accepted", F.coalesce("accepted", F.lit(False))).withColumn(
        "reason", F.when(F.col("accepted"), F.lit(None)).otherwise(reason))

    # Ids: largest existing id plus the rank among accepted requests, in seq order.
    accepted = judged.filter("accepted")
    max_order = t.shop_order.agg(F.coalesce(F.max("order_id"), F.lit(0))).scalar()
    numbered = global_position(accepted, [F.col("seq")], "__k").withColumn("order_id", max_order + F.col("__k"))
    numbered = cut_lineage(numbered.select("seq", "ts", "user_id", "cart_id", "payment_method", "courier_name",
                                           "__k", "order_id", wide_money("cart_value").alias("total_amount")))
    report = judged.join(numbered.select("seq", "order_id", "total_amount"), "seq", "left").select(
        "seq", "user_id", "accepted", "reason", "order_id", "total_amount")
    rejected = judged.filter(~F.col("accepted")).select("seq", "ts", "user_id", "reason")
    return JobResult(report, {**_order_tables(t, numbered), "rejected": rejected})


def _order_tables(t: ShopTables, numbered: DataFrame) -> dict[str, DataFrame]:
    """New orders, lines, payments, shipments, stock, carts and notifications."""
    orders = numbered.select(
        "order_id", "user_id", F.col("ts").alias("order_date"), F.col("total_amount").cast("decimal(10,2)"),
        F.lit("pending").alias("order_status"), F.col("ts").alias("updated_at"))
    products = t.product.groupBy("product_id").agg(F.min("price").alias("price"))
    lines = t.cart_item.join(numbered.select("cart_id", "order_id"), "cart_id").join(products, "product_id")
    max_item = t.order_item.agg(F.coalesce(F.max("order_item_id"), F.lit(0))).scalar()
    order_item = global_position(lines, [F.col("order_id"), F.col("cart_item_id")], "__i").select(
        (max_item + F.col("__i")).alias("order_item_id"), "order_id", "product_id", "quantity",
        F.col("price").alias("price_at_purchase"))
    max_pay = t.payment.agg(F.coalesce(F.max("payment_id"), F.lit(0))).scalar()
    payment = numbered.select(
        (max_pay + F.col("__k")).alias("payment_id"), "order_id", "payment_method",
        F.lit("pending").alias("payment_status"), F.col("ts").alias("payment_date"))
    max_ship = t.shipment.agg(F.coalesce(F.max("shipment_id"), F.lit(0))).scalar()
    shipment = numbered.select(
        (max_ship + F.col("__k")).alias("shipment_id"), "order_id", "courier_name",
        tracking_number("order_id").alias("tracking_number"), F.lit("pending").alias("shipment_status"),
        F.lit(None).cast("timestamp").alias("delivery_date"), F.col("ts").alias("created_at"))
    taken = order_item.groupBy("product_id").agg(F.sum("quantity").alias("__taken"),
                                                 F.max("order_id").alias("__last_order"))
    last_ts = taken.join(orders.select(F.col("order_id").alias("__last_order"), F.col("order_date").alias("__ts")),
                         "__last_order")
    product = t.product.join(last_ts.select("product_id", "__taken", "__ts"), "product_id", "left").select(*[
        (F.col("stock_quantity") - F.coalesce(F.col("__taken"), F.lit(0))).cast("int").alias(c)
        if c == "stock_quantity" else F.coalesce(F.col("__ts"), F.col("updated_at")).alias(c) if c == "updated_at"
        else F.col(c) for c in t.product.columns])
    cart_item = t.cart_item.join(numbered.select("cart_id"), "cart_id", "left_anti")
    notes = orders.select(
        "user_id", "order_id", F.lit(None).cast("bigint").alias("seq"), F.lit("order_placed").alias("event_type"),
        placed_message().alias("message"), F.col("order_date").alias("notified_at"), F.lit(False).alias("is_read"))
    return {
        "new_orders": orders, "new_order_items": order_item, "new_payments": payment, "new_shipments": shipment,
        "shop_order": t.shop_order.unionByName(orders), "order_item": t.order_item.unionByName(order_item),
        "payment": t.payment.unionByName(payment), "shipment": t.shipment.unionByName(shipment),
        "product": product, "cart_item": cart_item, "notification": notes,
    }
