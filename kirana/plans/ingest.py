"""Recording externally supplied orders that bypass the cart.

A marketplace or store feed delivers order headers (with their own totals)
and lines (with their own prices).  Orders are recorded in the order of
their request ids; an order whose lines do not all fit the
stock left by earlier recorded orders is dropped whole, and a dropped order
consumes nothing.  The stock allocation is ``allocate_in_order``, the same
exact rounds as checkout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.expressions import placed_message, tracking_number
from kirana.operators.allocation import allocate_in_order
from kirana.operators.ordering import global_position
from kirana.operators.scan import Prefix, ordered_scan
from kirana.plans.results import JobResult
from kirana.session import cut_lineage
from kirana.sources.schemas import PAYMENT_METHODS
from kirana.sources.tables import ShopTables

UNKNOWN_USER = "unknown_user"
INVALID_TOTAL = "invalid_total"
INVALID_PAYMENT_METHOD = "invalid_payment_method"
NO_LINES = "no_lines"
UNKNOWN_PRODUCT = "unknown_product"
INVALID_LINE = "invalid_line"
INSUFFICIENT_STOCK = "insufficient_stock"


def ingest_orders(t: ShopTables, headers: DataFrame, lines: DataFrame) -> JobResult:
    """Record supplied orders, lowering stock; drop whole orders short of stock.

    ``headers``: request_id, user_id, order_date, total_amount and optionally
    payment_method and courier_name (a payment and shipment are added when
    given).  ``lines``: request_id, line_no, product_id, quantity,
    price_at_purchase.  Reasons, in order: 'unknown_user', 'invalid_total'
    (missing or negative), 'invalid_payment_method' (given, but not a known
    one), 'no_lines', 'unknown_product', 'invalid_line' (quantity or price not
    positive), 'insufficient_stock'.
    """
    for optional in ("payment_method", "courier_name"):
        if optional not in headers.columns:
            headers = headers.withColumn(optional, F.lit(None).cast("string"))
    ranked = global_position(headers, [F.col("request_id")], "__rank")
    products = t.product.groupBy("product_id").agg(F.min("stock_quantity").alias("stock"))
    checked = lines.join(products, "product_id", "left")
    bad_line = (F.col("quantity").isNull() | (F.col("quantity") <= 0) | F.col("price_at_purchase").isNull()
                | (F.col("price_at_purchase") <= 0))
    per_request = checked.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.max(F.col("stock").isNull().cast("int")).alias("__unknown"),
        F.max(bad_line.cast("int")).alias("__bad"),
    )
    users = t.users.select("user_id").distinct().withColumn("__user", F.lit(True))
    judged = ranked.join(per_request, "request_id", "left").join(users, "user_id", "left").withColumn(
        "__static",
        F.when(F.col("__user").isNull(), F.lit(UNKNOWN_USER))
        .when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), F.lit(INVALID_TOTAL))
        .when(~F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(INVALID_PAYMENT_METHOD))
        .when(F.col("__lines").isNull(), F.lit(NO_LINES))
        .when(F.col("__unknown") == 1, F.lit(UNKNOWN_PRODUCT))
        .when(F.col("__bad") == 1, F.lit(INVALID_LINE)))
    judged = cut_lineage(judged)
    valid = judged.filter(F.col("__static").isNull()).select("request_id", "__rank")
    running = ordered_scan(checked.join(valid, "request_id"), ["request_id", "product_id"], "line_no",
                           [Prefix("__cum", "sum", F.col("quantity"), inclusive=True)])
    needs = running.groupBy("__rank", "product_id").agg(
        F.max("__cum").alias("need"), F.sum("quantity").alias("total"), F.first("stock").alias("stock"))
    accepted_ranks = allocate_in_order(needs, "__rank").withColumn("__ok", F.lit(True))
    decided = judged.join(accepted_ranks, "__rank", "left").withColumn(
        "reason", F.when(F.col("__ok"), F.lit(None)).otherwise(F.coalesce("__static", F.lit(INSUFFICIENT_STOCK))))
    accepted = decided.filter(F.col("reason").isNull())
    max_order = t.shop_order.agg(F.coalesce(F.max("order_id"), F.lit(0))).scalar()
    numbered = cut_lineage(global_position(accepted, [F.col("__rank")], "__k").withColumn(
        "order_id", max_order + F.col("__k")))
    report = decided.join(numbered.select("request_id", "order_id"), "request_id", "left").select(
        "request_id", F.col("reason").isNull().alias("accepted"), "reason", "order_id")
    return JobResult(report, _recorded_tables(t, numbered, lines))


def ingest_imported_orders(t: ShopTables, imports: DataFrame, import_lines: DataFrame) -> JobResult:
    """``ingest_orders`` for the tables of orders taken outside the shop, in the order they were handed in."""
    headers = imports.withColumnRenamed("import_id", "request_id")
    lines = import_lines.withColumnsRenamed({"import_id": "request_id", "import_line_id": "line_no"})
    return ingest_orders(t, headers, lines)


def _recorded_tables(t: ShopTables, numbered: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    orders = numbered.select(
        "order_id", "user_id", "order_date", F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
        F.lit("pending").alias("order_status"), F.col("order_date").alias("updated_at"))
    max_item = t.order_item.agg(F.coalesce(F.max("order_item_id"), F.lit(0))).scalar()
    items = lines.join(numbered.select("request_id", "order_id"), "request_id")
    order_item = global_position(items, [F.col("order_id"), F.col("line_no")], "__i").select(
        (max_item + F.col("__i")).alias("order_item_id"), "order_id", "product_id", "quantity",
        F.col("price_at_purchase").cast("decimal(10,2)").alias("price_at_purchase"))
    with_pay = numbered.filter(F.col("payment_method").isNotNull())
    max_pay = t.payment.agg(F.coalesce(F.max("payment_id"), F.lit(0))).scalar()
    payment = global_position(with_pay, [F.col("order_id")], "__p").select(
        (max_pay + F.col("__p")).alias("payment_id"), "order_id", "payment_method",
        F.lit("pending").alias("payment_status"), F.col("order_date").alias("payment_date"))
    with_ship = numbered.filter(F.col("courier_name").isNotNull())
    max_ship = t.shipment.agg(F.coalesce(F.max("shipment_id"), F.lit(0))).scalar()
    shipment = global_position(with_ship, [F.col("order_id")], "__s").select(
        (max_ship + F.col("__s")).alias("shipment_id"), "order_id", "courier_name",
        tracking_number("order_id").alias("tracking_number"), F.lit("pending").alias("shipment_status"),
        F.lit(None).cast("timestamp").alias("delivery_date"), F.col("order_date").alias("created_at"))
    taken = order_item.groupBy("product_id").agg(F.sum("quantity").alias("__taken"))
    product = t.product.join(taken, "product_id", "left").select(*[
        (F.col("stock_quantity") - F.coalesce(F.col("__taken"), F.lit(0))).cast("int").alias(c)
        if c == "stock_quantity" else F.col(c) for c in t.product.columns])
    notes = orders.select(
        "user_id", "order_id", F.lit(None).cast("bigint").alias("seq"), F.lit("order_placed").alias("event_type"),
        placed_message().alias("message"), F.col("order_date").alias("notified_at"), F.lit(False).alias("is_read"))
    return {
        "new_orders": orders, "new_order_items": order_item, "new_payments": payment, "new_shipments": shipment,
        "shop_order": t.shop_order.unionByName(orders), "order_item": t.order_item.unionByName(order_item),
        "payment": t.payment.unionByName(payment), "shipment": t.shipment.unionByName(shipment),
        "product": product, "notification": notes,
    }
