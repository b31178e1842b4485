"""The two shop views: order summary and product catalogue.

Both are plain inner joins.  ``category`` is a fixed, small dimension and is
broadcast explicitly; every other join is left to adaptive execution, which
broadcasts a side only after measuring it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.sources.tables import ShopTables


def order_summary(t: ShopTables) -> DataFrame:
    """One row per order with its customer, payment and shipment.

    Orders lacking a user, payment or shipment drop out (inner joins), and an
    order with two payments or shipments yields one row per combination.
    """
    users = t.users.select("user_id", F.col("name").alias("customer_name"),
                           F.col("email").alias("customer_email"))
    pay = t.payment.select("order_id", "payment_method", "payment_status")
    ship = t.shipment.select("order_id", "courier_name", "tracking_number", "shipment_status", "delivery_date")
    return (
        t.shop_order.join(users, "user_id")
        .join(pay, "order_id")
        .join(ship, "order_id")
        .select("order_id", "user_id", "customer_name", "customer_email", "order_date", "total_amount",
                "order_status", "payment_method", "payment_status", "courier_name", "tracking_number",
                "shipment_status", "delivery_date")
    )


ORDER_SUMMARY_SQL = """
SELECT o.order_id, o.user_id, u.name AS customer_name, u.email AS customer_email, o.order_date,
       o.total_amount, o.order_status, p.payment_method, p.payment_status, s.courier_name,
       s.tracking_number, s.shipment_status, s.delivery_date
FROM shop_order o
JOIN users u ON u.user_id = o.user_id
JOIN payment p ON p.order_id = o.order_id
JOIN shipment s ON s.order_id = o.order_id
"""


def product_catalog(t: ShopTables) -> DataFrame:
    """One row per product with its seller and category (inner joins)."""
    seller = t.seller.select("seller_id", "seller_name", F.col("rating").alias("seller_rating"))
    category = F.broadcast(t.category.select("category_id", "category_name"))
    return (
        t.product.join(seller, "seller_id")
        .join(category, "category_id")
        .select("product_id", "product_name", "description", "price", "stock_quantity", "image_url",
                "seller_id", "seller_name", "seller_rating", "category_id", "category_name")
    )


PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.product_name, p.description, p.price, p.stock_quantity, p.image_url,
       p.seller_id, s.seller_name, s.rating AS seller_rating, p.category_id, c.category_name
FROM product p
JOIN seller s ON s.seller_id = p.seller_id
JOIN category c ON c.category_id = p.category_id
"""
