"""Operational reports: counts, KPIs, cart and order reconciliation views.

These cover every key of their table (an optional argument narrows a report
to one cart or order) and are built from the same per-key metrics as the
rest of the package.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.expressions import is_live, line_revenue, wide_money
from kirana.functions.metrics import line_totals, rating_means, seller_revenue, user_order_counts
from kirana.functions.sqltext import int_mean
from kirana.operators.ordering import global_position, tie_rank
from kirana.sources.schemas import SHOP_SCHEMAS
from kirana.sources.tables import ShopTables


def row_counts(t: ShopTables, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Row count of each of the twelve shop tables, beside an optional expectation."""
    counts = None
    for name in SHOP_SCHEMAS:
        one = t[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("expected", T.LongType())])
    wanted = t.spark.createDataFrame([(k, int(v)) for k, v in (expected or {}).items()], schema)
    return counts.join(F.broadcast(wanted), "table_name", "left").select(
        "table_name", "row_count", "expected",
        F.when(F.col("expected").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("row_count") == F.col("expected")).alias("matches"),
    )


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, CAST(NULL AS BIGINT) AS expected, "
    f"CAST(NULL AS BOOLEAN) AS matches FROM {name}"
    for name in SHOP_SCHEMAS
)

RUPEE = "₹"


def kpi_summary(t: ShopTables) -> DataFrame:
    """Headline figures as (metric, value) text pairs; revenue is live orders only."""
    revenue = t.shop_order.filter(is_live()).agg(F.sum("total_amount").alias("v")).select(
        F.lit("Total Revenue").alias("metric"),
        F.concat(F.lit(RUPEE), F.coalesce(F.col("v"), F.lit(0)).cast("decimal(20,2)").cast("string")).alias("value"),
    )

    def count_of(name: str, label: str) -> DataFrame:
        return t[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(label).alias("metric"), F.col("n").cast("string").alias("value")
        )

    return (
        count_of("product", "Total Products")
        .unionByName(count_of("shop_order", "Total Orders"))
        .unionByName(revenue)
        .unionByName(count_of("users", "Total Customers"))
    )


KPI_SUMMARY_SQL = """
SELECT 'Total Products' AS metric, CAST(COUNT(*) AS VARCHAR) AS value FROM product
UNION ALL SELECT 'Total Orders', CAST(COUNT(*) AS VARCHAR) FROM shop_order
UNION ALL SELECT 'Total Revenue', '₹' || CAST(CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS VARCHAR)
          FROM shop_order WHERE order_status <> 'cancelled'
UNION ALL SELECT 'Total Customers', CAST(COUNT(*) AS VARCHAR) FROM users
"""


def cart_lines(t: ShopTables, cart_id: int | None = None) -> DataFrame:
    """Cart lines with product name, current price and line total."""
    lines = t.cart_item
    if cart_id is not None:
        lines = lines.filter(F.col("cart_id") == F.lit(cart_id))
    return (
        lines.join(t.product.select("product_id", "product_name", "price"), "product_id")
        .select("cart_item_id", "cart_id", "product_name", "quantity", "price",
                wide_money(line_revenue("quantity", "price")).alias("line_total"))
        .orderBy("cart_item_id")
    )


CART_LINES_SQL = """
SELECT ci.cart_item_id, ci.cart_id, p.product_name, ci.quantity, p.price,
       CAST(ci.quantity * p.price AS DECIMAL(18,2)) AS line_total
FROM cart_item ci JOIN product p ON p.product_id = ci.product_id
ORDER BY ci.cart_item_id
"""


def cart_totals(t: ShopTables) -> DataFrame:
    """Per cart: lines, units and value at current prices; zeros when empty."""
    per = (
        t.cart_item.select("cart_id", "product_id", "quantity")
        .join(t.product.select("product_id", "price"), "product_id")
        .groupBy("cart_id")
        .agg(F.count(F.lit(1)).alias("__rows"), F.sum("quantity").alias("__units"),
             F.sum(line_revenue("quantity", "price")).alias("__value"))
    )
    return t.cart.select("cart_id", F.col("updated_at").alias("cart_updated_at")).join(per, "cart_id", "left").select(
        "cart_id", "cart_updated_at",
        F.coalesce("__rows", F.lit(0)).cast("bigint").alias("distinct_cart_rows"),
        F.coalesce("__units", F.lit(0)).cast("bigint").alias("total_units"),
        wide_money(F.coalesce("__value", F.lit(0))).alias("cart_total"),
    )


CART_TOTALS_SQL = """
WITH per AS (
  SELECT ci.cart_id, COUNT(*) AS n, SUM(ci.quantity) AS u, SUM(ci.quantity * p.price) AS v
  FROM cart_item ci JOIN product p ON p.product_id = ci.product_id GROUP BY ci.cart_id)
SELECT c.cart_id, c.updated_at AS cart_updated_at, CAST(COALESCE(per.n, 0) AS BIGINT) AS distinct_cart_rows,
       CAST(COALESCE(per.u, 0) AS BIGINT) AS total_units, CAST(COALESCE(per.v, 0) AS DECIMAL(18,2)) AS cart_total
FROM cart c LEFT JOIN per ON per.cart_id = c.cart_id
"""


def price_drift(t: ShopTables) -> DataFrame:
    """Every order line's frozen price beside today's catalogue price."""
    return t.order_item.join(t.product.select("product_id", "product_name", "price"), "product_id").select(
        "order_item_id", "order_id", "product_name", "quantity", "price_at_purchase",
        wide_money(line_revenue()).alias("line_total"),
        F.col("price").alias("current_product_price"),
        wide_money(F.col("price") - F.col("price_at_purchase")).alias("price_difference"),
    )


PRICE_DRIFT_SQL = """
SELECT i.order_item_id, i.order_id, p.product_name, i.quantity, i.price_at_purchase,
       CAST(i.quantity * i.price_at_purchase AS DECIMAL(18,2)) AS line_total,
       p.price AS current_product_price, CAST(p.price - i.price_at_purchase AS DECIMAL(18,2)) AS price_difference
FROM order_item i JOIN product p ON p.product_id = i.product_id
"""


def order_total_reconciliation(t: ShopTables) -> DataFrame:
    """Every order's stored total beside the total recomputed from its lines."""
    return t.shop_order.select("order_id", F.col("total_amount").alias("stored_total")).join(
        line_totals(t), "order_id", "left"
    ).select(
        "order_id", "stored_total",
        F.coalesce("line_total", wide_money(F.lit(0))).alias("calculated_total"),
    ).withColumn(
        "difference", wide_money(F.col("stored_total") - F.col("calculated_total"))
    ).withColumn("matches", F.col("difference") == F.lit(0))


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH lt AS (SELECT order_id, SUM(quantity * price_at_purchase) AS total FROM order_item GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total, CAST(COALESCE(lt.total, 0) AS DECIMAL(18,2)) AS calculated_total,
       CAST(o.total_amount - COALESCE(lt.total, 0) AS DECIMAL(18,2)) AS difference,
       (o.total_amount - COALESCE(lt.total, 0)) = 0 AS matches
FROM shop_order o LEFT JOIN lt ON lt.order_id = o.order_id
"""


def review_details(t: ShopTables) -> DataFrame:
    """Every review of an existing product with the product's mean rating."""
    return (
        t.review.select("review_id", "user_id", "product_id", "rating", "comment")
        .join(t.product.select("product_id", "product_name"), "product_id")
        .join(rating_means(t), "product_id", "left")
        .select("review_id", "user_id", "product_name", "rating", "comment",
                F.coalesce("avg_rating", F.lit(0).cast("decimal(3,2)")).alias("current_product_avg_rating"))
    )


REVIEW_DETAILS_SQL = f"""
WITH per AS (SELECT product_id, SUM(rating) AS s, COUNT(rating) AS n FROM review GROUP BY product_id),
m AS (SELECT product_id, {int_mean('s', 'n', 2, 'DECIMAL(18,2)')} AS mean FROM per WHERE n > 0)
SELECT r.review_id, r.user_id, p.product_name, r.rating, r.comment,
       CAST(CASE WHEN m.mean IS NULL OR abs(m.mean) >= 10 THEN 0 ELSE m.mean END AS DECIMAL(3,2))
         AS current_product_avg_rating
FROM review r JOIN product p ON p.product_id = r.product_id LEFT JOIN m ON m.product_id = r.product_id
"""


def user_summary(t: ShopTables) -> DataFrame:
    """Every user with their (smallest) cart id and total order count."""
    carts = t.cart.groupBy("user_id").agg(F.min("cart_id").alias("cart_id"))
    return (
        t.users.select("user_id", "name", "email")
        .join(carts, "user_id", "left")
        .join(user_order_counts(t).withColumnRenamed("order_count", "total_orders_for_user"), "user_id", "left")
        .select("user_id", "name", "email", "cart_id",
                F.coalesce("total_orders_for_user", F.lit(0)).cast("bigint").alias("total_orders_for_user"))
    )


USER_SUMMARY_SQL = """
SELECT u.user_id, u.name, u.email, c.cart_id, CAST(COALESCE(o.n, 0) AS BIGINT) AS total_orders_for_user
FROM users u
LEFT JOIN (SELECT user_id, MIN(cart_id) AS cart_id FROM cart GROUP BY user_id) c ON c.user_id = u.user_id
LEFT JOIN (SELECT user_id, COUNT(*) AS n FROM shop_order GROUP BY user_id) o ON o.user_id = u.user_id
"""


def fulfilment_status(t: ShopTables) -> DataFrame:
    """Counts of orders by combined order, payment and shipment state.

    Each side is first reduced to counts per (order, status), so the joins
    carry one row per order and status rather than raw rows.
    """
    pay = t.payment.groupBy("order_id", "payment_status").agg(F.count(F.lit(1)).alias("__p"))
    ship = t.shipment.groupBy("order_id", "shipment_status").agg(F.count(F.lit(1)).alias("__s"))
    orders = t.shop_order.groupBy("order_id", "order_status").agg(F.count(F.lit(1)).alias("__o"))
    return (
        orders.join(pay, "order_id").join(ship, "order_id")
        .groupBy("order_status", "payment_status", "shipment_status")
        .agg(F.sum(F.col("__o") * F.col("__p") * F.col("__s")).cast("bigint").alias("row_count"))
    )


FULFILMENT_STATUS_SQL = """
SELECT o.order_status, p.payment_status, s.shipment_status, COUNT(*) AS row_count
FROM shop_order o JOIN payment p ON p.order_id = o.order_id JOIN shipment s ON s.order_id = o.order_id
GROUP BY o.order_status, p.payment_status, s.shipment_status
"""


def seller_revenue_ranking(t: ShopTables) -> DataFrame:
    """Sellers ranked by revenue from orders neither cancelled nor pending."""
    rows = seller_revenue(t, extra_cols=("seller_name",))
    positioned = global_position(rows, [F.col("revenue").desc(), F.col("seller_id").asc()], "__pos")
    ranked = tie_rank(positioned, "__pos", ["revenue"], "__rank")
    return ranked.select(
        "seller_id", "seller_name", "revenue", F.col("__rank").cast("int").alias("revenue_rank")
    ).orderBy(F.col("revenue").desc(), F.col("seller_id"))


SELLER_REVENUE_RANKING_SQL = """
WITH per AS (
  SELECT p.seller_id, SUM(i.quantity * i.price_at_purchase) AS rev
  FROM order_item i JOIN shop_order o ON o.order_id = i.order_id JOIN product p ON p.product_id = i.product_id
  WHERE o.order_status NOT IN ('cancelled', 'pending') GROUP BY p.seller_id),
r AS (SELECT s.seller_id, s.seller_name, CAST(COALESCE(per.rev, 0) AS DECIMAL(18,2)) AS revenue
      FROM seller s LEFT JOIN per ON per.seller_id = s.seller_id)
SELECT seller_id, seller_name, revenue, CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM r ORDER BY revenue DESC, seller_id
"""
