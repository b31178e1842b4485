"""Per-key shop metrics, computed for whole tables of keys at once.

Each metric is the table form of a lookup the shop answers for one key:
an aggregate over the fact table, left-joined to the full key table so that
keys without facts get the documented default.  ``register_sql_functions``
also exposes them to Spark SQL as per-key functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import exact_mean, line_revenue, wide_money
from kirana.functions.sqltext import int_mean
from kirana.sources.tables import ShopTables

NOT_REVENUE_STATUSES = ("cancelled", "pending")


def line_totals(t: ShopTables) -> DataFrame:
    """Sum of line revenue per order id that has lines (order may be missing)."""
    return t.order_item.groupBy("order_id").agg(wide_money(F.sum(line_revenue())).alias("line_total"))


def order_totals(t: ShopTables) -> DataFrame:
    """Line total of every order, 0 for an order without lines."""
    return (
        t.shop_order.select("order_id")
        .join(line_totals(t), "order_id", "left")
        .select("order_id", F.coalesce("line_total", wide_money(F.lit(0))).alias("order_total"))
    )


ORDER_TOTALS_SQL = """
SELECT o.order_id, CAST(COALESCE(lt.total, 0) AS DECIMAL(18,2)) AS order_total
FROM shop_order o
LEFT JOIN (SELECT order_id, SUM(quantity * price_at_purchase) AS total FROM order_item GROUP BY order_id) lt
  ON lt.order_id = o.order_id
"""


def rating_means(t: ShopTables) -> DataFrame:
    """Mean rating per reviewed product id as ``decimal(3,2)`` (0.00 when it would not fit)."""
    per = t.review.groupBy("product_id").agg(F.sum("rating").alias("__s"), F.count("rating").alias("__n"))
    mean = exact_mean("__s", "__n", 2, precision=18)
    fits = F.when(mean.isNull() | (F.abs(mean) >= F.lit(10)), F.lit(0)).otherwise(mean)
    return per.select("product_id", fits.cast("decimal(3,2)").alias("avg_rating"))


def product_avg_ratings(t: ShopTables) -> DataFrame:
    """Mean rating of every product to 2 places; 0.00 if unreviewed.

    A rounded mean of 10.00 or more does not fit ``decimal(3,2)`` and is
    reported as 0.00, the value for "no valid rating".
    """
    return (
        t.product.select("product_id")
        .join(rating_means(t), "product_id", "left")
        .select("product_id", F.coalesce("avg_rating", F.lit(0).cast("decimal(3,2)")).alias("avg_rating"))
    )


PRODUCT_AVG_RATINGS_SQL = f"""
WITH per AS (SELECT product_id, SUM(rating) AS s, COUNT(rating) AS n FROM review GROUP BY product_id),
m AS (SELECT p.product_id,
             CASE WHEN per.n > 0 THEN {int_mean('per.s', 'per.n', 2, 'DECIMAL(18,2)')} END AS mean
      FROM product p LEFT JOIN per ON per.product_id = p.product_id)
SELECT product_id, CAST(CASE WHEN mean IS NULL OR abs(mean) >= 10 THEN 0 ELSE mean END AS DECIMAL(3,2)) AS avg_rating
FROM m
"""


def seller_revenue(t: ShopTables, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Revenue of every seller from lines of orders neither cancelled nor pending."""
    counted = t.shop_order.filter(~F.col("order_status").isin(*NOT_REVENUE_STATUSES)).select("order_id")
    per = (
        t.order_item.select("order_id", "product_id", line_revenue().alias("revenue"))
        .join(counted, "order_id")
        .join(t.product.select("product_id", "seller_id"), "product_id")
        .groupBy("seller_id")
        .agg(F.sum("revenue").alias("__rev"))
    )
    return t.seller.select("seller_id", *extra_cols).join(per, "seller_id", "left").select(
        "seller_id", *extra_cols, wide_money(F.coalesce("__rev", F.lit(0))).alias("revenue")
    )


SELLER_REVENUE_SQL = """
WITH per AS (
  SELECT p.seller_id, SUM(i.quantity * i.price_at_purchase) AS rev
  FROM order_item i JOIN shop_order o ON o.order_id = i.order_id JOIN product p ON p.product_id = i.product_id
  WHERE o.order_status NOT IN ('cancelled', 'pending') GROUP BY p.seller_id)
SELECT s.seller_id, CAST(COALESCE(per.rev, 0) AS DECIMAL(18,2)) AS revenue
FROM seller s LEFT JOIN per ON per.seller_id = s.seller_id
"""


def product_availability(t: ShopTables) -> DataFrame:
    """For every cart line: does the product's stock cover the quantity?

    False for an unknown product; null when the quantity is null.
    """
    stock = t.product.groupBy("product_id").agg(F.min("stock_quantity").alias("__stock"),
                                                F.lit(True).alias("__known"))
    available = F.when(F.col("__known").isNull(), F.lit(False)).otherwise(F.col("__stock") >= F.col("quantity"))
    return t.cart_item.select("cart_item_id", "product_id", "quantity").join(stock, "product_id", "left").select(
        "cart_item_id", "product_id", "quantity", available.alias("available")
    )


PRODUCT_AVAILABILITY_SQL = """
SELECT ci.cart_item_id, ci.product_id, ci.quantity,
       CASE WHEN p.product_id IS NULL THEN FALSE ELSE p.stock_quantity >= ci.quantity END AS available
FROM cart_item ci LEFT JOIN (SELECT product_id, MIN(stock_quantity) AS stock_quantity FROM product GROUP BY product_id) p
  ON p.product_id = ci.product_id
"""


def user_order_counts(t: ShopTables) -> DataFrame:
    """Number of orders of every user, any status, 0 if none."""
    per = t.shop_order.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"))
    return t.users.select("user_id").join(per, "user_id", "left").select(
        "user_id", F.coalesce("__n", F.lit(0)).cast("bigint").alias("order_count")
    )


USER_ORDER_COUNTS_SQL = """
SELECT u.user_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS order_count
FROM users u LEFT JOIN (SELECT user_id, COUNT(*) AS n FROM shop_order GROUP BY user_id) c ON c.user_id = u.user_id
"""


def register_sql_functions(spark: SparkSession, t: ShopTables, prefix: str = "") -> list[str]:
    """Expose the metrics as per-key SQL functions over temp views of ``t``.

    Registers ``calculate_order_total(order_id)``, ``get_product_avg_rating(product_id)``,
    ``get_seller_revenue(seller_id)``, ``check_product_availability(product_id, quantity)``
    and ``get_user_order_count(user_id)``.  Each is a SQL function whose body
    is a scalar subquery, so Catalyst decorrelates a call over a column into a
    join instead of running a lookup per row.
    """
    views = {}
    for name in ("shop_order", "order_item", "review", "product", "seller", "users"):
        view = f"{prefix}kirana_{name}"
        t[name].createOrReplaceTempView(view)
        views[name] = view
    o, i, r, p = views["shop_order"], views["order_item"], views["review"], views["product"]
    statements = {
        "calculate_order_total": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {prefix}calculate_order_total(oid BIGINT)
            RETURNS DECIMAL(18,2)
            RETURN (SELECT CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price_at_purchase), 0)
                           AS DECIMAL(18,2)) FROM {i} WHERE order_id = oid)""",
        "get_product_avg_rating": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {prefix}get_product_avg_rating(pid BIGINT)
            RETURNS DECIMAL(3,2)
            RETURN (SELECT CAST(CASE WHEN COUNT(rating) = 0 THEN 0
                                     WHEN abs(ROUND(CAST(SUM(rating) AS DECIMAL(24,2)) / CAST(COUNT(rating) AS DECIMAL(19,0)), 2)) >= 10 THEN 0
                                     ELSE ROUND(CAST(SUM(rating) AS DECIMAL(24,2)) / CAST(COUNT(rating) AS DECIMAL(19,0)), 2) END
                                AS DECIMAL(3,2)) FROM {r} WHERE product_id = pid)""",
        "get_seller_revenue": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {prefix}get_seller_revenue(sid BIGINT)
            RETURNS DECIMAL(18,2)
            RETURN (SELECT CAST(COALESCE(SUM(CAST(li.quantity AS DECIMAL(10,0)) * li.price_at_purchase), 0) AS DECIMAL(18,2))
                    FROM {i} li JOIN {o} so ON so.order_id = li.order_id JOIN {p} pr ON pr.product_id = li.product_id
                    WHERE pr.seller_id = sid AND so.order_status NOT IN ('cancelled', 'pending'))""",
        "check_product_availability": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {prefix}check_product_availability(pid BIGINT, qty INT)
            RETURNS BOOLEAN
            RETURN CASE WHEN (SELECT COUNT(*) FROM {p} WHERE product_id = pid) = 0 THEN FALSE
                        ELSE (SELECT MIN(stock_quantity) FROM {p} WHERE product_id = pid) >= qty END""",
        "get_user_order_count": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {prefix}get_user_order_count(uid BIGINT)
            RETURNS BIGINT
            RETURN (SELECT COUNT(*) FROM {o} WHERE user_id = uid)""",
    }
    for sql in statements.values():
        spark.sql(sql)
    return [f"{prefix}{name}" for name in statements]
