"""The analytical reports of the shop.

Conventions shared by every report:

* "Live" orders are those whose status is not exactly ``'cancelled'``; dirty
  spellings such as ``'Cancelled'`` count as live.
* Line revenue is ``quantity * price_at_purchase`` (the price frozen at sale).
* Averages and percentages are exact decimals rounded half away from zero.
* Facts are filtered and aggregated before they meet dimensions, so the
  largest shuffles carry partial aggregates rather than raw lines.

Each report has a reference SQL constant (``<NAME>_SQL``) written for DuckDB
over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kirana.functions.expressions import (
    exact_mean,
    is_live,
    line_revenue,
    percentage,
    round_half_up,
    utc_date,
    wide_money,
)
from kirana.functions.sqltext import int_mean, money_mean, pct, round_div
from kirana.operators.ordering import global_position, keyed_position, ntile_from_position, tie_rank
from kirana.plans.views import product_catalog
from kirana.sources.tables import ShopTables


def _live_lines(t: ShopTables) -> DataFrame:
    """Order lines of live orders, with the order's id and revenue per line."""
    live = t.shop_order.filter(is_live()).select("order_id")
    return t.order_item.join(live, "order_id").select(
        "order_id", "product_id", "quantity", line_revenue().alias("revenue")
    )


# --------------------------------------------------------------------------- catalogue


def catalog_listing(t: ShopTables) -> DataFrame:
    """The catalogue with seller and category names, by product id."""
    return product_catalog(t).select(
        "product_id", "product_name", "description", "price", "stock_quantity", "seller_name",
        "category_name", "image_url",
    ).orderBy("product_id")


CATALOG_LISTING_SQL = """
SELECT p.product_id, p.product_name, p.description, p.price, p.stock_quantity, s.seller_name,
       c.category_name, p.image_url
FROM product p JOIN seller s ON s.seller_id = p.seller_id JOIN category c ON c.category_id = p.category_id
ORDER BY p.product_id
"""


def user_order_details(t: ShopTables, user_id: int | None = None) -> DataFrame:
    """Orders with payment and shipment state, per user, newest first."""
    orders = t.shop_order
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == F.lit(user_id))
    pay = t.payment.select("order_id", "payment_method", "payment_status")
    ship = t.shipment.select("order_id", "courier_name", "tracking_number", "shipment_status")
    return (
        orders.join(pay, "order_id").join(ship, "order_id")
        .select("user_id", "order_id", "order_date", "total_amount", "order_status", "payment_method",
                "payment_status", "courier_name", "tracking_number", "shipment_status")
        .orderBy(F.col("user_id"), F.col("order_date").desc(), F.col("order_id"))
    )


USER_ORDER_DETAILS_SQL = """
SELECT o.user_id, o.order_id, o.order_date, o.total_amount, o.order_status, p.payment_method,
       p.payment_status, s.courier_name, s.tracking_number, s.shipment_status
FROM shop_order o JOIN payment p ON p.order_id = o.order_id JOIN shipment s ON s.order_id = o.order_id
ORDER BY o.user_id, o.order_date DESC, o.order_id
"""


def order_lines(t: ShopTables, order_id: int | None = None) -> DataFrame:
    """Every order line with today's product name and the exact line total."""
    lines = t.order_item
    if order_id is not None:
        lines = lines.filter(F.col("order_id") == F.lit(order_id))
    return lines.join(t.product.select("product_id", "product_name"), "product_id").select(
        "order_id", "order_item_id", "product_name", "quantity", "price_at_purchase",
        wide_money(line_revenue()).alias("line_total"),
    )


ORDER_LINES_SQL = """
SELECT i.order_id, i.order_item_id, p.product_name, i.quantity, i.price_at_purchase,
       CAST(i.quantity * i.price_at_purchase AS DECIMAL(18,2)) AS line_total
FROM order_item i JOIN product p ON p.product_id = i.product_id
"""


# --------------------------------------------------------------------------- sales


def sales_by_category(t: ShopTables) -> DataFrame:
    """Per category: distinct live orders, units and line revenue, by revenue."""
    lines = _live_lines(t).join(t.product.select("product_id", "category_id"), "product_id")
    category = F.broadcast(t.category.select("category_id", "category_name"))
    return (
        lines.join(category, "category_id")
        .groupBy("category_name")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_units_sold"),
            wide_money(F.sum("revenue")).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("category_name"))
    )


SALES_BY_CATEGORY_SQL = """
SELECT c.category_name, COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(i.quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(i.quantity * i.price_at_purchase) AS DECIMAL(18,2)) AS total_revenue
FROM order_item i
JOIN shop_order o ON o.order_id = i.order_id
JOIN product p ON p.product_id = i.product_id
JOIN category c ON c.category_id = p.category_id
WHERE o.order_status <> 'cancelled'
GROUP BY c.category_name
ORDER BY total_revenue DESC, c.category_name
"""


def product_ratings(t: ShopTables) -> DataFrame:
    """Review count and mean rating of each reviewed product, best first."""
    per_product = t.review.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("__sum"),
        F.count("rating").alias("__n"),
    )
    return (
        per_product.join(t.product.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "review_count",
                exact_mean("__sum", "__n", 2, precision=10).alias("average_rating"))
        .orderBy(F.col("average_rating").desc_nulls_last(), F.col("product_id"))
    )


PRODUCT_RATINGS_SQL = f"""
SELECT p.product_id, p.product_name, COUNT(*) AS review_count,
       {int_mean('SUM(r.rating)', 'COUNT(r.rating)', 2, 'DECIMAL(10,2)')} AS average_rating
FROM review r JOIN product p ON p.product_id = r.product_id
GROUP BY p.product_id, p.product_name
ORDER BY average_rating DESC NULLS LAST, p.product_id
"""


def seller_performance(t: ShopTables) -> DataFrame:
    """Per seller: products, distinct orders and revenue over all lines.

    Cancelled orders and lines of missing orders count: the report is
    defined over every line of the seller's products.
    """
    products = t.product.select("product_id", "seller_id")
    product_counts = products.groupBy("seller_id").agg(F.count_distinct("product_id").alias("total_products"))
    sales = (
        t.order_item.select("order_id", "product_id", line_revenue().alias("revenue"))
        .join(products, "product_id")
        .groupBy("seller_id")
        .agg(F.count_distinct("order_id").alias("total_orders"), F.sum("revenue").alias("__revenue"))
    )
    return (
        t.seller.select("seller_id", "seller_name", F.col("rating").alias("seller_rating"))
        .join(product_counts, "seller_id", "left")
        .join(sales, "seller_id", "left")
        .select(
            "seller_id", "seller_name", "seller_rating",
            F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            wide_money(F.coalesce("__revenue", F.lit(0))).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("seller_id"))
    )


SELLER_PERFORMANCE_SQL = """
WITH pc AS (SELECT seller_id, COUNT(DISTINCT product_id) AS n FROM product GROUP BY seller_id),
sales AS (
  SELECT p.seller_id, COUNT(DISTINCT i.order_id) AS n_orders, SUM(i.quantity * i.price_at_purchase) AS rev
  FROM order_item i JOIN product p ON p.product_id = i.product_id GROUP BY p.seller_id)
SELECT s.seller_id, s.seller_name, s.rating AS seller_rating,
       CAST(COALESCE(pc.n, 0) AS BIGINT) AS total_products,
       CAST(COALESCE(sales.n_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(sales.rev, 0) AS DECIMAL(18,2)) AS total_revenue
FROM seller s LEFT JOIN pc ON pc.seller_id = s.seller_id LEFT JOIN sales ON sales.seller_id = s.seller_id
ORDER BY total_revenue DESC, s.seller_id
"""


def users_without_orders(t: ShopTables) -> DataFrame:
    """Users with no order of any status (a cancelled order still counts)."""
    return t.users.join(t.shop_order.select("user_id"), "user_id", "left_anti").select(
        "user_id", "name", "email", "phone"
    )


USERS_WITHOUT_ORDERS_SQL = """
SELECT u.user_id, u.name, u.email, u.phone FROM users u
WHERE NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.user_id = u.user_id)
"""


def low_stock(t: ShopTables, threshold: int = 25) -> DataFrame:
    """Products with stock strictly below ``threshold``, lowest first."""
    return (
        t.product.filter(F.col("stock_quantity") < F.lit(threshold))
        .join(t.seller.select("seller_id", "seller_name", "contact_email"), "seller_id")
        .select("product_id", "product_name", "stock_quantity", "seller_name", "contact_email")
        .orderBy("stock_quantity", "product_id")
    )


LOW_STOCK_SQL = """
SELECT p.product_id, p.product_name, p.stock_quantity, s.seller_name, s.contact_email
FROM product p JOIN seller s ON s.seller_id = p.seller_id
WHERE p.stock_quantity < 25
ORDER BY p.stock_quantity, p.product_id
"""


def above_average_customers(t: ShopTables) -> DataFrame:
    """Users whose mean live order exceeds the mean of all live orders.

    The comparison is made on unrounded means by cross-multiplying
    (``sum_u * N > S * n_u``), so no rounding can flip it.
    """
    live = t.shop_order.filter(is_live()).select("user_id", "total_amount")
    all_sum = live.agg(F.sum("total_amount")).scalar()
    all_n = live.agg(F.count("total_amount")).scalar()
    per_user = live.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("__sum"),
        F.count("total_amount").alias("__n"),
    )
    joined = per_user.withColumn("__all_sum", all_sum).withColumn("__all_n", all_n)
    above = joined.filter(
        F.col("__sum").cast("decimal(24,2)") * F.col("__all_n").cast("decimal(19,0)")
        > F.col("__all_sum").cast("decimal(24,2)") * F.col("__n").cast("decimal(19,0)")
    )
    return (
        above.join(t.users.select("user_id", "name", "email"), "user_id")
        .select(
            "user_id", "name", "email", "total_orders",
            exact_mean("__sum", "__n", 2).alias("avg_order_value"),
            exact_mean("__all_sum", "__all_n", 2).alias("overall_avg"),
        )
        .orderBy(F.col("avg_order_value").desc(), F.col("user_id"))
    )


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH live AS (SELECT user_id, total_amount FROM shop_order WHERE order_status <> 'cancelled'),
overall AS (SELECT SUM(total_amount) AS s, COUNT(total_amount) AS n FROM live),
per_user AS (SELECT user_id, COUNT(*) AS total_orders, SUM(total_amount) AS s, COUNT(total_amount) AS n
             FROM live GROUP BY user_id)
SELECT u.user_id, u.name, u.email, pu.total_orders,
       {money_mean('pu.s', 'pu.n')} AS avg_order_value,
       {money_mean('o.s', 'o.n')} AS overall_avg
FROM per_user pu CROSS JOIN overall o JOIN users u ON u.user_id = pu.user_id
WHERE pu.s * o.n > o.s * pu.n
ORDER BY avg_order_value DESC, u.user_id
"""


def best_sellers(t: ShopTables, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units in live orders (ties: lower id)."""
    per_product = (
        _live_lines(t)
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
             F.count_distinct("order_id").alias("number_of_orders"))
    )
    return (
        per_product.join(t.product.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "total_quantity_sold", "number_of_orders")
        .orderBy(F.col("total_quantity_sold").desc(), F.col("product_id"))
        .limit(k)
    )


BEST_SELLERS_SQL = """
SELECT p.product_id, p.product_name, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity_sold,
       COUNT(DISTINCT i.order_id) AS number_of_orders
FROM order_item i JOIN product p ON p.product_id = i.product_id JOIN shop_order o ON o.order_id = i.order_id
WHERE o.order_status <> 'cancelled'
GROUP BY p.product_id, p.product_name
ORDER BY total_quantity_sold DESC, p.product_id
LIMIT 5
"""


def category_sales_rank(t: ShopTables) -> DataFrame:
    """Per category and product name: live units and revenue, rank and percentile.

    Products sharing a name within a category merge into one row (the report
    ranks product names).  Ranks are computed from a distributed sort rather than a
    window per category, so a large category is not held by a single task.
    """
    category = F.broadcast(t.category.select("category_id", "category_name"))
    rows = (
        _live_lines(t)
        .join(t.product.select("product_id", "category_id", "product_name"), "product_id")
        .join(category, "category_id")
        .groupBy("category_name", "product_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_units_sold"),
             wide_money(F.sum("revenue")).alias("total_revenue"))
    )
    sizes = rows.groupBy("category_name").agg(F.count(F.lit(1)).alias("__rows"))
    positioned = keyed_position(rows, ["category_name"],
                                [F.col("total_units_sold").desc(), F.col("product_name").asc_nulls_first()],
                                "__pos")
    ranked = tie_rank(positioned, "__pos", ["total_units_sold"], "__rank", keys=["category_name"])
    ranked = ranked.join(sizes, "category_name")
    pct_rank = F.when(F.col("__rows") <= 1, F.lit(0).cast("decimal(3,2)")).otherwise(
        F.round((F.col("__rank") - 1).cast("decimal(19,0)") / (F.col("__rows") - 1).cast("decimal(19,0)"), 2)
        .cast("decimal(3,2)")
    )
    return ranked.select(
        "category_name", "product_name", "total_units_sold", "total_revenue",
        F.col("__rank").cast("int").alias("sales_rank_in_category"),
        pct_rank.alias("percentile_rank"),
    ).orderBy("category_name", "sales_rank_in_category", "product_name")


CATEGORY_SALES_RANK_SQL = f"""
WITH rows AS (
  SELECT c.category_name, p.product_name, CAST(SUM(i.quantity) AS BIGINT) AS total_units_sold,
         CAST(SUM(i.quantity * i.price_at_purchase) AS DECIMAL(18,2)) AS total_revenue
  FROM order_item i JOIN shop_order o ON o.order_id = i.order_id
  JOIN product p ON p.product_id = i.product_id JOIN category c ON c.category_id = p.category_id
  WHERE o.order_status <> 'cancelled'
  GROUP BY c.category_name, p.product_name),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY category_name ORDER BY total_units_sold DESC) AS r,
         COUNT(*) OVER (PARTITION BY category_name) AS n
  FROM rows)
SELECT category_name, product_name, total_units_sold, total_revenue,
       CAST(r AS INTEGER) AS sales_rank_in_category,
       CASE WHEN n <= 1 THEN CAST(0 AS DECIMAL(3,2))
            ELSE {round_div('(r - 1) * 100', 'n - 1', 2, 'DECIMAL(3,2)')} END AS percentile_rank
FROM ranked
ORDER BY category_name, sales_rank_in_category, product_name
"""


def daily_sales_trend(t: ShopTables) -> DataFrame:
    """Per sales day: live orders, header revenue, running total, 7-row average.

    The moving average spans the current and up to six previous *sales*
    days; days without sales are skipped.  The windows run over one row per
    calendar day, a table bounded by the calendar rather than the data.
    """
    daily = (
        t.shop_order.filter(is_live())
        .groupBy(utc_date("order_date").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("daily_orders"), F.sum("total_amount").alias("__rev"))
    )
    by_day = Window.orderBy("sale_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last7 = by_day.rowsBetween(-6, Window.currentRow)
    return daily.select(
        "sale_date", "daily_orders",
        wide_money("__rev").alias("daily_revenue"),
        wide_money(F.sum("__rev").over(running)).alias("cumulative_revenue"),
        exact_mean(F.sum("__rev").over(last7), F.count("__rev").over(last7), 2).alias("moving_avg_7day"),
    ).orderBy("sale_date")


DAILY_SALES_TREND_SQL = f"""
WITH daily AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS sale_date, COUNT(*) AS daily_orders,
         SUM(total_amount) AS rev
  FROM shop_order WHERE order_status <> 'cancelled' GROUP BY 1),
w AS (
  SELECT sale_date, daily_orders, rev,
         SUM(rev) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(rev) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
         COUNT(rev) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7
  FROM daily)
SELECT sale_date, daily_orders, CAST(rev AS DECIMAL(18,2)) AS daily_revenue,
       CAST(cum AS DECIMAL(18,2)) AS cumulative_revenue,
       {money_mean('s7', 'n7')} AS moving_avg_7day
FROM w ORDER BY sale_date
"""


def customer_lifetime_value(t: ShopTables) -> DataFrame:
    """Per customer: live orders, lifetime value, overall rank and quartile.

    Rank and quartile come from a distributed global sort (see
    ``kirana.operators.ordering``), not from a single-task window.
    """
    per_user = (
        t.shop_order.filter(is_live())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), wide_money(F.sum("total_amount")).alias("lifetime_value"))
        .join(t.users.select("user_id", "name", "email"), "user_id")
    )
    positioned = global_position(per_user, [F.col("lifetime_value").desc(), F.col("user_id").asc()], "__pos")
    ranked = tie_rank(positioned, "__pos", ["lifetime_value"], "__rank")
    ranked = ranked.withColumn("__total", per_user.agg(F.count(F.lit(1))).scalar())
    return ranked.select(
        "user_id", "name", "email", "total_orders", "lifetime_value",
        F.col("__rank").cast("int").alias("customer_rank"),
        ntile_from_position("__pos", "__total", 4).alias("customer_quartile"),
    ).orderBy("customer_rank", "user_id")


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH per_user AS (
  SELECT o.user_id, u.name, u.email, COUNT(*) AS total_orders,
         CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS lifetime_value
  FROM shop_order o JOIN users u ON u.user_id = o.user_id
  WHERE o.order_status <> 'cancelled'
  GROUP BY o.user_id, u.name, u.email)
SELECT user_id, name, email, total_orders, lifetime_value,
       CAST(RANK() OVER (ORDER BY lifetime_value DESC) AS INTEGER) AS customer_rank,
       CAST(NTILE(4) OVER (ORDER BY lifetime_value DESC, user_id) AS INTEGER) AS customer_quartile
FROM per_user
ORDER BY customer_rank, user_id
"""


def seller_orders(t: ShopTables, seller_id: int | None = None) -> DataFrame:
    """Per seller and order holding their goods: revenue from their lines only."""
    products = t.product.select("product_id", "seller_id")
    if seller_id is not None:
        products = products.filter(F.col("seller_id") == F.lit(seller_id))
    per_order = (
        t.order_item.select("order_id", "product_id", line_revenue().alias("revenue"))
        .join(products, "product_id")
        .groupBy("seller_id", "order_id")
        .agg(wide_money(F.sum("revenue")).alias("seller_revenue"))
    )
    users = t.users.select("user_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"))
    return (
        per_order.join(t.shop_order.select("order_id", "user_id", "order_date", "order_status"), "order_id")
        .join(users, "user_id")
        .select("seller_id", "order_id", "order_date", "customer_name", "customer_email", "order_status",
                "seller_revenue")
        .orderBy(F.col("order_date").desc(), F.col("seller_id"), F.col("order_id"))
    )


SELLER_ORDERS_SQL = """
SELECT p.seller_id, o.order_id, o.order_date, u.name AS customer_name, u.email AS customer_email,
       o.order_status, CAST(SUM(i.quantity * i.price_at_purchase) AS DECIMAL(18,2)) AS seller_revenue
FROM order_item i JOIN product p ON p.product_id = i.product_id
JOIN shop_order o ON o.order_id = i.order_id JOIN users u ON u.user_id = o.user_id
GROUP BY p.seller_id, o.order_id, o.order_date, u.name, u.email, o.order_status
ORDER BY o.order_date DESC, p.seller_id, o.order_id
"""


def products_never_ordered(t: ShopTables) -> DataFrame:
    """Products on no order line at all, with their seller, by id."""
    return (
        t.product.join(t.order_item.select("product_id"), "product_id", "left_anti")
        .join(t.seller.select("seller_id", "seller_name"), "seller_id")
        .select("product_id", "product_name", "price", "stock_quantity", "seller_name")
        .orderBy("product_id")
    )


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT p.product_id, p.product_name, p.price, p.stock_quantity, s.seller_name
FROM product p JOIN seller s ON s.seller_id = p.seller_id
WHERE NOT EXISTS (SELECT 1 FROM order_item i WHERE i.product_id = p.product_id)
ORDER BY p.product_id
"""


def monthly_sales(t: ShopTables) -> DataFrame:
    """Per calendar month (UTC): live orders, revenue, mean value, customers."""
    return (
        t.shop_order.filter(is_live())
        .groupBy(F.date_format(utc_date("order_date"), "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("__rev"),
             F.count("total_amount").alias("__n"), F.count_distinct("user_id").alias("unique_customers"))
        .select("month", "total_orders", wide_money("__rev").alias("monthly_revenue"),
                exact_mean("__rev", "__n", 2).alias("avg_order_value"), "unique_customers")
        .orderBy(F.col("month").desc())
    )


MONTHLY_SALES_SQL = f"""
SELECT strftime(timezone('UTC', order_date), '%Y-%m') AS month, COUNT(*) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS monthly_revenue,
       {money_mean('SUM(total_amount)', 'COUNT(total_amount)')} AS avg_order_value,
       COUNT(DISTINCT user_id) AS unique_customers
FROM shop_order WHERE order_status <> 'cancelled'
GROUP BY 1 ORDER BY month DESC
"""


def _share(df: DataFrame, count_col: str) -> DataFrame:
    """Add the share of each row in the total of ``count_col`` (few grouped rows)."""
    return df.withColumn("percentage", percentage(count_col, F.sum(count_col).over(Window.partitionBy())))


def order_status_distribution(t: ShopTables) -> DataFrame:
    """Share of all orders in each stored status (dirty spellings kept apart)."""
    counts = t.shop_order.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return _share(counts, "order_count").orderBy(F.col("order_count").desc(), F.col("order_status"))


ORDER_STATUS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT order_status, COUNT(*) AS order_count FROM shop_order GROUP BY order_status)
SELECT order_status, order_count, {pct('order_count', 'SUM(order_count) OVER ()')} AS percentage
FROM c ORDER BY order_count DESC, order_status
"""


def payment_method_mix(t: ShopTables) -> DataFrame:
    """Use and value of each payment method over payments of live orders."""
    live = t.shop_order.filter(is_live()).select("order_id", "total_amount")
    counts = (
        t.payment.select("order_id", "payment_method").join(live, "order_id")
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("usage_count"), wide_money(F.sum("total_amount")).alias("total_transaction_value"))
    )
    return _share(counts, "usage_count").select(
        "payment_method", "usage_count", "percentage", "total_transaction_value"
    ).orderBy(F.col("usage_count").desc(), F.col("payment_method"))


PAYMENT_METHOD_MIX_SQL = f"""
WITH c AS (
  SELECT p.payment_method, COUNT(*) AS usage_count, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS v
  FROM payment p JOIN shop_order o ON o.order_id = p.order_id
  WHERE o.order_status <> 'cancelled' GROUP BY p.payment_method)
SELECT payment_method, usage_count, {pct('usage_count', 'SUM(usage_count) OVER ()')} AS percentage,
       v AS total_transaction_value
FROM c ORDER BY usage_count DESC, payment_method
"""


def courier_performance(t: ShopTables) -> DataFrame:
    """Per courier over dated shipments: count, delivered, success rate, mean days.

    Only shipments with a delivery date count, which inflates the success
    rate; that is how the report is defined.  Mean days are computed from
    microsecond differences, exact to the rounding.
    """
    micros = (F.unix_micros("delivery_date") - F.unix_micros("order_date")).cast("decimal(24,0)")
    rows = (
        t.shipment.filter(F.col("delivery_date").isNotNull())
        .select("order_id", "courier_name", "shipment_status", "delivery_date")
        .join(t.shop_order.select("order_id", "order_date"), "order_id")
    )
    agg = rows.groupBy("courier_name").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("shipment_status") == F.lit("delivered")).alias("delivered_count"),
        F.sum(micros).alias("__micros"),
    )
    days = F.round(
        F.col("__micros").cast("decimal(24,0)")
        / (F.col("total_shipments").cast("decimal(22,0)") * F.lit(86400000000).cast("decimal(12,0)")).cast("decimal(22,0)"),
        1,
    ).cast("decimal(10,1)")
    return agg.select(
        "courier_name", "total_shipments", "delivered_count",
        percentage("delivered_count", "total_shipments").alias("delivery_success_rate"),
        days.alias("avg_delivery_days"),
    ).orderBy(F.col("delivery_success_rate").desc(), F.col("courier_name"))


COURIER_PERFORMANCE_SQL = f"""
WITH r AS (
  SELECT s.courier_name, COUNT(*) AS total_shipments,
         COUNT(*) FILTER (WHERE s.shipment_status = 'delivered') AS delivered_count,
         SUM(CAST(epoch_us(s.delivery_date) AS HUGEINT) - epoch_us(o.order_date)) AS micros
  FROM shipment s JOIN shop_order o ON o.order_id = s.order_id
  WHERE s.delivery_date IS NOT NULL GROUP BY s.courier_name)
SELECT courier_name, total_shipments, delivered_count,
       {pct('delivered_count', 'total_shipments')} AS delivery_success_rate,
       {round_div('micros * 10', 'total_shipments * 86400000000', 1, 'DECIMAL(10,1)')} AS avg_delivery_days
FROM r ORDER BY delivery_success_rate DESC, courier_name
"""


def rating_distribution(t: ShopTables) -> DataFrame:
    """Count and share of reviews at each stored rating value."""
    counts = t.review.groupBy("rating").agg(F.count(F.lit(1)).alias("review_count"))
    return _share(counts, "review_count").orderBy(F.col("rating").desc_nulls_last())


RATING_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT rating, COUNT(*) AS review_count FROM review GROUP BY rating)
SELECT rating, review_count, {pct('review_count', 'SUM(review_count) OVER ()')} AS percentage
FROM c ORDER BY rating DESC NULLS LAST
"""


def cart_abandonment(t: ShopTables) -> DataFrame:
    """Users with cart lines: lines, value at current prices, last change, last order.

    The report's definition pairs every order of the user with every cart
    line, so line count and value are multiplied by the user's order count
    (at least 1).  That factor is kept, but computed from two separate
    aggregates instead of materialising the pairs.
    """
    lines = (
        t.cart_item.select("cart_id", "product_id", "quantity", "added_at")
        .join(t.cart.select("cart_id", "user_id"), "cart_id")
        .join(t.product.select("product_id", "price"), "product_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("__lines"),
             F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("__value"),
             F.max("added_at").alias("last_cart_update"))
    )
    orders = t.shop_order.groupBy("user_id").agg(F.count(F.lit(1)).alias("__orders"),
                                                F.max("order_date").alias("__last_order"))
    factor = F.greatest(F.coalesce(F.col("__orders"), F.lit(0)), F.lit(1))
    epoch = F.timestamp_seconds(F.lit(0))
    return (
        lines.join(t.users.select("user_id", "name", "email"), "user_id")
        .join(orders, "user_id", "left")
        .select(
            "user_id", "name", "email",
            (F.col("__lines") * factor).cast("bigint").alias("items_in_cart"),
            wide_money(F.col("__value") * factor.cast("decimal(19,0)")).alias("cart_value"),
            "last_cart_update",
            F.coalesce(F.col("__last_order"), epoch).alias("last_order_date"),
        )
        .orderBy(F.col("cart_value").desc_nulls_last(), F.col("user_id"))
    )


CART_ABANDONMENT_SQL = """
WITH lines AS (
  SELECT c.user_id, COUNT(*) AS n_lines, SUM(ci.quantity * p.price) AS v, MAX(ci.added_at) AS last_add
  FROM cart_item ci JOIN cart c ON c.cart_id = ci.cart_id JOIN product p ON p.product_id = ci.product_id
  GROUP BY c.user_id),
ord AS (SELECT user_id, COUNT(*) AS n, MAX(order_date) AS last_order FROM shop_order GROUP BY user_id)
SELECT u.user_id, u.name, u.email,
       CAST(l.n_lines * GREATEST(COALESCE(ord.n, 0), 1) AS BIGINT) AS items_in_cart,
       CAST(l.v * GREATEST(COALESCE(ord.n, 0), 1) AS DECIMAL(18,2)) AS cart_value,
       l.last_add AS last_cart_update,
       COALESCE(ord.last_order, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_order_date
FROM lines l JOIN users u ON u.user_id = l.user_id LEFT JOIN ord ON ord.user_id = l.user_id
ORDER BY cart_value DESC NULLS LAST, u.user_id
"""


def product_profitability(t: ShopTables) -> DataFrame:
    """Per product: orders, units, revenue and mean selling price over all lines."""
    sales = t.order_item.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("__orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        wide_money(F.sum(line_revenue())).alias("total_revenue"),
        F.sum("price_at_purchase").alias("__price_sum"),
        F.count("price_at_purchase").alias("__price_n"),
    )
    category = F.broadcast(t.category.select("category_id", "category_name"))
    return (
        t.product.select("product_id", "product_name", "category_id", "price")
        .join(category, "category_id")
        .join(sales, "product_id", "left")
        .select(
            "product_id", "product_name", "category_name",
            F.coalesce("__orders", F.lit(0)).cast("bigint").alias("times_ordered"),
            "total_units_sold", "total_revenue",
            exact_mean("__price_sum", "__price_n", 2).alias("avg_selling_price"),
            F.col("price").alias("current_price"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id"))
    )


PRODUCT_PROFITABILITY_SQL = f"""
WITH sales AS (
  SELECT product_id, COUNT(DISTINCT order_id) AS n_orders, CAST(SUM(quantity) AS BIGINT) AS units,
         CAST(SUM(quantity * price_at_purchase) AS DECIMAL(18,2)) AS revenue,
         SUM(price_at_purchase) AS ps, COUNT(price_at_purchase) AS pn
  FROM order_item GROUP BY product_id)
SELECT p.product_id, p.product_name, c.category_name, CAST(COALESCE(s.n_orders, 0) AS BIGINT) AS times_ordered,
       s.units AS total_units_sold, s.revenue AS total_revenue,
       CASE WHEN s.pn > 0 THEN {money_mean('s.ps', 's.pn')} END AS avg_selling_price,
       p.price AS current_price
FROM product p JOIN category c ON c.category_id = p.category_id LEFT JOIN sales s ON s.product_id = p.product_id
ORDER BY total_revenue DESC NULLS LAST, p.product_id
"""

SEGMENTS = ("VIP Customer", "Regular Customer", "Occasional Customer", "New Customer")


def customer_segments(t: ShopTables) -> DataFrame:
    """All users grouped by live order count: size, mean value, mean orders.

    Segments: at least 5 live orders 'VIP Customer', at least 3 'Regular
    Customer', at least 1 'Occasional Customer', otherwise 'New Customer'.
    """
    per_user = t.shop_order.filter(is_live()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__c"), F.sum("total_amount").alias("__v")
    )
    users = t.users.select("user_id").join(per_user, "user_id", "left").select(
        F.coalesce("__c", F.lit(0)).alias("c"), F.coalesce("__v", F.lit(0)).cast("decimal(20,2)").alias("v")
    )
    segment = (
        F.when(F.col("c") >= 5, F.lit(SEGMENTS[0]))
        .when(F.col("c") >= 3, F.lit(SEGMENTS[1]))
        .when(F.col("c") >= 1, F.lit(SEGMENTS[2]))
        .otherwise(F.lit(SEGMENTS[3]))
    )
    order_key = F.when(F.col("c") >= 5, 1).when(F.col("c") >= 3, 2).when(F.col("c") >= 1, 3).otherwise(4)
    return (
        users.groupBy(segment.alias("customer_segment"), order_key.alias("__order"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("v").alias("__v"), F.sum("c").alias("__c"))
        .select(
            "customer_segment", "customer_count",
            exact_mean("__v", "customer_count", 2).alias("avg_lifetime_value"),
            exact_mean("__c", "customer_count", 1, precision=10).alias("avg_orders_per_customer"),
            "__order",
        )
        .orderBy("__order")
        .drop("__order")
    )


CUSTOMER_SEGMENTS_SQL = f"""
WITH per_user AS (
  SELECT u.user_id, COUNT(o.order_id) AS c, COALESCE(SUM(o.total_amount), 0) AS v
  FROM users u LEFT JOIN shop_order o ON o.user_id = u.user_id AND o.order_status <> 'cancelled'
  GROUP BY u.user_id),
seg AS (
  SELECT CASE WHEN c >= 5 THEN 'VIP Customer' WHEN c >= 3 THEN 'Regular Customer'
              WHEN c >= 1 THEN 'Occasional Customer' ELSE 'New Customer' END AS customer_segment,
         CASE WHEN c >= 5 THEN 1 WHEN c >= 3 THEN 2 WHEN c >= 1 THEN 3 ELSE 4 END AS k, c, v
  FROM per_user)
SELECT customer_segment, COUNT(*) AS customer_count,
       {money_mean('SUM(v)', 'COUNT(*)')} AS avg_lifetime_value,
       {int_mean('SUM(c)', 'COUNT(*)', 1, 'DECIMAL(10,1)')} AS avg_orders_per_customer
FROM seg GROUP BY customer_segment, k ORDER BY k
"""


def seller_fulfilment_sla(t: ShopTables, days: int = 3) -> DataFrame:
    """Per seller and courier: delivered orders and the share delivered within ``days``.

    An order counts for a seller when it holds at least one of the seller's
    products; a delivered shipment (status exactly 'delivered', with a
    delivery date) counts once per order and courier.  Days are measured
    from the order date with fractions.
    """
    sellers = (
        t.order_item.select("order_id", "product_id")
        .join(t.product.select("product_id", "seller_id"), "product_id")
        .select("order_id", "seller_id").distinct()
    )
    delivered = (
        t.shipment.filter((F.col("shipment_status") == F.lit("delivered")) & F.col("delivery_date").isNotNull())
        .join(t.shop_order.select("order_id", "order_date"), "order_id")
        .groupBy("order_id", "courier_name")
        .agg(F.min(F.unix_micros("delivery_date") - F.unix_micros("order_date")).alias("__micros"))
    )
    within = F.col("__micros") <= F.lit(days * 86400 * 1000000)
    return (
        delivered.join(sellers, "order_id")
        .groupBy("seller_id", "courier_name")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(within).alias("within_sla"))
        .select("seller_id", "courier_name", "delivered_orders", "within_sla",
                percentage("within_sla", "delivered_orders").alias("sla_rate"))
        .orderBy("seller_id", "courier_name")
    )


SELLER_FULFILMENT_SLA_SQL = f"""
WITH sellers AS (SELECT DISTINCT i.order_id, p.seller_id FROM order_item i JOIN product p ON p.product_id = i.product_id),
delivered AS (
  SELECT s.order_id, s.courier_name, MIN(epoch_us(s.delivery_date) - epoch_us(o.order_date)) AS micros
  FROM shipment s JOIN shop_order o ON o.order_id = s.order_id
  WHERE s.shipment_status = 'delivered' AND s.delivery_date IS NOT NULL GROUP BY s.order_id, s.courier_name),
per AS (
  SELECT se.seller_id, d.courier_name, COUNT(*) AS delivered_orders,
         COUNT(*) FILTER (WHERE d.micros <= CAST(259200000000 AS BIGINT)) AS within_sla
  FROM delivered d JOIN sellers se ON se.order_id = d.order_id GROUP BY se.seller_id, d.courier_name)
SELECT seller_id, courier_name, delivered_orders, within_sla, {pct('within_sla', 'delivered_orders')} AS sla_rate
FROM per ORDER BY seller_id, courier_name
"""
