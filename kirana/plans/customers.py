"""Jobs about customers: merging accounts of one person, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.expressions import is_live, percentage, utc_date
from kirana.functions.sqltext import pct
from kirana.plans.results import JobResult
from kirana.session import cut_lineage
from kirana.sources.tables import ShopTables


def merge_duplicate_users(t: ShopTables) -> JobResult:
    """One row per account merged into the oldest one with the same e-mail address.

    Addresses are equal without the white space around them and in lower case.
    Orders, carts and reviews move to the kept account.  The smallest cart
    takes all lines, one per product, and of several reviews of a product the
    first stays.  Everyone else's rows stay as they are.
    """
    address = F.expr(r"lower(trim(both ' \t\r\n' from email))")
    users = t.users.select("user_id", address.alias("address")).where("address != ''")
    groups = users.groupBy("address").agg(F.min("user_id").alias("kept_user_id"), F.count_distinct("user_id").alias("n")).where("n > 1")
    members = cut_lineage(users.join(groups, "address").groupBy("user_id").agg(F.min("kept_user_id").alias("kept_user_id")))
    merged = members.where("user_id != kept_user_id")

    def moved(name: str) -> DataFrame:
        return t[name].join(members, "user_id", "left").withColumn("grouped", F.col("kept_user_id").isNotNull()).withColumn(
            "user_id", F.coalesce("kept_user_id", "user_id"))

    carts = moved("cart")
    kept_carts = carts.where("grouped").groupBy("user_id").agg(F.min("cart_id").alias("kept_cart_id"))
    cart_of = cut_lineage(carts.where("grouped").select("cart_id", "user_id").join(kept_carts, "user_id").select("cart_id", "kept_cart_id"))
    cart = carts.join(cart_of, "cart_id", "left").where("kept_cart_id is null or kept_cart_id = cart_id").select(*t.cart.columns)
    lines = t.cart_item.join(cart_of.distinct(), "cart_id", "left")
    joined = lines.where("kept_cart_id is not null").groupBy(F.col("kept_cart_id").alias("cart_id"), "product_id").agg(
        F.sum("quantity").cast("int").alias("quantity"), F.min(F.struct("cart_item_id", "added_at")).alias("first")).select(
        "first.cart_item_id", "cart_id", "product_id", "quantity", "first.added_at")
    cart_item = lines.where("kept_cart_id is null").select(*t.cart_item.columns).unionByName(joined)
    reviews = moved("review")
    first = reviews.where("grouped").groupBy("user_id", "product_id").agg(F.min("review_id").alias("review_id"))
    review = reviews.where("not grouped").select(*t.review.columns).unionByName(
        reviews.where("grouped").join(first.select("review_id"), "review_id", "left_semi").select(*t.review.columns))

    orders = t.shop_order.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    report = merged.join(orders, "user_id", "left").join(kept_carts.withColumnRenamed("user_id", "kept_user_id"), "kept_user_id", "left").select(
        "user_id", "kept_user_id", F.coalesce("orders_moved", F.lit(0)).cast("bigint").alias("orders_moved"), "kept_cart_id")
    return JobResult(report, {
        "users": t.users.join(merged, "user_id", "left_anti"), "shop_order": moved("shop_order").select(*t.shop_order.columns),
        "cart": cart, "cart_item": cart_item, "review": review})


MERGE_DUPLICATE_USERS_SQL = r"""
WITH u AS (SELECT user_id, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS address FROM users),
g AS (SELECT user_id, MIN(user_id) OVER (PARTITION BY address) AS kept_user_id FROM u WHERE address <> ''),
k AS (SELECT g.kept_user_id, MIN(c.cart_id) AS kept_cart_id FROM g JOIN cart c ON c.user_id = g.user_id GROUP BY g.kept_user_id)
SELECT g.user_id, g.kept_user_id, (SELECT COUNT(*) FROM shop_order o WHERE o.user_id = g.user_id) AS orders_moved, k.kept_cart_id
FROM g LEFT JOIN k ON k.kept_user_id = g.kept_user_id WHERE g.user_id <> g.kept_user_id
"""


def cohort_retention(t: ShopTables) -> DataFrame:
    """Per month of first purchase and months since: how many of those customers buy, and their share in percent."""
    day = utc_date("order_date")
    months = t.shop_order.where(is_live() & F.col("user_id").isNotNull()).select(
        "user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    firsts = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    active = months.join(firsts, "user_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    name = F.format_string("%04d-%02d", F.expr("cohort div 12"), F.col("cohort") % 12 + 1)
    return active.join(sizes, "cohort").select(
        name.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_customers",
        percentage("active_customers", "cohort_size").alias("retention"))


COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', order_date) AS month FROM shop_order
           WHERE order_status <> 'cancelled' AND user_id IS NOT NULL),
f AS (SELECT user_id, MIN(month) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort),
a AS (SELECT f.cohort, date_diff('month', f.cohort, m.month) AS months_since, COUNT(*) AS active_customers
      FROM m JOIN f ON f.user_id = m.user_id GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, active_customers,
       {pct('active_customers', 'cohort_size')} AS retention
FROM a JOIN s ON s.cohort = a.cohort
"""
