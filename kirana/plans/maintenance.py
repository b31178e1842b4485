"""Deleting rows along the shop's reference graph.

Deleting a user cascades to their carts, the lines of those carts and their
reviews; orders restrict deletion, so only users without any order can go.
Deletes are anti joins in dependency order, and the job returns the four
tables without the removed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.quality import PRIMARY_KEYS, RESTRICT_EDGES
from kirana.plans.results import JobResult
from kirana.sources.tables import ShopTables

# References that delete the child with its parent (ON DELETE CASCADE), in dependency order.
CASCADE_EDGES: tuple[tuple[str, str, str], ...] = (
    ("cart", "user_id", "users"),
    ("review", "user_id", "users"),
    ("review", "product_id", "product"),
    ("order_item", "order_id", "shop_order"),
    ("cart_item", "cart_id", "cart"),
)


def blocked_keys(t: ShopTables, table: str, keys: DataFrame) -> DataFrame:
    """Keys of ``table`` (column named like its key) still referenced through a blocking edge.

    One row per key and blocking edge with the number of referencing rows.
    """
    key = PRIMARY_KEYS[table]
    frames = []
    for child, column, parent in RESTRICT_EDGES:
        if parent != table:
            continue
        refs = t[child].groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("blocking_rows"))
        frames.append(keys.select(key).distinct().join(refs, key).withColumn("edge", F.lit(f"{child}.{column}")))
    if not frames:
        return keys.select(key).limit(0).withColumn("blocking_rows", F.lit(0).cast("bigint")).withColumn(
            "edge", F.lit(None).cast("string"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cascade_delete(t: ShopTables, table: str, keys: DataFrame) -> JobResult:
    """Delete ``keys`` of ``table`` unless a blocking reference holds them, cascading to children.

    Blocked keys are not deleted and are reported in ``blocked``.  Deleted
    rows follow the cascade edges in dependency order (users to carts to
    cart lines, users and products to reviews, orders to their lines).
    """
    key = PRIMARY_KEYS[table]
    blocked = blocked_keys(t, table, keys)
    doomed = {table: keys.select(key).distinct().join(blocked.select(key), key, "left_anti")}
    for child, column, parent in CASCADE_EDGES:
        if parent in doomed:
            gone = t[child].join(doomed[parent].withColumnRenamed(PRIMARY_KEYS[parent], column), column,
                                 "left_semi").select(PRIMARY_KEYS[child])
            doomed[child] = gone if child not in doomed else doomed[child].unionByName(gone).distinct()
    kept = {name: t[name].join(ids, PRIMARY_KEYS[name], "left_anti") for name, ids in doomed.items()}
    report = None
    for name, ids in doomed.items():
        one = ids.agg(F.count(F.lit(1)).alias("rows_deleted")).select(F.lit(name).alias("table_name"), "rows_deleted")
        report = one if report is None else report.unionByName(one)
    return JobResult(report, {**kept, "blocked": blocked})


def cascade_delete_users(t: ShopTables) -> JobResult:
    """Delete every user without an order, with their carts, cart lines and reviews."""
    doomed = t.users.select("user_id").join(t.shop_order.select("user_id"), "user_id", "left_anti").distinct()
    carts_gone = t.cart.join(doomed, "user_id", "left_semi")
    gone_cart_ids = carts_gone.select("cart_id").distinct()
    users_left = t.users.join(doomed, "user_id", "left_anti")
    carts_left = t.cart.join(doomed, "user_id", "left_anti")
    items_left = t.cart_item.join(gone_cart_ids, "cart_id", "left_anti")
    reviews_left = t.review.join(doomed, "user_id", "left_anti")

    def removed(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
        remaining = after.agg(F.count(F.lit(1))).scalar()
        return before.agg(F.count(F.lit(1)).alias("b")).select(
            F.lit(name).alias("table_name"), (F.col("b") - remaining).cast("bigint").alias("rows_deleted"))

    report = (
        removed("users", t.users, users_left)
        .unionByName(removed("cart", t.cart, carts_left))
        .unionByName(removed("cart_item", t.cart_item, items_left))
        .unionByName(removed("review", t.review, reviews_left))
    )
    return JobResult(report, {"users": users_left, "cart": carts_left, "cart_item": items_left, "review": reviews_left})


CASCADE_DELETE_USERS_SQL = """
WITH doomed AS (SELECT DISTINCT user_id FROM users u WHERE NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.user_id = u.user_id)),
gone_carts AS (SELECT cart_id FROM cart WHERE user_id IN (SELECT user_id FROM doomed))
SELECT 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_deleted FROM users WHERE user_id IN (SELECT user_id FROM doomed)
UNION ALL SELECT 'cart', COUNT(*) FROM cart WHERE user_id IN (SELECT user_id FROM doomed)
UNION ALL SELECT 'cart_item', COUNT(*) FROM cart_item WHERE cart_id IN (SELECT cart_id FROM gone_carts)
UNION ALL SELECT 'review', COUNT(*) FROM review WHERE user_id IN (SELECT user_id FROM doomed)
"""
