"""Merged accounts, returning customers, the latest price changes and the sales mart."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kirana.plans import changes, customers, sales_mart
from kirana.sources import storage
from kirana.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck

CASES = [(customers.cohort_retention, customers.COHORT_RETENTION_SQL), (changes.latest_price_changes, changes.LATEST_PRICE_CHANGES_SQL),
         (sales_mart.sales, sales_mart.SALES_SQL), (lambda t: customers.merge_duplicate_users(t).report, customers.MERGE_DUPLICATE_USERS_SQL)]


@pytest.mark.parametrize("report, sql", CASES, ids=["cohort_retention", "latest_price_changes", "sales", "merged_users"])
def test_report_matches_sql(spark, sf_dir, report, sql):
    assert_same_rows(report(ShopTables.read(spark, sf_dir)), duck(sf_dir), sql)


def test_merged_accounts_keep_all_orders_lines_and_first_reviews(spark, sf_dir):
    t = ShopTables.read(spark, sf_dir)
    result = customers.merge_duplicate_users(t)
    kept = {r.user_id: r.kept_user_id for r in result.report.collect()}
    grouped = set(kept) | set(kept.values())
    assert kept and not set(kept.values()) & set(kept)

    def rows(df):
        return [r.asDict() for r in df.collect()]

    assert Counter((r["order_id"], kept.get(r["user_id"], r["user_id"])) for r in rows(t.shop_order)) == Counter(
        (r["order_id"], r["user_id"]) for r in rows(result["shop_order"]))
    assert {r["user_id"] for r in rows(result["users"])} == {r["user_id"] for r in rows(t.users)} - set(kept)
    owner = {r["cart_id"]: kept.get(r["user_id"], r["user_id"]) for r in rows(t.cart)}
    first = {u: min(c for c, o in owner.items() if o == u) for u in set(owner.values()) & grouped}
    lines = defaultdict(int)
    for r in rows(t.cart_item):
        user = owner.get(r["cart_id"])
        lines[(first[user], r["product_id"]) if user in first else r["cart_item_id"]] += r["quantity"]
    assert lines == {(r["cart_id"], r["product_id"]) if owner.get(r["cart_id"]) in first else r["cart_item_id"]: r["quantity"] for r in rows(result["cart_item"])}
    assert {r["cart_id"] for r in rows(result["cart"])} == {c for c, u in owner.items() if first.get(u, c) == c}
    seen, reviews = set(), []
    for r in sorted(rows(t.review), key=lambda r: r["review_id"]):
        user = kept.get(r["user_id"], r["user_id"])
        if user not in grouped or (user, r["product_id"]) not in seen:
            reviews.append((r["review_id"], user))
        seen.add((user, r["product_id"]))
    assert sorted((r["review_id"], r["user_id"]) for r in rows(result["review"])) == reviews


def test_cohorts_over_gaps_and_year_ends(spark):
    days = [(1, dt.datetime(2023, 11, 30)), (1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2023, 11, 1)), (2, dt.datetime(2023, 11, 9)), (3, dt.datetime(2024, 2, 3))]
    orders = spark.createDataFrame([(u, d, "pending") for u, d in days], "user_id long, order_date timestamp, order_status string")
    rows = customers.cohort_retention(ShopTables.of(spark, shop_order=orders)).collect()
    assert sorted((r.cohort_month, r.months_since, r.cohort_size, r.active_customers, str(r.retention)) for r in rows) == [
        ("2023-11", 0, 2, 2, "100.00"), ("2023-11", 3, 2, 1, "50.00"), ("2024-02", 0, 1, 1, "100.00")]


def test_renewing_one_month_leaves_the_others(spark, tiny_dir, scratch):
    t = ShopTables.read(spark, tiny_dir)
    sales_mart.write_sales_mart(t, scratch)
    before = sales_mart.read_sales_mart(spark, scratch)
    files, rows = set(before.inputFiles()), {r.order_item_id: r for r in before.collect()}
    doubled = t.replace(order_item=t.order_item.withColumn("quantity", F.col("quantity") * 2))
    sales_mart.write_sales_mart(doubled, scratch, "2024-05")
    stopped_run(spark, doubled, scratch)
    after = sales_mart.read_sales_mart(spark, scratch)
    assert all("order_month=2024-05" in f for f in files ^ set(after.inputFiles()))
    found = {r.order_item_id: r for r in after.collect()}
    assert found.keys() == rows.keys()
    assert all(r.quantity == rows[i].quantity * (2 if r.order_month == "2024-05" else 1) for i, r in found.items())
    sales_mart.write_sales_mart(t, scratch, "2024-05")
    assert {r.order_item_id: r for r in sales_mart.read_sales_mart(spark, scratch).collect()} == rows


def stopped_run(spark, t, folder):
    """A run that stopped before it was marked."""
    number = len(storage.folders(spark, folder)) + 1
    sales_mart.sales(t).write.partitionBy("order_month").parquet(f"{folder}/{number:08d}-{sales_mart.ALL_MONTHS}/sales")
