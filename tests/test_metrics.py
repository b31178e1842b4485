"""Per-key metrics and operational reports against their reference SQL."""

from __future__ import annotations

import pytest

from kirana.functions import metrics
from kirana.plans import operational
from kirana.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck

CASES = [
    (metrics.order_totals, metrics.ORDER_TOTALS_SQL),
    (metrics.product_avg_ratings, metrics.PRODUCT_AVG_RATINGS_SQL),
    (metrics.seller_revenue, metrics.SELLER_REVENUE_SQL),
    (metrics.product_availability, metrics.PRODUCT_AVAILABILITY_SQL),
    (metrics.user_order_counts, metrics.USER_ORDER_COUNTS_SQL),
    (operational.row_counts, operational.ROW_COUNTS_SQL),
    (operational.kpi_summary, operational.KPI_SUMMARY_SQL),
    (operational.cart_lines, operational.CART_LINES_SQL),
    (operational.cart_totals, operational.CART_TOTALS_SQL),
    (operational.price_drift, operational.PRICE_DRIFT_SQL),
    (operational.order_total_reconciliation, operational.ORDER_TOTAL_RECONCILIATION_SQL),
    (operational.review_details, operational.REVIEW_DETAILS_SQL),
    (operational.user_summary, operational.USER_SUMMARY_SQL),
    (operational.fulfilment_status, operational.FULFILMENT_STATUS_SQL),
    (operational.seller_revenue_ranking, operational.SELLER_REVENUE_RANKING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_metric_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(ShopTables.read(spark, root)), duck(root), sql)


def test_row_counts_expected(spark, tiny_dir):
    t = ShopTables.read(spark, tiny_dir)
    n = t.category.count()
    rows = {r.table_name: r for r in operational.row_counts(t, {"category": n, "users": -1}).collect()}
    assert rows["category"].matches is True
    assert rows["users"].matches is False
    assert rows["product"].matches is None and rows["product"].expected is None


def test_sql_functions_agree_with_tables(spark, tiny_dir):
    t = ShopTables.read(spark, tiny_dir)
    metrics.register_sql_functions(spark, t)
    got = {r.order_id: r.v for r in spark.sql(
        "SELECT order_id, calculate_order_total(order_id) AS v FROM kirana_shop_order").collect()}
    want = {r.order_id: r.order_total for r in metrics.order_totals(t).collect()}
    assert got == want
    assert spark.sql("SELECT calculate_order_total(-5) AS v").first().v == 0
    assert spark.sql("SELECT check_product_availability(-5, 1) AS v").first().v is False
    assert spark.sql("SELECT get_user_order_count(-5) AS v").first().v == 0
    ratings = {r.product_id: r.avg_rating for r in metrics.product_avg_ratings(t).collect()}
    pid = next(iter(ratings))
    assert spark.sql(f"SELECT get_product_avg_rating({pid}) AS v").first().v == ratings[pid]
    rev = {r.seller_id: r.revenue for r in metrics.seller_revenue(t).collect()}
    sid = next(iter(rev))
    assert spark.sql(f"SELECT get_seller_revenue({sid}) AS v").first().v == rev[sid]
