"""Reports and views against their reference SQL, on a scale set and the odd set."""

from __future__ import annotations

import pytest

from kirana.plans import reports, views
from kirana.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck

CASES = [
    (views.order_summary, views.ORDER_SUMMARY_SQL),
    (views.product_catalog, views.PRODUCT_CATALOG_SQL),
    (reports.catalog_listing, reports.CATALOG_LISTING_SQL),
    (reports.user_order_details, reports.USER_ORDER_DETAILS_SQL),
    (reports.order_lines, reports.ORDER_LINES_SQL),
    (reports.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    (reports.product_ratings, reports.PRODUCT_RATINGS_SQL),
    (reports.seller_performance, reports.SELLER_PERFORMANCE_SQL),
    (reports.users_without_orders, reports.USERS_WITHOUT_ORDERS_SQL),
    (reports.low_stock, reports.LOW_STOCK_SQL),
    (reports.above_average_customers, reports.ABOVE_AVERAGE_CUSTOMERS_SQL),
    (reports.best_sellers, reports.BEST_SELLERS_SQL),
    (reports.category_sales_rank, reports.CATEGORY_SALES_RANK_SQL),
    (reports.daily_sales_trend, reports.DAILY_SALES_TREND_SQL),
    (reports.customer_lifetime_value, reports.CUSTOMER_LIFETIME_VALUE_SQL),
    (reports.seller_orders, reports.SELLER_ORDERS_SQL),
    (reports.products_never_ordered, reports.PRODUCTS_NEVER_ORDERED_SQL),
    (reports.monthly_sales, reports.MONTHLY_SALES_SQL),
    (reports.order_status_distribution, reports.ORDER_STATUS_DISTRIBUTION_SQL),
    (reports.payment_method_mix, reports.PAYMENT_METHOD_MIX_SQL),
    (reports.courier_performance, reports.COURIER_PERFORMANCE_SQL),
    (reports.rating_distribution, reports.RATING_DISTRIBUTION_SQL),
    (reports.cart_abandonment, reports.CART_ABANDONMENT_SQL),
    (reports.product_profitability, reports.PRODUCT_PROFITABILITY_SQL),
    (reports.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    (reports.seller_fulfilment_sla, reports.SELLER_FULFILMENT_SLA_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(ShopTables.read(spark, root)), duck(root), sql)
