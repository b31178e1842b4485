"""Entry points that run one job or report over the tables in a folder.

Every ``run_`` function here takes a Spark session and the folder holding the
shop tables (one Parquet file per table) and returns the job's main result as a
DataFrame.  They are what the command line (``python -m kirana``) runs.

Jobs that change tables take a folder ``out`` as well and write all their
outputs there: changed tables, notifications, rejected requests and the report
that they return.  Without ``out`` they use a new folder under the session's
checkpoint folder, as streams and composite batches always do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kirana.functions import metrics
from kirana.operators import quality
from kirana.plans import (baskets, batches, changes, checkout, constraints, customers, feed_reports, ingest, maintenance, operational,
                          replay, reports, sales_mart, stock, views)
from kirana.plans.results import JobResult
from kirana.session import scratch_path, size_tasks
from kirana.sources import loader
from kirana.sources.tables import ShopTables, table_bytes
from kirana.streaming import feeds

Report = Callable[[ShopTables], DataFrame]
Job = Callable[[ShopTables], JobResult]


def _tables(spark: SparkSession, root: str) -> ShopTables:
    size_tasks(spark, table_bytes(spark, root))
    return ShopTables.read(spark, root)


def _report(report: Report) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return report(_tables(spark, root))

    run.__doc__ = report.__doc__
    return run


def _job(job: Job) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
        return job(_tables(spark, root)).store(out or scratch_path(spark, job.__name__))

    run.__doc__ = job.__doc__
    return run


def _stream(stream: Callable[[SparkSession, str, ShopTables, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return stream(spark, root, _tables(spark, root), scratch_path(spark, stream.__name__))

    run.__doc__ = stream.__doc__
    return run


def _batch(batch: Callable[[SparkSession, ShopTables, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return batch(spark, _tables(spark, root), scratch_path(spark, batch.__name__))

    run.__doc__ = batch.__doc__
    return run


def unique_keys(t: ShopTables) -> JobResult:
    """Rows that break a uniqueness rule, and both halves of every table concerned."""
    return JobResult(quality.check_unique_keys(t), quality.unique_key_splits(t))


def change_feed_quarantine(t: ShopTables) -> JobResult:
    """Change-feed rows held back, with their reason."""
    return loader.quarantine_change_feed(t.change_feed)


def imported_orders(t: ShopTables) -> JobResult:
    """Orders taken outside the shop, recorded or refused with a reason."""
    return ingest.ingest_imported_orders(t, t["order_import"], t["order_import_line"])


def run_build_sales_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sales table of all months, written to ``out`` and read from there."""
    folder = out or scratch_path(spark, "sales_mart")
    sales_mart.write_sales_mart(_tables(spark, root), folder)
    return sales_mart.read_sales_mart(spark, folder)


run_order_summary = _report(views.order_summary)
run_product_catalog = _report(views.product_catalog)
run_catalog_listing = _report(reports.catalog_listing)
run_user_order_details = _report(reports.user_order_details)
run_order_lines = _report(reports.order_lines)
run_sales_by_category = _report(reports.sales_by_category)
run_product_ratings = _report(reports.product_ratings)
run_seller_performance = _report(reports.seller_performance)
run_users_without_orders = _report(reports.users_without_orders)
run_low_stock = _report(reports.low_stock)
run_above_average_customers = _report(reports.above_average_customers)
run_best_sellers = _report(reports.best_sellers)
run_category_sales_rank = _report(reports.category_sales_rank)
run_daily_sales_trend = _report(reports.daily_sales_trend)
run_customer_lifetime_value = _report(reports.customer_lifetime_value)
run_seller_orders = _report(reports.seller_orders)
run_products_never_ordered = _report(reports.products_never_ordered)
run_monthly_sales = _report(reports.monthly_sales)
run_order_status_distribution = _report(reports.order_status_distribution)
run_payment_method_mix = _report(reports.payment_method_mix)
run_courier_performance = _report(reports.courier_performance)
run_rating_distribution = _report(reports.rating_distribution)
run_cart_abandonment = _report(reports.cart_abandonment)
run_product_profitability = _report(reports.product_profitability)
run_customer_segments = _report(reports.customer_segments)
run_order_totals = _report(metrics.order_totals)
run_product_avg_ratings = _report(metrics.product_avg_ratings)
run_seller_revenue = _report(metrics.seller_revenue)
run_product_availability = _report(metrics.product_availability)
run_user_order_counts = _report(metrics.user_order_counts)
run_row_counts = _report(operational.row_counts)
run_kpi_summary = _report(operational.kpi_summary)
run_cart_lines = _report(operational.cart_lines)
run_cart_totals = _report(operational.cart_totals)
run_price_drift = _report(operational.price_drift)
run_order_total_reconciliation = _report(operational.order_total_reconciliation)
run_review_details = _report(operational.review_details)
run_user_summary = _report(operational.user_summary)
run_fulfilment_status = _report(operational.fulfilment_status)
run_seller_revenue_ranking = _report(operational.seller_revenue_ranking)
run_check_primary_keys = _report(quality.check_primary_keys)
run_check_not_null = _report(quality.check_not_null)
run_check_ranges = _report(quality.check_ranges)
run_check_domains = _report(quality.check_domains)
run_check_foreign_keys = _report(quality.check_foreign_keys)
run_check_widths = _report(quality.check_widths)
run_restricted_deletes = _report(quality.restricted_deletes)
run_quality_report = _report(quality.quality_report)
run_order_notifications = _report(changes.order_notifications)
run_validate_order_totals = _report(changes.validate_order_totals)
run_preview_price_changes = _report(changes.preview_price_changes)
run_touch_products = _report(changes.touch_products)
run_recent_price_changes = _report(changes.recent_price_changes)
run_notification_timeline = _report(changes.notification_timeline)
run_touch_carts = _report(changes.touch_carts)
run_stock_ledger = _report(feed_reports.stock_ledger)
run_courier_returns = _report(feed_reports.courier_returns)
run_late_event_report = _report(feed_reports.late_event_report)
run_seller_fulfilment_sla = _report(reports.seller_fulfilment_sla)
run_latest_price_changes = _report(changes.latest_price_changes)
run_cohort_retention = _report(customers.cohort_retention)
run_frequently_bought_together = _report(baskets.frequently_bought_together)
run_recommend_products = _report(baskets.recommend_products)

run_cascade_delete_users = _job(maintenance.cascade_delete_users)
run_load_shop_tables = _job(loader.load_shop_tables)
run_adjust_stock = _job(stock.adjust_stock)
run_restock_with_cap = _job(stock.restock_with_cap)
run_top_up_stock = _job(stock.top_up_stock)
run_price_audit = _job(changes.price_audit)
run_reprice_category = _job(changes.reprice_category)
run_apply_payments = _job(changes.apply_payments)
run_settle_latest_payments = _job(changes.settle_latest_payments)
run_dispatch_shipments = _job(changes.dispatch_shipments)
run_apply_deliveries = _job(changes.apply_deliveries)
run_merge_cart_items = _job(changes.merge_cart_items)
run_register_users = _job(changes.register_users)
run_add_reviews = _job(changes.add_reviews)
run_place_orders = _job(checkout.place_orders)
run_check_unique_keys = _job(unique_keys)
run_quarantine_change_feed = _job(change_feed_quarantine)
run_ingest_orders = _job(imported_orders)
run_enforce_constraints = _job(constraints.enforce_constraints)
run_merge_duplicate_users = _job(customers.merge_duplicate_users)

run_notification_stream = _stream(feeds.notification_stream)
run_order_status_stream = _stream(feeds.order_status_stream)
run_price_audit_stream = _stream(feeds.price_audit_stream)
run_cart_stream = _stream(feeds.cart_stream)
run_stock_stream = _stream(feeds.stock_stream)

run_replay_change_feed = _batch(replay.replay_change_feed)
run_end_to_end_order_lifecycle = _batch(batches.order_lifecycle)
run_daily_fulfilment_close = _batch(batches.daily_fulfilment_close)
