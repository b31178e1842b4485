"""Jobs that change tables leave all their outputs in the given folder."""

import inspect

import pytest

from kirana import entrypoints
from kirana.plans import reports, stock
from kirana.sources import storage
from kirana.sources.tables import ShopTables

TABLES = {
    "cascade_delete_users": {"users", "cart", "cart_item", "review"},
    "quarantine_change_feed": {"usable_events"},
    "load_shop_tables": {"users", "product", "quarantine"},
    "check_unique_keys": {"users_email_kept", "users_email_rejected"},
    "adjust_stock": {"product"},
    "restock_with_cap": {"product"},
    "top_up_stock": {"product"},
    "price_audit": {"product"},
    "reprice_category": {"product"},
    "apply_payments": {"payment", "shop_order", "notification"},
    "settle_latest_payments": {"payment", "shop_order", "notification"},
    "dispatch_shipments": {"shipment", "notification"},
    "apply_deliveries": {"shipment", "shop_order", "notification", "rejected"},
    "merge_cart_items": {"cart_item"},
    "register_users": {"users", "cart"},
    "add_reviews": {"review"},
    "ingest_orders": {"shop_order", "order_item", "payment", "shipment", "product"},
    "enforce_constraints": {"users", "cart_item", "review", "refused"},
    "merge_duplicate_users": {"users", "shop_order", "cart", "cart_item", "review"},
    "place_orders": {"shop_order", "order_item", "payment", "shipment", "product", "cart_item", "notification", "rejected"},
}


def test_every_storing_job_is_listed():
    storing = {n[4:] for n, f in vars(entrypoints).items() if n.startswith("run_") and "out" in inspect.signature(f).parameters}
    assert storing - {"build_sales_mart"} == set(TABLES)


@pytest.mark.parametrize("name", TABLES)
def test_job_writes_its_tables(spark, tiny_dir, tmp_path, name):
    out = str(tmp_path / name)
    report = getattr(entrypoints, f"run_{name}")(spark, tiny_dir, out)
    folder = storage.finished_attempt(spark, out)
    found = storage.folders(spark, folder)
    assert TABLES[name] | {"report"} <= set(found)
    stored = {k: spark.read.parquet(f"{folder}/{k}") for k in found}
    assert report.count() == stored["report"].count()
    if name == "top_up_stock":
        assert not stored["product"].where("stock_quantity < 20").count()
    if name == "place_orders":
        assert stored["rejected"].count() == report.where("not accepted").count() == stored["rejected"].where("reason is not null").count()
        assert stored["shop_order"].join(report.where("accepted"), "order_id").count() == report.where("accepted").count()


def test_a_stopped_run_is_ignored_and_a_finished_one_is_kept(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "top_up")
    result = stock.top_up_stock(ShopTables.read(spark, tiny_dir))
    result.report.limit(1).write.parquet(storage.new_attempt(out) + "/report")
    folder = result.write(out)
    assert spark.read.parquet(f"{folder}/report").count() == result.report.count()
    assert result.write(out) == folder and len(storage.folders(spark, out)) == 2


def test_days_and_months_are_utc_in_any_session_zone(spark, tiny_dir):
    t = ShopTables.read(spark, tiny_dir)

    def results():
        return [sorted(map(str, job(t).collect())) for job in (reports.daily_sales_trend, reports.monthly_sales)]

    want, zone = results(), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert results() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
