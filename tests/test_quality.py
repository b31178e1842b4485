"""Data-quality checks, loader and cascade delete against reference SQL and small cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kirana.operators import quality
from kirana.plans import maintenance
from kirana.sources import loader
from kirana.sources.schemas import SHOP_SCHEMAS
from kirana.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck

CASES = [
    (quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_ranges, quality.CHECK_RANGES_SQL),
    (quality.check_domains, quality.CHECK_DOMAINS_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_widths, quality.CHECK_WIDTHS_SQL),
    (quality.restricted_deletes, quality.RESTRICTED_DELETES_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (lambda t: maintenance.cascade_delete_users(t).report, maintenance.CASCADE_DELETE_USERS_SQL),
    (lambda t: loader.load_shop_tables(t).report, loader.LOAD_SHOP_TABLES_SQL),
    (lambda t: loader.quarantine_change_feed(t.change_feed).report, loader.QUARANTINE_CHANGE_FEED_SQL),
]
IDS = ["primary_keys", "unique_keys", "not_null", "ranges", "domains", "foreign_keys", "widths",
       "restricted_deletes", "quality_report", "cascade_delete_users", "load_shop_tables", "quarantine"]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_check_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(ShopTables.read(spark, root)), duck(root), sql)


T0 = dt.datetime(2024, 6, 15, 12, 0, 0)


def test_small_violations(spark):
    # Made-up rows for the test: a repeated id, a clashing e-mail, a bad price, an unknown status.
    users = spark.createDataFrame(
        [(1, "Asha", "a@x.test", None, None, T0), (1, "Asha", "a@x.test", None, None, T0),
         (2, "Ravi", "a@x.test", None, None, T0), (3, None, "c@x.test", None, None, T0)],
        SHOP_SCHEMAS["users"])
    product = spark.createDataFrame(
        [(10, 7, 1, "Lamp", None, Decimal("-5.00"), 3, None, T0, T0)], SHOP_SCHEMAS["product"])
    orders = spark.createDataFrame(
        [(100, 1, T0, Decimal("10.00"), "Shipped ", T0)], SHOP_SCHEMAS["shop_order"])
    t = ShopTables.of(spark, users=users, product=product, shop_order=orders)
    pk = {(r.table_name, r.key_value): r.occurrences for r in quality.check_primary_keys(t).collect()}
    assert pk == {("users", "1"): 2}
    uq = sorted((r.rule, r.row_id, r.kept_id) for r in quality.check_unique_keys(t).collect())
    assert uq == [("users.email", 2, 1)]
    nn = [(r.table_name, r.column_name, r.row_id) for r in quality.check_not_null(t).collect()]
    assert nn == [("users", "name", 3)]
    rg = [(r.rule, r.row_id, r.value) for r in quality.check_ranges(t).collect()]
    assert rg == [("product.price", 10, "-5.00")]
    dm = [(r.rule, r.value) for r in quality.check_domains(t).collect()]
    assert dm == [("shop_order.order_status", "Shipped ")]
    fk = sorted((r.reference, r.row_id, r.missing_id) for r in quality.check_foreign_keys(t).collect())
    assert fk == [("product.category_id", 10, 1), ("product.seller_id", 10, 7)]


def test_split_unique_keeps_smallest(spark):
    df = spark.createDataFrame([(3, "x"), (1, "x"), (2, None), (4, None), (5, "y")], "id long, v string")
    kept, rejected = quality.split_unique(df, ["v"], "id")
    assert sorted(r.id for r in kept.collect()) == [1, 2, 4, 5]
    assert [(r.id, r.kept_id) for r in rejected.collect()] == [(3, 1)]


def test_loader_writes_and_reruns_identically(spark, odd_dir, scratch):
    t = ShopTables.read(spark, odd_dir)
    first = loader.load_shop_tables(t)
    folder = first.write(scratch + "/a")
    assert loader.load_shop_tables(t).write(scratch + "/a") == folder
    other = loader.load_shop_tables(t).write(scratch + "/b")
    for name in ("users", "change_feed", "quarantine", "report"):
        a = spark.read.parquet(f"{folder}/{name}")
        b = spark.read.parquet(f"{other}/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rep = {r.table_name: r for r in first.report.collect()}
    for name, r in rep.items():
        assert r.rows_written <= r.rows_read - r.rows_quarantined
        assert spark.read.parquet(f"{folder}/{name}").count() == r.rows_written


def test_cascade_delete_respects_blocks(spark, tiny_dir):
    from kirana.plans import maintenance

    t = ShopTables.read(spark, tiny_dir)
    buyers = t.shop_order.select("user_id").distinct().orderBy("user_id").limit(2)
    idle = t.users.join(t.shop_order.select("user_id"), "user_id", "left_anti").select("user_id").orderBy("user_id").limit(2)
    res = maintenance.cascade_delete(t, "users", buyers.unionByName(idle))
    blocked = {r.user_id for r in res["blocked"].collect()}
    assert blocked == {r.user_id for r in buyers.collect()}
    deleted = {r.table_name: r.rows_deleted for r in res.report.collect()}
    assert deleted["users"] == idle.count()
    left = {r.user_id for r in res["users"].collect()}
    assert not ({r.user_id for r in idle.collect()} & left)


def test_defaults_fill_only_absent_columns(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from kirana.sources.defaults import with_defaults

    df = spark.createDataFrame([(1, 2, None)], "order_id long, user_id long, order_status string")
    now = dt.datetime(2024, 6, 15, 12)
    row = with_defaults(df, "shop_order", F.lit(now)).first()
    assert row.order_status is None and row.order_date == now and row.updated_at == now
    assert row.total_amount is None


def test_guard_stock_and_total_changes(spark, tiny_dir):
    from decimal import Decimal

    from kirana.functions.metrics import order_totals
    from kirana.plans import changes

    kept, refused = changes.guard_stock(spark.createDataFrame([(1, 0), (2, -1), (3, None)], "product_id long, new_stock int"))
    assert sorted(r.product_id for r in kept.collect()) == [1, 3]
    assert [r.reason for r in refused.collect()] == ["negative_stock"]
    t = ShopTables.read(spark, tiny_dir)
    first = order_totals(t).orderBy("order_id").first()
    props = spark.createDataFrame([(first.order_id, first.order_total + Decimal("0.01")),
                                   (first.order_id, first.order_total + Decimal("0.02"))],
                                  "order_id long, total_amount decimal(18,2)")
    ok, bad = changes.validate_total_changes(t, props)
    assert ok.count() == 1 and bad.count() == 1
