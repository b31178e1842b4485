"""Plan checks: filters reach the Parquet scan, scans read only needed columns, no all-pairs joins."""

from __future__ import annotations

import pytest

from kirana.functions import metrics
from kirana.operators import quality
from kirana.plans import changes, operational, reports, views
from kirana.sources.tables import ShopTables


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_live_filter_is_pushed_and_columns_pruned(spark, sf_dir, capsys):
    plan = _plan(reports.sales_by_category(ShopTables.read(spark, sf_dir)), capsys)
    assert "Not(EqualTo(order_status,cancelled))" in plan
    assert "ReadSchema: struct<order_id:bigint,order_status:string>" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,price_at_purchase:decimal(10,2)>" in plan


@pytest.mark.parametrize("fn", [
    views.order_summary, reports.above_average_customers, reports.customer_lifetime_value,
    reports.cart_abandonment, reports.seller_performance, reports.payment_method_mix,
    metrics.seller_revenue, operational.fulfilment_status, quality.check_foreign_keys,
], ids=lambda f: f.__name__)
def test_no_all_pairs_joins(spark, sf_dir, capsys, fn):
    plan = _plan(fn(ShopTables.read(spark, sf_dir)), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [changes.apply_payments, changes.dispatch_shipments, changes.apply_deliveries], ids=lambda f: f.__name__)
def test_orders_are_looked_up_once_for_all_outputs(spark, tiny_dir, capsys, job):
    result = job(ShopTables.read(spark, tiny_dir))
    for output in ("report", "notification"):
        assert "order_status:string" not in _plan(result[output], capsys)
        assert "Aggregate" not in _plan(result[output].select("order_id", "user_id"), capsys)
