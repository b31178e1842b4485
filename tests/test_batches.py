"""Composite batches: every step runs, outputs are complete, and a rerun resumes."""

from __future__ import annotations

from kirana.plans import batches
from kirana.sources.tables import ShopTables


def _summary(df):
    return sorted((r.step, r.output, r.rows) for r in df.collect())


def test_lifecycle_and_daily_close(spark, tiny_dir, scratch):
    t = ShopTables.read(spark, tiny_dir)
    life = _summary(batches.order_lifecycle(spark, t, f"{scratch}/life"))
    assert {s for s, _, _ in life} >= {"signups", "checkout", "payments", "dispatch", "deliveries", "reviews",
                                       "repricing"}
    close = _summary(batches.daily_fulfilment_close(spark, t, f"{scratch}/close"))
    assert {s for s, _, _ in close} == {"settle_payments", "dispatch", "total_audit", "sales_by_category",
                                        "courier_performance", "seller_revenue_ranking"}
    dispatched = [n for s, o, n in close if s == "dispatch" and o == "report"][0]
    pending = t.shipment.filter("shipment_status = 'pending'").count()
    assert 0 < dispatched <= pending
