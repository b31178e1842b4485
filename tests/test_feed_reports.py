"""Feed reports against reference SQL."""

from __future__ import annotations

import pytest

from kirana.plans import feed_reports
from kirana.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql", [
    (feed_reports.stock_ledger, feed_reports.STOCK_LEDGER_SQL),
    (feed_reports.late_event_report, feed_reports.LATE_EVENT_REPORT_SQL),
    (feed_reports.courier_returns, feed_reports.COURIER_RETURNS_SQL),
], ids=["stock_ledger", "late_event_report", "courier_returns"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_feed_report_matches_sql(spark, sf_dir, odd_dir, fn, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(ShopTables.read(spark, root)), duck(root), sql)


def test_ledger_days_add_up(spark, sf_dir):
    ledger = feed_reports.stock_ledger(ShopTables.read(spark, sf_dir))
    closing, rows = {}, ledger.orderBy("product_id", "day").collect()
    for r in rows:
        assert r.opening_stock + r.increases - r.decreases == r.closing_stock
        assert closing.get(r.product_id, r.opening_stock) == r.opening_stock
        closing[r.product_id] = r.closing_stock
    assert len(rows) > len(closing) > 0
