"""Ordered stock folds: against a sequential model, the reference SQL and small cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kirana.operators.fold import ABOVE, BELOW, bounded_fold, contested_requests
from kirana.plans import stock
from kirana.sources.schemas import CHANGE_FEED, PRODUCT
from kirana.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck


def sequential(rows, lower, cap=None):
    """Apply (key, order, change, start) rows one at a time, the plain way."""
    out, balances = [], {}
    for key, order, c, start in sorted(rows, key=lambda r: (r[0], r[1])):
        b = balances.get(key, start)
        p = b + c
        if p < lower:
            out.append((key, order, b, b, False, BELOW))
        elif cap is not None and c > 0 and p > cap:
            out.append((key, order, b, b, False, ABOVE))
        else:
            balances[key] = p
            out.append((key, order, b, p, True, None))
    return sorted(out)


def _run_fold(spark, rows, lower, cap, width):
    df = spark.createDataFrame(rows, "k long, seq long, c int, s long")
    got = bounded_fold(df, ["k"], "seq", "c", "s", lower=lower, cap=cap, bucket_width=width)
    return sorted(tuple(r) for r in got.select("k", "seq", "old_balance", "new_balance", "accepted", "reason").collect())


def test_fold_matches_sequential_with_hot_key(spark):
    rnd = random.Random(11)
    starts = {k: rnd.randint(-3, 12) for k in range(1, 6)}
    rows = []
    for seq in range(1, 600):
        k = 1 if rnd.random() < 0.5 else rnd.randint(2, 5)
        rows.append((k, seq, rnd.randint(-6, 5), starts[k]))
    for lower, cap in ((0, None), (0, 15), (1, None)):
        assert _run_fold(spark, rows, lower, cap, 16) == sequential(rows, lower, cap)


def test_only_new_lows_of_a_hot_key_are_decided_one_at_a_time(spark):
    rows = [(1, i, -3 if i % 2 else 3, 5) for i in range(1, 400)] + [(1, 400, -9, 5), (1, 401, -2, 5), (1, 402, None, 5)]
    df = spark.createDataFrame(rows, "k long, seq long, c int, s long").withColumn("__fold_change", F.coalesce("c", F.lit(0)))
    assumed = df.withColumn("__bal", F.col("s") + F.sum("__fold_change").over(Window.partitionBy("k").orderBy("seq")))
    assert [r.seq for r in contested_requests(assumed, ["k"], "seq", "c", "s", 0, None, 16).orderBy("seq").collect()] == [400, 401]
    assert _run_fold(spark, rows[:-1], 0, None, 16) == sequential(rows[:-1], 0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(-2, 6))
def test_fold_property(spark, reqs, start):
    rows = [(k, i + 1, c, start) for i, (k, c) in enumerate(reqs)]
    assert _run_fold(spark, rows, 0, 8, 4) == sequential(rows, 0, 8)


def test_accept_reject_accept(spark):
    # stock 5, requests 4, 3, 1: the second is refused, the third still fits
    rows = [(1, 1, -4, 5), (1, 2, -3, 5), (1, 3, -1, 5)]
    assert [r[4] for r in _run_fold(spark, rows, 0, None, 2)] == [True, False, True]


T0 = dt.datetime(2024, 10, 1)


def _feed_row(seq, product_id, qty, minutes=0):
    return (seq, T0 + dt.timedelta(minutes=minutes), "stock_adjust", None, None, None, product_id, qty,
            None, None, None, None, None, None, None, None, None)


def test_adjust_stock_small(spark):
    product = spark.createDataFrame([(1, 1, 1, "A", None, None, 10, None, T0, T0),
                                     (2, 1, 1, "B", None, None, -4, None, T0, T0)], PRODUCT)
    feed = spark.createDataFrame([
        _feed_row(1, 1, -8), _feed_row(2, 1, -5), _feed_row(2, 1, -5), _feed_row(3, 1, 190, 5),
        _feed_row(4, 2, 3), _feed_row(5, 2, 5, 9), _feed_row(6, 99, 1), _feed_row(7, 1, 1),
    ], CHANGE_FEED)
    t = ShopTables.of(spark, product=product, change_feed=feed)
    res = stock.restock_with_cap(t, cap=200)
    got = {r.seq: (r.old_stock, r.new_stock, r.accepted, r.reason) for r in res.report.collect()}
    assert got == {
        1: (10, 2, True, None), 2: (2, 2, False, "negative_stock"), 3: (2, 192, True, None),
        4: (-4, -4, False, "negative_stock"), 5: (-4, 1, True, None), 6: (None, None, False, "unknown_product"),
        7: (192, 193, True, None),
    }
    final = {r.product_id: (r.stock_quantity, r.updated_at) for r in res["product"].collect()}
    assert final[1][0] == 193 and final[2] == (1, T0 + dt.timedelta(minutes=9))


@pytest.mark.parametrize("fn,sql", [
    (lambda t: stock.adjust_stock(t).report, stock.ADJUST_STOCK_SQL),
    (lambda t: stock.restock_with_cap(t).report, stock.RESTOCK_WITH_CAP_SQL),
    (lambda t: stock.top_up_stock(t).report, stock.TOP_UP_STOCK_SQL),
], ids=["adjust_stock", "restock_with_cap", "top_up_stock"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stock_jobs_match_sql(spark, sf_dir, odd_dir, fn, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_same_rows(fn(ShopTables.read(spark, root)), duck(root), sql)
