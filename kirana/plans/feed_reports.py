"""Reports over the change feed itself: a stock ledger and late deliveries.

``stock_ledger`` turns the ordered stock adjustments into a daily ledger per
product, so stock drift can be traced to the days and requests behind it.
``late_event_report`` lists feed events that arrived after a later-stamped
event (their ``ts`` is older than the newest ``ts`` seen before them in
arrival order), with how late they were: a health check on feed delivery.
``courier_returns`` counts deliveries that came back, per courier and month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.expressions import percentage, utc_date
from kirana.operators.scan import Prefix, ordered_scan
from kirana.plans.stock import ADJUST_STOCK_SQL, apply_stock_changes, feed_events, stock_levels
from kirana.sources.tables import ShopTables


def stock_ledger(t: ShopTables) -> DataFrame:
    """Per product and UTC day: opening, moves, refusals, closing.

    Requests are applied in seq order (as ``adjust_stock``).  A request counts
    in the day of the newest request of its product up to then, so late ones
    don't reopen an earlier day: every day's opening stock plus its moves is its
    closing stock, which the next day opens with.
    """
    requests = feed_events(t.change_feed, "stock_adjust", "product_id", "quantity")
    outcomes = apply_stock_changes(requests, stock_levels(t)).filter(F.col("old_stock").isNotNull())
    accepted_q = F.when(F.col("accepted"), F.col("quantity")).otherwise(F.lit(0))
    dated = ordered_scan(outcomes, ["product_id"], "seq", [Prefix("__newest", "max", F.col("ts"), inclusive=True)])
    return dated.groupBy("product_id", utc_date("__newest").alias("day")).agg(
        F.min_by("old_stock", "seq").alias("opening_stock"),
        F.sum(F.when(accepted_q > 0, accepted_q).otherwise(F.lit(0))).cast("bigint").alias("increases"),
        (-F.sum(F.when(accepted_q < 0, accepted_q).otherwise(F.lit(0)))).cast("bigint").alias("decreases"),
        F.count_if(~F.col("accepted")).alias("refused"),
        F.max_by("new_stock", "seq").alias("closing_stock"),
    )


STOCK_LEDGER_SQL = f"""
WITH outcome AS ({ADJUST_STOCK_SQL}),
ev AS (SELECT DISTINCT seq, ts, quantity FROM change_feed WHERE kind = 'stock_adjust'),
o AS (SELECT o.*, MAX(ev.ts) OVER (PARTITION BY o.product_id ORDER BY o.seq) AS ts, ev.quantity, CASE WHEN o.accepted THEN ev.quantity ELSE 0 END AS aq
      FROM outcome o JOIN ev ON ev.seq = o.seq WHERE o.old_stock IS NOT NULL)
SELECT product_id, CAST(timezone('UTC', ts) AS DATE) AS day, arg_min(old_stock, seq) AS opening_stock,
       CAST(SUM(CASE WHEN aq > 0 THEN aq ELSE 0 END) AS BIGINT) AS increases,
       CAST(-SUM(CASE WHEN aq < 0 THEN aq ELSE 0 END) AS BIGINT) AS decreases,
       COUNT(*) FILTER (WHERE NOT accepted) AS refused, arg_max(new_stock, seq) AS closing_stock
FROM o GROUP BY product_id, CAST(timezone('UTC', ts) AS DATE)
"""


def late_event_report(t: ShopTables) -> DataFrame:
    """Events whose time is older than the newest time already seen in arrival order.

    The running newest time is a whole-feed prefix computed with the
    seq-bucketed scan, so no single task sees the whole feed.
    """
    events = t.change_feed.select("seq", "ts", "kind").dropDuplicates(["seq"])
    scanned = ordered_scan(events, [], "seq", [Prefix("watermark_before", "max", F.col("ts"))])
    micros = (F.unix_micros("watermark_before") - F.unix_micros("ts")).cast("decimal(18,0)")
    return scanned.filter(F.col("ts") < F.col("watermark_before")).select(
        "seq", "kind", "ts", "watermark_before",
        (micros * F.lit(Decimal("0.000001"))).cast("decimal(18,6)").alias("lag_seconds"),
    )


LATE_EVENT_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT seq, ts, kind FROM change_feed),
w AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before
      FROM ev)
SELECT seq, kind, ts, watermark_before,
       CAST(CAST(epoch_us(watermark_before) - epoch_us(ts) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS lag_seconds
FROM w WHERE ts < watermark_before
"""


def courier_returns(t: ShopTables) -> DataFrame:
    """Per courier and UTC month of the first delivery: delivered shipments and those returned afterwards.

    Changes concern an order's shipment with the smallest id.
    """
    changes = feed_events(t.change_feed, "shipment_update", "order_id", "shipment_status").filter(
        F.col("shipment_status").isin("delivered", "returned"))
    delivered = F.col("shipment_status") == "delivered"
    moved = changes.groupBy("order_id").agg(
        F.min(F.when(delivered, F.col("seq"))).alias("__delivered"),
        F.min_by("ts", F.when(delivered, F.col("seq"))).alias("__at"),
        F.max(F.when(~delivered, F.col("seq"))).alias("__returned"),
    ).filter(F.col("__delivered").isNotNull())
    courier = t.shipment.join(moved.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.min(F.struct("shipment_id", "courier_name")).alias("__first"))
    counted = moved.join(courier, "order_id").groupBy(
        F.col("__first.courier_name").alias("courier_name"),
        F.date_format(utc_date("__at"), "yyyy-MM").alias("month"),
    ).agg(F.count(F.lit(1)).alias("delivered_shipments"),
          F.count_if(F.col("__returned") > F.col("__delivered")).alias("returned_shipments"))
    return counted.withColumn("return_rate", percentage("returned_shipments", "delivered_shipments"))


COURIER_RETURNS_SQL = """
WITH ev AS (SELECT DISTINCT seq, ts, order_id, shipment_status FROM change_feed WHERE kind = 'shipment_update'),
first_delivery AS (SELECT order_id, MIN(seq) AS seq, arg_min(ts, seq) AS ts FROM ev
                   WHERE shipment_status = 'delivered' GROUP BY order_id),
s AS (SELECT * FROM shipment QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY shipment_id) = 1),
later AS (SELECT r.order_id FROM ev r JOIN first_delivery f ON r.order_id = f.order_id
          WHERE r.shipment_status = 'returned' AND r.seq > f.seq GROUP BY r.order_id),
d AS (SELECT s.courier_name, strftime(timezone('UTC', f.ts), '%Y-%m') AS month, l.order_id IS NOT NULL AS came_back
      FROM first_delivery f JOIN s ON s.order_id = f.order_id LEFT JOIN later l ON l.order_id = f.order_id)
SELECT courier_name, month, COUNT(*) AS delivered_shipments, COUNT(*) FILTER (WHERE came_back) AS returned_shipments,
       CAST(round(COUNT(*) FILTER (WHERE came_back) * 100.0 / COUNT(*), 2) AS DECIMAL(5,2)) AS return_rate
FROM d GROUP BY courier_name, month
"""
