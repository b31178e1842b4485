"""One wide table of all sales, stored by month, for reports that would otherwise join six tables.

A run writes the months that it is asked for to a folder of its own.  Readers
take each month from the latest finished run that covered it, so renewing one
month leaves the files of all others alone and nothing is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import is_live, line_revenue, utc_date, wide_money
from kirana.sources import storage
from kirana.sources.tables import ShopTables

ALL_MONTHS = "all"
COLUMNS = ["order_item_id", "order_id", "order_month", "user_id", "product_id", "seller_id", "category_name", "payment_method",
           "payment_status", "courier_name", "shipment_status", "quantity", "line_total", "is_live"]


def sales(t: ShopTables, month: str | None = None) -> DataFrame:
    """A row per order line of an existing order with its customer, seller, category, payment and courier."""
    orders = t.shop_order.select("order_id", "user_id", "order_status", F.date_format(utc_date("order_date"), "yyyy-MM").alias("order_month"))
    if month:
        orders = orders.where(F.col("order_month") == month)
    products = t.product.select("product_id", "seller_id", "category_id").join(
        t.category.select("category_id", "category_name"), "category_id", "left").drop("category_id")

    def first(name: str, key: str, *columns: str) -> DataFrame:
        rows = t[name].join(orders.select("order_id"), "order_id", "left_semi") if month else t[name]
        return rows.groupBy("order_id").agg(F.min(F.struct(key, *columns)).alias("first")).select("order_id", *[f"first.{c}" for c in columns])

    return t.order_item.join(orders, "order_id").join(products, "product_id", "left").join(
        first("payment", "payment_id", "payment_method", "payment_status"), "order_id", "left").join(
        first("shipment", "shipment_id", "courier_name", "shipment_status"), "order_id", "left").withColumn(
        "line_total", wide_money(line_revenue())).withColumn("is_live", is_live()).select(*COLUMNS)


SALES_SQL = """
WITH pay AS (SELECT order_id, arg_min(payment_method, payment_id) AS payment_method, arg_min(payment_status, payment_id) AS payment_status
             FROM payment GROUP BY order_id),
ship AS (SELECT order_id, arg_min(courier_name, shipment_id) AS courier_name, arg_min(shipment_status, shipment_id) AS shipment_status
         FROM shipment GROUP BY order_id)
SELECT i.order_item_id, i.order_id, strftime(o.order_date, '%Y-%m') AS order_month, o.user_id, i.product_id, p.seller_id, c.category_name,
       pay.payment_method, pay.payment_status, ship.courier_name, ship.shipment_status, i.quantity,
       CAST(i.quantity * i.price_at_purchase AS DECIMAL(18,2)) AS line_total, o.order_status <> 'cancelled' AS is_live
FROM order_item i JOIN shop_order o ON o.order_id = i.order_id LEFT JOIN product p ON p.product_id = i.product_id
LEFT JOIN category c ON c.category_id = p.category_id LEFT JOIN pay ON pay.order_id = i.order_id LEFT JOIN ship ON ship.order_id = i.order_id
"""


def write_sales_mart(t: ShopTables, out_dir: str, month: str | None = None) -> str:
    """Write all months, or one ('yyyy-MM') anew; returns the folder of this run."""
    runs = [int(name.split("-", 1)[0]) for name in storage.folders(t.spark, out_dir)]
    run = f"{out_dir.rstrip('/')}/{max(runs, default=0) + 1:08d}-{month or ALL_MONTHS}"
    # Sorted by month, every task writes few files.
    sales(t, month).repartitionByRange("order_month", "order_item_id").sortWithinPartitions("order_month").write.partitionBy(
        "order_month").parquet(f"{run}/sales")
    storage.mark_done(t.spark, run)
    return run


def read_sales_mart(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every month as its latest finished run left it."""
    months: dict[str, str | None] = {}
    for name in sorted(storage.folders(spark, out_dir), reverse=True):
        run, covered = f"{out_dir.rstrip('/')}/{name}", name.split("-", 1)[1]
        if not storage.exists(spark, f"{run}/{storage.DONE}"):
            continue
        written = {f.removeprefix("order_month="): f"{run}/sales/{f}" for f in storage.folders(spark, f"{run}/sales") if "=" in f}
        if covered == ALL_MONTHS:
            months = written | months
            break
        months.setdefault(covered, written.get(covered))
    parts = [spark.read.parquet(path).withColumn("order_month", F.lit(m)).select(*COLUMNS) for m, path in sorted(months.items()) if path]
    if not parts:
        raise ValueError(f"no finished run with sales in {out_dir}")
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
