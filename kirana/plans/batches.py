"""Composite batch jobs: the order lifecycle and the daily close, and what runs their steps.

Each composite job chains the single-purpose jobs of this package, handing
every step the tables produced by the steps before it.  Every attempt at a
step writes its outputs to a new folder; a step with a complete attempt
(marked by a ``_DONE`` file) is not run again, so a job stopped half-way
resumes at the first unfinished step and produces the same tables.
Between steps the tables are re-read from what was written, which also cuts
the lineage of the plans.  The feed itself is de-duplicated once, in the
first step, and every later step reads that copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.plans import changes, checkout, operational, reports, stock
from kirana.plans.results import JobResult
from kirana.sources import storage
from kirana.sources.schemas import NOTIFICATION, PRICE_AUDIT, SHOP_SCHEMAS
from kirana.sources.tables import ShopTables

STEP_REPORT = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("output", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("path", T.StringType()),
])

EVENT_TABLES = {"notification": NOTIFICATION, "product_price_audit": PRICE_AUDIT}


class StepRunner:
    """Runs named steps under ``out_dir``, skipping steps already completed there."""

    def __init__(self, spark: SparkSession, tables: ShopTables, out_dir: str):
        self.spark = spark
        self.tables = tables
        self.out_dir = out_dir.rstrip("/")
        self.events: dict[str, list[str]] = {name: [] for name in EVENT_TABLES}
        self.counts: list[tuple[str, str, str]] = []
        self.finished: dict[str, str] = {}

    def run(self, name: str, job: Callable[[ShopTables], JobResult], keep: tuple[str, ...]) -> None:
        base = f"{self.out_dir}/{name}"
        folder = storage.finished_attempt(self.spark, base)
        if folder is None:
            result = job(self.tables)
            folder = JobResult(result.report, {k: v for k, v in result.tables.items() if k in keep or k in EVENT_TABLES}).write(base)
        self.finished[name] = folder
        written = storage.folders(self.spark, folder)
        replaced = {}
        for k in written:
            path = f"{folder}/{k}"
            if k in SHOP_SCHEMAS:
                replaced[k] = self.spark.read.schema(SHOP_SCHEMAS[k]).parquet(path)
            elif k in EVENT_TABLES:
                self.events[k].append(path)
            self.counts.append((name, k, path))
        self.tables = self.tables.replace(**replaced)

    def read(self, step: str, output: str) -> DataFrame:
        """A table that a finished step wrote."""
        return self.spark.read.parquet(f"{self.finished[step]}/{output}")

    def summary(self) -> DataFrame:
        frames = [self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(out).alias("output"), "rows", F.lit(path).alias("path")) for step, out, path in self.counts]
        if not frames:
            return self.spark.createDataFrame([], STEP_REPORT)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def event_table(self, name: str) -> DataFrame:
        paths = self.events[name]
        if not paths:
            return self.spark.createDataFrame([], EVENT_TABLES[name])
        return self.spark.read.schema(EVENT_TABLES[name]).parquet(*paths)


def _feed_step(t: ShopTables) -> JobResult:
    """The feed with redelivered copies dropped, written once for every later step."""
    usable = t.change_feed.dropDuplicates(["seq"])
    counts = usable.groupBy("kind").agg(F.count(F.lit(1)).alias("events"))
    return JobResult(counts, {"change_feed": usable})


def order_lifecycle(spark: SparkSession, t: ShopTables, out_dir: str, as_of: dt.datetime | None = None,
                    reprice_category: str = "Electronics") -> DataFrame:
    """Sign-up, cart merge, checkout, payment, dispatch, delivery, review and repricing as one dated batch.

    ``as_of`` is the date of all its steps, by default that of the latest change in the feed.
    """
    as_of = as_of or t.change_feed.agg(F.max("ts")).first()[0]
    steps = StepRunner(spark, t, out_dir)
    steps.run("feed", _feed_step, keep=("change_feed",))
    steps.run("signups", changes.register_users, keep=("users", "cart", "rejected"))
    steps.run("cart_merge", changes.merge_cart_items, keep=("cart_item", "rejected"))
    steps.run("checkout", checkout.place_orders,
              keep=("shop_order", "order_item", "payment", "shipment", "product", "cart_item", "rejected"))
    steps.run("payments", changes.apply_payments, keep=("payment", "shop_order"))
    steps.run("dispatch", lambda tt: changes.dispatch_shipments(tt, as_of), keep=("shipment",))
    steps.run("deliveries", changes.apply_deliveries, keep=("shipment", "shop_order", "rejected"))
    steps.run("reviews", changes.add_reviews, keep=("review", "rejected"))
    steps.run("repricing", lambda tt: changes.reprice_category(tt, reprice_category, as_of=as_of),
              keep=("product",))
    return steps.summary()


def daily_fulfilment_close(spark: SparkSession, t: ShopTables, out_dir: str,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """End of day: settle latest payments, dispatch, audit totals, refresh the reports."""
    steps = StepRunner(spark, t, out_dir)
    steps.run("settle_payments", lambda tt: changes.settle_latest_payments(tt, as_of),
              keep=("payment", "shop_order"))
    steps.run("dispatch", lambda tt: changes.dispatch_shipments(tt, as_of), keep=("shipment",))
    steps.run("total_audit", lambda tt: JobResult(changes.validate_order_totals(tt)), keep=())
    steps.run("sales_by_category", lambda tt: JobResult(reports.sales_by_category(tt)), keep=())
    steps.run("courier_performance", lambda tt: JobResult(reports.courier_performance(tt)), keep=())
    steps.run("seller_revenue_ranking", lambda tt: JobResult(operational.seller_revenue_ranking(tt)), keep=())
    return steps.summary()
