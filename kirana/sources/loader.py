"""Loading raw exports into typed tables, and splitting the change feed.

``load_shop_tables`` reads every raw table with its declared schema, moves
rows that lack a required value to a quarantine, writes each remaining row
once (exact copies are dropped) and reports the counts.  Output is written
in overwrite mode and every decision is a function of row content only, so
rerunning the job, also after a stop half-way, writes identical tables.

``quarantine_change_feed`` does the same for the change feed: one usable
event per ``seq``, and a reason for every row that is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.plans.results import JobResult
from kirana.session import cut_lineage
from kirana.sources.schemas import FEED_KINDS, SHOP_SCHEMAS
from kirana.sources.tables import ShopTables

# Columns a row must have to be loaded; a null in any of them quarantines the row.
LOAD_REQUIRED: dict[str, tuple[str, ...]] = {
    "category": ("category_id", "category_name"),
    "seller": ("seller_id", "seller_name", "contact_email"),
    "users": ("user_id", "email"),
    "product": ("product_id", "seller_id", "category_id", "product_name", "price", "stock_quantity"),
    "cart": ("cart_id", "user_id"),
    "cart_item": ("cart_item_id", "cart_id", "product_id", "quantity"),
    "shop_order": ("order_id", "user_id", "order_date", "total_amount", "order_status"),
    "order_item": ("order_item_id", "order_id", "product_id", "quantity"),
    "payment": ("payment_id", "order_id", "payment_method", "payment_status", "payment_date"),
    "shipment": ("shipment_id", "order_id", "courier_name", "tracking_number", "shipment_status"),
    "review": ("review_id", "product_id", "user_id", "rating", "review_date"),
    "change_feed": ("seq", "ts", "kind"),
}


def _first_null(cols: tuple[str, ...]):
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols], F.lit(None).cast("string"))


def split_loadable(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(loadable rows without exact copies, quarantined rows with their null column)."""
    marked = df.withColumn("__null_column", _first_null(LOAD_REQUIRED[table]))
    quarantined = marked.filter(F.col("__null_column").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("__null_column").alias("null_column"),
        F.to_json(F.struct(*df.columns)).alias("row"),
    )
    loadable = marked.filter(F.col("__null_column").isNull()).drop("__null_column").dropDuplicates()
    return loadable, quarantined


def load_shop_tables(t: ShopTables) -> JobResult:
    """Typed tables, quarantine and per-table counts for the raw exports in ``t``.

    The report has one row per table: rows read, rows quarantined and rows
    written (read minus quarantined minus dropped exact copies).
    """
    reports = []
    tables: dict[str, DataFrame] = {}
    quarantine = None
    for name in SHOP_SCHEMAS:
        raw = t[name]
        loadable, bad = split_loadable(raw, name)
        tables[name] = loadable
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
        read = raw.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(_first_null(LOAD_REQUIRED[name]).isNotNull()).alias("rows_quarantined"),
        )
        written = loadable.agg(F.count(F.lit(1))).scalar()
        reports.append(read.select(
            F.lit(name).alias("table_name"), "rows_read", "rows_quarantined", written.alias("rows_written")
        ))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    tables["quarantine"] = quarantine
    return JobResult(report, tables)


def _load_sql(name: str) -> str:
    cols = LOAD_REQUIRED[name]
    ok = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {name} WHERE NOT ({ok})) AS rows_quarantined, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name} WHERE {ok})) AS rows_written")


LOAD_SHOP_TABLES_SQL = "\nUNION ALL\n".join(_load_sql(name) for name in SHOP_SCHEMAS)


def _missing_field(kind_col: str = "kind"):
    """Name of the first field its kind needs that is null (null when complete)."""
    kind = F.col(kind_col)
    expr = None
    for k, fields in FEED_KINDS.items():
        first = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields], F.lit(None).cast("string"))
        expr = F.when(kind == F.lit(k), first) if expr is None else expr.when(kind == F.lit(k), first)
    return expr


def quarantine_change_feed(feed: DataFrame) -> JobResult:
    """Split the feed into usable events (one per seq) and quarantined rows.

    The first copy of each ``seq`` is judged: 'unknown_kind' or
    'missing_field'; every later copy is 'redelivered'.  Copies of a seq are
    identical, so which physical row counts as first does not change any
    output value.  Copies are told apart with a per-row id and a map-side
    ``min`` per seq, never by gathering a seq's rows in one task; the ids
    are materialised once so both uses see the same ids.
    """
    rows = cut_lineage(feed.withColumn("__rid", F.monotonically_increasing_id()))
    firsts = rows.groupBy("seq").agg(F.min("__rid").alias("__first"))
    marked = rows.join(firsts, "seq")
    is_first = F.col("__rid") == F.col("__first")
    reason = (
        F.when(~is_first, F.lit("redelivered"))
        .when(~F.col("kind").isin(*FEED_KINDS), F.lit("unknown_kind"))
        .when(_missing_field().isNotNull(), F.lit("missing_field"))
    )
    judged = marked.withColumn("reason", reason)
    quarantined = judged.filter(F.col("reason").isNotNull()).select("seq", "kind", "reason")
    usable = judged.filter(F.col("reason").isNull()).select(*feed.columns)
    return JobResult(quarantined, {"usable_events": usable, "quarantined_events": judged.filter(
        F.col("reason").isNotNull()).select(*feed.columns, "reason")})


def usable_events(feed: DataFrame) -> DataFrame:
    """One row per seq: the first copy of every redelivered event."""
    return feed.dropDuplicates(["seq"])


QUARANTINE_CHANGE_FEED_SQL = """
WITH numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS copy FROM change_feed)
SELECT seq, kind,
       CASE WHEN copy > 1 THEN 'redelivered'
            WHEN kind NOT IN ('payment_update', 'shipment_update', 'price_change', 'stock_adjust', 'cart_add',
                              'checkout', 'signup') THEN 'unknown_kind'
            WHEN (kind = 'payment_update' AND (order_id IS NULL OR payment_status IS NULL))
              OR (kind = 'shipment_update' AND (order_id IS NULL OR shipment_status IS NULL))
              OR (kind = 'price_change' AND (product_id IS NULL OR price IS NULL))
              OR (kind = 'stock_adjust' AND (product_id IS NULL OR quantity IS NULL))
              OR (kind = 'cart_add' AND (cart_id IS NULL OR product_id IS NULL OR quantity IS NULL))
              OR (kind = 'checkout' AND (user_id IS NULL OR payment_method IS NULL OR courier_name IS NULL))
              OR (kind = 'signup' AND (name IS NULL OR email IS NULL)) THEN 'missing_field'
       END AS reason
FROM numbered
WHERE copy > 1
   OR kind NOT IN ('payment_update', 'shipment_update', 'price_change', 'stock_adjust', 'cart_add', 'checkout', 'signup')
   OR (kind = 'payment_update' AND (order_id IS NULL OR payment_status IS NULL))
   OR (kind = 'shipment_update' AND (order_id IS NULL OR shipment_status IS NULL))
   OR (kind = 'price_change' AND (product_id IS NULL OR price IS NULL))
   OR (kind = 'stock_adjust' AND (product_id IS NULL OR quantity IS NULL))
   OR (kind = 'cart_add' AND (cart_id IS NULL OR product_id IS NULL OR quantity IS NULL))
   OR (kind = 'checkout' AND (user_id IS NULL OR payment_method IS NULL OR courier_name IS NULL))
   OR (kind = 'signup' AND (name IS NULL OR email IS NULL))
"""
