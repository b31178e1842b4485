"""Replay of the change feed: every event applied in turn to the tables that all earlier ones left.

A checkout depends on the cart, the prices and the stock of its moment, and
these on earlier checkouts.  So the job guesses which checkouts succeed, works
out every cart and every product under that guess, and from those which
checkouts really would.  The next round takes that as its guess, until a round
changes nothing.  An outcome depends on earlier events only, so each round
settles at least the first open one; in practice a few rounds settle all.

Sign-ups depend on nothing else and come first.  Payments and shipments change
no cart, price or stock and come last, over the orders that exist by then.

Every step writes its tables and marks them, so a stopped replay goes on with
the first step that is not finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import placed_message, tracking_number, wide_money
from kirana.operators import replay_folds as folds
from kirana.operators.ordering import global_position
from kirana.plans import changes
from kirana.plans.batches import StepRunner
from kirana.plans.results import JobResult
from kirana.session import cut_lineage
from kirana.sources.loader import quarantine_change_feed
from kirana.sources.schemas import PAYMENT_METHODS
from kirana.sources.tables import ShopTables

OUTCOME = ["seq", "kind", "accepted", "reason", "order_id", "total_amount"]


def _outcomes(rows: DataFrame, kind: str | None = None, reason: Column | None = None) -> DataFrame:
    """Rows of OUTCOME; those with a reason are refused."""
    made = rows.withColumn("reason", (F.lit(None) if reason is None else reason).cast("string"))
    columns = {"kind": F.lit(kind) if kind else F.col("kind"), "accepted": F.col("reason").isNull()}
    for name, kind_of in (("order_id", "bigint"), ("total_amount", "decimal(18,2)")):
        columns[name] = F.col(name) if name in rows.columns else F.lit(None).cast(kind_of)
    return made.select(*[columns.get(c, F.col(c)).alias(c) for c in OUTCOME])


def _judge_feed(t: ShopTables) -> JobResult:
    judged = quarantine_change_feed(t.change_feed)
    held = judged.report.where("reason != 'redelivered'")
    return JobResult(_outcomes(held, reason=F.col("reason")), {"change_feed": judged["usable_events"]})


def _sign_up(t: ShopTables) -> JobResult:
    result = changes.register_users(t)
    created = result.report.where("accepted").select("seq", "cart_id", "user_id")
    return JobResult(_outcomes(result.report, "signup", F.col("reason")), {**result.tables, "carts_by_signup": created})


def _next_id(df: DataFrame, column: str) -> Column:
    return df.agg(F.coalesce(F.max(column), F.lit(0))).scalar()


def _merged_lines(t: ShopTables) -> DataFrame:
    """Stored cart lines, one per cart and product; the smallest id and its time stay."""
    return t.cart_item.groupBy("cart_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.min(F.struct("cart_item_id", "added_at")).alias("first")).select(
        "cart_id", "product_id", "quantity", "first.cart_item_id", "first.added_at")


def _of_kind(feed: DataFrame, kind: str, *columns: str) -> DataFrame:
    return feed.where(F.col("kind") == kind).select("seq", "ts", *columns)


def trade(t: ShopTables, created: DataFrame) -> JobResult:
    """Cart additions, price changes, stock adjustments and checkouts, each at its moment.

    ``created`` tells which sign-up (``seq``) created which cart; it exists from then on.
    """
    born = created.select("cart_id", F.col("seq").alias("born"))
    carts = t.cart.select("cart_id", "user_id").join(born, "cart_id", "left").fillna(-1, ["born"])
    stored_lines = cut_lineage(_merged_lines(t))
    adds = _of_kind(t.change_feed, "cart_add", "cart_id", "product_id", "quantity").join(
        carts.groupBy("cart_id").agg(F.min("born").alias("born")), "cart_id", "left").join(
        t.product.select("product_id", F.lit(True).alias("known")).distinct(), "product_id", "left").withColumn(
        "reason", F.when(F.coalesce(F.col("born") > F.col("seq"), F.lit(True)), F.lit("unknown_cart")).when(
            F.col("known").isNull(), F.lit("unknown_product")))
    adds = cut_lineage(adds.drop("born", "known"))
    # New carts have larger ids than stored ones and belong to new users, so a user's first cart never changes.
    own_cart = carts.groupBy("user_id").agg(F.min(F.struct("cart_id", "born")).alias("own")).select("user_id", "own.*")
    checkouts = _of_kind(t.change_feed, "checkout", "user_id", "payment_method", "courier_name").join(own_cart, "user_id", "left")
    checkouts = cut_lineage(checkouts.withColumn("cart_id", F.when(F.col("born") < F.col("seq"), F.col("cart_id"))).drop("born"))
    payable = F.col("payment_method").isin(*PAYMENT_METHODS)

    used = adds.select("cart_id").unionByName(checkouts.select("cart_id")).distinct()
    none = F.lit(None)
    cart_rows = cut_lineage(
        stored_lines.join(used, "cart_id", "left_semi").select(
            "cart_id", F.lit(-1).cast("long").alias("seq"), F.lit(folds.START).alias("event"), "product_id", "quantity").unionByName(
            adds.where("reason is null").select("cart_id", "seq", F.lit(folds.ADD).alias("event"), "product_id",
                                                F.col("quantity").cast("long").alias("quantity"))))
    prices = _of_kind(t.change_feed, "price_change", "product_id", "price", "changed_by")
    adjusts = _of_kind(t.change_feed, "stock_adjust", "product_id", "quantity")
    cents = (F.col("price") * 100).cast("long").alias("price")
    touched = cart_rows.select("product_id").unionByName(prices.select("product_id")).unionByName(adjusts.select("product_id")).distinct()
    product_rows = cut_lineage(
        t.product.groupBy("product_id").agg(F.min("stock_quantity").alias("quantity"), F.min("price").alias("price")).join(
            touched, "product_id", "left_semi").select(
            "product_id", F.lit(-1).cast("long").alias("seq"), F.lit(folds.START).alias("event"), F.col("quantity").cast("long").alias("quantity"), cents)
        .unionByName(prices.select("product_id", "seq", F.lit(folds.PRICE).alias("event"), none.cast("long").alias("quantity"), cents))
        .unionByName(adjusts.select("product_id", "seq", F.lit(folds.ADJUST).alias("event"), F.col("quantity").cast("long").alias("quantity"),
                                    none.cast("long").alias("price"))))

    guess = checkouts.where(F.col("cart_id").isNotNull()).select("seq", payable.alias("succeeds"))
    while True:
        at_carts = checkouts.join(guess, "seq").select("cart_id", "seq", F.lit(folds.CHECKOUT).alias("event"), "succeeds")
        in_carts = cut_lineage(folds.fold_carts(cart_rows.unionByName(at_carts, allowMissingColumns=True)))
        taken = in_carts.where(F.col("event") == folds.CHECKOUT).select(
            "product_id", "seq", "event", "quantity", "created_seq", F.col("accepted").alias("succeeds"))
        in_stock = cut_lineage(folds.fold_products(product_rows.unionByName(taken, allowMissingColumns=True)))
        found = in_stock.where(F.col("event") == folds.CHECKOUT).groupBy("seq").agg(
            F.min("accepted").alias("in_stock"), F.min(F.coalesce((F.col("quantity") > 0) & (F.col("price") > 0), F.lit(False))).alias("valid"),
            (F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price")) / 100).cast("decimal(18,2)").alias("total_amount"))
        judged = cut_lineage(checkouts.join(found, "seq", "left").withColumn(
            "reason", F.when(F.col("cart_id").isNull(), "no_cart").when(F.col("in_stock").isNull(), "empty_cart")
            .when(~F.col("in_stock"), "insufficient_stock").when(~F.col("valid"), "invalid_order")
            .when(~payable, "invalid_payment_method")))
        settled = judged.select("seq", F.col("reason").isNull().alias("succeeds"))
        if guess.join(settled.withColumnRenamed("succeeds", "now"), "seq").where("succeeds != now").isEmpty():
            break
        guess = settled.join(guess.select("seq"), "seq", "left_semi")

    placed = global_position(judged.where("reason is null"), [F.col("seq")], "rank")
    placed = cut_lineage(placed.withColumn("order_id", _next_id(t.shop_order, "order_id") + F.col("rank")))
    tables = _trade_tables(t, stored_lines, used, adds, prices, in_carts, in_stock, placed)
    numbers = placed.select("seq", "order_id")
    add_reasons = adds.join(in_carts.where(F.col("event") == folds.ADD).select("seq", "accepted"), "seq", "left").withColumn(
        "reason", F.coalesce("reason", F.when(~F.col("accepted"), "non_positive_quantity"))).drop("accepted")
    in_products = in_stock.where(F.col("event") != folds.CHECKOUT).withColumn("reason", F.when(
        ~F.col("accepted"), F.when(F.col("stock").isNull() & F.col("old_price").isNull(), "unknown_product")
        .when(F.col("event") == folds.PRICE, "invalid_price").otherwise("negative_stock"))).withColumn(
        "kind", F.when(F.col("event") == folds.PRICE, "price_change").otherwise("stock_adjust")).drop("accepted")
    totals = judged.withColumn("total_amount", F.when(F.col("reason").isNull(), F.col("total_amount"))).join(numbers, "seq", "left")
    report = _outcomes(totals, "checkout", F.col("reason")).unionByName(
        _outcomes(add_reasons, "cart_add", F.col("reason"))).unionByName(_outcomes(in_products, reason=F.col("reason")))
    return JobResult(report, tables)


def _trade_tables(t: ShopTables, stored_lines: DataFrame, used: DataFrame, adds: DataFrame, prices: DataFrame, in_carts: DataFrame,
                  in_stock: DataFrame, placed: DataFrame) -> dict[str, DataFrame]:
    """The tables after the last event, with the new orders in them."""
    # Lines get ids in the order of the additions that create them.
    made = in_carts.where((F.col("event") == folds.ADD) & F.col("accepted") & F.col("created_seq").isNotNull())
    new_ids = global_position(made.select("seq"), [F.col("seq")], "rank").select(
        F.col("seq").alias("created_seq"), (_next_id(t.cart_item, "cart_item_id") + F.col("rank")).alias("new_id"))
    new_ids = new_ids.join(adds.select(F.col("seq").alias("created_seq"), F.col("ts").alias("new_time")), "created_seq")
    left = in_carts.where(F.col("event") == folds.END).select("cart_id", "product_id", "quantity", "created_seq").join(
        new_ids, "created_seq", "left").join(stored_lines.drop("quantity"), ["cart_id", "product_id"], "left")
    new = F.col("created_seq").isNotNull()
    lines = left.withColumn("cart_item_id", F.when(new, F.col("new_id")).otherwise(F.col("cart_item_id"))).withColumn(
        "added_at", F.when(new, F.col("new_time")).otherwise(F.col("added_at")))
    kept = lines.unionByName(stored_lines.join(used, "cart_id", "left_anti"), allowMissingColumns=True)
    cart_item = kept.select(*[F.col(f.name).cast(f.dataType) for f in t.cart_item.schema])

    times = t.change_feed.select("seq", "ts")
    last = in_stock.where("accepted is not null").join(placed.select("seq", F.lit(True).alias("placed")), "seq", "left").where(
        F.when(F.col("event") == folds.CHECKOUT, F.col("placed").isNotNull()).otherwise(F.col("accepted")))
    last = last.join(times, "seq").groupBy("product_id").agg(
        F.max_by("stock", "seq").cast("int").alias("stock_quantity"), F.max("ts").alias("updated_at"))
    final_price = in_stock.where((F.col("event") == folds.PRICE) & F.col("accepted")).groupBy("product_id").agg(
        (F.max_by("price", "seq") / 100).cast("decimal(10,2)").alias("price"))
    final = last.join(final_price, "product_id", "left").select("product_id", *[
        F.col(c).alias(f"new_{c}") for c in ("stock_quantity", "updated_at", "price")])
    product = t.product.join(final, "product_id", "left").select(*[
        F.coalesce(f"new_{c}", c).alias(c) if c in ("stock_quantity", "updated_at", "price") else F.col(c) for c in t.product.columns])
    audit = in_stock.where((F.col("event") == folds.PRICE) & F.col("accepted") & (F.col("price") != F.col("old_price"))).select(
        "seq", "product_id", *[(F.col(c) / 100).cast("decimal(10,2)").alias(n) for c, n in (("old_price", "old_price"), ("price", "new_price"))]
    ).join(prices.select("seq", "changed_by", F.col("ts").alias("changed_at")), "seq")

    order_columns = {"order_date": F.col("ts"), "order_status": F.lit("pending"), "updated_at": F.col("ts"),
                     "payment_id": _next_id(t.payment, "payment_id") + F.col("rank"), "payment_status": F.lit("pending"),
                     "payment_date": F.col("ts"), "shipment_id": _next_id(t.shipment, "shipment_id") + F.col("rank"),
                     "tracking_number": tracking_number("order_id"), "shipment_status": F.lit("pending"),
                     "delivery_date": F.lit(None), "created_at": F.col("ts")}

    def appended(name: str) -> DataFrame:
        return t[name].unionByName(placed.select(*[
            order_columns.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in t[name].schema]))

    sold = in_stock.where(F.col("event") == folds.CHECKOUT).join(placed.select("seq", "order_id", "cart_id"), "seq").join(
        new_ids.select("created_seq", "new_id"), "created_seq", "left").join(
        stored_lines.select("cart_id", "product_id", "cart_item_id"), ["cart_id", "product_id"], "left").withColumn(
        "line", F.when(new, F.col("new_id")).otherwise(F.col("cart_item_id")))
    items = global_position(sold, [F.col("order_id"), F.col("line")], "item").select(
        (_next_id(t.order_item, "order_item_id") + F.col("item")).alias("order_item_id"), "order_id", "product_id",
        F.col("quantity").cast("int").alias("quantity"), (F.col("price") / 100).cast("decimal(10,2)").alias("price_at_purchase"))
    notes = changes.notifications(placed, "order_placed", placed_message(), F.col("ts"), F.col("seq"))
    return {"cart_item": cart_item, "product": product, "product_price_audit": audit, "shop_order": appended("shop_order"),
            "payment": appended("payment"), "shipment": appended("shipment"), "order_item": t.order_item.unionByName(items),
            "notification": notes, "orders_by_checkout": placed.select("seq", "order_id")}


def _after_order(t: ShopTables, kind: str, created: DataFrame) -> ShopTables:
    """The tables with those events of a kind whose order exists at their moment."""
    born = created.select("order_id", F.col("seq").alias("born"))
    events = t.change_feed.where(F.col("kind") == kind).join(born, "order_id", "left").where("born is null or born < seq")
    return t.replace(change_feed=cut_lineage(events.select(*t.change_feed.columns)))


def _pay(t: ShopTables, created: DataFrame) -> JobResult:
    result = changes.apply_payments(_after_order(t, "payment_update", created))
    return JobResult(_applied(t, "payment_update", result["applied"], "unknown_payment"), result.tables)


def _deliver(t: ShopTables, created: DataFrame) -> JobResult:
    result = changes.apply_deliveries(_after_order(t, "shipment_update", created))
    refused = result["rejected"].select("seq", F.col("reason").alias("why"))
    return JobResult(_applied(t, "shipment_update", result["applied"], "unknown_shipment", refused), result.tables)


def _applied(t: ShopTables, kind: str, applied: DataFrame, unknown: str, refused: DataFrame | None = None) -> DataFrame:
    events = _of_kind(t.change_feed, kind).join(applied.select("seq", F.lit(True).alias("applied")), "seq", "left")
    reason = F.lit(unknown)
    if refused is not None:
        events, reason = events.join(refused, "seq", "left"), F.coalesce("why", reason)
    return _outcomes(events, kind, F.when(F.col("applied").isNull(), reason))


def replay_change_feed(spark: SparkSession, t: ShopTables, out_dir: str) -> DataFrame:
    """Apply the feed to the stored tables; one row per ``seq`` with its outcome.

    ``out_dir`` gets a folder per step with the tables that it changed, and at
    the end, under ``outcome``, the notifications of all events and the refused
    events with their reasons.
    """
    steps = StepRunner(spark, t, out_dir)
    steps.run("feed", _judge_feed, keep=("change_feed",))
    steps.run("signups", _sign_up, keep=("users", "cart", "carts_by_signup"))
    steps.run("trade", lambda tt: trade(tt, steps.read("signups", "carts_by_signup")),
              keep=("cart_item", "product", "shop_order", "order_item", "payment", "shipment", "orders_by_checkout"))
    steps.run("payments", lambda tt: _pay(tt, steps.read("trade", "orders_by_checkout")), keep=("payment", "shop_order"))
    steps.run("deliveries", lambda tt: _deliver(tt, steps.read("trade", "orders_by_checkout")), keep=("shipment", "shop_order"))

    def outcome(_: ShopTables) -> JobResult:
        rows = steps.read("feed", "report")
        for step in ("signups", "trade", "payments", "deliveries"):
            rows = rows.unionByName(steps.read(step, "report"))
        refused = rows.where("not accepted").select("seq", "kind", "reason")
        return JobResult(rows.drop("reason"), {"notification": steps.event_table("notification"), "rejected": refused})

    steps.run("outcome", outcome, keep=("rejected",))
    return steps.read("outcome", "report")
