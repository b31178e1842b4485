"""Declared schemas of the shop tables.

Tables are always read with these schemas, never inferred.  Ids are
``bigint``, money is ``decimal(10,2)``, ratings ``decimal(3,2)`` and times are
UTC timestamps.  Only the first column of each table (``seq`` for the change
feed) is meant to be a unique key; nothing else is enforced by the exports,
which is why every other column is declared nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
WIDE_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORY = _schema(
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("description", T.StringType()),
    ("created_at", T.TimestampType()),
)

SELLER = _schema(
    ("seller_id", T.LongType()),
    ("seller_name", T.StringType()),
    ("contact_email", T.StringType()),
    ("rating", RATING),
    ("created_at", T.TimestampType()),
)

USERS = _schema(
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("created_at", T.TimestampType()),
)

PRODUCT = _schema(
    ("product_id", T.LongType()),
    ("seller_id", T.LongType()),
    ("category_id", T.LongType()),
    ("product_name", T.StringType()),
    ("description", T.StringType()),
    ("price", MONEY),
    ("stock_quantity", T.IntegerType()),
    ("image_url", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

CART = _schema(
    ("cart_id", T.LongType()),
    ("user_id", T.LongType()),
    ("created_date", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

CART_ITEM = _schema(
    ("cart_item_id", T.LongType()),
    ("cart_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("added_at", T.TimestampType()),
)

SHOP_ORDER = _schema(
    ("order_id", T.LongType()),
    ("user_id", T.LongType()),
    ("order_date", T.TimestampType()),
    ("total_amount", MONEY),
    ("order_status", T.StringType()),
    ("updated_at", T.TimestampType()),
)

ORDER_ITEM = _schema(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price_at_purchase", MONEY),
)

PAYMENT = _schema(
    ("payment_id", T.LongType()),
    ("order_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("payment_status", T.StringType()),
    ("payment_date", T.TimestampType()),
)

SHIPMENT = _schema(
    ("shipment_id", T.LongType()),
    ("order_id", T.LongType()),
    ("courier_name", T.StringType()),
    ("tracking_number", T.StringType()),
    ("shipment_status", T.StringType()),
    ("delivery_date", T.TimestampType()),
    ("created_at", T.TimestampType()),
)

REVIEW = _schema(
    ("review_id", T.LongType()),
    ("product_id", T.LongType()),
    ("user_id", T.LongType()),
    ("rating", T.IntegerType()),
    ("comment", T.StringType()),
    ("review_date", T.TimestampType()),
)

CHANGE_FEED = _schema(
    ("seq", T.LongType()),
    ("ts", T.TimestampType()),
    ("kind", T.StringType()),
    ("order_id", T.LongType()),
    ("user_id", T.LongType()),
    ("cart_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price", MONEY),
    ("payment_status", T.StringType()),
    ("shipment_status", T.StringType()),
    ("delivery_date", T.TimestampType()),
    ("payment_method", T.StringType()),
    ("courier_name", T.StringType()),
    ("changed_by", T.StringType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
)

# Orders taken outside the shop, handed in to be recorded.
ORDER_IMPORT = _schema(
    ("import_id", T.LongType()),
    ("user_id", T.LongType()),
    ("order_date", T.TimestampType()),
    ("total_amount", MONEY),
    ("payment_method", T.StringType()),
    ("courier_name", T.StringType()),
)

ORDER_IMPORT_LINE = _schema(
    ("import_line_id", T.LongType()),
    ("import_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price_at_purchase", MONEY),
)

# Event log tables produced by the jobs.
NOTIFICATION = _schema(
    ("user_id", T.LongType()),
    ("order_id", T.LongType()),
    ("seq", T.LongType()),
    ("event_type", T.StringType()),
    ("message", T.StringType()),
    ("notified_at", T.TimestampType()),
    ("is_read", T.BooleanType()),
)

PRICE_AUDIT = _schema(
    ("seq", T.LongType()),
    ("product_id", T.LongType()),
    ("old_price", MONEY),
    ("new_price", MONEY),
    ("changed_by", T.StringType()),
    ("changed_at", T.TimestampType()),
)

SHOP_SCHEMAS: dict[str, T.StructType] = {
    "category": CATEGORY,
    "seller": SELLER,
    "users": USERS,
    "product": PRODUCT,
    "cart": CART,
    "cart_item": CART_ITEM,
    "shop_order": SHOP_ORDER,
    "order_item": ORDER_ITEM,
    "payment": PAYMENT,
    "shipment": SHIPMENT,
    "review": REVIEW,
    "change_feed": CHANGE_FEED,
}

IMPORT_SCHEMAS: dict[str, T.StructType] = {"order_import": ORDER_IMPORT, "order_import_line": ORDER_IMPORT_LINE}

# Tables with a primary key of their own: the first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SHOP_SCHEMAS.items()}

# Closed value sets of the status and method columns.
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "upi", "net_banking", "cash_on_delivery")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
SHIPMENT_STATUSES = ("pending", "in_transit", "out_for_delivery", "delivered", "returned")
EVENT_TYPES = ("order_placed", "payment_received", "shipment_dispatched", "order_delivered")

# Kinds of change-feed events and the fields each one needs.
FEED_KINDS: dict[str, tuple[str, ...]] = {
    "payment_update": ("order_id", "payment_status"),
    "shipment_update": ("order_id", "shipment_status"),
    "price_change": ("product_id", "price"),
    "stock_adjust": ("product_id", "quantity"),
    "cart_add": ("cart_id", "product_id", "quantity"),
    "checkout": ("user_id", "payment_method", "courier_name"),
    "signup": ("name", "email"),
}
