"""Column defaults of the shop tables.

When rows are appended without some columns, the missing columns get the
table's default: the batch time for creation and update stamps, 0 for
stock and seller rating, 'pending' for statuses and false for the read
flag.  Only absent columns are filled: a column present with a null value
stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.sources.schemas import NOTIFICATION, PRICE_AUDIT, SHOP_SCHEMAS

NOW = "now"

# Defaults per table and column; NOW stands for the batch time.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"created_at": NOW},
    "seller": {"rating": 0, "created_at": NOW},
    "category": {"created_at": NOW},
    "product": {"stock_quantity": 0, "created_at": NOW, "updated_at": NOW},
    "cart": {"created_date": NOW, "updated_at": NOW},
    "cart_item": {"added_at": NOW},
    "shop_order": {"order_date": NOW, "order_status": "pending", "updated_at": NOW},
    "payment": {"payment_status": "pending", "payment_date": NOW},
    "shipment": {"shipment_status": "pending", "created_at": NOW},
    "review": {"review_date": NOW},
    "notification": {"notified_at": NOW, "is_read": False},
    "product_price_audit": {"changed_at": NOW},
}

_SCHEMAS = {**SHOP_SCHEMAS, "notification": NOTIFICATION, "product_price_audit": PRICE_AUDIT}


def with_defaults(df: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """``df`` with every column of ``table`` present, absent ones filled with defaults.

    Columns without a default are added as nulls; the result has the
    table's column order and types.
    """
    stamp = now if now is not None else F.current_timestamp()
    schema = _SCHEMAS[table]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = stamp if default == NOW else F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
