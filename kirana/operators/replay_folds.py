"""Carts and stock as one event after another leaves them, given which checkouts succeed.

Both folds read rows sorted by key and order, in Arrow batches, and keep the
state of one cart or one product, so no key is ever gathered.  A checkout in a
cart emits its lines; in the products these lines are checked and, if the
checkout succeeds, taken from stock.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kirana.operators.ordering import keys_in_order

START, ADD, CHECKOUT, END = "start", "add", "checkout", "end"
PRICE, ADJUST = "price", "adjust"

CART_ROWS = pa.schema({"cart_id": pa.int64(), "seq": pa.int64(), "event": pa.string(), "product_id": pa.int64(),
                       "quantity": pa.int64(), "created_seq": pa.int64(), "accepted": pa.bool_()})
PRODUCT_ROWS = pa.schema({"product_id": pa.int64(), "seq": pa.int64(), "event": pa.string(), "quantity": pa.int64(),
                          "price": pa.int64(), "old_price": pa.int64(), "stock": pa.int64(), "created_seq": pa.int64(),
                          "accepted": pa.bool_()})


def _fold(rows: DataFrame, key: str, columns: list[str], schema: pa.Schema, start: Callable) -> DataFrame:
    """Feed the rows of each key to its own ``step``, made by ``start``; with None for a row, a key ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, step, out = object(), None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != current:
                    if step:
                        out += step(None)
                    current, step = row[0], start(row[0])
                out += step(row[1:])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if step and (out := step(None)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    ordered = keys_in_order(rows.select(key, *columns), [key], "seq", *columns)
    return ordered.mapInArrow(run, from_arrow_schema(schema))


def _cart(cart_id: int) -> Callable:
    lines: dict[int, list] = {}

    def step(row: tuple | None) -> list[tuple]:
        if row is None:
            return [(cart_id, None, END, p, q, made, None) for p, (q, made) in lines.items()]
        seq, event, product_id, quantity, succeeds = row
        if event == START:
            lines[product_id] = [quantity, None]
        elif event == ADD:
            line = lines.get(product_id)
            accepted = quantity + (line[0] if line else 0) > 0
            if accepted and line:
                line[0] += quantity
            elif accepted:
                lines[product_id] = [quantity, seq]
            return [(cart_id, seq, ADD, product_id, quantity, None if line else seq, accepted)]
        else:
            found = [(cart_id, seq, CHECKOUT, p, q, made, succeeds) for p, (q, made) in lines.items()]
            if succeeds:
                lines.clear()
            return found
        return []

    return step


def fold_carts(rows: DataFrame) -> DataFrame:
    """Additions judged, the lines that each checkout finds, and those left at the end.

    ``rows``: cart_id, seq, event (start, add or checkout), product_id, quantity and, for checkouts, whether it succeeds.
    ``created_seq`` is the addition that created a line, null for a stored one.
    """
    return _fold(rows, "cart_id", ["seq", "event", "product_id", "quantity", "succeeds"], CART_ROWS, _cart)


def _product(product_id: int) -> Callable:
    state: dict[str, int | None] = {}

    def step(row: tuple | None) -> list[tuple]:
        if row is None:
            return []
        seq, event, quantity, price, created_seq, succeeds = row
        if event == START:
            state.update(stock=quantity, price=price)
            return []
        if not state:
            # No such product: its cart lines count for nothing, other events are refused.
            return [] if event == CHECKOUT else [(product_id, seq, event, quantity, price, None, None, None, False)]
        stock, old_price = state["stock"], state["price"]
        if event == PRICE:
            accepted = price > 0
            if accepted:
                state["price"] = price
        elif event == ADJUST:
            accepted = stock is not None and stock + quantity >= 0
            if accepted:
                state["stock"] += quantity
        else:
            accepted, price = stock is not None and quantity <= stock, old_price
            if accepted and succeeds:
                state["stock"] -= quantity
        return [(product_id, seq, event, quantity, price, old_price, state["stock"], created_seq, accepted)]

    return step


def fold_products(rows: DataFrame) -> DataFrame:
    """Every event with the price before it, the stock after it and whether it is accepted; a cart line if stock covers it.

    ``rows``: product_id, seq, event (start, price, adjust or checkout), quantity, price in cents, created_seq of a cart line
    and whether its checkout succeeds.
    """
    return _fold(rows, "product_id", ["seq", "event", "quantity", "price", "created_seq", "succeeds"], PRODUCT_ROWS, _product)
