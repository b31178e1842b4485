"""Column expressions shared by the reports and jobs.

All money arithmetic stays in exact decimals: sums widen automatically, means
are computed as a wide ``sum / count`` and rounded half away from zero
(``F.round``; never ``bround``), so results do not depend on binary floating
point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kirana.sources.schemas import WIDE_MONEY

CANCELLED = "cancelled"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status: str | Column = "order_status") -> Column:
    """An order counts as live unless its status is exactly 'cancelled'."""
    return col(status) != F.lit(CANCELLED)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price_at_purchase") -> Column:
    """quantity * price, exact decimal."""
    return col(quantity).cast("decimal(10,0)") * col(price)


def wide_money(c: str | Column) -> Column:
    """Cast a money sum to the report type decimal(18,2)."""
    return col(c).cast(WIDE_MONEY)


def exact_mean(total: str | Column, count: str | Column, places: int, precision: int = 18) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``places``.

    The sum is held as decimal(24,2) and the count as decimal(19,0), so the
    quotient keeps 16 fractional digits: a mean of cents can only sit within
    1/(1000*count) of a rounding tie, so rounding it is exact for any count
    below 10**13.  Returns null when count is 0.
    """
    quotient = col(total).cast("decimal(24,2)") / F.nullif(col(count), F.lit(0)).cast("decimal(19,0)")
    return F.round(quotient, places).cast(f"decimal({precision},{places})")


def percentage(part: str | Column, whole: str | Column, places: int = 2, precision: int = 5) -> Column:
    """``part * 100 / whole`` rounded half away from zero, exact decimal."""
    scaled = (col(part).cast("decimal(19,0)") * F.lit(100)).cast("decimal(21,0)")
    quotient = scaled / F.nullif(col(whole), F.lit(0)).cast("decimal(19,0)")
    return F.round(quotient, places).cast(f"decimal({precision},{places})")


def round_half_up(c: str | Column, places: int, precision: int = 18) -> Column:
    return F.round(col(c), places).cast(f"decimal({precision},{places})")


def zero_money() -> Column:
    return F.lit(0).cast(WIDE_MONEY)


def order_message(template_prefix: str, order_id: str | Column, suffix: str = "") -> Column:
    """Text such as 'Your order #12 has been placed successfully.'."""
    parts = [F.lit(template_prefix), col(order_id).cast("string")]
    if suffix:
        parts.append(F.lit(suffix))
    return F.concat(*parts)


def placed_message(order_id: str | Column = "order_id") -> Column:
    return order_message("Your order #", order_id, " has been placed successfully.")


def payment_message(order_id: str | Column = "order_id") -> Column:
    return order_message("Payment received for order #", order_id)


def delivered_message(order_id: str | Column = "order_id") -> Column:
    return order_message("Your order #", order_id, " has been delivered.")


def dispatched_message(order_id: str | Column = "order_id", tracking: str | Column = "tracking_number") -> Column:
    return F.concat(
        F.lit("Your order #"), col(order_id).cast("string"),
        F.lit(" has been dispatched. Tracking: "), col(tracking),
    )


def tracking_number(order_id: str | Column = "order_id") -> Column:
    """'TRK' + order id + a 4-digit suffix derived from the id: (id * 7919) % 10000."""
    suffix = F.lpad(F.pmod(col(order_id) * F.lit(7919), F.lit(10000)).cast("string"), 4, "0")
    return F.concat(F.lit("TRK"), col(order_id).cast("string"), suffix)
