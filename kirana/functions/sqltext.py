"""Fragments for the reference SQL that checks the Spark reports.

The reference SQL runs on DuckDB, whose decimal division returns a double.
Rounding a double half away from zero is unreliable at ties such as 10.005,
so the SQL rounds with integer arithmetic instead: for a quotient ``U / D`` of
non-negative integers, ``(2U + D) // (2D)`` is the quotient rounded half up.
"""

from __future__ import annotations


def round_div(units: str, divisor: str, places: int, target: str) -> str:
    """SQL for ``units / divisor`` rounded half away from zero, cast to ``target``.

    ``units`` must already be scaled by ``10**places`` and be an integer.
    """
    u = f"CAST({units} AS HUGEINT)"
    d = f"CAST({divisor} AS HUGEINT)"
    scale = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"CAST(CAST(sign({u}) * ((2 * abs({u}) + {d}) // (2 * {d})) AS DECIMAL(38,0)) * {scale} "
            f"AS {target})")


def money_mean(total: str, count: str, places: int = 2, target: str = "DECIMAL(18,2)") -> str:
    """Mean of a money (two-decimal) sum, rounded to ``places`` (at most 2)."""
    return round_div(f"({total}) * 100", f"({count})", 2, target) if places == 2 else round_div(
        f"({total}) * {10 ** places}", f"({count})", places, target)


def int_mean(total: str, count: str, places: int, target: str) -> str:
    """Mean of an integer sum, rounded to ``places``."""
    return round_div(f"({total}) * {10 ** places}", f"({count})", places, target)


def pct(part: str, whole: str, places: int = 2, target: str = "DECIMAL(5,2)") -> str:
    """``part * 100 / whole`` rounded to ``places``."""
    return round_div(f"({part}) * {100 * 10 ** places}", f"({whole})", places, target)
