"""Column expressions for engagement deviations, market moves and 0/1 flags.

Divisions use ``try_divide`` so a zero divisor gives null instead of failing
under ANSI mode; a null then never passes a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A week's close must move by more than this share to be flagged.
PRICE_MOVE_THRESHOLD = 0.06


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_deviation(x: str | Column, mean: str | Column) -> Column:
    """Signed ``((x - mean) / mean) * 100``; null for a null value or a zero mean."""
    x, mean = _col(x), _col(mean)
    return F.try_divide(x - mean, mean) * F.lit(100.0)


def price_move_bp(open_: str | Column = "Open", close: str | Column = "Close") -> Column:
    """``abs((Close - Open) / Open * 10000)``: the day's move in basis points."""
    open_, close = _col(open_), _col(close)
    return F.abs(F.try_divide(close - open_, open_) * F.lit(10000.0))


def volume_move_pct(volume: str | Column, mean_volume: str | Column) -> Column:
    """``abs((Volume - mean) / mean * 100)``: distance from the mean volume in percent."""
    volume, mean_volume = _col(volume), _col(mean_volume)
    return F.abs(F.try_divide(volume - mean_volume, mean_volume) * F.lit(100.0))


def relative_change(first: str | Column, last: str | Column) -> Column:
    """``(last - first) / first`` as written; null when ``first`` is 0."""
    first, last = _col(first), _col(last)
    return F.try_divide(last - first, first)


def threshold_flag(x: str | Column, threshold: float | str | Column) -> Column:
    """1 when strictly above the threshold, otherwise 0 (a null gives 0)."""
    x = _col(x)
    t = threshold if isinstance(threshold, Column) else (
        F.col(threshold) if isinstance(threshold, str) else F.lit(threshold))
    return F.when(x > t, F.lit(1)).otherwise(F.lit(0)).cast("int")


def floor_percent(part: str | Column, whole: str | Column) -> Column:
    """``floor(100 * part / whole)`` as an integer; null when ``whole`` is 0."""
    part, whole = _col(part), _col(whole)
    return F.floor(F.try_divide(part * F.lit(100), whole)).cast("int")


def cast_count(text: str | Column) -> Column:
    """Export count text to a long: digits with an optional ``.0``; anything else null."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]+(\.0)?$"),
                  F.regexp_replace(text, r"\.0$", "").try_cast("long"))
