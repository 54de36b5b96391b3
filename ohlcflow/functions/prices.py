"""Column expressions on bar prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def profit_loss(close: Column, open_: Column) -> Column:
    """Same-day profit or loss per share, ``close - open``; NULL if either is NULL."""
    return close - open_


def intraday_range(high: Column, low: Column) -> Column:
    """The day's high-low range in percent of the low, ``(high - low) / low * 100``.

    Historically called ``daily_return`` although it is not a close-to-close
    return. A zero or NULL low, or a NULL high, gives NULL rather than an error.
    """
    return F.try_divide(high - low, low) * F.lit(100.0)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating NULL as equal only to NULL."""
    return ~a.eqNullSafe(b)
