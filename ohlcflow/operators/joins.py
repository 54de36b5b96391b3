"""Pairing bars by day, or with the latest ones known on a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.schema import VALUE_COLUMNS


def bars_of(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars whose symbol appears in the one-column frame ``symbols`` (a semi-join)."""
    return bars.join(symbols.select("symbol"), "symbol", "left_semi")


def align_pair(a_bars: DataFrame, b_bars: DataFrame) -> DataFrame:
    """Pairs two symbols' bars by trading day (inner match on ``trade_date``).

    Columns: ``trade_date``, ``a_<value>`` then ``b_<value>`` for open, high,
    low, close and volume. Days on which only one traded are absent; repeated
    bars multiply. This is the pairing a comparison of two companies needs,
    in place of a product of all their bars.
    """
    a = a_bars.select("trade_date", *[F.col(c).alias(f"a_{c}") for c in VALUE_COLUMNS])
    b = b_bars.select("trade_date", *[F.col(c).alias(f"b_{c}") for c in VALUE_COLUMNS])
    return a.join(b, "trade_date", "inner")


def align_latest(a_bars: DataFrame, b_bars: DataFrame) -> DataFrame:
    """Pairs two symbols' latest bars on every day on which either traded.

    Columns: ``trade_date``, ``a_date``, ``a_<value>``, ``b_date``, ``b_<value>``;
    a symbol that did not trade on a day has its newest earlier bar, NULLs before
    its first. Of a day's repeated bars the one with the smallest values counts.
    Both histories are put into one series and read in order once, so nothing is
    joined by a range of dates; the series is bounded by the trading calendar.
    """
    sides = {"a": a_bars, "b": b_bars}
    value = F.struct(F.col("trade_date").alias("date"), *VALUE_COLUMNS)
    parts = [
        bars.groupBy("trade_date").agg(F.min(value).alias(side)) for side, bars in sides.items()
    ]
    days = parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("trade_date").agg(
        *[F.max(side).alias(side) for side in sides]
    )
    upto = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("trade_date", *[F.last(side, ignorenulls=True).over(upto).alias(side) for side in sides])
    return known.select("trade_date", *[
        F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in sides for name in ("date", *VALUE_COLUMNS)
    ])
