"""Row-wise operators on bars: derived columns, filters and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcflow.functions.prices import intraday_range, profit_loss


def select_columns(df: DataFrame, columns: Sequence[str | Column] = ("*",)) -> DataFrame:
    """Star or named projection; names resolve without regard to case."""
    return df.select(*columns)


def with_profit_loss(bars: DataFrame, name: str = "PL") -> DataFrame:
    """Adds same-day profit or loss per share, ``close - open``, unrounded."""
    return bars.withColumn(name, profit_loss(F.col("close"), F.col("open")))


def with_daily_return(bars: DataFrame, name: str = "daily_return") -> DataFrame:
    """Adds the intraday range in percent, ``(high - low) / low * 100``."""
    return bars.withColumn(name, intraday_range(F.col("high"), F.col("low")))


def with_watchlist_rank(bars: DataFrame, ranks: DataFrame) -> DataFrame:
    """Labels each bar with its symbol's list rank, NULL when the symbol is unlisted.

    ``ranks`` holds one row per symbol (see :func:`listed_ranks`).
    """
    return bars.join(ranks.select("symbol", "rank"), "symbol", "left")


def filter_ranks(df: DataFrame, ranks: Iterable[int]) -> DataFrame:
    """Keeps rows whose ``rank`` is one of ``ranks``; NULL ranks drop out."""
    return df.where(F.col("rank").isin(list(ranks)))


def on_date(bars: DataFrame, day) -> DataFrame:
    """Keeps one trading day's bars; ``day`` is a date, a ``yyyy-MM-dd`` text or a Column."""
    value = day if isinstance(day, Column) else F.lit(day).cast("date")
    return bars.where(F.col("trade_date") == value)


def price_series(bars: DataFrame, metrics: Sequence[str] = ("Open", "High", "Low", "Close")) -> DataFrame:
    """Long form ``(Symbol, Date, metric, value)``, one row per bar and metric.

    The data behind per-metric scatter plots. NULL prices stay NULL and
    repeated bars give repeated rows.
    """
    wide = bars.select(
        F.col("symbol").alias("Symbol"),
        F.col("trade_date").alias("Date"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return wide.unpivot(["Symbol", "Date"], list(metrics), "metric", "value")


def trend_series(bars: DataFrame, columns: Sequence[str] = ("Open", "Close")) -> DataFrame:
    """One date-ordered series per symbol: ``(Symbol, points, n_points)``.

    ``points`` lists every stored row as ``(Date, <columns>)`` sorted by date,
    then by the columns, NULLs first. The data behind per-company trend charts.
    A symbol's series is bounded by its trading calendar times its repeats;
    partial aggregation builds it map-side before the shuffle.
    """
    point = F.struct(F.col("trade_date").alias("Date"), *[F.col(c).alias(c) for c in columns])
    return (
        bars.groupBy(F.col("symbol").alias("Symbol"))
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .withColumn("n_points", F.size("points").cast("long"))
    )


def feature_vectors(bars: DataFrame, columns: Sequence[str] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    """Packs each bar's values into one ``ARRAY<DOUBLE>`` ``features``.

    A NULL value stays a NULL element and the bar is kept, which a
    vector assembler would refuse.
    """
    return bars.select(
        F.col("symbol").alias("Symbol"),
        F.col("trade_date").alias("Date"),
        F.array(*[F.col(c).cast("double") for c in columns]).alias("features"),
    )


def with_run_date(df: DataFrame, day=None, name: str = "run_date") -> DataFrame:
    """Adds the day being loaded as ``yyyy-MM-dd`` text; the session's current date when ``day`` is None."""
    value = F.lit(day).cast("date") if day is not None else F.current_date()
    return df.withColumn(name, F.date_format(value, "yyyy-MM-dd"))
