"""Trailing moving averages over each symbol's trading days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bars for one task, which sorts them in some tens of megabytes.
BARS_PER_TASK = 200_000


def task_count(bars: DataFrame) -> int:
    """How many tasks share the bars, so that more bars need more tasks and not more memory in each."""
    return max(bars.sparkSession.sparkContext.defaultParallelism, -(-bars.count() // BARS_PER_TASK))


def daily_averages(
    bars: DataFrame, sizes: Sequence[int] = (50,), column: str = "close", tasks: int | None = None
) -> DataFrame:
    """Trailing means per symbol and trading date: ``(symbol, trade_date, MA_<n>...)``.

    Bars are dealt by symbol to ``tasks`` (see :func:`task_count`) and first summed per
    date, so the windows run over one row per symbol-day, a series bounded by the
    trading calendar however many repeats or rows a symbol has. All windows share one
    order, so a task sorts its rows once. Ordinary closes are added exactly, whatever their
    order: the last ``n`` dates are the running sum less that of ``n`` dates before.
    Closes too large or too small for that are added as doubles, over each ``n``
    dates anew. So an infinite or undefined close makes the averages that hold it
    infinite or undefined, and no others.
    """
    exact = F.col(column).try_cast("decimal(38,18)")
    ordinary = F.coalesce((F.abs(column) < 1e12) & (exact.cast("double") == F.col(column)), F.lit(False))
    dealt = bars.select("symbol", "trade_date", column).repartition(tasks or task_count(bars), "symbol")
    daily = dealt.groupBy("symbol", "trade_date").agg(
        F.coalesce(F.sum(F.when(ordinary, exact)), F.lit(0)).alias("exact"),
        F.coalesce(F.sum(F.when(~ordinary, F.col(column))), F.lit(0.0)).alias("other"),
        F.count(column).alias("c"),
    )
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        "symbol", "trade_date", F.sum("exact").over(upto).alias("exact"), F.sum("c").over(upto).alias("counted"),
        *[F.sum("other").over(by_date.rowsBetween(1 - n, Window.currentRow)).alias(f"other_{n}") for n in sizes],
    )

    def last(part: str, n: int) -> Column:
        return F.col(part) - F.coalesce(F.lag(part, n).over(by_date), F.lit(0))

    return running.select("symbol", "trade_date", *[
        F.when(last("counted", n) > 0, (last("exact", n).cast("double") + F.col(f"other_{n}")) / last("counted", n)).alias(f"MA_{n}")
        for n in sizes
    ])


def moving_averages(bars: DataFrame, sizes: Sequence[int] = (50,), column: str = "close") -> DataFrame:
    """Trailing means of ``column`` over each symbol's last ``n`` trading dates.

    A bar's frame is its own date and the symbol's ``n - 1`` latest earlier
    dates that have bars (calendar gaps do not count); all bars of those
    dates count, repeats included; early rows average what exists; NULL when
    the frame has no value. Output: every input bar as
    ``(Symbol, Date, Close, MA_<n>...)``.

    The averages of a day (see :func:`daily_averages`) are joined to its bars. A task
    keeps its share of the averages and lets the bars pass, so repeats need no memory.
    """
    tasks, key = task_count(bars), ["symbol", "trade_date"]
    daily = daily_averages(bars, sizes, column, tasks).repartition(tasks, *key).hint("shuffle_hash")
    return bars.select(*key, column).repartition(tasks, *key).join(daily, key).select(
        F.col("symbol").alias("Symbol"),
        F.col("trade_date").alias("Date"),
        F.col(column).alias(column.capitalize()),
        *[f"MA_{n}" for n in sizes],
    )
