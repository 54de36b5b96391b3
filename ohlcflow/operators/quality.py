"""Data-quality audits of the bar store and the watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.functions.prices import null_safe_differs
from ohlcflow.functions.text import strip_space
from ohlcflow.schema import BAR_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS


def key_versions(bars: DataFrame) -> DataFrame:
    """Per stored key ``(symbol, trade_date)``: its rows and distinct value tuples.

    Two-level aggregation: rows are first counted per key and value tuple
    (grouping treats NULL as equal to NULL), then per key. Both levels
    combine map-side, so a key repeated millions of times costs one row per
    task in the shuffle.
    """
    tuples = bars.groupBy(*BAR_COLUMNS).agg(F.count("*").alias("copies"))
    return tuples.groupBy(*KEY_COLUMNS).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("versions")
    )


def duplicate_audit(bars: DataFrame) -> DataFrame:
    """Stored days written more than once: ``(symbol, trade_date, row_count, versions)``."""
    return key_versions(bars).where(F.col("row_count") > 1)


def compaction_split(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the store into compacted rows and quarantined rows.

    Returns ``(compacted, conflicts)``: one row per key whose copies all
    agree, and every row of keys with two or more versions.
    """
    tuples = bars.groupBy(*BAR_COLUMNS).agg(F.count("*").alias("copies"))
    per_key = Window.partitionBy(*KEY_COLUMNS)
    tagged = tuples.withColumn("versions", F.count("*").over(per_key))
    compacted = tagged.where(F.col("versions") == 1).select(*BAR_COLUMNS)
    conflicting = tagged.where(F.col("versions") > 1).select(*KEY_COLUMNS).distinct()
    conflicts = bars.join(conflicting, KEY_COLUMNS, "left_semi").select(*BAR_COLUMNS)
    return compacted, conflicts


# Names of the price and volume rules, in the order they are checked.
OHLC_RULES = (
    "null_price",
    "null_volume",
    "nonpositive_low",
    "high_below_low",
    "open_outside_range",
    "close_outside_range",
    "negative_volume",
)


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Every failed price or volume rule per stored row: ``(symbol, trade_date, rule)``.

    A comparison rule applies only where its values are present.
    """
    o, h, l, c, v = (F.col(n) for n in VALUE_COLUMNS)
    tests = {
        "null_price": o.isNull() | h.isNull() | l.isNull() | c.isNull(),
        "null_volume": v.isNull(),
        "nonpositive_low": l <= 0,
        "high_below_low": h < l,
        "open_outside_range": (o < l) | (o > h),
        "close_outside_range": (c < l) | (c > h),
        "negative_volume": v < 0,
    }
    failed = F.filter(
        F.array(*[F.when(F.coalesce(tests[r], F.lit(False)), F.lit(r)) for r in OHLC_RULES]),
        lambda r: r.isNotNull(),
    )
    return bars.select("symbol", "trade_date", F.explode(failed).alias("rule"))


def market_calendar(bars: DataFrame) -> DataFrame:
    """Distinct trading dates over all symbols, numbered 1..N in ``session``.

    The calendar is bounded by the number of trading days, not by the data,
    so numbering it in one ordered window is cheap.
    """
    dates = bars.select("trade_date").distinct()
    return dates.withColumn("session", F.row_number().over(Window.orderBy("trade_date")))


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Calendar dates missing from each symbol's history between its first and last day.

    Works on one row per symbol-day: consecutive stored days whose sessions
    are not adjacent bound a gap, and only the gap's sessions are generated,
    so the cost follows the output rather than symbols times calendar.
    """
    calendar = market_calendar(bars)
    days = bars.select("symbol", "trade_date").distinct().join(calendar, "trade_date")
    prev = F.lag("session").over(Window.partitionBy("symbol").orderBy("session"))
    gaps = days.select("symbol", "session", prev.alias("prev")).where(
        F.col("session") - F.col("prev") > 1
    )
    missing = gaps.select(
        "symbol", F.explode(F.sequence(F.col("prev") + 1, F.col("session") - 1)).alias("session")
    )
    return missing.join(calendar, "session").select(
        "symbol", F.col("trade_date").alias("missing_date")
    )


def history_summary(bars: DataFrame) -> DataFrame:
    """Span and size of each symbol's history and how many rows repeat a day."""
    per_day = bars.groupBy("symbol", "trade_date").agg(F.count("*").alias("rows"))
    return per_day.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("trading_days"),
        F.sum("rows").alias("row_count"),
    ).withColumn("repeated_rows", F.col("row_count") - F.col("trading_days"))


def symbol_freshness(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """For each listed ticker, how many store sessions its history lags behind.

    ``(symbol, last_date, sessions_behind)``: sessions are the store's distinct
    trading dates; NULL for tickers without bars. Numbering the calendar from
    the newest day makes the lag a lookup of the ticker's last day.
    """
    dates = bars.select("trade_date").distinct()
    from_newest = dates.select(
        F.col("trade_date").alias("last_date"),
        (F.row_number().over(Window.orderBy(F.col("trade_date").desc())) - 1).alias("behind"),
    )
    last = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    listed = tickers.where(F.col("delisted_on").isNull()).select("symbol")
    return (
        listed.join(last, "symbol", "left")
        .join(from_newest, "last_date", "left")
        .select("symbol", "last_date", F.col("behind").cast("long").alias("sessions_behind"))
    )


def watchlist_symbol_check(watchlists: DataFrame, tickers: DataFrame) -> DataFrame:
    """Watchlist entries matching no ticker exactly, with a suggested ticker.

    The suggestion is the only ticker equal to the trimmed entry ignoring
    case, else the only ticker whose text before its last dot equals it
    ignoring case, else NULL.
    """
    symbols = tickers.select(F.col("symbol").alias("ticker"))
    unmatched = watchlists.join(
        symbols, watchlists["symbol"] == symbols["ticker"], "left_anti"
    ).select("watchlist_id", "rank", "symbol")
    probe = unmatched.withColumn("_e", F.lower(strip_space(F.col("symbol"))))

    def unique_match(key):
        cand = symbols.select("ticker", key.alias("_e")).where(F.col("_e").isNotNull())
        return cand.groupBy("_e").agg(
            F.count("*").alias("n"), F.min("ticker").alias("ticker")
        ).where(F.col("n") == 1).select("_e", "ticker")

    by_case = unique_match(F.lower(F.col("ticker"))).withColumnRenamed("ticker", "s1")
    base = F.regexp_extract(F.col("ticker"), r"^(.*)\.[^.]*$", 1)
    by_base = unique_match(F.when(F.col("ticker").contains("."), F.lower(base))).withColumnRenamed("ticker", "s2")
    return (
        probe.join(by_case, "_e", "left")
        .join(by_base, "_e", "left")
        .select("watchlist_id", "rank", "symbol", F.coalesce("s1", "s2").alias("suggestion"))
    )


def value_differences(left: DataFrame, right: DataFrame, keys: list[str], carry: list[str],
                      left_name: str, right_name: str) -> DataFrame:
    """Every differing value between joined rows, one row per key pair and column.

    ``left`` and ``right`` hold the bar value columns; rows pair on ``keys``.
    Output: ``carry`` columns, ``column_name``, ``<left_name>``, ``<right_name>``
    with values as doubles. NULL differs from a value, not from NULL.
    """
    l = left.select(*carry, *[F.col(c).alias(f"l_{c}") for c in VALUE_COLUMNS])
    r = right.select(*keys, *[F.col(c).alias(f"r_{c}") for c in VALUE_COLUMNS])
    joined = l.join(r, keys)
    cells = F.array(
        *[
            F.when(
                null_safe_differs(F.col(f"l_{c}"), F.col(f"r_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"l_{c}").cast("double").alias(left_name),
                    F.col(f"r_{c}").cast("double").alias(right_name),
                ),
            )
            for c in VALUE_COLUMNS
        ]
    )
    return joined.select(*carry, F.inline(F.filter(cells, lambda x: x.isNotNull())))
