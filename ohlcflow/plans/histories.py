"""Histories for charts and planning: periods, average crossings, gains, gaps and one clean history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.operators.quality import compaction_split, market_calendar
from ohlcflow.operators.windows import daily_averages
from ohlcflow.plans.common import stage
from ohlcflow.plans.loads import history_bars
from ohlcflow.schema import BAR_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS
from ohlcflow.session import run_dir
from ohlcflow.sinks.store import overwrite_store
from ohlcflow.sources import tables
from ohlcflow.sources.fetch import request_url
from ohlcflow.sources.landing import landing_bars, parse_landing_lines

# Trading days that a compact response of the quote service covers.
COMPACT_DAYS = 100

_COMPACTED_SQL = """
compacted AS (
  SELECT symbol, trade_date, any_value(v.o) AS open, any_value(v.h) AS high, any_value(v.l) AS low,
         any_value(v.c) AS close, any_value(v.n) AS volume
  FROM (SELECT DISTINCT symbol, trade_date, {'o': open, 'h': high, 'l': low, 'c': close, 'n': volume} AS v FROM bar_store)
  GROUP BY symbol, trade_date HAVING count(*) = 1
)"""

WEEKLY_MONTHLY_BARS_SQL = f"""
WITH {_COMPACTED_SQL}, days AS (
  SELECT 'week' AS period, date_trunc('week', trade_date)::DATE AS start_date, * FROM compacted
  UNION ALL SELECT 'month', date_trunc('month', trade_date)::DATE, * FROM compacted
)
SELECT symbol, period, start_date, arg_min(open, trade_date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, trade_date) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS trading_days
FROM days GROUP BY symbol, period, start_date
"""

WATCHLIST_GAIN_SQL = f"""
WITH {_COMPACTED_SQL}, entries AS (SELECT DISTINCT * FROM watchlists), spans AS (
  SELECT w.watchlist_id, w.rank, w.symbol, min(c.trade_date) AS entry_date, max(c.trade_date) AS last_date
  FROM entries w LEFT JOIN compacted c ON c.symbol = w.symbol AND c.close IS NOT NULL
       AND c.trade_date >= (w.added_at AT TIME ZONE 'UTC')::DATE
  GROUP BY 1, 2, 3
)
SELECT s.watchlist_id, s.rank, s.symbol, s.entry_date, a.close AS entry_close, s.last_date, b.close AS last_close,
       (b.close - a.close) / nullif(a.close, 0) * 100 AS gain_percent
FROM spans s LEFT JOIN compacted a ON a.symbol = s.symbol AND a.trade_date = s.entry_date
             LEFT JOIN compacted b ON b.symbol = s.symbol AND b.trade_date = s.last_date
"""

CHART_POINTS_SQL = f"""
WITH {_COMPACTED_SQL}, placed AS (
  SELECT symbol, trade_date, close,
         (100 * (trade_date - min(trade_date) OVER s)) // (max(trade_date) OVER s - min(trade_date) OVER s + 1) AS bucket
  FROM compacted WHERE close IS NOT NULL WINDOW s AS (PARTITION BY symbol)
)
SELECT symbol AS Symbol, trade_date AS Date, close AS Close, bucket::INT AS bucket
FROM placed
WINDOW b AS (PARTITION BY symbol, bucket)
QUALIFY trade_date IN (min(trade_date) OVER b, max(trade_date) OVER b)
     OR row_number() OVER (PARTITION BY symbol, bucket ORDER BY close, trade_date) = 1
     OR row_number() OVER (PARTITION BY symbol, bucket ORDER BY close DESC, trade_date) = 1
"""

# The gaps themselves; output size and address follow from them.
MISSING_DAYS_SQL = """
WITH calendar AS (SELECT DISTINCT trade_date FROM bar_store)
SELECT t.symbol, count(*) AS missing_days, min(c.trade_date) AS oldest_missing, max(c.trade_date) AS newest_missing
FROM tickers t JOIN calendar c ON c.trade_date >= t.listed_on
WHERE t.delisted_on IS NULL
  AND NOT EXISTS (SELECT 1 FROM bar_store b WHERE b.symbol = t.symbol AND b.trade_date = c.trade_date)
GROUP BY t.symbol
"""


def average_crossings(bars: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Days on which a symbol's short average close crosses its long one.

    ``(Symbol, Date, direction, MA_<short>, MA_<long>)``. Days before the symbol's
    ``long``-th trading date have no full average and take no part; neither do
    days on which the two are equal to nine digits.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    a, b = F.col(f"MA_{short}"), F.col(f"MA_{long}")
    sides = daily_averages(bars, (short, long)).withColumn("day", F.row_number().over(by_date)).select(
        "symbol", "trade_date", a, b, F.when(a > b, "up").otherwise("down").alias("direction")
    ).where((F.col("day") >= long) & (F.abs(a - b) > b * 1e-9))
    turns = sides.withColumn("before", F.lag("direction").over(by_date)).where(F.col("before") != F.col("direction"))
    return turns.select(F.col("symbol").alias("Symbol"), F.col("trade_date").alias("Date"), "direction", a, b)


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly and monthly bars per symbol, from the days whose stored copies agree.

    ``(symbol, period, start_date, open, high, low, close, volume, trading_days)``;
    weeks start on Monday. NULL values are passed over.
    """
    day = F.col("trade_date")
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("start_date")) for p in ("week", "month")])
    days = compaction_split(bars)[0].select("*", F.inline(starts))
    return days.groupBy("symbol", "period", "start_date").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), day)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), day)).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("trading_days"),
    )


def watchlist_gains(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """What each watchlist entry gained or lost since the UTC day it was added.

    ``(watchlist_id, rank, symbol, entry_date, entry_close, last_date, last_close,
    gain_percent)``, not adjusted for splits; NULLs where no price followed.
    """
    added = F.date_from_unix_date(F.floor(F.unix_seconds("added_at") / 86400).cast("int"))
    entries = watchlists.select("watchlist_id", "rank", "symbol", added.alias("added")).distinct()
    listed = bars.join(entries.select("symbol").distinct(), "symbol", "left_semi")
    prices = compaction_split(listed)[0].where(F.col("close").isNotNull()).select(
        "symbol", F.col("trade_date").alias("day"), F.struct(F.col("trade_date").alias("date"), "close").alias("price")
    )
    # Entries and prices of a symbol in one series, newest first: what an entry has
    # just passed is the first price since it was added.
    series = prices.unionByName(entries.withColumn("day", F.col("added")), allowMissingColumns=True)
    later = Window.partitionBy("symbol").orderBy(F.desc("day"), F.col("price").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = series.withColumn("entry", F.last("price", ignorenulls=True).over(later)).withColumn(
        "last", F.first("price", ignorenulls=True).over(later)
    ).where(F.col("watchlist_id").isNotNull()).select(
        "watchlist_id", "rank", "symbol", F.col("entry.date").alias("entry_date"), F.col("entry.close").alias("entry_close"),
        F.col("last.date").alias("last_date"), F.col("last.close").alias("last_close"),
    )
    gain = F.try_divide(F.col("last_close") - F.col("entry_close"), F.col("entry_close")) * 100
    return found.withColumn("gain_percent", gain)


def watchlist_values(watchlists: DataFrame, bars: DataFrame, work: str) -> DataFrame:
    """Each list's value by day if its symbols are bought for equal money and held.

    ``(watchlist_id, Date, members, traded, value)``, from the first day on which
    one of the list's symbols has a price, for every trading day of the store. A
    symbol joins on its first day with a price: at 100 if the list starts then,
    else at the list's value, so that a newcomer doesn't move it. Days without
    trading carry the last price, also after trading stopped. Days whose stored
    copies disagree and closes that are not positive and finite give no price;
    splits are not adjusted for.

    A symbol's growth since its first price is the same on every list. Symbols
    that joined a list on one day are summed up, and only these sums on the
    joining days, few numbers a list, are worked through in order.
    """
    calendar = stage(market_calendar(bars), f"{work}/calendar")
    listed = bars.join(watchlists.select("symbol").distinct(), "symbol", "left_semi")
    priced = compaction_split(listed)[0].where((F.col("close") > 0) & (F.col("close") < float("inf")))
    by_day = Window.partitionBy("symbol").orderBy("session")
    # A price holds until the next one, or to the calendar's end, which the window of one row per day gives.
    numbered = calendar.withColumn("last", F.max("session").over(Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    growth = priced.join(numbered, "trade_date").select(
        "symbol", F.first("session").over(by_day).alias("joined"), F.col("session").alias("priced"),
        (F.col("close") / F.first("close").over(by_day)).alias("growth"),
        F.coalesce(F.lead("session").over(by_day) - 1, "last").alias("until"),
    )
    daily = growth.select("*", F.explode(F.sequence("priced", "until")).alias("session"))
    members = watchlists.select("watchlist_id", "symbol").distinct()
    sums = stage(
        members.join(daily, "symbol").groupBy("watchlist_id", "joined", "session").agg(
            F.sum("growth").alias("growth"), F.count("*").alias("members"),
            F.count_if(F.col("priced") == F.col("session")).alias("traded"),
        ),
        f"{work}/sums",
    )
    joining = sums.select("watchlist_id", F.col("joined").alias("session")).distinct()
    earlier = F.col("joined") < F.col("session")
    steps = sums.join(joining, ["watchlist_id", "session"]).groupBy("watchlist_id", "session").agg(
        F.sort_array(F.collect_list(F.when(earlier, F.struct("joined", "growth")))).alias("held"),
        F.sum(F.when(earlier, F.col("members"))).alias("members"),
    ).groupBy("watchlist_id").agg(F.sort_array(F.collect_list(F.struct("session", "held", "members"))).alias("steps"))

    def next_entry(entries, step):
        """The mean position of those who joined before, each at the value of its own day."""
        total = F.aggregate(
            F.zip_with(entries, step["held"], lambda entry, held: entry * held["growth"]), F.lit(0.0), lambda a, b: a + b
        )
        return F.array_append(entries, F.coalesce(total / step["members"], F.lit(100.0)))

    entries = F.aggregate("steps", F.array().cast("array<double>"), next_entry)
    entered = steps.select("watchlist_id", F.inline(F.arrays_zip(F.col("steps.session").alias("joined"), entries.alias("entry"))))
    values = sums.join(entered, ["watchlist_id", "joined"]).groupBy("watchlist_id", "session").agg(
        F.sum("members").alias("members"), F.sum("traded").alias("traded"),
        (F.sum(F.col("entry") * F.col("growth")) / F.sum("members")).alias("value"),
    )
    return values.join(calendar, "session").select(
        "watchlist_id", F.col("trade_date").alias("Date"), "members", "traded", "value"
    )


def chart_points(bars: DataFrame, buckets: int = 100) -> DataFrame:
    """Each symbol's closes thinned out to what a chart can show: ``(Symbol, Date, Close, bucket)``.

    A symbol's time from its first to its last close is cut into ``buckets`` equal
    stretches. Of each stretch the first, last, lowest and highest close stay
    (of equal ones the earliest), so a chart keeps every peak, and a symbol has at
    most four points a bucket however long its history is. Days whose stored
    copies disagree are left out.
    """
    closes = compaction_split(bars)[0].where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")
    whole = Window.partitionBy("symbol")
    first, last = F.min("trade_date").over(whole), F.max("trade_date").over(whole)
    placed = closes.withColumn("since", F.datediff("trade_date", first)).withColumn("days", F.datediff(last, first) + 1)
    bucket = F.floor(F.lit(buckets) * F.col("since") / F.col("days")).cast("int")
    point = F.struct("trade_date", "close")
    kept = placed.groupBy("symbol", bucket.alias("bucket")).agg(F.array_distinct(F.array(
        F.min(point), F.max(point),
        F.min_by(point, F.struct("close", "trade_date")), F.max_by(point, F.struct("close", -F.col("since"))),
    )).alias("points"))
    return kept.select("symbol", "bucket", F.inline("points")).select(
        F.col("symbol").alias("Symbol"), F.col("trade_date").alias("Date"), F.col("close").alias("Close"), "bucket"
    )


def refetch_plan(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Which listed tickers lack stored days, and the request that fills them.

    ``(symbol, missing_days, oldest_missing, newest_missing, output_size, url)``.
    Days count from the ticker's listing over the market's trading days. Missing
    days are never listed one by one: stored days are numbered, and the runs
    without a gap at both ends give the oldest and the newest missing day.
    """
    # One row per trading or listing date, so the single-task window is bounded by the calendar.
    held = bars.select("symbol", "trade_date").distinct()
    dates = held.select(F.col("trade_date").alias("date"), F.lit(1).alias("traded")).distinct().unionByName(
        tickers.select(F.col("listed_on").alias("date"), F.lit(0).alias("traded")).distinct()
    ).where(F.col("date").isNotNull()).groupBy("date").agg(F.max("traded").alias("traded"))
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = dates.select(
        "date", "traded", F.sum("traded").over(upto).alias("n"), F.sum("traded").over(everything).alias("total")
    )
    calendar = numbered.where(F.col("traded") == 1)
    listed = tickers.where(F.col("delisted_on").isNull()).join(numbered, F.col("listed_on") == F.col("date")).select(
        "symbol", (F.col("n") - F.col("traded") + 1).alias("first"), "total"
    )
    days = held.join(calendar, F.col("trade_date") == F.col("date")).select("symbol", "n")
    days = listed.join(days, "symbol", "left").withColumn("n", F.when(F.col("n") >= F.col("first"), F.col("n")))
    ahead = Window.partitionBy("symbol").orderBy(F.col("n").asc_nulls_last())
    behind = Window.partitionBy("symbol").orderBy(F.col("n").desc_nulls_last())
    runs = days.select("*", F.row_number().over(ahead).alias("i"), F.row_number().over(behind).alias("j")).groupBy(
        "symbol", "first", "total"
    ).agg(
        F.count("n").alias("stored"),
        F.count_if(F.col("n") - F.col("first") + 1 == F.col("i")).alias("lead"),
        F.count_if(F.col("total") - F.col("n") + 1 == F.col("j")).alias("tail"),
    )
    gaps = runs.select(
        "symbol", "total", (F.col("total") - F.col("first") + 1 - F.col("stored")).alias("missing_days"),
        (F.col("first") + F.col("lead")).alias("oldest"), (F.col("total") - F.col("tail")).alias("newest"),
    ).where(F.col("missing_days") > 0)
    size = F.when(F.col("oldest") > F.col("total") - COMPACT_DAYS, "compact").otherwise("full")
    return (
        gaps.join(calendar.select(F.col("n").alias("oldest"), F.col("date").alias("oldest_missing")), "oldest")
        .join(calendar.select(F.col("n").alias("newest"), F.col("date").alias("newest_missing")), "newest")
        .select("symbol", "missing_days", "oldest_missing", "newest_missing", size.alias("output_size"),
                request_url(F.col("symbol"), size).alias("url"))
    )


def consolidated_history(payloads: DataFrame, bars: DataFrame, lines: DataFrame, store: str, quarantine: str,
                         work: str) -> DataFrame:
    """One clean history from fetched payloads, stored bars and landing lines, written as a new store.

    A source settles a day of a symbol if all its complete rows agree. The day
    takes the values of the first source that settles it: payload, store, landing.
    Days that none settles go to the quarantine. Returns the bars with ``source``.
    """
    values = F.struct(*VALUE_COLUMNS)
    complete = ~F.exists(F.array(*[F.col(c).isNull() for c in VALUE_COLUMNS]), lambda missing: missing)
    sources = {
        "payload": history_bars(payloads), "store": bars, "landing": landing_bars(parse_landing_lines(lines)),
    }
    found = None
    for name, rows in sources.items():
        rows = rows.select(*KEY_COLUMNS, F.lit(name).alias("source"), F.when(complete, values).alias("v"))
        found = rows if found is None else found.unionByName(rows)

    def of(name: str):
        return F.when(F.col("source") == name, F.col("v"))

    ranges = found.groupBy(*KEY_COLUMNS).agg(
        *[F.min(of(n)).alias(f"{n}_min") for n in sources], *[F.max(of(n)).alias(f"{n}_max") for n in sources]
    )
    settled = F.coalesce(*[
        F.when(F.col(f"{n}_min") == F.col(f"{n}_max"), F.struct(f"{n}_min.*", F.lit(n).alias("source"))) for n in sources
    ])
    history = stage(ranges.select(*KEY_COLUMNS, settled.alias("v")), f"{work}/history")
    history.where(F.col("v").isNull()).select(*KEY_COLUMNS).write.mode("overwrite").parquet(quarantine)
    clean = history.where(F.col("v").isNotNull()).select(*KEY_COLUMNS, "v.*")
    overwrite_store(clean.select(*BAR_COLUMNS), store)
    return clean


def run_moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the 50-day average close crosses the 200-day one."""
    return average_crossings(tables.bar_store(spark, data_dir))


def run_weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars of all stored symbols."""
    return period_bars(tables.bar_store(spark, data_dir))


def run_watchlist_gain_since_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain or loss of every watchlist entry since it was listed."""
    return watchlist_gains(tables.watchlists(spark, data_dir), tables.bar_store(spark, data_dir))


def run_watchlist_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every watchlist by day, its symbols bought for equal money and held."""
    return watchlist_values(
        tables.watchlists(spark, data_dir), tables.bar_store(spark, data_dir), run_dir(spark, "list-values")
    )


def run_price_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's closes, thinned out to at most 400 chart points."""
    return chart_points(tables.bar_store(spark, data_dir))


def run_gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that fill the stored gaps of all listed tickers."""
    return refetch_plan(tables.tickers(spark, data_dir), tables.bar_store(spark, data_dir))


def run_consolidated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean history from all payloads, stored bars and landing lines."""
    work = run_dir(spark, "history")
    return consolidated_history(
        tables.quote_payloads(spark, data_dir), tables.bar_store(spark, data_dir),
        tables.landing_files(spark, data_dir), f"{work}/store", f"{work}/quarantine", work,
    )
