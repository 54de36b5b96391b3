"""Watchlists: which symbols a report covers and at which rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def default_watchlist(watchlists: DataFrame) -> DataFrame:
    """Entries of the default list, the one with the smallest ``watchlist_id``.

    Written as a filter against a scalar subquery, so the list's symbols are a
    selective filter: a join of the list with a symbol-partitioned store then
    prunes the store's folders at run time (dynamic partition pruning) and
    reads only the listed symbols.
    """
    first = watchlists.select(F.min("watchlist_id")).scalar()
    return watchlists.where(F.col("watchlist_id") == first)


def listed_ranks(entries: DataFrame, *by: str) -> DataFrame:
    """One row per listed symbol (per list in ``by``) with its smallest rank.

    Symbols are taken exactly as typed, so a symbol with a stray space or
    other case is a different symbol.
    """
    return entries.groupBy(*by, "symbol").agg(F.min("rank").cast("int").alias("rank"))


def symbol_at_rank(entries: DataFrame, rank: int) -> DataFrame:
    """The symbol(s) listed at ``rank`` as a one-column frame ``symbol``."""
    return entries.where(F.col("rank") == rank).select("symbol").distinct()
