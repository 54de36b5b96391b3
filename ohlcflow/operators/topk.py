"""Ordered limits: newest rows overall, per group, and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bar_order(date_col: str = "trade_date", symbol_col: str | None = "symbol",
              value_cols: Sequence[str] = ("open", "high", "low", "close", "volume"),
              newest_first: bool = True) -> list[Column]:
    """A total order on bars: date, then symbol, then values ascending with NULLs first."""
    order = [F.col(date_col).desc() if newest_first else F.col(date_col).asc()]
    if symbol_col:
        order.append(F.col(symbol_col).asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in value_cols]
    return order


def latest(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order`` over the whole frame.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``k`` and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position", ranking: str = "row_number") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n in ``position``.

    ``ranking="rank"`` keeps ties at the cut instead. Spark plans the filter on
    the ranking as a per-group limit on the map side of the shuffle, so at most
    ``n`` rows per group and task are shuffled however large a group is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.row_number() if ranking == "row_number" else F.rank()
    return df.withColumn(position, fn.over(w)).where(F.col(position) <= n)


def preview(df: DataFrame, n: int = 20, order: Sequence[Column] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order``, the first ``n`` under that order."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)
