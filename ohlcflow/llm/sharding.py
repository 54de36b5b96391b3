"""Deal rows into shards that all hold the same mixture of sources.

Proportional stratified interleaving: rows are shuffled within their source,
a row at rank r of n gets the fraction (r - 1/2) / n, and the whole table in
order of that fraction is cut into shards of equal length. Any stretch of that
order holds every source in its overall proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging


def _placed(rows: DataFrame, groups: list[str], cell: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, in order of cells and then of ``order``.

    A task sorts one cell only; where a cell begins follows from the sizes of
    the cells before it.
    """
    sizes = rows.groupBy(*groups, cell).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(*groups, cell, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_begin"))
    # Dealt by cell, or the window would take over a coarser partitioning and sort a whole group in one task.
    dealt = rows.repartition(*groups, cell)
    within = dealt.withColumn("_row", F.row_number().over(Window.partitionBy(*groups, cell).orderBy(*order)))
    return (
        within.join(begins, [*groups, cell])
        .withColumn(name, F.col("_begin") + F.col("_row") - 1)
        .drop("_begin", "_row", cell)
    )


def _cell(share: Column, count: Column, rows_per_cell: int) -> Column:
    """The cell of a row whose place among ``count`` rows is about ``share``, from 0 to 1."""
    cells = F.ceil(count / rows_per_cell)
    return F.least(F.floor(share * cells), cells - 1).cast("long")


def interleave(
    rows: DataFrame, shards: int, source_column: str = "source", seed: int = 0, rows_per_cell: int = 4000
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0) to every row.

    Shards differ by one row at most, and each holds its share of every source
    to within about one row. Null is a source of its own; repeated rows are
    placed one by one; columns already called ``shard`` or ``slot`` are
    replaced. The same rows and seed give the same shards, up to swaps between
    equal rows. Pass narrow rows: all columns are shuffled.
    """
    staging = Staging(rows.sparkSession, "interleave")
    rows = rows.drop("shard", "slot")
    names = rows.columns
    keyed = staging.keep(
        rows.select(
            F.struct(*[F.col(name) for name in names]).alias("_row_data"),
            F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("_source"),
            F.xxhash64(F.lit(seed), *[F.col(name) for name in names]).alias("_draw"),
        )
    )
    totals = keyed.groupBy("_source").agg(F.count(F.lit(1)).alias("_rows"))
    total = keyed.count()
    share = F.col("_draw") / F.lit(2.0**64) + 0.5
    drawn = keyed.join(totals, "_source").withColumn("_cell", _cell(share, F.col("_rows"), rows_per_cell))
    ranked = _placed(drawn, ["_source"], "_cell", ["_draw"], "_rank").withColumn(
        "_fraction", (F.col("_rank") + 0.5) / F.col("_rows")
    )
    ranked = staging.keep(ranked.select("_row_data", "_source", "_draw", "_fraction"))
    spread = ranked.withColumn("_cell", _cell(F.col("_fraction"), F.lit(total), rows_per_cell))
    placed = _placed(spread, [], "_cell", ["_fraction", "_source", "_draw"], "_place")
    shard = F.expr(f"cast(((_place + 1) * {shards} - 1) div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L) div {shards}")
    return placed.select("_row_data.*", shard.alias("shard"), "_place").select(
        *names, "shard", (F.col("_place") - first).alias("slot")
    )
